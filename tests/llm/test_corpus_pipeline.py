"""The stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline
from touchline.llm.storage import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_stages_keep_what_they_should(spark):
    def words(i: int) -> str:
        return " ".join(f"the{(i * 7919 + j * 31) % 4999} and" for j in range(60))

    texts = {i: words(i) for i in range(20)}
    texts |= {50: words(3) + " ", 51: words(4) + " end", 52: "123 456", 53: None, 54: "secret=abcdefghijk " + words(40)}  # made up
    rows = [(i, t, "en", None, 1, "r") for i, t in texts.items()]
    rows += [rows[5], (None, words(60), None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
        left[name] = [r.doc_id for r in docs.collect()]
    assert not {52, 53} & set(left["language"]) and len(left["language"]) == len(rows) - 2
    assert len(left["exact duplicates"]) == len(rows) - 4
    assert len(left["near duplicates"]) == len(rows) - 5 and None in left["near duplicates"]
    text = {r.doc_id: r.text for r in docs.collect()}
    assert text[54].startswith("[SECRET] the") and text[0] == texts[0]


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    n = read_table(spark, folder, "documents").count()
    assert 0.5 * n < packed.select("doc_id").distinct().count() <= n
