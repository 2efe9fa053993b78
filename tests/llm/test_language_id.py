"""Language identification: held-out accuracy and odd texts."""

from __future__ import annotations

import os

from touchline.llm.language_id import identify, train


def test_held_out_accuracy(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train(docs.where("doc_id % 4 != 2"), sample=600)
    held = identify(docs.where("doc_id % 4 = 2").drop("source"), model).collect()
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert sum(r.accepted for r in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in held)


def test_odd_texts(spark):
    rows = [(1, "the cat and the dog", "en"), (1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"), (3, None, "fr"), (4, "12 !?", None), (5, "", "en"), (6, "x" * 3_000_000, None)] * 3
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    got = identify(docs, train(docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.lang_pred == "und" and r.score == 0 and not r.accepted) == (r.doc_id in (3, 4, 5))
    nothing = docs.limit(0)
    assert {r.lang_pred for r in identify(docs, train(nothing)).collect()} == {"und"}
    assert not identify(nothing, train(docs)).collect()
