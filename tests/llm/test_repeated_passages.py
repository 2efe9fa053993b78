"""Repeated passages planted in made-up texts."""

from __future__ import annotations

import glob
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm.key_filter import KeyFilter
from touchline.llm.repeated_passages import _candidates, _keys, _set_sizes, _sized, repeated_passages
from touchline.llm.storage import discard
from touchline.session import shared_dir


def made_up(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdeghiklmnoprstué") for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def planted(spark):
    """Ten passages of 60 words, each in four of forty texts, mid-line; sixty clean texts share one short line."""
    rng = random.Random(4)
    passages = [" ".join(made_up(rng, 60)) for _ in range(10)]
    rows = []
    for i in range(100):
        before, after = " ".join(made_up(rng, rng.randint(0, 90))), " ".join(made_up(rng, 50))
        middle = passages[i % 10] if i < 40 else "\nsome very common short line\n"
        rows.append((i, f"{before} {middle} {after}", 1))
    rows += [(200, None, 1), (201, "", 1), (202, "word " * 50_000, 1), (202, "word " * 50_000, 1), (None, " \n", 1)]
    return rows, passages, repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, n long").repartition(5)).collect()


def test_passages_are_caught_and_clean_texts_left_alone(planted):
    rows, passages, got = planted
    caught = {r.doc_id for r in got}
    assert len(caught & set(range(40))) >= 38
    assert not caught - set(range(40))


def test_spans_lie_within_the_passage(planted):
    rows, passages, got = planted
    texts = {i: t for i, t, _ in rows}
    for r in got:
        words = texts[r.doc_id][r.start : r.end].split()
        assert len(words) == r.n_words
        assert sum(w in passages[r.doc_id % 10].split() for w in words) >= 0.8 * len(words)


def test_one_copy_stays(planted):
    groups = {}
    for r in planted[2]:
        groups.setdefault(r.group_id, []).append(r)
    for rows in groups.values():
        kept = [r.doc_id for r in rows if r.kept]
        assert kept in ([min(r.doc_id for r in rows)], [])


def test_empty_table(spark):
    assert not repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_near_copies_of_a_line_go_as_a_whole(spark):
    """Lines of 51 made-up words, each in two texts, with the middle word changed in the second."""
    rng = random.Random(7)
    rows, lines = [], {}
    for i in range(0, 80, 2):
        words = made_up(rng, 51)
        for doc in i, i + 1:
            lines[doc] = " ".join(words)
            rows.append((doc, "\n".join([" ".join(made_up(rng, 30)), lines[doc], " ".join(made_up(rng, 30))])))
            words = [*words[:25], "changed", *words[26:]]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    removed = {r.doc_id for r in got if not r.kept and texts[r.doc_id][r.start : r.end].strip() == lines[r.doc_id]}
    assert len(removed) >= 36 and all(doc % 2 for doc in removed)


def test_short_passages_are_covered_to_their_edges(spark):
    """Made-up passages of 51 words in the middle of lines."""
    rng = random.Random(9)
    rows, passages = [], {}
    for i in range(120):
        passages[i] = passages[i - 1] if i % 2 else " ".join(made_up(rng, 51))
        rows.append((i, " ".join([*made_up(rng, 40), passages[i], *made_up(rng, 40)])))
    covered = {i: set() for i in passages}
    for r in repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        covered[r.doc_id] |= set(range(r.start, r.end))
    for i, text in rows:
        at = text.index(passages[i])
        inside = set(range(at, at + len(passages[i]) + 1))
        assert inside <= covered[i], i
        # A paragraph that is similar but not equal may bring a few words of its own.
        assert len("".join(text[c] for c in sorted(covered[i] - inside)).split()) <= 4, i


def test_the_largest_table_goes_before_the_end(spark, tmp_path):
    """Only tables that the process stored itself can be discarded."""
    line = " ".join(made_up(random.Random(6), 40))
    before = set(glob.glob(f"{_shared(spark)}/*"))
    rows = repeated_passages(spark.createDataFrame([(1, line), (2, line)], "doc_id long, text string")).collect()
    assert {r.doc_id for r in rows} == {1, 2}
    left = {path.rsplit("/", 1)[-1].split("-")[0] for path in set(glob.glob(f"{_shared(spark)}/*")) - before}
    assert "members" in left and not left & {"paragraphs", "sets"}
    with pytest.raises(KeyError):
        discard(spark, str(tmp_path))
    assert tmp_path.exists()


def _shared(spark) -> str:
    return shared_dir(spark).removeprefix("file:")


def test_words_travel_only_for_comparison_with_different_paragraphs(spark):
    """Made-up lines: equal copies need no comparison, near copies do."""
    rng = random.Random(12)
    equal, near = made_up(rng, 40), made_up(rng, 40)
    texts = [" ".join(equal), " ".join(equal), " ".join(near), " ".join([*near[:-1], "changed"])]
    keys = [(key, mark) for b in _keys(80)(iter([_batch(texts)])) for key, mark in zip(*(c.to_pylist() for c in b.columns))]
    marks = {}
    for key, mark in keys:
        marks.setdefault(key, set()).add(mark)
    shared = spark.createDataFrame([(key,) for key, found in marks.items() if len(found) > 1], "key long")
    bitmap = SimpleNamespace(value=KeyFilter.of(shared, "key"))
    rows = [row for b in _candidates(bitmap, 80)(iter([_batch(texts)])) for row in b.to_pylist()]
    assert {row["text_id"] for row in rows} == {0, 1, 2, 3}
    brought = [row for row in rows if row["packed"] is not None]
    assert brought and {row["text_id"] for row in brought} == {2, 3}
    assert all(bool(row["keys"]) == (row["packed"] is not None) for row in rows)


def _batch(texts: list[str]) -> pa.RecordBatch:
    ids = list(range(len(texts)))
    return pa.RecordBatch.from_pydict({"doc_id": ids, "text": texts, "text_id": ids})


def test_similar_sizes_share_a_class():
    keys = np.array([[5, 6]])
    classes = {n: set(_sized(keys, np.array([n]), 80)[0].tolist()) for n in range(4, 300)}
    for a in classes:
        for b in range(a, 300):
            assert classes[a] & classes[b] or 100 * a < 80 * b
    assert not classes[10] & classes[40]


def test_set_sizes_leave_out_repeated_hashes():
    hashes = np.array([7, 7, 7, 8, 7, 9, 9, 9, 8, 8], np.uint64)
    assert _set_sizes(hashes, np.array([4, 1, 3, 2])).tolist() == [2, 1, 1, 1]
