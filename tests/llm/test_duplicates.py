"""Duplicate operators against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest

from touchline.llm.exact_duplicates import BASES, CHUNK, combine, exact_duplicates, fingerprint
from touchline.llm.near_duplicates import likelihood_estimate, near_duplicates, registers
from touchline.llm.shingles import shingle_sets

SCHEMA = "doc_id long, text string, kept string, row string, n long"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", None, 1) for i, t in rows], SCHEMA).repartition(3)


def words_of(text: str) -> list[str]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    return [w for w in lowered.split(" ") if w]


def shingles(text: str | None, k: int) -> frozenset:
    words = words_of(text or "")
    return frozenset(tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def brute_components(rows, k: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, k) for i, t in rows}
    top = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            changed |= top[a] != low or top[b] != low
            top[a] = top[b] = low
    return top


def test_fingerprints_compose():
    data = random.Random(3).randbytes(3 * CHUNK + 77)
    for cut in (0, 1, CHUNK, 5000, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:]), len(data) - cut, BASES[0]) == fingerprint(data)


def test_exact_duplicates(spark):
    long = "word " * 60_000
    rows = [(5, "a b"), (3, "a\tb"), (9, "a  b"), (1, "ab "), (7, None), (6, ""), (8, " \n"), (2, long), (4, long.strip()), (10, "ba"), (3, "a\tb"), (None, "ba")]
    got = exact_duplicates(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    by = {}
    for r in got:
        by.setdefault(r.doc_id, []).append(r)
    assert {r.keep_id for i in (5, 3, 9) for r in by[i]} == {9} and by[9][0].group_size == 4
    assert by[6][0].keep_id == 8 and by[7][0].group_size == 3
    assert by[4][0].keep_id == 2 and not by[4][0].kept and by[2][0].kept
    assert by[10][0].kept and not by[None][0].kept
    assert by[9][0].text_sha256 == hashlib.sha256(b"ab").hexdigest() and by[1][0].group_size == 1


def test_collisions_are_found_and_settled(spark):
    """With base 1 a fingerprint is a plain sum, so anagrams share it."""
    rows = [(1, "abc"), (2, "cab"), (3, "a b c")]
    got = {r.doc_id: r.keep_id for r in exact_duplicates(frame(spark, rows), [(1, 1), BASES[0]]).collect()}
    assert got == {1: 3, 2: 2, 3: 3}
    with pytest.raises(ValueError):
        exact_duplicates(frame(spark, rows), [(1, 1)])


def test_shingle_sets_tell_texts_apart():
    import pyarrow as pa

    texts = ["A b c d", "a  b\nc\td", "a b", "ab", None, "", "b a", "é b c d", "É b c d", "a b c d a b c d"]
    sizes_and_sets = [(len(s), s.tobytes()) for s in shingle_sets(pa.array(["skip", *texts]).slice(1), 3)]
    expected = [shingles(t, 3) for t in texts]
    assert [n for n, _ in sizes_and_sets] == [len(s) for s in expected]
    for i, j in combinations(range(len(texts)), 2):
        assert (sizes_and_sets[i] == sizes_and_sets[j]) == (expected[i] == expected[j]), (texts[i], texts[j])


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(60):
        pool = rng.integers(0, 1 << 64, 600, np.uint64)
        one, other = pool[:500], pool[60:]
        assert (np.maximum(registers(one), registers(other)) == registers(pool)).all()
        errors.append(likelihood_estimate(registers(other)[None], registers(one), np.array([540]), 500)[0] - 440 / 600)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def family(rng: random.Random, size: int, words: int, edits: int) -> list[str]:
    base = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(words)]
    copies = []
    for _ in range(size):
        copy = list(base)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(words)] = "".join(rng.choice("abcdefgh") for _ in range(5))
        copies.append(" ".join(copy))
    return copies


@pytest.mark.parametrize("block", [7, 2048])
def test_near_duplicates_equal_brute_force(spark, block):
    rng = random.Random(11)
    texts = family(rng, 60, 150, 9) + family(rng, 12, 60, 3) + family(rng, 1, 9000, 0) * 2
    texts += [None, "", "one", "ONE", "one two", "two one", " \n", *("same text again here",) * 20]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicates(frame(spark, rows), words=3, percent=85, block=block).collect()
    assert len(got) == len(rows)
    expected = brute_components(rows, 3, 85)
    assert {r.doc_id: r.component_id for r in got} == expected
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id], 3)) for r in got)


def test_real_texts_equal_brute_force(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, words=3, percent=85).collect()}
    assert got == brute_components(rows, 3, 85)


def test_empty_tables(spark):
    none = frame(spark, [(1, "a")]).limit(0)
    assert not exact_duplicates(none).collect() and not near_duplicates(none).collect()
