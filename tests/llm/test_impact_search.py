"""Exact vector search against brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from touchline.llm.impact_search import nearest_vectors, search_block


def brute_force(rows, every, k):
    clean = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    best = set()
    for q, a in clean:
        if q % every == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in clean if i != q)
            best |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)}
    return best


def found(df, every, k):
    return sorted(tuple(r) for r in nearest_vectors(df, every, k).collect())


def test_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6)]) for i in range(60)]
    rows += [(i + 100, rows[i][1]) for i in range(10)]  # ties
    rows += [(200, None), (201, [0.1, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [0.1] * 6), (204, []), (205, [0.5, 0.5]), (210, [0.0] * 6)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, rank int").repartition(3)
    as_float = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert found(df, 10, 5) == sorted(brute_force(as_float, 10, 5))
    assert not found(df.limit(0), 10, 5)
    assert len(found(df.where("vec_id in (10, 20)"), 10, 5)) == 2


def test_repeated_queries_leave_room_for_all_neighbours(spark):
    """The query's rows score highest with themselves, and more of them lie in a block than it has neighbours."""
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 6)]) for i in range(1, 400)] + [(0, [3.0] * 6)] * 9
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    assert found(df, 1000, 5) == sorted(brute_force(rows, 1000, 5))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_tables(spark, scale):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    assert set(found(df, 50, 5)) == brute_force(rows, 50, 5)


def test_stopping_early_loses_nothing():
    """Vectors with a few large components, where the first segments settle most."""
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.standard_t(1.5, (3000, 16)).clip(-50, 50))
    ids = np.arange(3000)
    scores = vectors[:40] @ vectors.T
    expected = {(q, int(i), int(scores[q, i])) for q in range(40) for i in sorted(set(range(3000)) - {q}, key=lambda i: (-scores[q, i], i))[:5]}
    assert set(search_block(ids, vectors, ids[:40], vectors[:40], 5)) == expected


def test_large_components_stay(spark):
    """Scores of large vectors pass what floating-point numbers hold exactly, and differ only in their last digits."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 8)]) for i in range(40)]
    rows += [(40 + i, [50_000.0 * (i % 3), 2.0**22, *rng.normal(0, 3, 5).tolist(), 2.0**22 + i % 4]) for i in range(30)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(df, 10, 5) == sorted(brute_force(rows, 10, 5))


def test_scores_beyond_a_long_become_its_limit(spark):
    rows = [(0, [1e300, 1.0]), (1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert found(df, 10, 5) == [(0, 1, 1, 2**63 - 1), (0, 2, 3, 65536), (0, 3, 2, -(2**63))]
