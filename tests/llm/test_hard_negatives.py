"""Hard negatives against scoring every pair, with odd rows and large components (all vectors made up)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from touchline.llm import hard_negatives as module
from touchline.llm.hard_negatives import encode, hard_negatives, score_bounds


def by_hand(rows, every):
    clean = []
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            clean.append((vec_id, label, [math.floor(256 * x) for x in vector]))
    out = []
    for anchor, label, q in clean:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i, other) for i, other, v in clean if i != anchor)
        for positive in [s for s in scored if s[2] == label][:5]:
            top = -positive[0]
            fitting = [s for s in scored if s[2] != label and 80 * top <= -100 * s[0] <= 100 * top][:5]
            out += [(anchor, positive[1], rank, s[1], top, -s[0]) for rank, s in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("stretch", [1.0, 3e4])
def test_negatives_equal_scoring_all_pairs(spark, monkeypatch, stretch):
    monkeypatch.setattr(module, "BLOCK", 100)
    monkeypatch.setattr(module, "ANCHORS", 7)
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(70)] for _ in range(6)]
    rows = [(i, i % 4, [stretch * (c + rng.gauss(0, 0.5)) for c in centres[rng.randrange(6)]]) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[i % 5][2]) for i in range(60)]                 # ties
    rows += [(2000, 1, [0.0] * 70), (2010, 1, []), (2020, 2, [0.5] * 3), (2030, 9, [0.1] * 70), (2040, 1, [-v for v in centres[0]]),
             (2050, None, [1.0] * 70), (None, 1, [1.0] * 70), (2060, 1, None), (2070, 1, [None] * 70), (2080, 1, [math.nan] * 70),
             (2090, 1, [math.inf] * 70)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string").repartition(3)
    got = hard_negatives(table, every=10)
    expected = by_hand(rows, 10)
    assert len(expected) > 500 and sorted(tuple(r) for r in got.collect()) == expected
    assert hard_negatives(table.limit(0)).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-500, 500, (300, 128))
    vectors[0], vectors[1, 1:] = 0, 0
    queries = np.concatenate([rng.integers(-500, 500, (20, 128)), vectors[:5]])
    low, high = score_bounds(*encode(vectors), queries)
    scores = queries @ vectors.T
    assert (low <= scores).all() and (scores <= high).all() and (high - low).mean() < 2 * np.abs(scores).max()
