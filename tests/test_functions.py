"""Exact aggregates, rounding, rates and keys against brute-force references."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from touchline.functions import exact_mean, exact_sum, fixture_label, per_30, round_half_away, surrogate_key
from touchline.functions.rounding import pct


def reference_round(x: float, digits: int) -> float:
    scaled = Fraction(x) * 10**digits
    whole = math.floor(abs(scaled))
    if abs(scaled) - whole >= Fraction(1, 2):
        whole += 1
    return (whole if scaled >= 0 else -whole) / 10**digits


def test_round_half_away_on_the_exact_double(spark):
    values = [1.005, 0.285, 2.675, -1.005, 0.125, -0.125, 0.5, 1.5, -2.5, 0.0, 123.45, 1e-9, 0.045]
    rng = random.Random(3)
    values += [rng.uniform(-500, 500) for _ in range(3000)] + [round(rng.uniform(0, 90), 3) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for digits in (0, 1, 2, 4):
        got = df.select("v", round_half_away("v", digits).alias("r")).collect()
        bad = [(r.v, r.r) for r in got if r.r != reference_round(r.v, digits)]
        assert not bad, bad[:5]


def test_round_half_away_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    got = [r.r for r in df.select(round_half_away("v", 1).alias("r")).collect()]
    assert got[0] is None and math.isnan(got[1])


def test_exact_sum_and_mean_match_fractions_in_any_partitioning(spark):
    rng = random.Random(11)
    rows = []
    for g in range(400):
        for _ in range(rng.randint(1, 15)):
            rows.append((g, None if rng.random() < 0.1 else round(rng.uniform(0, 60), 2)))
    rows.append((999, None))
    df = spark.createDataFrame(rows, "g int, x double")
    expected = {}
    for g, x in rows:
        expected.setdefault(g, []).append(x)
    for parts in (1, 7):
        got = df.repartition(parts).groupBy("g").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).collect()
        for r in got:
            xs = [Fraction(x) for x in expected[r.g] if x is not None]
            if not xs:
                assert r.s is None and r.m is None
                continue
            assert r.s == float(sum(xs))
            assert r.m == float(sum(xs) / len(xs))


def test_per_30_and_pct_guard_zero_and_null(spark):
    df = spark.createDataFrame([(3, 20.0), (3, 0.0), (3, None), (0, 12.0)], "m long, t double")
    got = [r.r for r in df.select(per_30("m", "t").alias("r")).collect()]
    assert got == [4.5, None, None, 0.0]
    shares = [r.p for r in df.select(pct("m", "t").alias("p")).collect()]
    assert shares == [15.0, None, None, 0.0]


def test_keys_and_labels_propagate_nulls(spark):
    df = spark.createDataFrame([(1, "7", "A", "B"), (None, "7", "A", None)], "m long, e string, h string, a string")
    got = df.select(surrogate_key("m", "e").alias("k"), fixture_label("h", "a").alias("f")).collect()
    assert (got[0].k, got[0].f) == ("1-7", "A v B")
    assert (got[1].k, got[1].f) == (None, None)


def test_sums_stay_inside_the_aggregation(spark):
    df = spark.range(100).select((F.col("id") / 7).alias("x"))
    plan = df.agg(exact_sum("x")).select("*")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_shaping_operators(spark):
    from pyspark.sql import Row

    from touchline.operators import (
        conditional_counts, flatten, join_onto_spine, pct_where, rounded_sums, stack_labelled, unnest,
    )

    df = spark.createDataFrame(
        [Row(k=1, s=Row(a=Row(b=5)), xs=[1, 2], f=True, v=1.005), Row(k=1, s=None, xs=[], f=None, v=0.285),
         Row(k=2, s=Row(a=None), xs=None, f=False, v=None)],
        "k int, s struct<a: struct<b: int>>, xs array<int>, f boolean, v double")
    assert [r.b for r in flatten(df, {"b": "s.a.b"}).collect()] == [5, None, None]
    assert unnest(df, "xs", ["k"]).count() == 2
    counts = {r.k: (r.yes, r.no) for r in conditional_counts(df, ["k"], {"yes": F.col("f"), "no": ~F.col("f")}).collect()}
    assert counts == {1: (1, 0), 2: (0, 1)}
    shares = {r.k: r.p for r in df.groupBy("k").agg(pct_where("f").alias("p")).collect()}
    assert shares == {1: 50.0, 2: 0.0}
    sums = {r.k: (r.total, r.mean) for r in rounded_sums(df, ["k"], {"total": ("v", 2)}, {"mean": ("v", 2)}).collect()}
    assert sums == {1: (1.29, 0.64), 2: (None, None)}  # the exact mean lies just below 0.645
    spine = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    agg = spark.createDataFrame([(1, 4)], "k int, n long")
    joined = {r.k: r.n for r in join_onto_spine(spine, [agg], ["k"], ["n"]).collect()}
    assert joined == {1: 4, 2: 0, 3: 0}
    stacked = stack_labelled({"a": spine, "b": spine}, "layer")
    assert stacked.columns == ["layer", "k"] and stacked.count() == 6


def test_exact_aggregates_over_the_whole_range(spark):
    """Sums and means equal those of fractions from 1e-12 to 1e24, in any partitioning."""
    rng = random.Random(8)
    groups = {
        0: [2.0**60, 2.0], 1: [3e17, 2.0], 2: [5e16, 2.0], 3: [1e-12, 3e-12], 4: [1e24, -1e24, 1e-12], 5: [-0.5, 0.25], 6: [None, 1.5],
        7: [1e24] * 3 + [1.0], 8: [0.1] * 10, 9: [-(2.0**62), -1.0, 3e-7],
    }
    groups |= {10 + i: [rng.choice([-1, 1]) * rng.random() * 10.0 ** rng.randint(-8, 23 if i % 2 else 3) for _ in range(30)] for i in range(40)}
    rows = [(g, x) for g, xs in groups.items() for x in xs]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g int, x double")
    for partitions in (1, 5):
        for r in df.repartition(partitions).groupBy("g").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m")).collect():
            values = [Fraction(x) for x in groups[r.g] if x is not None]
            assert r.s == float(sum(values)), (r.g, r.s)
            assert r.m == pytest.approx(float(sum(values) / len(values)), rel=2e-16, abs=1e-28), (r.g, r.m)


def test_exact_aggregates_carry_what_is_not_a_number(spark):
    rows = [(0, math.nan), (0, 2.0), (1, math.inf), (1, 2.0), (2, None), (3, math.inf), (3, -math.inf)]
    df = spark.createDataFrame(rows, "g int, x double").groupBy("g").agg(exact_sum("x").alias("s"), exact_mean("x").alias("m"))
    got = {r.g: (r.s, r.m) for r in df.collect()}
    assert all(map(math.isnan, got[0] + got[3])) and got[1] == (math.inf, math.inf) and got[2] == (None, None)


def test_exact_sums_beyond_the_range_are_errors(spark):
    with pytest.raises(Exception, match="OVERFLOW"):
        spark.createDataFrame([(1e40,), (1.0,)], "x double").agg(exact_sum("x")).collect()
