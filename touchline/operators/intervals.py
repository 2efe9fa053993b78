"""Counting points inside intervals without pairing rows.

The number of points in ``[start, end)`` is the number before ``end`` less the
number before ``start``. So points are first added up per key and place, one
running count per key gives the number before every bound, and each interval
looks up its two bounds. The work grows with points plus intervals, never with
their product, and a window only ever holds the distinct places of its key,
however many rows share them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counts_within(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    at: str,
    counts: Mapping[str, Column],
    across: Mapping[str, Column] | None = None,
) -> DataFrame:
    """``intervals`` with the number of matching ``points`` in each, one column per name in ``counts``.

    A point lies in an interval if both have the same ``keys`` and
    ``start <= at < end``; its predicate in ``counts`` must hold. Those in
    ``across`` count points whatever their last key is. Places are whole
    numbers. Nulls in a key or place match nothing, and repeated rows count
    each time on both sides. Every interval row stays, with 0 where nothing
    lies in it.
    """
    across = across or {}
    names = [*counts, *across]
    own, shared = list(keys), list(keys[:-1])
    placed = points.dropna(subset=[*own, at])
    ticks = placed.groupBy(*own, F.col(at).alias("_at")).agg(
        *[F.count_if(match).alias(name) for name, match in {**counts, **across}.items()]
    )
    bounds = intervals.dropna(subset=[*own, start, end]).select(*own, F.explode(F.array(start, end)).alias("_at"))
    places = ticks.unionByName(bounds.distinct(), allowMissingColumns=True)
    places = places.groupBy(*own, "_at").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names])

    by_key = Window.partitionBy(*own).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    by_shared = Window.partitionBy(*shared).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    before = places.select(
        *own, "_at",
        *[F.coalesce(F.sum(name).over(by_shared), F.lit(0)).alias(name) for name in across],
        *[F.coalesce(F.sum(name).over(by_key), F.lit(0)).alias(name) for name in counts],
    )

    out = intervals
    for side, bound in (("_from_", start), ("_to_", end)):
        found = before.select(
            *[F.col(k).alias(side + k) for k in own], F.col("_at").alias(side + "at"), *[F.col(n).alias(side + n) for n in names],
        )
        same = F.col(bound) == F.col(side + "at")
        for key in own:
            same &= F.col(key) == F.col(side + key)
        out = out.join(found, same, "left")
    return out.select(
        *intervals.columns,
        *[F.greatest(F.coalesce(F.col(f"_to_{n}") - F.col(f"_from_{n}"), F.lit(0)), F.lit(0)).alias(n) for n in names],
    )
