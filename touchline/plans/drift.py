"""How far each delivered event file's measurements stray from those of all files."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Events for each range that a column's values are cut into.
_EVENTS_IN_RANGE = 4_000_000


def event_file_drift(events: DataFrame) -> DataFrame:
    """Per file and column of doubles, the largest gap between the file's distribution and that of all files.

    Returns ``source_file``, ``column_name``, ``rows``, ``filled`` (neither null
    nor NaN) and ``drift``, the Kolmogorov-Smirnov distance from 0 to 1, or null
    where nothing is filled. Values are counted before they are moved, so
    frequent ones cost one row for each batch of events, and they move once.
    """
    measured = [name for name, kind in events.dtypes if kind == "double"]
    # Adding zero makes -0.0 equal to 0.0.
    values = {c: F.nanvl(F.col(c), F.lit(None)) + F.lit(0.0) for c in measured}

    # Files and columns go by numbers, which take less room than names when values are shuffled.
    files = events.groupBy("source_file").agg(
        F.count("*").alias("rows"), F.array(*(F.count(v) for v in values.values())).alias("filled"),
    ).withColumn("file", F.monotonically_increasing_id()).checkpoint()
    numbers = files.select("file", F.col("source_file").alias("_name"))
    rows = files.agg(F.sum("rows")).first()[0] or 0
    shares = [i / (rows // _EVENTS_IN_RANGE + 1) for i in range(1, rows // _EVENTS_IN_RANGE + 1)] or [0.5]
    cuts = events.agg(F.count(F.lit(1)), *(F.percentile_approx(v, shares, 1000) for v in values.values())).first()[1:]
    numbered = events.join(numbers, F.col("source_file").eqNullSafe(F.col("_name")))
    counted = numbered.select("file", *(v.alias(f"_{i}") for i, v in enumerate(values.values()))).mapInArrow(
        _value_counter([sorted(c or []) for c in cuts]), "file long, column int, range int, value double, n long")
    gaps = _largest_gaps(counted)

    names = F.array(*(F.lit(c) for c in measured))
    columns = files.select("file", "source_file", "rows", F.posexplode("filled").alias("column", "filled"))
    return columns.join(gaps, ["file", "column"], "left").select(
        "source_file", F.get(names, F.col("column")).alias("column_name"), "rows", "filled", "drift",
    )


def _value_counter(cuts: list[list[float]]):
    """Counts each value of a file within a batch, with the range between ``cuts`` that it lies in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every_file = batch.column(0).to_numpy()
            for column, bounds in enumerate(cuts):
                value = batch.column(column + 1).to_numpy(zero_copy_only=False).astype(float)
                file, value = every_file[~np.isnan(value)], value[~np.isnan(value)]
                order = np.lexsort((value, file))
                file, value = file[order], value[order]
                first = np.ones(len(value), bool)
                first[1:] = (file[1:] != file[:-1]) | (value[1:] != value[:-1])
                at = np.flatnonzero(first)
                yield pa.RecordBatch.from_pydict({
                    "file": file[at], "column": np.full(len(at), column, np.int32),
                    "range": np.searchsorted(bounds, value[at]).astype(np.int32),
                    "value": value[at], "n": np.diff(at, append=len(value)),
                })

    return count


def _largest_gaps(counted: DataFrame) -> DataFrame:
    """``(file, column, drift)`` from the numbers ``n`` of each value in each file.

    Values are dealt by ranges, so a column spans many tasks. What the ranges
    before hold enters each range as rows without a value, which come first in
    order, so that no total has to be joined to the values.
    """

    def held_before(sums: DataFrame, *keys: str) -> DataFrame:
        group = Window.partitionBy(*keys)
        earlier = F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
        return sums.withColumns({"before": F.coalesce(earlier, F.lit(0)), "total": F.sum("n").over(group)})

    sums = counted.groupBy("range", "column", "file").agg(F.sum("n").alias("n")).checkpoint()
    own = held_before(sums, "column", "file").selectExpr("range", "column", "file", "before AS own_n", "total AS filled")
    every = held_before(sums.groupBy("range", "column").agg(F.sum("n").alias("n")), "column")
    every = every.selectExpr("range", "column", "before AS all_n", "total AS all_filled")
    rows = counted.selectExpr("range", "column", "file", "value", "n AS own_n", "n AS all_n")
    rows = rows.unionByName(own, True).unionByName(every, True).repartition("range", "column")
    # The same value of a file may come from several batches.
    rows = rows.groupBy("range", "column", "file", "value").agg(
        *(F.sum(c).alias(c) for c in ("own_n", "all_n")), *(F.max(c).alias(c) for c in ("filled", "all_filled")))

    in_file = Window.partitionBy("range", "column", "file").orderBy("value")
    in_all = Window.partitionBy("range", "column").orderBy("value")
    at_value = Window.partitionBy("range", "column", "value")
    steps = rows.withColumns({
        "own_upto": F.sum("own_n").over(in_file), "filled": F.max("filled").over(in_file),
    }).withColumns({
        "all_upto": F.sum("all_n").over(in_all), "all_filled": F.max("all_filled").over(in_all),
        "all_here": F.sum("all_n").over(at_value),
    }).where("value IS NOT NULL")
    # Between two values of a file its share stands still while that of all files grows,
    # so the gap is largest at a value of the file or just before one.
    after = F.abs(F.col("own_upto") / F.col("filled") - F.col("all_upto") / F.col("all_filled"))
    before = F.abs((F.col("own_upto") - F.col("own_n")) / F.col("filled") - (F.col("all_upto") - F.col("all_here")) / F.col("all_filled"))
    return steps.groupBy("file", "column").agg(F.max(F.greatest(before, after)).alias("drift"))
