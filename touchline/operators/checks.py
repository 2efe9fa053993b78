"""Data rules as DataFrames of violations: an empty result passes.

Every rule is a filter, an aggregation or an anti-join, so it runs where the
data lives; only counts ever need to reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.where(_c(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` seen more than once, with their count ``n``."""
    return (
        df.where(_c(column).isNotNull())
        .groupBy(_c(column).alias(column))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Non-null values outside ``values`` (compared exactly), with their count ``n``."""
    return (
        df.where(_c(column).isNotNull() & ~_c(column).isin(list(values)))
        .groupBy(_c(column).alias(column))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null key has no parent row.

    The parent side is reduced to its distinct keys first, so a repeated
    parent key never multiplies the probe and the anti-join shuffles keys only.
    """
    keys = parent.select(_c(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.where(_c(column).isNotNull()).join(
        keys, _c(column) == F.col("_parent_key"), "left_anti"
    )


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Composite keys occurring in more than one row, with ``n``; null keys group together."""
    return (
        df.groupBy(*[_c(k).alias(k) for k in keys])
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_group_size(df: DataFrame, keys: Sequence[str], expected: int = 2, name: str = "n") -> DataFrame:
    """Groups whose row count differs from ``expected``."""
    return (
        df.groupBy(*[_c(k).alias(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) != expected)
    )


def check_part_within_whole(df: DataFrame, part: str, whole: str) -> DataFrame:
    """Rows where the part exceeds the whole, a sign of join fan-out."""
    return df.where(_c(part) > _c(whole))


def count_rows(df: DataFrame) -> Column:
    """A scalar subquery counting the rows of ``df``."""
    return df.agg(F.count(F.lit(1))).scalar()


def key_profile(df: DataFrame, single: str, pair: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Rows against distinct counts of candidate keys, in one row.

    ``single``, one of the pair's columns, counts distinct non-null values;
    ``pair`` counts distinct tuples, where a tuple holding a null still counts.
    Rows are grouped by the pair once and then counted upwards.
    """
    rows_name, single_name, pair_name = names
    pairs = df.groupBy(*[_c(k).alias(k) for k in pair]).agg(F.count(F.lit(1)).alias("_rows"))
    singles = pairs.groupBy(_c(single).alias("_single")).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_pairs"))
    return singles.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias(rows_name),
        F.count("_single").alias(single_name),
        F.coalesce(F.sum("_pairs"), F.lit(0)).alias(pair_name),
    )
