"""Generic shaping and aggregation operators used by the models and reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.exact import exact_mean, exact_sum
from touchline.functions.rounding import pct_sql, round_columns


def flatten(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Nested struct fields lifted to renamed columns: ``{alias: "a.b.c"}``; a null parent gives null."""
    return df.select(*[F.col(path).alias(alias) for alias, path in fields.items()])


def unnest(df: DataFrame, array_col: str, keep: Sequence[str], alias: str = "element") -> DataFrame:
    """One row per array element with the ``keep`` columns repeated; null or empty arrays give no rows."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def conditional_counts(df: DataFrame, keys: Sequence[str], predicates: Mapping[str, Column]) -> DataFrame:
    """Many filtered counts in one pass; a null predicate does not count."""
    return df.groupBy(*keys).agg(*[F.count_if(p).alias(name) for name, p in predicates.items()])


def rounded_sums(df: DataFrame, keys: Sequence[str], sums: Mapping[str, tuple[str, int]],
                 means: Mapping[str, tuple[str, int]] | None = None) -> DataFrame:
    """Exact sums and means per group, rounded half away from zero: ``{name: (column, digits)}``."""
    means = means or {}
    agg = df.groupBy(*keys).agg(
        *[exact_sum(col).alias(name) for name, (col, _) in sums.items()],
        *[exact_mean(col).alias(name) for name, (col, _) in means.items()],
    )
    return round_columns(agg, {name: d for name, (_, d) in {**sums, **means}.items()})


def pct_where(predicate: str, digits: int = 1) -> Column:
    """Aggregate: percentage of the group's rows meeting a SQL predicate, rounded.

    Rows where the predicate is null stay in the denominator.
    """
    return F.expr(pct_sql(f"count_if({predicate})", "count(1)", digits))


def join_onto_spine(spine: DataFrame, aggregates: Sequence[DataFrame], keys: Sequence[str],
                    zero_fill: Sequence[str] = ()) -> DataFrame:
    """Left-join pre-aggregated tables onto an entity list; listed measures missing become 0.

    Each aggregate has one row per key, so nothing fans out and entities
    without rows stay with zero counts.
    """
    out = spine
    for agg in aggregates:
        out = out.join(agg, list(keys), "left")
    return out.fillna(0, subset=list(zero_fill)) if zero_fill else out


def stack_labelled(frames: Mapping[str, DataFrame], label: str = "label") -> DataFrame:
    """``UNION ALL`` of frames with the same columns, each tagged with its label."""
    return union_all([df.select(F.lit(name).alias(label), *df.columns) for name, df in frames.items()])


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``unionByName`` of many frames as a balanced tree.

    Each union is analysed when it is created, over everything below it; a
    balanced tree keeps that work to ``n log n`` instead of growing with the
    square of the number of frames.
    """
    level = list(frames)
    while len(level) > 1:
        paired = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]
