"""Running totals over ordered rows of any number, without one task for a whole group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(rows: DataFrame, keys: Sequence[str], order: str, count: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``count`` over the rows of the same keys that come earlier by ``order``.

    Rows are dealt by ranges of keys and order, so a large group spans many
    tasks; each range then adds the sums of the ranges before it. The ranges are
    checkpointed, as both steps must see the same ones. ``order`` must not repeat
    within the keys. Null keys form a group.
    """
    ranges = rows.repartitionByRange(*keys, order).withColumn("_range", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_range", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("_range", *keys).agg(F.sum(count).alias("_sum"))
    sums = sums.withColumn("_earlier", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).alias("s")
    running = ranges.withColumn(name, F.coalesce(F.sum(count).over(inside), F.lit(0))).alias("r")
    same = reduce(lambda a, b: a & b, (F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ["_range", *keys]))
    return running.join(sums, same).select(*(f"r.{c}" for c in rows.columns), (F.col(f"r.{name}") + F.col("s._earlier")).alias(name))
