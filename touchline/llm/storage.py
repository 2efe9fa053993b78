"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.session import shared_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that this process wrote; only these can be discarded.
_LOCATED: set[str] = set()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The written table cuts the lineage, so a lost executor costs one re-read
    and ids given while writing stay as they are. The folder goes when the
    driver's JVM ends.
    """
    return store_and_locate(df, name)[0]


def store_and_locate(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As ``stored``, with the folder, for tables that are worth removing with ``discard`` before the end."""
    spark, schema = df.sparkSession, df.schema
    path = fresh_folder(spark, name)
    with shuffles_freed(spark):
        df.write.option("compression", "zstd").parquet(path)
    _LOCATED.add(path)
    return spark.read.schema(schema).parquet(path), path


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files go as soon as a query has ended; else they lie on the workers' disks until the driver collects garbage."""
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a table that this process stored and that nothing will read again."""
    _LOCATED.remove(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def _delete_on_exit(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder; what is written there goes when the driver's JVM ends."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    _delete_on_exit(spark, path)
    return path
