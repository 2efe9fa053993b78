"""Stored model tables: one Parquet folder per model under its layer.

Every model is a full refresh: writing adds a new version beside the old one,
and a version counts once its write has succeeded. So readers see whole
tables, a table read before a rebuild still reads after it, and a failed write
leaves the last version in place. Jobs publish a model by writing it and
reading it back, which also cuts the lineage so that later steps plan against
the stored table.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.session import shared_dir

LAYERS = ("staging", "intermediate", "marts", "checks")


def warehouse_root(spark: SparkSession) -> str:
    """``touchline.warehouse`` if set, else a folder inside the shared checkpoint folder."""
    configured = spark.conf.get("touchline.warehouse", None)
    return (configured or shared_dir(spark) + "/warehouse").rstrip("/")


def layer_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    return f"{root}/{layer}/{name}"


def warehouse_of(spark: SparkSession, raw_root: str) -> str:
    """The warehouse folder for the models of one folder of raw tables."""
    return f"{warehouse_root(spark)}/{hashlib.sha1(raw_root.rstrip('/').encode()).hexdigest()[:12]}"


# Versions that this process wrote, by table. It removes its own older ones: at once if
# nobody was given them to read, else when the driver ends.
_WRITTEN: dict[str, list[str]] = defaultdict(list)
_KEPT = 2
_IN_USE: set[str] = set()


def _folder(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def write_version(df: DataFrame, path: str, partition_by: Sequence[str] = (), candidate: bool = False) -> str:
    """Write ``df`` as the newest version of the table at ``path``; returns the version's folder.

    A candidate becomes the current version only when it is accepted.
    Folders are named by a copy of the partition columns, as a folder name
    cannot tell an empty text from a null. The columns themselves stay in the
    files.
    """
    version = f"{path}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    folders = {f"_by_{c}": df[c] for c in partition_by}
    writer = df.withColumns(folders).write.option("compression", "zstd") if folders else df.write.option("compression", "zstd")
    if folders:
        writer = writer.partitionBy(*folders)
    if candidate:
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(version)
    written = _WRITTEN[path]
    written.append(version)
    while len(written) > _KEPT:
        version_before = written.pop(0)
        old, files = _folder(df.sparkSession, version_before)
        if version_before.rsplit("/", 1)[-1] in _IN_USE:
            files.deleteOnExit(old)
        else:
            files.delete(old, True)
    return version


def accept(spark: SparkSession, versions: Sequence[str]) -> None:
    """Make candidates the current versions of their tables."""
    for version in versions:
        mark, files = _folder(spark, f"{version}/_SUCCESS")
        files.create(mark, True).close()


def latest_version(spark: SparkSession, path: str) -> str:
    """The newest complete version of the table at ``path``."""
    folder, files = _folder(spark, path)
    if not files.exists(folder):
        raise FileNotFoundError(f"nothing stored under {path}")
    versions = sorted((str(f.getPath()) for f in files.listStatus(folder) if f.isDirectory()), reverse=True)
    for version in versions:
        if files.exists(_folder(spark, f"{version}/_SUCCESS")[0]):
            return version
    raise FileNotFoundError(f"no complete version under {path}")


def _read(spark: SparkSession, version: str, schema, keep: bool = True) -> DataFrame:
    if keep:
        _IN_USE.add(version.rsplit("/", 1)[-1])
    if schema is None:
        df = spark.read.parquet(version)
        return df.select(*[f"`{c}`" for c in df.columns if not c.startswith("_by_")])
    return spark.read.schema(schema).parquet(version).select(*[f"`{c}`" for c in schema.fieldNames()])


def write_layer(df: DataFrame, root: str, layer: str, name: str, partition_by: Sequence[str] = ()) -> str:
    """Replace a model's table whole; optionally split the files by columns."""
    return write_version(df, layer_path(root, layer, name), partition_by)


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The current version of the table at ``path``."""
    return _read(spark, latest_version(spark, path), schema)


def read_layer(spark: SparkSession, root: str, layer: str, name: str, schema=None, keep: bool = True) -> DataFrame:
    """Scan a stored model; with a schema, columns come back in its order.

    The version stays readable until the driver ends, however often the model
    is written again. Long-running jobs that read a model once between two
    writes can pass ``keep=False``.
    """
    return _read(spark, latest_version(spark, layer_path(root, layer, name)), schema, keep)


def publish(
    spark: SparkSession,
    df: DataFrame,
    layer: str,
    name: str,
    partition_by: Sequence[str] = (),
    root: str | None = None,
) -> DataFrame:
    """Write a model to its layer and return the version just written."""
    root = root or warehouse_root(spark)
    schema = df.schema
    return _read(spark, write_layer(df, root, layer, name, partition_by), schema)


def write_candidate(
    spark: SparkSession, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = (), root: str | None = None
) -> tuple[DataFrame, str]:
    """Write a model without making it current; returns what was written and its folder, to be accepted."""
    schema = df.schema
    version = write_version(df, layer_path(root or warehouse_root(spark), layer, name), partition_by, candidate=True)
    return _read(spark, version, schema), version
