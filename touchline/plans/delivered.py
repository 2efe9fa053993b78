"""Staging of files whose columns nobody declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.types import narrowest_types
from touchline.sources.csv_by_name import files_per_column, header_groups, read_csv_by_name
from touchline.sources.layers import publish
from touchline.sources.provenance import with_provenance

COLUMN_SCHEMA = "column_name string, data_type string, files bigint, filled bigint"


def stage_delivered_columns(
    spark: SparkSession, glob: str, name: str, warehouse: str | None = None, loaded_at: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stage every line of the CSV files that match ``glob`` with every column that any of them has.

    Returns the stored table and a description of its columns: the type found,
    the number of files with the column and of lines with a value. Columns are
    aligned by name, absent ones are null, and each has the narrowest type that
    fits all its values. Types need one reading of the files and the table
    another, so that nothing is stored twice. No matching file is an error.
    """
    groups = header_groups(spark, glob)
    files = files_per_column(groups)
    lines = read_csv_by_name(spark, glob, [], keep_others=True, groups=groups)
    columns = [c for c in lines.columns if c != "source_file"]
    types = narrowest_types(lines, columns)
    typed = lines.select("source_file", *[_as(c, types[c][0]) for c in columns])
    staged = publish(spark, with_provenance(typed, "source_file", loaded_at), "staging", name, root=warehouse)
    described = [(c, *types[c][:1], files[c], types[c][1]) for c in columns]
    return staged, spark.createDataFrame(described, COLUMN_SCHEMA)


def _as(name: str, kind: str) -> Column:
    value = F.col(f"`{name}`")
    return value if kind == "string" else F.when(value != "", value).cast(kind).alias(name)
