"""Raw tables as landed: one Parquet table per input under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "match_index", "landed_files", "match_documents", "match_events",
    "phase_events", "partner_matches",
)


# Tables whose files come from different seasons and so differ in columns.
DRIFTING = ("match_events", "phase_events")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet``; projections and filters reach the scan.

    Where files differ in columns, the table has those of all files, aligned by name.
    """
    return spark.read.option("mergeSchema", name in DRIFTING).parquet(f"{root.rstrip('/')}/{name}.parquet")
