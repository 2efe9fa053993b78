"""Provenance columns added to every staged row."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def build_timestamp(at: datetime.datetime | None = None) -> Column:
    """One zone-less load time for a whole build, fixed on the driver."""
    at = at or datetime.datetime.now()
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def with_provenance(df: DataFrame, source_col: str = "source_file", loaded_at: Column | None = None) -> DataFrame:
    """Move the file name to ``_source_file`` at the end and add ``_loaded_at``."""
    loaded = loaded_at if loaded_at is not None else build_timestamp()
    keep = [c for c in df.columns if c != source_col]
    return df.select(
        *[F.col(f"`{c}`") for c in keep],
        F.col(source_col).alias("_source_file"),
        loaded.alias("_loaded_at"),
    )
