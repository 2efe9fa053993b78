"""Landing: which raw files to fetch, which matches are complete, what changed.

The provider's index and a listing of the landing folder are tables; the
expected files of every indexed match are derived by exploding the file
types, and anti-joins against the listing decide what is missing. Landed
files are only ever listed, never altered.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.schemas import MATCH_FILE_TYPES, PHASE_FILE_TYPE

WITH_PHASES = {**MATCH_FILE_TYPES, **PHASE_FILE_TYPE}


def latest_snapshot(index: DataFrame) -> DataFrame:
    """Index rows of the greatest ``snapshot_at``."""
    newest = index.agg(F.max("snapshot_at")).scalar()
    return index.where(F.col("snapshot_at") == newest)


def indexed_ids(index: DataFrame) -> DataFrame:
    """Distinct non-null match ids of the current index."""
    return latest_snapshot(index).where(F.col("id").isNotNull()).select(F.col("id").alias("match_id")).distinct()


def expected_paths(ids: DataFrame, file_types: Mapping[str, str] = MATCH_FILE_TYPES) -> DataFrame:
    """``(match_id, file_type, path)`` of every file each match should have."""
    kinds = F.array(*[
        F.struct(F.lit(folder).alias("file_type"), F.lit(pattern).alias("pattern"))
        for folder, pattern in file_types.items()
    ])
    exploded = ids.select("match_id", F.explode(kinds).alias("k"))
    name = F.replace(F.col("k.pattern"), F.lit("{id}"), F.col("match_id").cast("string"))
    return exploded.select(
        "match_id",
        F.col("k.file_type").alias("file_type"),
        F.concat(F.col("k.file_type"), F.lit("/"), name).alias("path"),
    )


def _listed(landed: DataFrame) -> DataFrame:
    return landed.select(F.col("path").alias("_landed_path")).distinct()


def pending_files(
    index: DataFrame, landed: DataFrame, force: bool = False, file_types: Mapping[str, str] = MATCH_FILE_TYPES
) -> DataFrame:
    """Expected files of currently indexed matches not listed as landed.

    A listed file counts whatever its size. With ``force`` every expected
    file is returned, to fetch everything again.
    """
    expected = expected_paths(indexed_ids(index), file_types)
    if force:
        return expected
    return expected.join(_listed(landed), F.col("path") == F.col("_landed_path"), "left_anti")


def landing_status(index: DataFrame, landed: DataFrame, file_types: Mapping[str, str] = MATCH_FILE_TYPES) -> DataFrame:
    """Indexed matches, those with every expected file listed, and the rest."""
    expected = expected_paths(indexed_ids(index), file_types)
    marked = expected.join(_listed(landed), F.col("path") == F.col("_landed_path"), "left")
    per_match = marked.groupBy("match_id").agg(F.bool_and(F.col("_landed_path").isNotNull()).alias("complete"))
    return per_match.agg(
        F.count(F.lit(1)).alias("indexed"),
        F.count_if("complete").alias("complete"),
    ).select("indexed", "complete", (F.col("indexed") - F.col("complete")).alias("pending"))


def _markers(index: DataFrame, snapshot: Column) -> DataFrame:
    return (
        index.where((F.col("snapshot_at") == snapshot) & F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("updated_at").alias("updated_at"))
    )


def changed_index_items(index: DataFrame) -> DataFrame:
    """Ids of the current snapshot that are new or whose last-changed marker moved."""
    current_at = index.agg(F.max("snapshot_at")).scalar()
    previous_at = index.where(F.col("snapshot_at") < current_at).agg(F.max("snapshot_at")).scalar()
    current = _markers(index, current_at).alias("c")
    previous = _markers(index, previous_at).alias("p")
    joined = current.join(previous, F.col("c.id") == F.col("p.id"), "left")
    change = (
        F.when(F.col("p.id").isNull(), F.lit("new"))
        .when(~F.col("c.updated_at").eqNullSafe(F.col("p.updated_at")), F.lit("changed"))
    )
    return joined.select(
        F.col("c.id").alias("id"),
        change.alias("change"),
        F.col("p.updated_at").alias("previous_updated_at"),
        F.col("c.updated_at").alias("updated_at"),
    ).where(F.col("change").isNotNull())


def refetch_changed_files(changed: DataFrame, landed: DataFrame, file_types: Mapping[str, str] = MATCH_FILE_TYPES) -> DataFrame:
    """Expected files of changed matches, to download again, and whether they are listed."""
    ids = changed.where(F.col("change") == "changed").select(F.col("id").alias("match_id"))
    expected = expected_paths(ids, file_types)
    marked = expected.join(_listed(landed), F.col("path") == F.col("_landed_path"), "left")
    return marked.select("match_id", "path", F.col("_landed_path").isNotNull().alias("landed"))


def latest_match_documents(documents: DataFrame, landed: DataFrame) -> DataFrame:
    """One document per match: the latest landed copy, ties to the smallest file name.

    A document missing from the listing ranks oldest. The choice is a
    ``min_by`` in one aggregation, so re-landed copies never need a sort.
    """
    listing = landed.select(F.col("path").alias("_path"), F.col("modified_at").alias("_modified_at"))
    docs = documents.where(F.col("id").isNotNull()).select("id", "source_file")
    joined = docs.join(listing, F.col("source_file") == F.col("_path"), "left")
    rank = F.struct(
        F.col("_modified_at").isNull().alias("unlisted"),
        (-F.unix_micros(F.col("_modified_at").cast("timestamp"))).alias("newest"),
        F.col("source_file").alias("name"),
    )
    return joined.groupBy("id").agg(
        F.min_by("source_file", rank).alias("source_file"),
        F.count(F.lit(1)).alias("documents"),
    ).select(F.col("id").alias("match_id"), "source_file", "documents")
