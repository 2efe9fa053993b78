"""Taking arrived match files into the staged tables, each file once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.plans.refresh import replace_matches, stored_or_none
from touchline.schemas import EVENT_COLUMNS, EVENT_SCHEMA, MATCH_DOCUMENT_DDL
from touchline.sources.batches import FILES_SCHEMA, Batches
from touchline.sources.csv_by_name import read_csv_by_name
from touchline.sources.documents import read_json_documents, relative_source
from touchline.sources.layers import publish

DOCUMENTS, EVENTS = "match_info/*.json", "dynamic_events/*.csv"
APPLIED = "applied_batches"
SOURCE = "source_file string"


def arrived_files(spark: SparkSession, landing: str, pattern: str) -> DataFrame:
    """``(location, path, size_bytes, modified_at)`` of the files under ``landing`` that match, empty ones left out."""
    columns = (
        F.col("path").alias("location"), relative_source(F.col("path")).alias("path"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"),
    )
    try:
        listed = spark.read.format("binaryFile").load(f"{landing.rstrip('/')}/{pattern}")
    except AnalysisException:  # nothing of this kind has arrived
        return spark.createDataFrame([], f"location string, {FILES_SCHEMA}")
    return listed.where("length > 0").select(*columns)


def _document_schema(spark: SparkSession) -> StructType:
    return spark.createDataFrame([], f"{SOURCE}, {MATCH_DOCUMENT_DDL}").schema


def _event_schema(spark: SparkSession) -> StructType:
    return StructType([*spark.createDataFrame([], SOURCE).schema, *EVENT_SCHEMA])


def take_in_files(spark: SparkSession, landing: str, store: Batches) -> int:
    """Take in the match documents and event files that arrived since the last time; returns their number.

    Files are told apart by folder and name, and their fields and columns are
    aligned by name. The files themselves are only read. An empty file is left
    for later, as its content may still be on the way.
    """
    taken = store.read("files", FILES_SCHEMA).select("path")
    arrived = arrived_files(spark, landing, DOCUMENTS).unionByName(arrived_files(spark, landing, EVENTS))
    new = arrived.join(taken, "path", "left_anti").checkpoint()
    # The readers need the locations; Spark lists the files of every scan on its driver anyway.
    locations = [r["location"] for r in new.select("location").orderBy("location").toLocalIterator()]
    if not locations:
        return 0
    documents = [x for x in locations if x.endswith(".json")]
    events = [x for x in locations if x.endswith(".csv")]
    tables = {}
    if documents:
        tables["match_documents"] = read_json_documents(spark, documents)
    else:
        tables["match_documents"] = spark.createDataFrame([], _document_schema(spark))
    if events:
        tables["match_events"] = read_csv_by_name(spark, events, EVENT_COLUMNS)
    else:
        tables["match_events"] = spark.createDataFrame([], _event_schema(spark))
    store.add(new.drop("location"), tables)
    return len(locations)


def taken_tables(spark: SparkSession, store: Batches, after: int = 0) -> dict[str, DataFrame]:
    """The match documents and event rows taken in so far."""
    return {
        "match_documents": store.read("match_documents", _document_schema(spark), after),
        "match_events": store.read("match_events", _event_schema(spark), after),
    }


def bring_marts_up_to_date(spark: SparkSession, store: Batches, warehouse: str) -> int:
    """Work out the matches of all batches that the stored marts don't hold yet; returns how many.

    The last batch that the marts hold is noted after they are written, so a
    run that stopped in between is made good by the next.
    """
    noted = stored_or_none(spark, warehouse, "checks", APPLIED)
    applied = noted.first()["number"] if noted is not None else 0
    newest = max(store.numbers(), default=0)
    if noted is not None and newest == applied:
        return 0
    recent, tables = taken_tables(spark, store, applied), taken_tables(spark, store)
    changed = (
        recent["match_documents"].select(F.col("id").alias("match_id"))
        .unionByName(recent["match_events"].select("match_id")).where("match_id IS NOT NULL").distinct().checkpoint()
    )
    replace_matches(spark, warehouse, tables["match_documents"], tables["match_events"], changed)
    publish(spark, spark.createDataFrame([(newest,)], "number bigint"), "checks", APPLIED, root=warehouse)
    return changed.count()


def take_in_new_files(spark: SparkSession, landing: str, warehouse: str) -> dict[str, int]:
    """One update: newly arrived files into the staged tables, then their matches into the marts."""
    store = Batches(spark, f"{warehouse}/taken_in")
    return {"files": take_in_files(spark, landing, store), "matches": bring_marts_up_to_date(spark, store, warehouse)}
