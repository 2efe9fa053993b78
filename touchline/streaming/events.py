"""Streams over landed event files.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: the file source records which files each batch
read, and each sink commits a batch at most once. Jobs run with an
``availableNow`` trigger by default, processing everything that has landed
in as many batches as the file limit asks for and then stopping; the same
functions serve continuous runs with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchline.plans import marts, staging
from touchline.schemas import EVENT_COLUMNS, struct_of
from touchline.sources.layers import read_layer, write_layer, write_version

RAW_EVENT_SCHEMA = struct_of([("source_file", "string"), *EVENT_COLUMNS])


def _columns_of(spark: SparkSession, folder: str, pattern: str) -> StructType:
    """The declared event columns, then any others that the files delivered so far hold."""
    landed = spark.read.option("pathGlobFilter", pattern).option("mergeSchema", True)
    try:
        found = landed.parquet(folder).schema
    except AnalysisException:  # nothing has landed yet
        return RAW_EVENT_SCHEMA
    known = set(RAW_EVENT_SCHEMA.fieldNames())
    return StructType([*RAW_EVENT_SCHEMA, *(field for field in found if field.name not in known)])


def event_file_stream(
    spark: SparkSession, path: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stacked event rows of one Parquet file, or of the files landing in a folder whose names match ``pattern``.

    A file source watches folders only, so a single file is read as the one
    match in its parent. Columns beyond the declared ones are kept as far as
    the files present at the start have them.
    """
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark._jsc.hadoopConfiguration())
    folder = path
    if files.exists(file) and files.getFileStatus(file).isFile():
        folder, pattern = file.getParent().toString(), file.getName()
    reader = spark.readStream.schema(_columns_of(spark, folder, pattern)).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_staged_events(
    events: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Stage streamed event rows into ``target``, partitioned by event kind.

    ``_loaded_at`` is the time of the batch that staged a row. The file sink
    commits each batch once through its metadata log, so readers of
    ``target`` never see a partial batch and a restart never repeats one.
    """
    staged = staging.stg_dynamic_events(events, F.current_timestamp().cast("timestamp_ntz"))
    writer = (
        staged.withColumn("_by_event_type", F.col("event_type"))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", target)
        .partitionBy("_by_event_type")
        .outputMode("append")
    )
    return _start(writer, available_now, processing_time)


def _replace_table(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, target)

    return write


def run_event_type_counts(
    events: DataFrame, target: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Running event counts per match and kind, written whole after every batch.

    The counts live in the checkpointed state store, so a restart resumes
    them instead of counting again; each batch adds a new version of the
    table at ``target`` with the complete counts, which makes a replayed
    batch harmless.
    """
    counts = events.groupBy("match_id", "event_type").agg(F.count(F.lit(1)).alias("events"))
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_replace_table(target))
    )
    return _start(writer, available_now, processing_time)


def refresh_player_match_metrics(spark: SparkSession, spine_source, warehouse: str) -> None:
    """Rebuild the player mart from the stored measures and the documents that are there now."""
    measures = read_layer(spark, warehouse, "intermediate", "player_event_measures", keep=False)
    player_matches, stg_matches = spine_source()
    mart = marts.player_match_metrics_from_measures(player_matches, stg_matches, measures)
    write_layer(mart, warehouse, "marts", "player_match_metrics")


def run_player_match_metrics(
    events: DataFrame,
    spine_source,
    warehouse: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep the player-match mart current while event rows stream in.

    Per-player event measures are a streaming aggregation whose state holds
    exact, mergeable partial sums. After each batch the complete measures
    meet the current line-ups and match documents, read again through
    ``spine_source()``, and the mart is replaced whole, so events that
    arrived before their match document count as soon as it lands.
    """
    stg = staging.stg_dynamic_events(events, F.lit(None).cast("timestamp_ntz"))
    measures = marts.player_event_measures(marts.measured_events(stg))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_layer(batch, warehouse, "intermediate", "player_event_measures")
        refresh_player_match_metrics(batch.sparkSession, spine_source, warehouse)

    writer = (
        measures.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _start(writer, available_now, processing_time)
