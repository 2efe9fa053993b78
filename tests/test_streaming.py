"""Streams over landing event files: stops and restarts lose and repeat nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import intermediate, marts, staging
from touchline.sources.layers import latest_version, read_layer
from touchline.sources.raw import read_table
from touchline.streaming import event_file_stream, run_event_type_counts, run_player_match_metrics, run_staged_events

from conftest import data_dir


def land(events, folder: str, files: list[str]) -> None:
    """Write each source file's rows as one Parquet file in the landing folder."""
    for name in files:
        part = events.where(F.col("source_file") == name)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "tmp-" + os.path.basename(name)))
        written = [f for f in os.listdir(os.path.join(folder, "tmp-" + os.path.basename(name))) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, "tmp-" + os.path.basename(name), written[0]),
                  os.path.join(folder, os.path.basename(name) + ".parquet"))


def test_staging_and_counts_survive_a_restart(spark):
    root = data_dir("odd")
    events = read_table(spark, root, "match_events")
    files = sorted(r.source_file for r in events.select("source_file").distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    land(events, landing, files[:2])

    def run_once():
        stream = event_file_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        run_staged_events(stream, f"{out}/staged", f"{out}/staged-cp").awaitTermination()
        stream = event_file_stream(spark, landing, "*.parquet", max_files_per_trigger=1)
        run_event_type_counts(stream, f"{out}/counts", f"{out}/counts-cp").awaitTermination()

    run_once()
    land(events, landing, files[2:])
    run_once()
    run_once()

    staged = spark.read.parquet(f"{out}/staged").drop("_loaded_at")
    expected = staging.stg_dynamic_events(events, F.lit(None).cast("timestamp_ntz")).drop("_loaded_at")
    staged = staged.select(*expected.columns)
    assert staged.count() == expected.count()
    assert staged.exceptAll(expected).count() == 0 and expected.exceptAll(staged).count() == 0

    counts = {(r.match_id, r.event_type): r.events for r in spark.read.parquet(latest_version(spark, f"{out}/counts")).collect()}
    truth = {(r.match_id, r.event_type): r["count"] for r in events.groupBy("match_id", "event_type").count().collect()}
    assert counts == truth


def test_streamed_player_mart_equals_the_batch_mart(spark):
    root = data_dir("sf0.01")
    events = read_table(spark, root, "match_events")
    files = sorted(r.source_file for r in events.select("source_file").distinct().collect())
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-")
    docs = read_table(spark, root, "match_documents")
    stg = staging.stg_matches(docs)
    pm = intermediate.player_matches(staging.stg_match_players(docs), intermediate.match_teams(stg))

    def run_once():
        stream = event_file_stream(spark, landing, "*.parquet", max_files_per_trigger=2)
        run_player_match_metrics(stream, lambda: (pm, stg), f"{out}/warehouse", f"{out}/cp").awaitTermination()

    land(events, landing, files[:3])
    run_once()
    land(events, landing, files[3:])
    run_once()

    ev = staging.stg_dynamic_events(events, F.lit(None).cast("timestamp_ntz"))
    batch = marts.player_match_metrics(pm, stg, ev)
    streamed = read_layer(spark, f"{out}/warehouse", "marts", "player_match_metrics", batch.schema)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_streams_read_tables_stored_as_folders_and_late_documents(spark):
    """A table of several part files; three documents land after all events did."""
    source = data_dir("sf0.01")
    root = tempfile.mkdtemp(prefix="raw-")
    read_table(spark, source, "match_events").repartition(3).write.parquet(f"{root}/match_events.parquet")
    docs = read_table(spark, source, "match_documents")
    ids = sorted(r.id for r in docs.select("id").distinct().collect())
    docs.where(F.col("id").isin(ids[3:])).write.parquet(f"{root}/match_documents.parquet")
    early = jobs.stream_player_match_metrics(spark, root).count()
    docs.where(F.col("id").isin(ids[:3])).write.mode("append").parquet(f"{root}/match_documents.parquet")
    streamed, batch = jobs.stream_player_match_metrics(spark, root), jobs.player_match_metrics(spark, root)
    assert early < streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
    assert jobs.stream_staged_events(spark, root).count() == read_table(spark, source, "match_events").count()
    assert jobs.stream_event_type_counts(spark, root).agg(F.sum("events")).first()[0] == read_table(spark, source, "match_events").count()


def test_streams_read_a_single_file_with_an_extra_column(spark):
    """The table is one file among others; a delivered column that nobody declared is kept."""
    source = read_table(spark, data_dir("odd"), "match_events")
    root = tempfile.mkdtemp(prefix="raw-")
    source.withColumn("weather", F.lit("rain")).coalesce(1).write.parquet(f"{root}/written")
    part = next(f for f in os.listdir(f"{root}/written") if f.endswith(".parquet"))
    os.rename(f"{root}/written/{part}", f"{root}/match_events.parquet")
    for _ in range(2):                                       # the second run finds nothing new
        staged = jobs.stream_staged_events(spark, root)
        assert staged.count() == source.count() and staged.where("weather = 'rain'").count() == source.count()
        assert jobs.stream_event_type_counts(spark, root).agg(F.sum("events")).first()[0] == source.count()
