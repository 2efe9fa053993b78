"""Readers: drifting CSV files aligned by name, multi-line JSON documents, stored layers."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pytest
from touchline.sources.layers import publish
from touchline.sources.raw import read_table

COLUMNS = [("match_id", "bigint"), ("event_id", "string"), ("duration", "double"), ("dangerous", "boolean")]


def write(folder: str, name: str, text: str) -> None:
    os.makedirs(os.path.join(folder, "dynamic_events"), exist_ok=True)
    with open(os.path.join(folder, "dynamic_events", name), "w", encoding="utf-8") as f:
        f.write(text)


def test_publish_replaces_the_table_whole(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    first = publish(spark, spark.range(5).withColumnRenamed("id", "x"), "marts", "t", root=root)
    assert first.count() == 5
    second = publish(spark, spark.range(2).withColumnRenamed("id", "x"), "marts", "t", root=root)
    assert second.count() == 2


def test_partitioned_staging_round_trip_keeps_values(spark):
    from touchline.plans.models import PARTITIONING

    root = tempfile.mkdtemp(prefix="layers-")
    df = spark.createDataFrame([(1, "off_ball_run"), (2, None), (3, "Passing Option ")], "id long, event_type string")
    stored = publish(spark, df, "staging", "stg_dynamic_events", PARTITIONING["stg_dynamic_events"], root=root)
    assert stored.columns == ["id", "event_type"]
    assert sorted(stored.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)


def test_a_table_read_before_a_rebuild_still_reads(spark):
    root = tempfile.mkdtemp(prefix="layers-")
    rows = spark.createDataFrame([("", 1), (None, 2), ("x", 3)], "kind string, n int")
    before = publish(spark, rows, "staging", "t", ["kind"], root=root)
    after = publish(spark, rows.where("n = 3"), "staging", "t", ["kind"], root=root)
    assert sorted((r.n, r.kind) for r in before.collect()) == [(1, ""), (2, None), (3, "x")]
    assert after.count() == 1 and after.columns == ["kind", "n"]


def test_files_that_differ_in_columns_keep_all_of_them(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    spark.createDataFrame([(1,)], "match_id long").write.parquet(f"{root}/match_events.parquet")
    spark.createDataFrame([(2, 0.5)], "match_id long, xshot double").write.mode("append").parquet(f"{root}/match_events.parquet")
    got = {r.match_id: r.xshot for r in read_table(spark, root, "match_events").collect()}
    assert got == {1: None, 2: 0.5}
