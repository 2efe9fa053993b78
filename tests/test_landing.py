"""Landing plans and id mapping on small hand-built listings (made-up ids and names)."""

from __future__ import annotations

import datetime as dt

from touchline.plans import landing, mapping

T1, T2 = dt.datetime(2025, 1, 1, 6), dt.datetime(2025, 1, 8, 6)
U1, U2 = dt.datetime(2024, 12, 1), dt.datetime(2025, 1, 5)


def index(spark):
    rows = [(1, T1, U1), (1, T2, U1), (2, T1, U1), (2, T2, U2), (3, T2, None), (3, T2, None),
            (4, T1, None), (4, T2, None), (5, T1, U1), (None, T2, U1)]
    return spark.createDataFrame(rows, "id long, snapshot_at timestamp_ntz, updated_at timestamp_ntz")


def listing(spark):
    paths = ["match_info/1_match.json", "dynamic_events/1_dynamic_events.csv", "match_info/2_match.json",
             "match_info/3_match.json.part", "match_info/5_match.json", "dynamic_events/4_dynamic_events.csv",
             "match_info/4_match.json"]
    return spark.createDataFrame([(p, 0, T1) for p in paths], "path string, size_bytes long, modified_at timestamp_ntz")


def test_pending_files_and_status(spark):
    pending = {(r.match_id, r.file_type, r.path) for r in landing.pending_files(index(spark), listing(spark)).collect()}
    assert pending == {
        (2, "dynamic_events", "dynamic_events/2_dynamic_events.csv"),
        (3, "match_info", "match_info/3_match.json"),
        (3, "dynamic_events", "dynamic_events/3_dynamic_events.csv"),
    }
    forced = landing.pending_files(index(spark), listing(spark), force=True).count()
    assert forced == 8
    with_phases = landing.pending_files(index(spark), listing(spark), file_types=landing.WITH_PHASES).count()
    assert with_phases == 3 + 4
    status = landing.landing_status(index(spark), listing(spark)).collect()[0]
    assert (status.indexed, status.complete, status.pending) == (4, 2, 2)


def test_changed_items_and_refetch(spark):
    changed = {(r.id, r.change) for r in landing.changed_index_items(index(spark)).collect()}
    assert changed == {(2, "changed"), (3, "new")}
    refetch = {(r.path, r.landed) for r in landing.refetch_changed_files(landing.changed_index_items(index(spark)), listing(spark)).collect()}
    assert refetch == {("match_info/2_match.json", True), ("dynamic_events/2_dynamic_events.csv", False)}


def test_latest_document_wins_and_unlisted_ranks_oldest(spark):
    docs = spark.createDataFrame(
        [("match_info/1_match.json", 1), ("match_info/1_match (1).json", 1), ("match_info/2_match.json", 2),
         ("match_info/2_match (1).json", 2)], "source_file string, id long")
    listed = spark.createDataFrame(
        [("match_info/1_match.json", 1, T1), ("match_info/1_match (1).json", 1, T2), ("match_info/2_match (1).json", 1, T1)],
        "path string, size_bytes long, modified_at timestamp_ntz")
    got = {r.match_id: (r.source_file, r.documents) for r in landing.latest_match_documents(docs, listed).collect()}
    assert got == {1: ("match_info/1_match (1).json", 2), 2: ("match_info/2_match (1).json", 2)}


def test_partner_mapping(spark):
    ours = spark.createDataFrame(
        [(100, dt.date(2024, 5, 1), "North FC", "South"), (101, dt.date(2024, 5, 2), "East", "West"),
         (102, dt.date(2024, 5, 2), "East", "West")],
        "match_id long, match_date date, home_team_name string, away_team_name string")
    partner = spark.createDataFrame(
        [(1, 100, dt.date(2024, 4, 30), "x", "y"), (2, None, dt.date(2024, 5, 1), " north fc ", "SOUTH"),
         (3, None, dt.date(2024, 5, 2), "East", "West"), (4, 999, dt.date(2024, 5, 1), "North  FC", "South")],
        "ext_match_id long, published_match_id long, match_date date, home_team string, away_team string")
    got = {r.ext_match_id: (r.match_id, r.method) for r in mapping.map_partner_match_ids(partner, ours).collect()}
    assert got == {1: (100, "published"), 2: (100, "date_and_teams"), 3: (None, None), 4: (None, None)}
    check = mapping.partner_mapping_check(mapping.map_partner_match_ids(partner, ours)).collect()[0]
    assert (check.partner_rows, check.unmapped, check.ext_ids_repeated, check.match_ids_shared) == (4, 2, 0, 1)
