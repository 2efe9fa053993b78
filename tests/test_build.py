"""Full-refresh builds on small raw tables written by the test (all values made up)."""

from __future__ import annotations

import tempfile

from touchline.plans import build
from touchline.sources.layers import read_layer

from fixtures import document, documents, event, events, phase, phases, player


def write_raw(spark, folder: str, dirty: bool) -> None:
    docs = [document(m, (10, "Home"), (20, "Away"), [player(100 + m, 10, 90.0, 40.0, 45.0),
                                                     player(200 + m, 20, 90.0, 45.0, 40.0)]) for m in (1, 2)]
    documents(spark, docs).write.parquet(f"{folder}/match_documents.parquet")
    rows = []
    for m in (1, 2):
        rows += [event(m, 1, "off_ball_run", 100 + m, 10, event_subtype="behind", distance_covered=12.5),
                 event(m, 2, "passing_option", 200 + m, 20, xthreat=0.01),
                 event(m, 3, "on_ball_engagement", 200 + m, 20, event_subtype="pressing"),
                 event(m, 4, "player_possession", 100 + m, 10, xshot=0.1)]
    if dirty:
        rows.append(event(1, 1, "off_ball_run", 101, 10, event_subtype="behind"))   # repeats a key
    events(spark, rows).write.parquet(f"{folder}/match_events.parquet")
    phases(spark, [phase(m, i, 10, "Home", "build_up", 12.0) for m in (1, 2) for i in range(3)]).write.parquet(
        f"{folder}/phase_events.parquet")


def test_clean_tables_build_every_layer(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    write_raw(spark, folder, dirty=False)
    status = {r.model: r for r in build.full_refresh_build(spark, folder, tempfile.mkdtemp(prefix="wh-")).collect()}
    assert len(status) == 14
    assert all(r.status == "success" for r in status.values()), [(r.model, r.detail) for r in status.values()]
    assert status["player_match_metrics"].rows == 4 and status["team_season_summary"].rows == 2


def test_a_failing_rule_skips_the_dependants(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    write_raw(spark, folder, dirty=True)
    status = {r.model: r for r in build.full_refresh_build(spark, folder, tempfile.mkdtemp(prefix="wh-")).collect()}
    assert status["stg_dynamic_events"].status == "failed rules"
    assert "grain" in status["stg_dynamic_events"].detail
    assert status["off_ball_runs"].status == "skipped" and status["player_match_metrics"].status == "skipped"
    assert status["player_matches"].status == "success" and status["team_phase_summary"].status == "success"

    warehouse = tempfile.mkdtemp(prefix="wh-")
    rows = build.quality_report_of_build(spark, folder, warehouse).collect()
    outcome = {r.layer: r.status for r in read_layer(spark, warehouse, "checks", "build_status").collect()}
    report = {(r.rule_type, r.model): r.failures for r in rows}
    assert len(rows) == 62 and outcome == {"staging": "failed", "intermediate": "failed", "marts": "success"}
    assert report[("grain", "stg_dynamic_events")] == 1 and report[("unique", "off_ball_runs")] == 1


def test_a_failed_build_leaves_the_last_good_tables_current(spark):
    warehouse, good, bad = (tempfile.mkdtemp(prefix=p) for p in ("wh-", "raw-", "raw-"))
    write_raw(spark, good, dirty=False)
    write_raw(spark, bad, dirty=True)
    build.full_refresh_build(spark, good, warehouse)
    first = read_layer(spark, warehouse, "staging", "stg_dynamic_events")
    build.full_refresh_build(spark, bad, warehouse)
    build.quality_report_of_build(spark, bad, warehouse)
    assert read_layer(spark, warehouse, "staging", "stg_dynamic_events").count() == 8
    for _ in range(3):
        build.full_refresh_build(spark, good, warehouse)
    assert first.count() == 8                                 # still readable after later builds


def test_update_run_reports_files_to_land_then_builds(spark):
    from touchline import jobs

    from conftest import data_dir

    root = data_dir("sf0.01")
    rows = build.update_run(spark, root, tempfile.mkdtemp(prefix="wh-")).orderBy("step").collect()
    assert rows[0].model == "pending_files" and rows[0].rows == jobs.pending_files(spark, root).count()
    assert [r.model for r in rows[1:]] == [name for name, _, _ in build.BUILD_GRAPH]
