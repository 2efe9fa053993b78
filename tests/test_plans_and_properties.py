"""Plan shape and invariants: no Python in the marts, pruned scans, partition-independent results."""

from __future__ import annotations

from pyspark.sql import functions as F

from touchline import jobs
from touchline.plans import intermediate, marts, staging
from touchline.plans.models import Models
from touchline.sources.raw import read_table

from conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python_and_read_only_needed_columns(spark):
    m = Models(spark, data_dir("sf0.01"))
    for df in (m.player_match_metrics, m.team_match_summary, m.team_season_summary, m.team_phase_summary):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    plan = plan_text(m.player_match_metrics)
    assert "In(event_type, [" in plan and plan.count("match_events.parquet") == 1
    assert "interplayer_distance_min" not in plan and "xpass_completion" not in plan


def test_windows_are_always_partitioned(spark):
    m = Models(spark, data_dir("sf0.01"))
    for df in (m.team_phase_summary, jobs.run_type_by_team(spark, data_dir("sf0.01"))):
        plan = plan_text(df)
        assert "Window" in plan and "SinglePartition" not in plan


def test_marts_do_not_depend_on_partitioning(spark):
    root = data_dir("odd")
    docs = read_table(spark, root, "match_documents")
    raw = read_table(spark, root, "match_events")
    stg = staging.stg_matches(docs)
    pm = intermediate.player_matches(staging.stg_match_players(docs), intermediate.match_teams(stg))

    def mart(events):
        ev = staging.stg_dynamic_events(events, F.lit(None).cast("timestamp_ntz"))
        return marts.player_match_metrics(pm, stg, ev)

    one = mart(raw.coalesce(1).sortWithinPartitions(F.desc("event_id")))
    many = mart(raw.repartition(13, "team_id"))
    assert one.count() == many.count()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_season_totals_reconcile_with_match_rows(spark):
    rows = jobs.season_match_reconciliation(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.agrees for r in rows)


def test_layers_reconcile(spark):
    root = data_dir("sf0.01")
    recon = jobs.event_layer_reconciliation(spark, root).collect()
    pairs = {}
    for r in recon:
        pairs.setdefault(r.event_type, {})[r.layer] = r.events
    assert all(v["staging (filtered)"] == v["intermediate"] for v in pairs.values())
    phases = jobs.phase_layer_reconciliation(spark, root).collect()[0]
    assert phases.staging_rows == phases.intermediate_rows


def test_rolling_form_matches_a_brute_force_window(spark):
    from fractions import Fraction


    from test_functions import reference_round

    root = data_dir("sf0.1")
    m = Models(spark, root)
    got = {(r.player_id, r.match_id): r for r in jobs.player_form_rolling(spark, root).collect()}
    kick = {}
    for r in m.stg_matches.select("match_id", "kicked_off_at").collect():
        if r.kicked_off_at is not None:
            kick[r.match_id] = min(kick.get(r.match_id, r.kicked_off_at), r.kicked_off_at)
    best = {}
    for r in m.player_match_metrics.where("player_id IS NOT NULL").collect():
        rank = (r.minutes_played, r.minutes_tip, r.minutes_otip, r.off_ball_runs, r.on_ball_engagements, r.player_name)
        key = (r.player_id, r.match_id)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    history = {}
    for (pid, _), (_, r) in best.items():
        history.setdefault(pid, []).append(r)
    assert len(got) == len(best)
    for pid, rows in history.items():
        rows.sort(key=lambda r: (kick.get(r.match_id) is not None, kick.get(r.match_id) or 0, r.match_id))
        for i, r in enumerate(rows):
            window = rows[max(0, i - 4): i + 1]
            clocks = [Fraction(w.minutes_tip) for w in window if w.minutes_tip is not None]
            tip = reference_round(float(sum(clocks)), 1) if clocks else None
            runs = sum(w.off_ball_runs for w in window)
            out = got[(pid, r.match_id)]
            assert out.window_matches == len(window) and out.window_off_ball_runs == runs
            assert out.window_minutes_tip == tip
            expected = reference_round(runs * 30.0 / tip, 2) if tip else None
            assert out.off_ball_runs_per_30_tip == expected
