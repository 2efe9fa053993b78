"""The models on small hand-built matches with the awkward cases spelled out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline.plans import intermediate, marts, quality, staging
from touchline.sources.provenance import build_timestamp

from fixtures import document, documents, event, events, phase, phases, player

HOME, AWAY = (10, "Home"), (20, "Away")


@pytest.fixture(scope="module")
def built(spark):
    docs = documents(spark, [
        document(1, HOME, AWAY, [
            player(101, 10, 90.0, 20.0, 30.0),          # 3 runs in 20 TIP minutes
            player(102, 10, 90.0, 0.0, 30.0),           # 3 runs in 0 TIP minutes
            player(103, 10, 0.0, 0.0, 0.0),             # unused substitute, zero minutes
            player(104, 10, None),                      # unused substitute, no clock
            player(105, 20, 60.0, 10.04, 12.0),         # no events
            player(106, 99, 45.0, 10.0, 10.0),          # on neither side
        ]),
        document(2, HOME, AWAY, [player(101, 10, 90.0, 10.04, 5.0)], date_time="2024-08-24T15:00:00Z"),
    ])
    run = lambda m, e, p, t=10, **kw: event(m, e, "off_ball_run", p, t, event_subtype="behind", distance_covered=10.0, speed_avg=20.0, **kw)
    rows = [
        run(1, 1, 101, received=True), run(1, 2, 101), run(1, 3, 101, intended_run_behind=True),
        run(1, 4, 102), run(1, 5, 102), run(1, 6, 102),
        run(1, 7, 103),                                  # by the unused substitute
        run(2, 1, 101), run(2, 1, 101),                  # same event id in match 2, repeated row
        event(1, 8, "on_ball_engagement", 105, 20, event_subtype="pressing", beaten_by_possession=True, beaten_by_movement=True),
        event(1, 9, "on_ball_engagement", 105, 20, event_subtype="counter_press", beaten_by_movement=True),
        event(1, 10, "on_ball_engagement", 105, 20, event_subtype="pressure", beaten_by_movement=False),
        event(1, 11, "off_ball_run", 101, 10, event_subtype="sideways"),   # unknown run type
        event(1, 12, "off_ball_run", 101, 10),                            # null run type
        event(3, 1, "off_ball_run", 301, 30, event_subtype="behind"),      # match without a document
        event(1, 13, "Off_ball_run", 101, 10),                            # kind with other case
    ]
    ev = staging.stg_dynamic_events(events(spark, rows), build_timestamp())
    stg = staging.stg_matches(docs)
    pm = intermediate.player_matches(staging.stg_match_players(docs), intermediate.match_teams(stg))
    runs, opts, eng = intermediate.off_ball_runs(ev), intermediate.passing_options(ev), intermediate.on_ball_engagements(ev)
    pmm = marts.player_match_metrics(pm, stg, ev)
    tms = marts.team_match_summary(pm, stg, ev)
    return {"docs": docs, "events": ev, "stg": stg, "pm": pm, "runs": runs, "opts": opts, "eng": eng, "pmm": pmm, "tms": tms}


def by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_only_players_who_played_reach_player_matches(built):
    listed = {r.player_id for r in staging.stg_match_players(built["docs"]).collect()}
    played = {r.player_id for r in built["pm"].collect()}
    assert {103, 104} <= listed and not ({103, 104} & played)


def test_player_on_neither_side_has_no_team_name(built):
    assert by(built["pm"], "match_id", "player_id")[(1, 106)].team_name is None


def test_player_rates_and_zero_fill(built):
    m = by(built["pmm"], "match_id", "player_id")
    assert m[(1, 101)].off_ball_runs == 5 and m[(1, 101)].runs_received == 1 and m[(1, 101)].runs_in_behind == 1
    assert m[(1, 101)].off_ball_runs_per_30_tip == 7.5
    assert m[(1, 102)].off_ball_runs == 3 and m[(1, 102)].off_ball_runs_per_30_tip is None
    idle = m[(1, 105)]
    assert idle.off_ball_runs == 0 and idle.off_ball_runs_per_30_tip == 0.0 and idle.run_distance_m == 0.0
    assert idle.times_beaten == 2 and idle.pressing_engagements == 1 and idle.counter_press_engagements == 1
    assert m[(1, 106)].avg_run_speed_kmh is None
    assert m[(2, 101)].off_ball_runs == 2          # the repeated row counts again


def test_team_mart_counts_events_of_players_without_minutes(built):
    t = by(built["tms"], "match_id", "team_id")
    player_runs = sum(r.off_ball_runs for r in built["pmm"].where("match_id = 1 AND team_name = 'Home'").collect())
    assert t[(1, 10)].off_ball_runs == player_runs + 1
    assert t[(1, 10)].team_minutes_tip == 20.0 and t[(1, 20)].team_minutes_tip == 10.0
    assert (3, 30) not in t


def test_unattributed_events_name_the_substitute(built):
    got = by(quality.unattributed_player_events(built["runs"], built["opts"], built["eng"], built["pm"]),
             "match_id", "team_id", "event_type")
    assert got[(1, 10, "off_ball_run")].events == 1 and got[(3, 30, "off_ball_run")].events == 1


def test_season_rates_come_from_sums(spark):
    rows = [
        ("1-10", 1, None, "x", 10, "T", 30.0, 30.0, 10, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, None, None, None),
        ("2-10", 2, None, "x", 10, "T", 10.0, 10.0, 10, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, None, None, None),
        ("1-20", 1, None, "x", 20, "U", 10.04, 1.0, 1, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, None, None, None),
        ("2-20", 2, None, "x", 20, "U", 10.04, 1.0, 1, 0, 0, 0.0, 0, 0, 0, 0, 0, 0, None, None, None),
    ]
    schema = ("team_match_id string, match_id bigint, match_date date, fixture string, team_id bigint, team_name string, "
              "team_minutes_tip double, team_minutes_otip double, off_ball_runs bigint, runs_in_behind bigint, "
              "runs_received bigint, run_distance_m double, passing_options bigint, dangerous_options bigint, "
              "options_breaking_last_line bigint, on_ball_engagements bigint, counter_press_engagements bigint, "
              "forced_backward_passes bigint, off_ball_runs_per_30_tip double, dangerous_options_per_30_tip double, "
              "engagements_per_30_otip double")
    season = by(marts.team_season_summary(spark.createDataFrame(rows, schema)), "team_id")
    assert season[(10,)].off_ball_runs_per_30_tip == 15.0
    assert season[(20,)].minutes_tip == 20.1 and season[(10,)].matches_in_sample == 2


def test_checks_find_planted_violations(built):
    grain = by(quality.event_grain_check(built["events"]), "match_id", "event_id")
    assert grain[(2, "1")].n == 2 and (1, "1") not in grain
    assert by(quality.accepted_values_check(built["runs"], "run_type", ["behind"]), "run_type")[("sideways",)].n == 1
    nulls = by(quality.not_null_counts("off_ball_runs", built["runs"], ["run_type"]), "column_name")
    assert nulls[("run_type",)].null_rows == 1
    links = by(quality.match_link_check({"stg_matches": built["stg"], "runs": built["runs"]}, ["runs"]), "match_id")
    assert links[(3,)].rows == 1
    assert by(quality.unique_key_check({"runs": built["runs"]}, {"runs": "run_id"}), "key_value")[("2-1",)].n == 2
    assert built["runs"].where(F.col("event_id") == "13").count() == 0


def test_team_phase_share_is_null_without_time(spark):
    p = phases(spark, [phase(1, 0, 10, "T", "build_up", 0.0), phase(1, 1, 10, "T", "create", 0.0),
                       phase(1, 2, 20, "U", "build_up", 30.0), phase(1, 3, 20, "u ", "finish", 10.0)])
    got = by(marts.team_phase_summary(intermediate.phases_of_play(staging.stg_phases_of_play(p))), "team_id", "team_name", "in_possession_phase")
    assert got[(10, "T", "build_up")].pct_of_possession_time is None
    assert got[(20, "U", "build_up")].pct_of_possession_time == 75.0
    assert got[(20, "u ", "finish")].team_phase_id == "1-20-finish"


def test_quality_report_counts_agree_with_the_single_checks(spark):
    from touchline import jobs

    from conftest import data_dir

    root = data_dir("odd")
    report = {(r.rule_type, r.model, r.column_name): (r.failures, r.passed) for r in jobs.quality_report(spark, root).collect()}
    assert len(report) == 62
    grain = jobs.event_grain_check(spark, root).count()
    assert report[("grain", "stg_dynamic_events", "match_id,event_id")] == (grain, grain == 0)
    bad_types = jobs.event_type_values_check(spark, root).count()
    assert report[("accepted_values", "stg_dynamic_events", "event_type")][0] == bad_types
    nulls = {(r.model, r.column_name): r.null_rows for r in jobs.not_null_check(spark, root).collect()}
    for (rule, model, column), (failures, _) in report.items():
        if rule == "not_null":
            assert nulls[(model, column)] == failures
