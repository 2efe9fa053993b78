"""Events in context: interval counts, quarantine, on-off rates and similar players, against brute force."""

from __future__ import annotations

import math
import random
import tempfile
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.functions.clock import clock_millis
from touchline.operators.intervals import counts_within
from touchline.plans import context, landing, quarantine, staging
from touchline.plans.similar import SEASON_RATES, similar_players
from touchline.sources.layers import read_layer, warehouse_of
from touchline.sources.raw import read_table

from conftest import data_dir, duckdb_result, rows_of
from fixtures import document, documents, event, events


def test_interval_counts_equal_comparing_all_rows(spark):
    rng = random.Random(4)

    def pick(*values):
        return rng.choice(values)

    spans = [(i, pick(1, 1, 2, None), pick(5, 6, None), pick(0, 3, 7, None), pick(3, 9, 2, None)) for i in range(80)]
    spots = [(pick(1, 1, 2, None), pick(5, 6, None), pick(0, 2, 3, 5, 8, 9, None), pick("a", "b", None)) for _ in range(200)]
    got = counts_within(
        spark.createDataFrame(spans, "i int, m long, t long, start long, end long"),
        spark.createDataFrame(spots, "m long, t long, at long, kind string"),
        ["m", "t"], "start", "end", "at", {"a": F.col("kind") == "a"}, across={"all_b": F.col("kind") == "b"},
    )
    for r in got.collect():
        inside = [s for s in spots if None not in (r.m, r.t, r.start, r.end, s[0], s[1], s[2])
                  and s[0] == r.m and r.start <= s[2] < r.end]
        assert r.a == sum(s[3] == "a" and s[1] == r.t for s in inside)
        assert r.all_b == sum(s[3] == "b" for s in inside)
    assert got.count() == len(spans)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_possession_context_equals_the_reference(spark, scale):
    root = data_dir(scale)
    got = jobs.possession_context(spark, root)
    columns, expected = duckdb_result(root, context.POSSESSION_CONTEXT_SQL)
    assert got.columns == columns
    assert Counter(rows_of(got)) == Counter(expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quarantine_splits_the_events(spark, scale):
    root = data_dir(scale)
    got = jobs.quarantine_bad_events(spark, root)
    columns, expected = duckdb_result(root, quarantine.QUARANTINED_EVENTS_SQL)
    assert got.columns == columns and Counter(rows_of(got)) == Counter(expected)

    warehouse, source = warehouse_of(spark, root), read_table(spark, root, "match_events")
    clean = read_layer(spark, warehouse, "intermediate", "clean_events")
    rejected = read_layer(spark, warehouse, "checks", "quarantined_events")
    assert clean.count() == clean.select("match_id", "event_id").distinct().count()
    together = clean.unionByName(rejected.drop("reason"))
    assert together.count() == source.count()
    assert together.exceptAll(source).count() == 0 and source.exceptAll(together).count() == 0


def test_quarantine_of_a_row_copied_many_times(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "_RUN_OF_COPIES", 7)
    rows = [event(1, 1, "off_ball_run", 5, 10)] * 50 + [event(1, 2, "off_ball_run", 5, 10)] * 20
    rows += [event(1, 2, "off_ball_run", 6, 10), event(2, 1, "off_ball_run", 5, 10), event(1, 3, "Off_ball_run", 5, 10)]
    matches = staging.stg_matches(documents(spark, [document(1, (10, "A"), (20, "B"), [])]))
    judged = quarantine.judge_events(events(spark, rows), matches)
    assert Counter((r.event_id, r.reason) for r in judged.collect()) == {
        ("1", None): 1, ("1", "repeated_row"): 49, ("2", "conflicting_key"): 21, ("1", "no_match"): 1, ("3", "unknown_type"): 1}
    assert quarantine.judge_events(events(spark, []), matches).count() == 0


def test_only_suspect_keys_are_joined_to_the_repeated_ones(spark):
    keys = spark.range(100_000).select(F.col("id").alias("match_id"), F.lit("a").alias("event_id"))
    again = keys.where("match_id % 1000 = 0")
    suspects = keys.where(quarantine._in_bitmap(quarantine._bitmap(again)))
    assert suspects.intersect(again).count() == 100 and suspects.count() < 120


def test_keys_of_all_events_are_counted_once(spark):
    rows = [event(1, i // 2, "off_ball_run", 5, 10) for i in range(20)]
    matches = staging.stg_matches(documents(spark, [document(1, (10, "A"), (20, "B"), [])]))
    plan = quarantine.judge_events(events(spark, rows), matches)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [match_id" in plan and "count(1) AS count#" not in plan


def test_the_bitmap_grows_with_the_repeated_keys():
    assert quarantine._slots_for(0) == 1 << 23
    assert all(16 * n <= quarantine._slots_for(n) <= 1 << 28 for n in (10**6, 10**7))


def test_clock_texts(spark):
    texts = ["01:02:03", "93:12.4", "00:00.0", "7:05", None, "", "12", "1:99", "x:10", "10:10:10:10"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(clock_millis("t")).collect()
    assert [r[0] for r in rows] == [3723000, 5592400, 0, 425000] + [None] * 6


def _nearest(total: Fraction, places: int) -> float:
    """Half away from zero, on the nearest double of an exact sum."""
    scaled = Fraction(float(total)) * 10**places
    return math.copysign(math.floor(abs(scaled) + Fraction(1, 2)), scaled) / 10**places


def _millis(text: str) -> int:
    parts = [Fraction(p) for p in text.split(":")]
    return int(1000 * sum(p * 60**i for i, p in enumerate(reversed(parts))))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_on_off_rates_equal_a_count_per_player(spark, scale):
    root = data_dir(scale)
    docs = read_table(spark, root, "match_documents")
    chosen = {r.source_file for r in landing.latest_match_documents(docs, read_table(spark, root, "landed_files")).collect()}
    kept = [r for r in staging.stg_match_players(docs).collect() if r._source_file in chosen and (r.minutes_played or 0) > 0
            and None not in (r.match_id, r.player_id, r.team_id, r.start_time, r.minutes_tip, r.minutes_otip)]
    happened = defaultdict(list)
    for e in read_table(spark, root, "match_events").select("match_id", "team_id", "event_type", "time_start").collect():
        if e.time_start is not None and e.event_type in ("off_ball_run", "on_ball_engagement"):
            happened[e.match_id, e.team_id].append((e.event_type, _millis(e.time_start)))
    clocks = defaultdict(lambda: (0.0, 0.0))
    for r in kept:
        tip, otip = clocks[r.match_id, r.team_id]
        clocks[r.match_id, r.team_id] = max(tip, r.minutes_tip), max(otip, r.minutes_otip)
    expected = defaultdict(lambda: [0, Fraction(0), Fraction(0), Fraction(0), Fraction(0), 0, 0, 0, 0])
    for r in kept:
        out, (tip, otip) = expected[r.team_id, r.player_id], clocks[r.match_id, r.team_id]
        out[0] += 1
        out[1] += Fraction(r.minutes_tip)
        out[2] += Fraction(str(_nearest(Fraction(tip), 1)))
        out[3] += Fraction(r.minutes_otip)
        out[4] += Fraction(str(_nearest(Fraction(otip), 1)))
        for kind, at in happened[r.match_id, r.team_id]:
            on = _millis(r.start_time) <= at and (r.end_time is None or at < _millis(r.end_time))
            out[{"off_ball_run": 5, "on_ball_engagement": 7}[kind] + (not on)] += 1
    got = {(r.team_id, r.player_id): r for r in jobs.player_on_off_rates(spark, root).collect()}
    assert set(got) == set(expected) and got
    for key, (matches, tip, team_tip, otip, team_otip, runs, runs_off, engaged, engaged_off) in expected.items():
        r, tip, otip = got[key], _nearest(tip, 1), _nearest(otip, 1)
        off = _nearest(Fraction(float(team_tip) - tip), 1), _nearest(Fraction(float(team_otip) - otip), 1)
        assert tuple(r)[2:11] == (matches, tip, off[0], otip, off[1], runs, runs_off, engaged, engaged_off)
        for rate, count, minutes in zip(tuple(r)[11:], (runs, runs_off, engaged, engaged_off), (tip, off[0], otip, off[1])):
            assert rate == (_nearest(Fraction(count * 30.0 / minutes), 2) if minutes > 0 else None)


@pytest.mark.parametrize("players,cell_points", [(400, 20), (400, 5000), (3, 20), (1, 20), (0, 20)])
def test_similar_players_equal_comparing_all(spark, players, cell_points):
    rng = np.random.default_rng(3)
    rates = np.round(rng.gamma(2.0, 2.0, (players, 7)), 1)
    rates[:, 3] = 4.0                                        # the same for all
    rates[: players // 10] = rates[:1]                       # a crowd with equal rates
    rows = [(i + 1, 90.0, *map(float, r)) for i, r in enumerate(rates)]
    odd = [(None, 90.0, *[1.0] * 7), (9001, 45.0, *[1.0] * 7), (9002, None, *[1.0] * 7), (9003, 90.0, None, *[1.0] * 6)]
    seasons = spark.createDataFrame(rows + odd, "player_id long, minutes_played double, " + ", ".join(f"{c} double" for c in SEASON_RATES))
    got = defaultdict(list)
    for r in similar_players(seasons, cell_points=cell_points).orderBy("player_id", "rank").collect():
        got[r.player_id].append(r)
    if players < 2:
        assert not got
        return
    spread = rates.std(axis=0)
    points = (rates - rates.mean(axis=0)) / np.where(np.ptp(rates, axis=0) == 0, 1.0, spread)
    points[:, np.ptp(rates, axis=0) == 0] = 0.0
    for i in range(players):
        apart = np.sqrt(((points - points[i]) ** 2).sum(axis=1))
        true = np.sort(np.delete(apart, i))[:5]
        found = got[i + 1]
        assert [r.rank for r in found] == list(range(1, len(true) + 1))
        assert len({r.similar_player_id for r in found} - {i + 1}) == len(found)
        for r, best in zip(found, true):
            assert abs(r.distance - apart[r.similar_player_id - 1]) < 1e-9 and r.distance <= 1.05 * best + 1e-9


def test_quarantine_tables_of_an_empty_source(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    documents(spark, []).write.parquet(f"{root}/match_documents.parquet")
    events(spark, []).write.parquet(f"{root}/match_events.parquet")
    assert jobs.quarantine_bad_events(spark, root).count() == 0 and jobs.possession_context(spark, root).count() == 0
