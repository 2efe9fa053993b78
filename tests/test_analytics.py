"""Analytics against brute-force references on built rows (all values made up)."""

from __future__ import annotations

import datetime as dt
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.plans import analytics


def test_elo_matches_a_sequential_replay(spark):
    rng = random.Random(5)
    teams = list(range(1, 7))
    games = []
    start = dt.datetime(2024, 8, 1, 15)
    for i in range(24):
        h, a = rng.sample(teams, 2)
        games.append((1000 + i, start + dt.timedelta(days=i // 3, hours=rng.randint(0, 3)), h, a,
                      rng.randint(0, 3), rng.randint(0, 3)))
    games.append((2000, None, 1, 2, 1, 0))                 # no kick-off: ignored
    stg = spark.createDataFrame(
        [(m, k, h, a, hs, as_, f"match_info/{m}_match.json") for m, k, h, a, hs, as_ in games],
        "match_id long, kicked_off_at timestamp_ntz, home_team_id long, away_team_id long, "
        "home_team_score long, away_team_score long, _source_file string")
    chosen = stg.select("_source_file").withColumnRenamed("_source_file", "source_file")
    got = {r.team_id: (r.matches, r.rating) for r in analytics.team_elo_ratings(stg, chosen).collect()}

    ratings, played = {}, {}
    for m, k, h, a, hs, as_ in sorted((g for g in games if g[1] is not None), key=lambda g: (g[1], g[0])):
        rh, ra = ratings.get(h, 1500.0), ratings.get(a, 1500.0)
        e = 1.0 / (1.0 + 10 ** ((ra - rh) / 400.0))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        ratings[h], ratings[a] = rh + 20.0 * (s - e), ra + 20.0 * (e - s)
        played[h], played[a] = played.get(h, 0) + 1, played.get(a, 0) + 1
    assert set(got) == set(ratings)
    for team, rating in ratings.items():
        assert got[team][0] == played[team]
        assert abs(got[team][1] - rating) < 1e-9


def test_elo_steps_do_not_grow_with_a_teams_matches(spark):
    # Made-up results: two leagues of two teams, 300 matches each, always won at home.
    start = dt.datetime(2024, 8, 1, 15)
    games = [(1000 + i, start + dt.timedelta(hours=i), 10 * (i % 2) + 1 + i // 2 % 2, 10 * (i % 2) + 2 - i // 2 % 2) for i in range(600)]
    stg = spark.createDataFrame(
        [(m, k, h, a, 1, 0, str(m)) for m, k, h, a in games],
        "match_id long, kicked_off_at timestamp_ntz, home_team_id long, away_team_id long, "
        "home_team_score long, away_team_score long, _source_file string")
    chosen = stg.select(F.col("_source_file").alias("source_file"))
    began = time.monotonic()
    whole = {r.team_id: (r.matches, r.rating) for r in analytics.team_elo_ratings(stg, chosen).collect()}
    assert time.monotonic() - began < 120
    assert {t: n for t, (n, _) in whole.items()} == {1: 300, 2: 300, 11: 300, 12: 300}
    assert whole[1] == whole[11] and whole[1][1] + whole[2][1] == pytest.approx(3000)
    assert whole == {r.team_id: (r.matches, r.rating) for r in analytics.team_elo_ratings(stg, chosen, step=250).collect()}


def test_network_ranks_match_power_iteration(spark):
    rng = random.Random(9)
    rows = []
    for team in (1, 2):
        players = [team * 100 + i for i in range(7)]
        for _ in range(120):
            carrier, target = rng.sample(players, 2)
            rows.append((team, target, carrier))
    rows.append((1, 150, 150))                                # self pass: ignored
    rows.append((1, None, 101))                               # no option player: ignored
    options = spark.createDataFrame(rows, "team_id long, player_id long, player_in_possession_id long")
    got = {(r.team_id, r.player_id): (r.rank, r.options_offered) for r in analytics.passing_network_rank(options).collect()}
    for team in (1, 2):
        edges = [(c, t) for tm, t, c in rows if tm == team and t is not None and c is not None and t != c]
        nodes = sorted({x for e in edges for x in e})
        idx = {v: i for i, v in enumerate(nodes)}
        n = len(nodes)
        w = np.zeros((n, n))
        for c, t in edges:
            w[idx[c], idx[t]] += 1
        out = w.sum(axis=1)
        r = np.full(n, 1.0 / n)
        for _ in range(500):
            dangling = r[out == 0].sum()
            spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0.0) @ w
            r = 0.15 / n + 0.85 * (spread + dangling / n)
        for v in nodes:
            rank, offered = got[(team, v)]
            assert abs(rank - r[idx[v]]) < 1e-9
            assert offered == int(w[:, idx[v]].sum())
        assert abs(sum(got[(team, v)][0] for v in nodes) - 1.0) < 1e-9


def test_quantiles_are_within_the_rank_tolerance(spark):
    rng = random.Random(2)
    rows = [(g, round(rng.uniform(0, 20), 2)) for g in ("A", "B", None) for _ in range(700)]
    metrics = spark.createDataFrame(rows, "position_group string, off_ball_runs_per_30_tip double")
    for r in analytics.approx_rate_quantiles(metrics).collect():
        values = sorted(v for g, v in rows if g == r.position_group)
        n = len(values)
        assert r.rows == n
        for p, got in ((0.5, r.p50_runs_per_30_tip), (0.9, r.p90_runs_per_30_tip)):
            target = int(np.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_distinct_players_within_five_percent(spark):
    pm = spark.createDataFrame([(m, p) for m in range(40) for p in range(m * 7, m * 7 + 300)],
                               "match_id long, player_id long")
    stg = spark.createDataFrame([(m, "L" if m % 2 else "C", "2024/2025") for m in range(40)],
                                "match_id long, competition_name string, season_name string")
    got = {r.competition_name: r.players for r in analytics.approx_distinct_players(pm, stg).collect()}
    for comp in ("L", "C"):
        exact = len({p for m in range(40) if ("L" if m % 2 else "C") == comp for p in range(m * 7, m * 7 + 300)})
        assert abs(got[comp] - exact) <= 0.05 * exact


def test_shot_model_beats_the_base_rate_on_held_out_runs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(4000):
        threat = rng.random() * 0.2
        shot = rng.random() < (0.8 if threat > 0.1 else 0.05)
        rows.append((f"1-{i}", 1, 7, rng.choice(["behind", "support"]), rng.uniform(-50, 50), rng.uniform(-30, 30),
                     rng.uniform(-50, 50), rng.uniform(-30, 30), rng.uniform(0, 40), rng.uniform(10, 30),
                     None if i % 50 == 0 else threat, shot))
    runs = spark.createDataFrame(rows, (
        "run_id string, match_id long, player_id long, run_type string, x_start double, y_start double, "
        "x_end double, y_end double, distance_covered_m double, speed_avg_kmh double, xthreat double, led_to_shot boolean"))
    train, test = runs.randomSplit([0.7, 0.3], seed=1)
    scored = analytics.score_runs(analytics.fit_shot_model(train), test)
    acc = scored.select(F.avg(((F.col("shot_probability") > 0.5) == F.col("led_to_shot")).cast("double"))).first()[0]
    base = test.select(F.avg((~F.col("led_to_shot")).cast("double"))).first()[0]
    assert acc > base + 0.1
    assert analytics.run_shot_model(runs).count() == runs.count()
