"""Team names of the second provider and drift of event files, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from touchline import jobs
from touchline.operators.running import with_total_before
from touchline.plans import drift, mapping
from touchline.plans.models import Models
from touchline.sources.raw import read_table

from conftest import data_dir
from fixtures import event, events


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def cleaned(name):
    return None if name is None else re.sub(" fc$", "", re.sub(r"\s+", " ", name.lower()).strip())


def resolved(partner, ours):
    """Every fixture compared with every match. Rows are (date, home, away) and (date, home id, home, away id, away)."""
    found, by_date = defaultdict(lambda: defaultdict(list)), defaultdict(list)
    for m in ours:
        by_date[m[0]].append(m)
    for day, *names in partner:
        for side, name in enumerate(map(cleaned, names)):
            if name is None:
                continue
            near = defaultdict(list)
            for m in [*by_date[day], *by_date[day + timedelta(1)]] if day else []:
                team, other = m[1 + 2 * side], cleaned(m[2 + 2 * side])
                if team is not None and other is not None and 4 * (d := edits(name, other)) <= max(len(name), len(other)):
                    near[team].append(d)
            found[name]
            for team, ds in near.items():
                found[name][team].append(min(ds))
    result = set()
    for name, teams in found.items():
        ranked = sorted((-len(ds), min(ds), team) for team, ds in teams.items())
        sure = ranked and (len(ranked) == 1 or ranked[0][:2] != ranked[1][:2])
        result.add((name, ranked[0][2], -ranked[0][0], ranked[0][1]) if sure else (name, None, None, None))
    return result


def test_planted_spellings(spark):
    day = date(2024, 8, 17)
    ours = [(day, 1, "Northford", 2, "Élan Port"), (day, 3, "Southford", 4, "Ab"), (day + timedelta(7), 1, "Northford", 5, ""), (day, None, "Eastham", 6, None), (None, 7, "Westham", 8, "Hill")]
    partner = [
        (day, " NORTHFORD  FC", "Elan  Port"), (day, "Northfrod", "ab"), (day - timedelta(1), "Sothford", "xy"), (day, "Sothford", "xy"), (day, "Sothford", "xy"),
        (day + timedelta(6), "northford fc fc", ""), (day + timedelta(1), "Southford", None), (None, "Hill", "Westham"), (day, "Eastham", "Eastham"), (day, "Orthford", "q"),
    ]
    got = mapping.resolve_partner_teams(
        spark.createDataFrame(partner, "match_date date, home_team string, away_team string"),
        spark.createDataFrame(ours, "match_date date, home_team_id long, home_team_name string, away_team_id long, away_team_name string"),
    )
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == resolved(partner, ours)
    assert ("élan port",) not in rows and ("elan port", 2, 1, 1) in rows and ("sothford", 3, 3, 1) in rows and ("xy", None, None, None) in rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_teams_of_the_tables(spark, scale):
    root = data_dir(scale)
    partner = [tuple(r) for r in read_table(spark, root, "partner_matches").select("match_date", "home_team", "away_team").collect()]
    ours = Models(spark, root).stg_matches.select("match_date", "home_team_id", "home_team_name", "away_team_id", "away_team_name")
    rows = [tuple(r) for r in jobs.resolve_partner_teams(spark, root).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == resolved(partner, [tuple(r) for r in ours.collect()])


def drifts(rows, columns):
    """Both shares at every value; ``rows`` are dicts."""
    result = {}
    for c in columns:
        values = defaultdict(list)
        for r in rows:
            values[r["source_file"]] += [r[c]] if r[c] is not None and not math.isnan(r[c]) else []
        every = Counter(v for vs in values.values() for v in vs)
        for file, own in values.items():
            counts, f, a, gap = Counter(own), 0, 0, 0.0
            for v in sorted(every):
                f, a = f + counts[v], a + every[v]
                gap = max(gap, abs(f / max(len(own), 1) - a / every.total()))
            result[file, c] = (sum(r["source_file"] == file for r in rows), len(own), pytest.approx(gap, abs=1e-12) if own else None)
    return result


def test_drift_equals_comparing_all_values(spark):
    rng = random.Random(2)
    odd = [None, math.nan, 0.0, -0.0, math.inf, -math.inf, 1.5, 1.5, 2.5]
    rows = [event(i % 4, i, "off_ball_run", 1, 1, duration=rng.choice(odd), x_start=rng.gauss(i % 4, 1), xshot=1.0 if i % 4 == 2 else None) for i in range(300)]
    for r in rows[::7]:
        r["source_file"] = None
    df = events(spark, rows)
    got = {(r.source_file, r.column_name): tuple(r)[2:] for r in drift.event_file_drift(df).collect()}
    assert got == drifts(rows, [c for c, kind in df.dtypes if kind == "double"])
    assert not drift.event_file_drift(df.limit(0)).collect()


def test_drift_joins_nothing_to_single_values(spark):
    rows = [event(i % 2, i, "off_ball_run", 1, 1, duration=float(i)) for i in range(20)]
    plan = drift.event_file_drift(events(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not [line for line in joins if "value#" in line or "column_name#" in line]


def test_drift_over_many_ranges_moves_values_once(spark, monkeypatch):
    monkeypatch.setattr(drift, "_EVENTS_IN_RANGE", 40)
    rng = random.Random(5)
    rows = [event(i % 3, i, "off_ball_run", 1, 1, duration=rng.choice([0.0, 1.0, rng.gauss(i % 3, 2), math.inf, None])) for i in range(400)]
    df = events(spark, rows)
    result = drift.event_file_drift(df)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and plan.count("MapInArrow") == 1
    got = {(r.source_file, r.column_name): tuple(r)[2:] for r in result.collect()}
    assert got == drifts(rows, [c for c, kind in df.dtypes if kind == "double"])


def test_drift_of_the_tables(spark):
    df = read_table(spark, data_dir("odd"), "match_events")
    result = jobs.event_file_drift(spark, data_dir("odd")).collect()
    got = {(r.source_file, r.column_name): tuple(r)[2:] for r in result}
    assert len(got) == len(result) and got == drifts([r.asDict() for r in df.collect()], [c for c, kind in df.dtypes if kind == "double"])


def test_totals_before_span_ranges(spark):
    rows = [(None if i % 3 else "a", i, i % 5) for i in range(500)]
    got = with_total_before(spark.createDataFrame(rows, "k string, at int, n int"), ["k"], "at", "n", "before").collect()
    assert {(r.k, r.at): r.before for r in got} == {(k, at): sum(n for key, a, n in rows if key == k and a < at) for k, at, _ in rows}
