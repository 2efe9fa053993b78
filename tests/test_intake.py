"""Arrived files taken in once, marts kept up to date, and columns nobody declared (all values made up)."""

from __future__ import annotations

import csv
import json
import os
import tempfile
from collections import Counter

import pytest

from touchline.operators.types import narrowest_types
from touchline.plans import intake, refresh
from touchline.plans.delivered import stage_delivered_columns
from touchline.plans.models import Models
from touchline.sources.batches import Batches
from touchline.sources.layers import read_layer

from conftest import rows_of
from fixtures import document, documents, event, events, player

MARTS = ["player_match_metrics", "team_match_summary", "team_season_summary"]


def match(m, home=10, away=20):
    squad = [player(100 + home, home, 90.0, 40.0, 45.0), player(100 + away, away, 90.0, 45.5, 40.0)]
    return document(m, (home, f"T{home}"), (away, f"T{away}"), squad)


def match_events(m, home=10, away=20, runs=2):
    rows = [event(m, i, "off_ball_run", 100 + home, home, event_subtype="behind", distance_covered=10.5) for i in range(runs)]
    return [*rows, event(m, 90, "on_ball_engagement", 100 + away, away, event_subtype="pressing")]


def land(spark, root, docs, rows):
    """Write each document as JSON and each match's events as CSV, every other file with reversed columns."""
    for line in documents(spark, docs).drop("source_file").toJSON().collect():
        _write(root, f"match_info/{json.loads(line)['id']}_match.json", line)
    for i, path in enumerate(sorted({r["source_file"] for r in rows})):
        names = [n for n in rows[0] if n != "source_file"][:: -1 if i % 2 else 1]
        os.makedirs(f"{root}/dynamic_events", exist_ok=True)
        with open(f"{root}/{path}", "w", newline="") as out:
            writer = csv.DictWriter(out, names, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(r for r in rows if r["source_file"] == path)


def _write(root, path, text):
    os.makedirs(os.path.dirname(f"{root}/{path}"), exist_ok=True)
    with open(f"{root}/{path}", "w") as out:
        out.write(text)


def assert_marts(spark, warehouse, docs, rows):
    whole = Models(spark, "", tables={"match_documents": documents(spark, docs), "match_events": events(spark, rows)})
    for name in MARTS:
        expected = getattr(whole, name)
        assert Counter(rows_of(read_layer(spark, warehouse, "marts", name, expected.schema))) == Counter(rows_of(expected)), name


def test_files_count_once_whatever_stops_an_update(spark, monkeypatch):
    root, warehouse = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    assert intake.take_in_new_files(spark, root, warehouse) == {"files": 0, "matches": 0}
    docs, rows = [match(1), match(2, 20, 30)], match_events(1) + match_events(3)      # 3 comes before its document
    land(spark, root, docs, rows)
    _write(root, "match_info/9_match.json", "")                                       # still on the way
    _write(root, "match_info/8_match.json.part", "{")

    # Stopped after the rows are written and before they count.
    with monkeypatch.context() as broken:
        broken.setattr(Batches, "_commit", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            intake.take_in_new_files(spark, root, warehouse)
    # Stopped after the commit and before the marts are written.
    with monkeypatch.context() as broken:
        broken.setattr(intake, "replace_matches", lambda *a: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            intake.take_in_new_files(spark, root, warehouse)
    assert intake.take_in_new_files(spark, root, warehouse)["matches"] == 3
    assert_marts(spark, warehouse, docs, rows)

    docs, late = docs + [match(3), match(4)], match_events(2, 20, 30) + match_events(4)
    land(spark, root, docs[2:], late)
    assert intake.take_in_new_files(spark, root, warehouse) == {"files": 4, "matches": 3}
    assert_marts(spark, warehouse, docs, rows + late)
    before = read_layer(spark, warehouse, "marts", "team_match_summary").inputFiles()
    assert intake.take_in_new_files(spark, root, warehouse) == {"files": 0, "matches": 0}
    assert read_layer(spark, warehouse, "marts", "team_match_summary").inputFiles() == before


def test_changed_matches_are_found_and_replaced(spark):
    warehouse = tempfile.mkdtemp(prefix="wh-")
    first = [match(1), match(2, 20, 30), match(3, 40, 50)], match_events(1) + match_events(2, 20, 30) + match_events(3, 40, 50)
    # 1 stays, 2 gets a run more and a second document, 3 goes and takes its teams with it, 4 is new.
    second = [match(1), match(2, 20, 30), match(2, 20, 30), match(4, 10, 60)], (
        match_events(1) + match_events(2, 20, 30, runs=3) + match_events(4, 10, 60))
    states = [(first, {1: "added", 2: "added", 3: "added"}), (second, {2: "corrected", 3: "withdrawn", 4: "added"}), (second, {}),
              (([], []), {1: "withdrawn", 2: "withdrawn", 4: "withdrawn"})]
    for (docs, rows), expected in states:
        got = refresh.refresh_changed_matches(spark, warehouse, documents(spark, docs), events(spark, rows))
        assert {r.match_id: r.change for r in got.collect()} == expected
        assert_marts(spark, warehouse, docs, rows)


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    a = events(spark, [event(1, 1, "off_ball_run", 5, 10, dangerous=True)])
    b = events(spark, [event(1, 1, "off_ball_run", 5, 10, received=True)])
    none = documents(spark, [])
    changed = refresh.changed_matches(refresh.match_fingerprints(none, a), refresh.match_fingerprints(none, b))
    assert [r.change for r in changed.collect()] == ["corrected"]


def test_narrowest_types(spark):
    values = {
        "flag": ["true", "FALSE", None], "whole": ["1", "-20", "+3"], "big": ["9223372036854775808", "1", ""],
        "number": ["1", "2.5", ".5e-3"], "endless": ["NaN", "-Infinity", "1."], "mixed": ["true", "1", None],
        "text": ["1", "x", "2"], "blank": [" 1", "2", "3"], "empty": ["", None, ""], "suffix": ["1d", "2f", "1"],
    }
    df = spark.createDataFrame(list(zip(*values.values())), ", ".join(f"{c} string" for c in values))
    assert narrowest_types(df, df.columns) == {
        "flag": ("boolean", 2), "whole": ("bigint", 3), "big": ("double", 2), "number": ("double", 3), "endless": ("double", 3),
        "mixed": ("string", 2), "text": ("string", 3), "blank": ("string", 3), "empty": ("string", 0), "suffix": ("string", 3)}


def test_every_delivered_column_is_staged(spark):
    root, warehouse = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    _write(root, "events/a.csv", 'id,name,seen\n1,"x, ""y""\nz",true\n2,,\n')
    _write(root, "events/b.csv", "seen,weight,id\nfalse,1.5,3\n")
    _write(root, "events/c.csv", "id,nothing\n")
    staged, found = stage_delivered_columns(spark, f"{root}/events/*.csv", "things", warehouse)
    assert {tuple(r) for r in found.collect()} == {
        ("id", "bigint", 3, 3), ("name", "string", 1, 1), ("seen", "boolean", 2, 2), ("weight", "double", 1, 1), ("nothing", "string", 1, 0)}
    rows = {r.id: r for r in staged.collect()}
    assert rows[1].name == 'x, "y"\nz' and rows[1].seen is True and rows[3].weight == 1.5 and rows[3].name is None
    assert rows[3]._source_file == "events/b.csv" and rows[3]._loaded_at is not None
    with pytest.raises(Exception, match="PATH_NOT_FOUND|no files"):
        stage_delivered_columns(spark, f"{root}/other/*.csv", "things", warehouse)
