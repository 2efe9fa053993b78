"""Changes inside documents that were delivered again; all documents are made up."""

from __future__ import annotations

import json

from touchline.plans.relanded import document_changes


def test_named_changes_and_nothing_else(spark):
    old = {"id": 1, "score": 2, "length": 105, "open": True, "ground": {"name": "Hill", "tags": [1, 2]}, "empty": {},
           "players": [{"id": 7, "n": 1}, {"id": 8, "n": 2.50, "role": {"a": "CM"}}, {"id": 7, "n": 3}, {"n": 4}, None]}
    new = {"players": [{"id": 8, "n": 2.5, "role": {"a": "CB"}}, {"id": 7, "n": 1}, {"n": 4}], "attendance": 1000, "open": 1,
           "ground": {"name": "hill", "tags": [1, 2, "3"]}, "length": 105.0, "score": None, "id": 1, "none": []}
    ddl = "source_file string, document string"
    earlier = [("a", json.dumps(old)), ("a", json.dumps(old)), ("same", '{"x": 1}'), ("gone", '{"x": "é"}'), (None, '{"x": 1}'), ("null", None)]
    later = [("a", json.dumps(new)), ("same", '{ "x": 1e0}'), ("fresh", '{"x": [[false]]}'), (None, '{"x": 2}'), ("null", "{}")]
    got = document_changes(spark.createDataFrame(earlier, ddl), spark.createDataFrame(later, ddl))
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", "score", "removed", "2", None), ("a", "open", "changed", "true", "1"), ("a", "ground.name", "changed", "Hill", "hill"),
        ("a", "ground.tags[null:3]", "added", None, "3"), ("a", "attendance", "added", None, "1000"),
        ("a", "players[8:1].role.a", "changed", "CM", "CB"), ("a", "players[7:2].id", "removed", "7", None), ("a", "players[7:2].n", "removed", "3", None),
        ("gone", "x", "removed", "é", None), ("fresh", "x[null:1][null:1]", "added", None, "false"), (None, "x", "changed", "1", "2"),
    ], key=str)
    assert not document_changes(spark.createDataFrame([], ddl), spark.createDataFrame([], ddl)).collect()
