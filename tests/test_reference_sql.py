"""Every job with a reference statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from touchline import jobs
from touchline.oracle import ORACLE_SQL

from conftest import data_dir, duckdb_result, normalise, rows_of, sort_key

# Reports whose row order is part of the result.
ORDERED = {
    "match_lineup", "match_rate_leaders", "fixture_report", "season_report", "team_rate_ranking",
    "run_type_distribution", "most_active_runners", "match_phase_profile", "event_layer_reconciliation",
    "table_inventory",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference(spark, name, scale):
    folder = data_dir(scale)
    df = getattr(jobs, name)(spark, folder)
    columns, expected = duckdb_result(folder, ORACLE_SQL[name])
    assert df.columns == columns
    got = rows_of(df)
    expected = [tuple(normalise(v) for v in row) for row in expected]
    if name not in ORDERED:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected)
    mismatched = [(g, e) for g, e in zip(got, expected, strict=True) if g != e]
    assert not mismatched, mismatched[:5]
