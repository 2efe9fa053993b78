"""Shared fixtures: one local Spark session and the test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from touchline.session import build_session

RAW_TABLES = ("match_index", "landed_files", "match_documents", "match_events", "phase_events", "partner_matches")


def data_dir(scale: str) -> str:
    """The folder of test tables at a scale (``sf0.01``, ``odd`` and so on)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchline-test-"))
    session.conf.set("touchline.warehouse", tempfile.mkdtemp(prefix="touchline-warehouse-"))
    yield session
    session.stop()


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the raw tables of ``folder`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normalise(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, float) and value == 0.0:
        return 0.0
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in row) for row in df.collect()]


def sort_key(row: tuple):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)
