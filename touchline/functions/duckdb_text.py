"""The exact aggregates and rounding of this library as DuckDB SQL text.

Reference queries written for DuckDB use these to compute the same values
as the Spark jobs: exact sums and means of doubles, and rounding half away
from zero on the exact value. The arithmetic is the same as in
``touchline.functions.exact`` and ``touchline.functions.rounding``.
"""

from __future__ import annotations

SCALE_BITS = 72
CHUNK_BITS = 26
CHUNKS = 5


def _d(value: int | float) -> str:
    return f"CAST({value!r} AS DOUBLE)"


def _pow2(k: int) -> str:
    return _d(float(2.0**k))


def _hugeint(value: int) -> str:
    return f"CAST('{value}' AS HUGEINT)"


def _chunk(x: str, i: int) -> str:
    v = f"CAST(({x}) AS DOUBLE)"
    s = f"floor(abs({v}) * {_pow2(SCALE_BITS)})"
    low = f"floor({s} / {_pow2(CHUNK_BITS * i)})"
    high = f"floor({s} / {_pow2(CHUNK_BITS * (i + 1))})"
    return f"CAST(({low} - {high} * {_pow2(CHUNK_BITS)}) * sign({v}) AS BIGINT)"


def _total(x: str) -> str:
    terms = []
    for i in range(CHUNKS):
        term = f"CAST(sum({_chunk(x, i)}) AS HUGEINT)"
        if i:
            term = f"{term} * {_hugeint(2 ** (CHUNK_BITS * i))}"
        terms.append(term)
    return "(" + " + ".join(terms) + ")"


def _nearest_double(h: str) -> str:
    # An integer to the nearest double: one conversion, then an exact correction.
    return f"(CAST({h} AS DOUBLE) + CAST(({h}) - CAST(CAST({h} AS DOUBLE) AS HUGEINT) AS DOUBLE))"


def exact_sum(x: str) -> str:
    """Exact sum of a double expression, as the nearest double; null without values."""
    return f"({_nearest_double(_total(x))} * {_pow2(-SCALE_BITS)})"


def exact_mean(x: str) -> str:
    """Exact mean of a double expression, as the nearest double; null without values."""
    n = f"count({x})"
    return f"(CASE WHEN {n} > 0 THEN {_nearest_double(f'({_total(x)} // {n})')} * {_pow2(-SCALE_BITS)} END)"


def round_half_away(x: str, digits: int) -> str:
    """Round half away from zero on the exact value of a double."""
    v = f"CAST(({x}) AS DOUBLE)"
    scale = _d(float(10**digits))
    p = f"({v} * {scale})"
    c = f"({v} * {_d(134217729.0)})"
    high = f"({c} - ({c} - {v}))"
    low = f"({v} - {high})"
    error = f"(({high} * {scale} - {p}) + {low} * {scale})"
    error_away = f"(CASE WHEN {p} < 0 THEN -{error} ELSE {error} END)"
    magnitude = f"abs({p})"
    whole = f"floor({magnitude})"
    fraction = f"({magnitude} - {whole})"
    up = f"(CASE WHEN {fraction} > 0.5 OR ({fraction} = 0.5 AND {error_away} >= 0) THEN 1 ELSE 0 END)"
    sign = f"(CASE WHEN {p} < 0 THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN isnan({v}) OR {magnitude} >= {_pow2(52)} THEN {v} "
        f"ELSE {sign} * ({whole} + {up}) / {scale} END)"
    )


def per_30(metric: str, minutes: str) -> str:
    t = f"CAST(({minutes}) AS DOUBLE)"
    rate = f"CAST(({metric}) AS DOUBLE) * {_d(30.0)} / {t}"
    return f"(CASE WHEN {t} > 0 THEN {round_half_away(rate, 2)} END)"


def pct(part: str, whole: str, digits: int = 1) -> str:
    w = f"CAST(({whole}) AS DOUBLE)"
    share = f"CAST(({part}) AS DOUBLE) * {_d(100.0)} / {w}"
    return f"(CASE WHEN {w} <> 0 THEN {round_half_away(share, digits)} END)"
