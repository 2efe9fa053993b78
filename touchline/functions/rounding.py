"""Rounding and rate functions that agree bit for bit across engines.

Spark's ``round(x, d)`` rounds the shortest decimal text of a double, so
``round(1.005, 2)`` is ``1.01`` although the double stored for ``1.005`` is
slightly below it. The published metrics round the double itself, half away
from zero: ``1.005`` gives ``1.0`` and ``0.285`` gives ``0.28``.

``round_half_away`` decides ties on the exact product ``x * 10**d``. The
product is formed with Dekker's two-product, which yields the rounded product
and its exact error term using only double arithmetic, so the function stays
a Catalyst expression inside whole-stage code generation. Expressions are
generated as SQL text and parsed once.

Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.exact import sql_ref

_SPLITTER = "134217729D"  # 2**27 + 1, Veltkamp's splitting constant
_EXACT_INT = "4503599627370496D"  # 2**52: from here on every double is an integer


def round_half_away_sql(x: str, digits: int) -> str:
    """SQL rounding ``x`` to ``digits`` places, half away from zero, on its exact value."""
    if not 0 <= digits <= 6:
        raise ValueError("digits must be between 0 and 6")
    v = f"CAST({sql_ref(x)} AS DOUBLE)"
    scale = f"{10**digits}D"
    p = f"({v} * {scale})"
    c = f"({v} * {_SPLITTER})"
    high = f"({c} - ({c} - {v}))"
    low = f"({v} - {high})"
    # The scale has few significant bits, so it needs no split.
    error = f"(({high} * {scale} - {p}) + {low} * {scale})"
    error_away = f"(CASE WHEN {p} < 0 THEN -{error} ELSE {error} END)"
    magnitude = f"abs({p})"
    whole = f"({magnitude} - {magnitude} % 1D)"
    fraction = f"({magnitude} - {whole})"
    up = f"(CASE WHEN {fraction} > 0.5D OR ({fraction} = 0.5D AND {error_away} >= 0D) THEN 1D ELSE 0D END)"
    sign = f"(CASE WHEN {p} < 0 THEN -1D ELSE 1D END)"
    return (
        f"(CASE WHEN isnan({v}) OR {magnitude} >= {_EXACT_INT} THEN {v} "
        f"ELSE {sign} * ({whole} + {up}) / {scale} END)"
    )


def per_30_sql(metric: str, minutes: str, base: float = 30.0) -> str:
    t = f"CAST({sql_ref(minutes)} AS DOUBLE)"
    rate = f"CAST({sql_ref(metric)} AS DOUBLE) * {float(base)!r}D / {t}"
    return f"(CASE WHEN {t} > 0D THEN {round_half_away_sql(rate, 2)} END)"


def pct_sql(part: str, whole: str, digits: int = 1) -> str:
    w = f"CAST({sql_ref(whole)} AS DOUBLE)"
    share = f"CAST({sql_ref(part)} AS DOUBLE) * 100D / {w}"
    return f"(CASE WHEN {w} != 0D THEN {round_half_away_sql(share, digits)} END)"


def round_half_away(x: str, digits: int) -> Column:
    """Round a double to ``digits`` places, half away from zero, on its exact value."""
    return F.expr(round_half_away_sql(x, digits))


def per_30(metric: str, minutes: str, base: float = 30.0) -> Column:
    """``metric`` per ``base`` minutes of exposure, to two places.

    Null unless the exposure is positive, so an idle clock never divides.
    """
    return F.expr(per_30_sql(metric, minutes, base))


def pct(part: str, whole: str, digits: int = 1) -> Column:
    """``100 * part / whole`` rounded, null when the whole is zero or null."""
    return F.expr(pct_sql(part, whole, digits))


def round_columns(df: DataFrame, digits: dict[str, int]) -> DataFrame:
    """Replace columns by their values rounded half away from zero, in place.

    Rounding runs in a projection after the aggregation that produced the
    columns, so each aggregate is computed once and rounded by name.
    """
    return df.withColumns({name: round_half_away(name, d) for name, d in digits.items()})
