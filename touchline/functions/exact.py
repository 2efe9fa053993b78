"""Exact, order-independent sums and means of doubles.

A plain double ``sum`` depends on the order in which rows reach it, so the
same data can give sums one unit in the last place apart on different runs
or partitionings. Metrics in this library are rounded to one or two places
afterwards, and the measured values carry two decimals, so a sum lands on a
rounding tie often enough for that last bit to flip the published figure.

These aggregates are exact instead. Each value is scaled by ``2**98`` (a
power of two, so the scaling is exact) and cut into six integer chunks, all
of 26 bits but the top one, which keeps every higher bit. Each chunk is
summed as a ``long``: integer addition is associative, so partial and final
aggregation in any order give the same totals, and Catalyst keeps the chunk
sums inside the usual partial hash aggregation. The totals are recombined
once per group as decimals and converted to the nearest double.

Values from ``2**-45`` (about 3e-14) up count with all their bits; smaller
ones are rounded to a multiple of ``2**-98``. A chunk sum that outgrows a
``long`` is an error in ANSI mode and never a wrong figure: that takes over
``2**37`` rows, or sums beyond about 1e28. NaN and infinities carry through
as in a plain sum.

Expressions are generated as SQL text and parsed once by Spark, so building
a plan costs one call per aggregate rather than one per operator. Arguments
are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE_BITS = 98
CHUNK_BITS = 26
CHUNKS = 6
HALF_BITS = CHUNK_BITS * CHUNKS // 2


def sql_ref(x: str) -> str:
    """A column name as a quoted SQL reference; anything else is a parenthesised expression."""
    if all(part.isidentifier() for part in x.split(".")):
        return ".".join(f"`{part}`" for part in x.split("."))
    return f"({x})"


def _pow2(k: int) -> str:
    """An exact double literal for ``2**k``."""
    if k >= 0:
        return f"{2**k}D"
    return f"{float(2.0**k)!r}D".replace("e", "E")


def _whole(y: str) -> str:
    # floor of a non-negative double, kept a double: y % 1 is exact
    return f"(({y}) - ({y}) % 1D)"


def chunk_sql(x: str, i: int) -> str:
    """SQL for signed chunk ``i`` of ``x * 2**98``; 0 for NaN and infinities.

    ``floor(s / 2**(26 i)) - floor(s / 2**(26 (i + 1))) * 2**26``: division by a
    power of two and flooring are exact on doubles, and the difference of
    the two integers is exact by Sterbenz's lemma. Nothing lies above the top
    chunk, so nothing is taken from it.
    """
    v = f"CAST({sql_ref(x)} AS DOUBLE)"
    s = f"rint(abs({v}) * {_pow2(SCALE_BITS)})"
    chunk = _whole(f"{s} / {_pow2(CHUNK_BITS * i)}")
    if i < CHUNKS - 1:
        chunk = f"({chunk} - {_whole(f'{s} / {_pow2(CHUNK_BITS * (i + 1))}')} * {_pow2(CHUNK_BITS)})"
    return f"CASE WHEN {_endless(v)} THEN 0L ELSE CAST({chunk} * signum({v}) AS BIGINT) END"


def _endless(v: str) -> str:
    return f"(isnan({v}) OR abs({v}) = double('Infinity'))"


def _half_sql(x: str, over: str, first: int) -> str:
    """Three chunk sums as one decimal."""
    terms = [
        f"CAST(sum({chunk_sql(x, first + i)}){over} AS DECIMAL(38,0)) * {2 ** (CHUNK_BITS * i)}BD" for i in range(CHUNKS // 2)
    ]
    return "CAST(" + " + ".join(terms) + " AS DECIMAL(38,0))"


def _with_totals(x: str, over: str, result: str) -> str:
    """``result`` over ``t.high`` and ``t.low``: the total is ``high * 2**78 + low`` with ``0 <= low < 2**78``.

    The one-row array gives the totals a name, so that they are worked out once.
    """
    half = f"{2**HALF_BITS}BD"
    v = f"CAST({sql_ref(x)} AS DOUBLE)"
    halves = f"named_struct('n', count({v}){over}, 'low', {_half_sql(x, over, 0)}, 'high', {_half_sql(x, over, CHUNKS // 2)})"
    carried = (
        f"named_struct('n', t.n, 'low', CAST(pmod(t.low, {half}) AS DECIMAL(38,0)), "
        f"'high', CAST(t.high + (t.low - pmod(t.low, {half})) DIV {half} AS DECIMAL(38,0)))"
    )
    exact = f"transform(transform(array({halves}), t -> {carried}), t -> {result})[0]"
    return f"coalesce(sum(CASE WHEN {_endless(v)} THEN {v} END){over}, {exact})"


# Totals below 2**125 fit a decimal whole.
_FITS = f"abs(t.high) < {2**47}BD"
_WHOLE = f"CAST(t.high * {2**HALF_BITS}BD + t.low AS DECIMAL(38,0))"
# Of larger ones 8 more bits of the low half, and one that says whether anything follows, decide the rounding.
_LARGE = (
    f"CAST(CAST(t.high * 512BD + CAST(t.low DIV {2 ** (HALF_BITS - 8)}BD AS DECIMAL(38,0)) * 2BD "
    f"+ CASE WHEN t.low % {2 ** (HALF_BITS - 8)}BD > 0BD THEN 1BD ELSE 0BD END AS DECIMAL(38,0)) AS DOUBLE) * {_pow2(HALF_BITS - 9 - SCALE_BITS)}"
)
_SUM = f"CASE WHEN {_FITS} THEN CAST({_WHOLE} AS DOUBLE) * {_pow2(-SCALE_BITS)} ELSE {_LARGE} END"


def exact_sum_sql(x: str, over: str = "") -> str:
    """SQL for the exact sum of ``x``; ``over`` may hold an ``OVER (...)`` clause."""
    return f"({_with_totals(x, over, _SUM)})"


def exact_mean_sql(x: str) -> str:
    """SQL for the exact mean of ``x`` (null without values).

    A first quotient in doubles is corrected by what it leaves of the total.
    """
    n = "CAST(t.n AS DECIMAL(20,0))"
    guess = f"CAST(CAST({_WHOLE} AS DOUBLE) / t.n AS DECIMAL(38,0))"
    quotient = f"CAST({guess} + CAST(({_WHOLE} - {guess} * {n}) / {n} AS DECIMAL(38,0)) AS DOUBLE)"
    mean = f"CASE WHEN t.n = 0 THEN NULL WHEN {_FITS} THEN {quotient} * {_pow2(-SCALE_BITS)} ELSE {_SUM} / t.n END"
    return f"({_with_totals(x, '', mean)})"


def exact_sum(x: str) -> Column:
    """Aggregate: exact sum of a double column as the nearest double.

    Nulls are skipped; a group without values gives null, like ``sum``.
    """
    return F.expr(exact_sum_sql(x))


def exact_mean(x: str) -> Column:
    """Aggregate: exact mean of a double column as the nearest double.

    Nulls are skipped; a group without values gives null, like ``avg``.
    """
    return F.expr(exact_mean_sql(x))


def exact_sum_over(x: str, partition_by: list[str]) -> Column:
    """Window: exact sum of ``x`` over the rows sharing ``partition_by``."""
    keys = ", ".join(sql_ref(k) for k in partition_by)
    return F.expr(exact_sum_sql(x, f" OVER (PARTITION BY {keys})"))
