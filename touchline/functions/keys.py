"""Key and label expressions shared by the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def surrogate_key(*parts: Column | str) -> Column:
    """Parts as text joined with ``-``; null when any part is null.

    ``concat`` propagates nulls, unlike ``concat_ws``, so a broken key stays
    visible to the not-null rules instead of silently shortening.
    """
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("-"))
        pieces.append(_as_col(part).cast("string"))
    return F.concat(*pieces)


def fixture_label(home: Column | str, away: Column | str) -> Column:
    """``'<home> v <away>'``, null if either side is null."""
    return F.concat(_as_col(home), F.lit(" v "), _as_col(away))


def zero_fill(x: Column | str, zero: float | int = 0) -> Column:
    """Missing counts and sums become zero; averages must not use this."""
    return F.coalesce(_as_col(x), F.lit(zero))
