"""Match-clock texts as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CLOCK = r"^[0-9]{1,6}(:[0-5]?[0-9]){1,2}([.][0-9]+)?$"


def clock_millis(name: str) -> Column:
    """Milliseconds of a ``HH:MM:SS`` or ``MM:SS.d`` text in the column ``name``; null for any other text.

    Minutes may pass 60 when no hours are given, as in ``93:12.4``.
    """
    parts = f"split(`{name}`, ':')"
    seconds = f"CAST(element_at({parts}, -1) AS DECIMAL(12,3)) + 60 * CAST(element_at({parts}, -2) AS BIGINT)"
    hours = f"CASE WHEN size({parts}) = 3 THEN 3600 * CAST({parts}[0] AS BIGINT) ELSE 0 END"
    return F.expr(f"CASE WHEN `{name}` RLIKE '{_CLOCK}' THEN CAST(1000 * ({seconds} + {hours}) AS BIGINT) END")
