"""The narrowest type that fits all values of text columns, found in one pass.

Each value stands for the set of types that fit it, as bits. The types of a
column are those in all of its values' sets, so partial results merge by a
bitwise and, in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# From the narrowest to the widest. Whole numbers are also numbers, and everything is text.
_TYPES = {1: "boolean", 2: "bigint", 4: "double", 8: "string"}
_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_FITTING = f"""
CASE WHEN value RLIKE '^[+-]?[0-9]+$' THEN CASE WHEN try_cast(value AS BIGINT) IS NULL THEN 12 ELSE 14 END
     WHEN lower(value) IN ('true', 'false') THEN 9
     WHEN value RLIKE '{_NUMBER}' OR lower(value) RLIKE '^(nan|[+-]?inf(inity)?)$' THEN 12
     ELSE 8 END
"""


def narrowest_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, tuple[str, int]]:
    """``(type, filled values)`` of each text column: boolean, bigint, double or else string.

    Nulls and empty texts fit every type; a column of nothing else is a string.
    """
    if not columns:
        return {}
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"`{c}`").alias("value")) for i, c in enumerate(columns)]))
    filled = rows.select(cells.alias("_c")).select("_c.column", "_c.value").where("value <> ''")
    found = filled.groupBy("column").agg(F.expr(f"bit_and({_FITTING})").alias("fitting"), F.count(F.lit(1)).alias("filled"))
    types = {columns[r["column"]]: (_TYPES[r["fitting"] & -r["fitting"]], r["filled"]) for r in found.collect()}
    return {c: types.get(c, ("string", 0)) for c in columns}
