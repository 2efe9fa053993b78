"""What changed inside nested documents that were delivered again, whatever fields they have."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Number(str):
    """A number as the document writes it."""


def _values(node: object, path: str = "") -> Iterator[tuple[str, object]]:
    """Path and value of every number, text and boolean."""
    if isinstance(node, dict):
        for name, inner in node.items():
            yield from _values(inner, f"{path}.{name}" if path else name)
    elif isinstance(node, list):
        seen = Counter()
        for element in node:
            own = element.get("id") if isinstance(element, dict) else None
            own = "null" if own is None or isinstance(own, (dict, list)) else _text(own)
            seen[own] += 1
            yield from _values(element, f"{path}[{own}:{seen[own]}]")
    elif node is not None:
        yield path, node


def _text(value: object) -> str:
    return str(value).lower() if isinstance(value, bool) else str(value)


def _same(old: object, new: object) -> bool:
    if isinstance(old, Number) and isinstance(new, Number):
        return old == new or Decimal(old) == Decimal(new)
    return type(old) is type(new) and old == new


def changed_values(earlier: str | None, later: str | None) -> Iterator[tuple[str, str, str | None, str | None]]:
    """Path, kind of change, old and new value of all that differs between two JSON documents."""
    old, new = (
        dict(_values(json.loads(text, parse_int=Number, parse_float=Number, parse_constant=str))) if text else {}
        for text in (earlier, later)
    )
    for path in old.keys() | new.keys():
        if path not in old:
            yield path, "added", None, _text(new[path])
        elif path not in new:
            yield path, "removed", _text(old[path]), None
        elif not _same(old[path], new[path]):
            yield path, "changed", _text(old[path]), _text(new[path])


_CHANGES = ["source_file", "path", "change", "old_value", "new_value"]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(file, *change) for file, *copies in zip(*(c.to_pylist() for c in batch.columns)) for change in changed_values(*copies)]
        columns = list(zip(*rows)) or [[]] * len(_CHANGES)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], _CHANGES)


def document_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """One row per value that differs between two deliveries of the same file.

    Both tables have ``source_file`` and ``document``, a JSON text. Paths join
    field names by dots; a list element is named by its ``id`` and its place
    among those with that id, as in ``players[7:1].number``, so a moved element
    is no change. Numbers compare by value. Null and missing values are the
    same; a file delivered once has all its values added or removed. If a table
    repeats a file, its greatest document by text counts. Documents meet whole,
    so only changes leave the workers.
    """
    old, new = (
        docs.groupBy("source_file").agg(F.max("document").alias("document")).alias(name) for docs, name in ((earlier, "old"), (later, "new"))
    )
    both = old.join(new, F.col("old.source_file").eqNullSafe(F.col("new.source_file")), "full")
    pairs = both.select(F.coalesce("old.source_file", "new.source_file"), "old.document", "new.document")
    differ = pairs.toDF("source_file", "old", "new").where("NOT old <=> new")
    return differ.mapInArrow(_compare, ", ".join(f"{c} string" for c in _CHANGES))
