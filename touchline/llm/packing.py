"""Packing documents into fixed windows of tokens with minimum bin slack."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored
from touchline.llm.wordpieces import WORD_VOCABULARY, vocabulary_path, word_encoder

WINDOW = 4096
END_OF_DOCUMENT = 2

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task int, nth long, ids binary"
_PLACES = "slot_length long, first long, last long, per_window long, base long"


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, found by subset sums.

    Bit ``s`` of a bitset says that some choice adds up to ``s``. Lengths come
    in one after another, each as often as it is there (in powers of two, so a
    length with a million pieces costs a dozen shifts), until the room can be
    filled exactly or none are left. Walking the bitsets back gives the counts.
    """
    mask = (1 << (room + 1)) - 1
    reach, trail = 1, []
    for length in lengths:
        left = min(counts.get(length, 0), room // length)
        step = 1
        while left > 0:
            take = min(step, left)
            trail.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left -= take
            step *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, take in reversed(trail):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_windows(counts: dict[int, int], window: int = WINDOW) -> tuple[list[tuple[dict[int, int], int]], dict[int, int]]:
    """Window patterns with how often each is used, and the lengths left over.

    Each pattern starts from the longest piece still there and is used as often
    as the counts allow, so a corpus of any size needs a few thousand patterns
    at most. A pattern counts only if it fills its window exactly.
    """
    counts = {length: n for length, n in counts.items() if n > 0}
    patterns, spare = [], {}
    for longest in sorted(counts, reverse=True):
        while counts.get(longest, 0) > 0:
            counts[longest] -= 1
            order = sorted((k for k, n in counts.items() if n > 0), key=lambda k: -k)
            pattern = fullest([k for k in order if k <= window - longest], counts, window - longest)
            counts[longest] += 1
            pattern[longest] = pattern.get(longest, 0) + 1
            if sum(k * n for k, n in pattern.items()) < window:
                spare[longest] = spare.get(longest, 0) + counts.pop(longest)
                break
            times = min(counts[k] // n for k, n in pattern.items())
            patterns.append((pattern, times))
            for k, n in pattern.items():
                counts[k] -= n * times
    return patterns, spare


def _places(counts: dict[int, int], window: int) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Where the pieces of each length go, and the lengths whose pieces may be cut.

    A row says that the pieces numbered ``first`` to ``last`` of one length go
    ``per_window`` to a window, side by side from token position ``base`` on.
    """
    patterns, spare = plan_windows(counts, window)
    rows, used, base = [], dict.fromkeys(counts, 0), 0
    for pattern, times in patterns:
        at = base
        for length, n in pattern.items():
            rows.append((length, used[length], used[length] + n * times - 1, n, at))
            used[length] += n * times
            at += length * n
        base += window * times
    for length, n in spare.items():
        rows.append((length, used[length], used[length] + n - 1, n, base))
        base += length * n
    return rows, sorted(spare)


def _cut(path: str, window: int, keep_ids: bool):
    """Tokens of each document, cut into full windows and one remainder."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(path)
        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), {}
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth", "ids"]
        types = [pa.int64()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part, rows = batch.slice(first, 1000), []
                for doc_id, found in zip(part.column(0).to_pylist(), encoder.encode_all(part.column(1))):
                    ids = found.tobytes() + end
                    total = len(ids) // 4
                    for start in range(0, total, window):
                        piece = ids[4 * start : 4 * (start + window)]
                        length = len(piece) // 4
                        nth = seen.get(length, 0)
                        seen[length] = nth + 1
                        kept = piece if keep_ids or length < window else None
                        rows.append((doc_id, start, length, zlib.crc32(piece), total, task, nth, kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut


def pack(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Place every token of every document in sequences of ``window`` tokens.

    Takes ``doc_id`` and ``text``; other columns are ignored. A document's
    tokens end with the end-of-document id, so a null or empty text gives one
    token. Documents longer than a window are cut into full windows; only the
    remainders need packing. Their lengths form a histogram of at most
    ``window`` entries, whatever the size of the corpus, and minimum bin slack
    plans the windows from it (``plan_windows``). Pieces that no choice fits
    exactly are laid end to end at the close and cut at each window's edge, so
    only the last sequence is padded. Repeated rows are separate documents. An
    empty table gives no rows.

    Returns one row per piece: ``doc_id``, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``. With
    ``keep_ids`` each row also has its ``ids`` (little-endian unsigned 32-bit).
    """
    path = vocabulary_path(tokenizer_dir, WORD_VOCABULARY)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = stored(texts.mapInArrow(_cut(path, window, keep_ids), _PIECES), "pieces")

    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = per_task.selectExpr("length", "task", "sum(n) OVER (PARTITION BY length ORDER BY task) - n AS earlier")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows, spare = _places(counts, window)
    places = F.broadcast(docs.sparkSession.createDataFrame(rows, _PLACES))

    def placed(some: DataFrame) -> DataFrame:
        ranked = some.join(earlier, ["length", "task"]).withColumn("nth", F.expr("nth + earlier"))
        return ranked.join(places, F.expr("length = slot_length AND nth BETWEEN first AND last")).withColumn(
            "at", F.expr(f"base + (nth - first) DIV per_window * {window} + (nth - first) % per_window * length")
        )

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * keep_ids
    over = F.expr(f"at % {window} + length > {window}")
    whole = placed(pieces.select(*columns, "task", "nth")).where(~over).select(*columns, "at")
    # Only spare pieces can lie across an edge; these few are cut in two there.
    first = F.expr(f"{window} - at % {window}")
    halves = (
        placed(pieces.where(F.col("length").isin(spare)))
        .where(over)
        .withColumn("half", F.explode(F.array(
            F.struct(F.lit(0).cast("long").alias("skip"), first.alias("size")),
            F.struct(first.alias("skip"), (F.col("length") - first).alias("size")),
        )))
        .withColumn("ids", F.expr("substring(ids, CAST(4 * half.skip + 1 AS INT), CAST(4 * half.size AS INT))"))
        .withColumns({
            "start": F.expr("start + half.skip"),
            "length": F.col("half.size"),
            "at": F.expr("at + half.skip"),
            "ids_crc32": F.crc32("ids"),
        })
        .select(*columns, "at")
    )
    return whole.unionByName(halves).select(
        *columns[:5], F.expr(f"at DIV {window}").alias("sequence_id"), F.expr(f"at % {window}").alias("offset"), *columns[5:]
    )
