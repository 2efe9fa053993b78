"""Token counts of whole texts by a broadcast table and worker caches."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.wordpieces import BYTE_VOCABULARY, CACHED_BYTES, PieceCache, byte_letters, load_tokenizer, vocabulary_path

# Pieces in the broadcast table, and how many each task may propose for it.
TABLE_ENTRIES = 50_000
TASK_PROPOSALS = 5_000

# The tokenizer always starts a new piece at a space before a visible
# character. A "<" may open a special string, which sets its own boundaries.
_STARTS = re.compile(" (?=[!-;=-~À-ᙿ])")
_LETTERS = re.compile("[^\\W\\d_]+")


def pre_tokens(text: str) -> list[str]:
    """Cut a text where the tokenizer always cuts; all but the first lost a leading space."""
    return _STARTS.split(text)


def _frequent(texts: DataFrame, entries: int, proposals: int) -> list[str]:
    """The most frequent pieces of the whole table, from each task's own leaders."""

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(pre_tokens(text.as_py() or "")[1:])
                if len(counts) > 40 * proposals:
                    counts = Counter(dict(counts.most_common(20 * proposals)))
        top = [(piece, n) for piece, n in counts.most_common(proposals) if len(piece) <= CACHED_BYTES]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
        )

    counted = texts.mapInArrow(leaders, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r.piece for r in counted.orderBy(F.desc("n"), "piece").limit(entries).collect()]


@lru_cache(maxsize=2)
def piece_lengths(path: str) -> PieceCache:
    """The worker's cache of piece lengths, kept between tasks."""
    tokenizer, letters = load_tokenizer(path), byte_letters()

    def length(piece: str) -> int:
        if len(piece) <= CACHED_BYTES and _LETTERS.fullmatch(piece):
            return len(tokenizer.model.tokenize("".join(letters[b] for b in b" " + piece.encode())))
        return len(tokenizer.encode(" " + piece, add_special_tokens=False).ids)

    return PieceCache(length)


def count_tokens(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    limit: int = 1024,
    entries: int = TABLE_ENTRIES,
    proposals: int = TASK_PROPOSALS,
) -> DataFrame:
    """Count the tokens of every whole text with the byte-level vocabulary.

    Takes ``doc_id`` and ``text``; other columns are ignored. The lengths of
    the ``entries`` most frequent pieces go to every worker in one broadcast
    table, whose size that parameter bounds. Pieces not in it are encoded once
    per worker and kept in a cache. No piece is shuffled, apart from each
    task's short list of leaders. A null text counts as empty and has no
    tokens. Repeated rows are counted one by one; an empty table gives no rows.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    path = vocabulary_path(tokenizer_dir, BYTE_VOCABULARY)
    texts = docs.select(F.col("text").cast("string").alias("text"), F.col("doc_id").cast("long").alias("doc_id"))
    known = piece_lengths(path)
    table = docs.sparkSession.sparkContext.broadcast(
        {piece: known.work(piece) for piece in _frequent(texts.select("text"), entries, proposals)}
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, frequent, cached = load_tokenizer(path), table.value.get, piece_lengths(path)
        for batch in batches:
            sizes, totals = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                first, *rest = pre_tokens(text)
                lengths = list(map(frequent, rest))
                total = len(tokenizer.encode(first, add_special_tokens=False).ids) if first else 0
                if None in lengths:
                    total += sum(cached[p] if n is None else n for p, n in zip(rest, lengths))
                else:
                    total += sum(lengths)
                sizes.append(len(text.encode()))
                totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    counted = texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
