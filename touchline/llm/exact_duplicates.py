"""Exact duplicates by composable polynomial fingerprints and a streaming comparison."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.key_filter import KeyFilter
from touchline.llm.storage import stored

SPACES = b" \t\n\v\f\r"
PRIMES = (2**31 - 1, 2**31 - 19)
# Pairs of bases to try in turn, should two different texts ever share a fingerprint.
BASES = ((1_103_515_245, 1_566_083_941), (1_597_334_677, 1_812_433_253), (1_664_525_013, 1_203_793_651))
# A chunk's sum stays below 2**53, so that floating-point products are exact.
CHUNK = 4096
COMPARED = 1 << 16


@lru_cache(maxsize=8)
def _powers(bases: tuple[int, int]) -> np.ndarray:
    table = [[pow(base, CHUNK - 1 - i, prime) for base, prime in zip(bases, PRIMES)] for i in range(CHUNK)]
    return np.array(table, np.float64)


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int, bases: tuple[int, int]) -> tuple[int, int]:
    """The fingerprint of two stretches side by side, from those of each."""
    return tuple((a * pow(base, right_length, p) + b) % p for a, b, base, p in zip(left, right, bases, PRIMES))


def fingerprint(data: bytes, bases: tuple[int, int] = BASES[0]) -> tuple[int, int]:
    """A polynomial of the bytes modulo two primes.

    All chunks are hashed in one matrix product and then combined by shifting
    each by the length of what follows, so a long text may be hashed in any
    stretches and by any number of workers.
    """
    first = len(data) % CHUNK
    values = np.frombuffer(data, np.uint8).astype(np.float64)
    whole = tuple(int(h) % p for h, p in zip(values[:first] @ _powers(bases)[CHUNK - first :], PRIMES))
    if len(data) >= CHUNK:
        for row in values[first:].reshape(-1, CHUNK) @ _powers(bases):
            whole = combine(whole, tuple(int(h) % p for h, p in zip(row, PRIMES)), CHUNK, bases)
    return whole


def _normal(text: pa.Scalar) -> bytes:
    return (text.as_py() or "").encode().translate(None, SPACES)


def _print(data: bytes, bases: tuple[int, int]) -> int:
    high, low = fingerprint(data, bases)
    return high << 31 | low


def _fingerprints(texts: DataFrame, bases: tuple[int, int]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, sizes, prints, digests = [], [], [], []
            for text in batch.column(1):
                data = _normal(text)
                points.append(len(text.as_py() or ""))
                sizes.append(len(data))
                prints.append(_print(data, bases))
                digests.append(hashlib.sha256(data).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (points, sizes, prints)), pa.array(digests, pa.string())],
                ["doc_id", "points", "size", "print", "text_sha256"],
            )

    rows = texts.mapInArrow(run, "doc_id long, points long, size long, print long, text_sha256 string")
    return stored(rows.withColumn("row", F.monotonically_increasing_id()), "fingerprints")


def _collide(texts: DataFrame, groups: DataFrame, bases: tuple[int, int]) -> bool:
    """Whether a group of equal fingerprints holds different texts.

    The texts of possible groups stream by in chunks. Of each chunk only the
    least and the greatest version are kept, on the map side first, so a group
    of any size costs one row per task and chunk.
    """
    bitmap = texts.sparkSession.sparkContext.broadcast(KeyFilter.of(groups.where("copies > 1"), "print"))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = KeyFilter(bitmap.value)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                data = _normal(text)
                key = _print(data, bases)
                if key in wanted:
                    rows += [(key, len(data), i, data[i : i + COMPARED]) for i in range(0, len(data), COMPARED)]
            columns = list(zip(*rows)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["print", "size", "place", "chunk"])

    compared = (
        texts.mapInArrow(chunks, "print long, size long, place long, chunk binary")
        .groupBy("print", "size", "place")
        .agg(F.min("chunk").alias("least"), F.max("chunk").alias("greatest"))
    )
    return not compared.where("least != greatest").isEmpty()


def exact_duplicates(docs: DataFrame, bases: Iterable[tuple[int, int]] = BASES) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty, so it equals an empty or blank one. Of equal texts the one
    with the most code points as written stays, then the smallest ``doc_id``
    (a null id last), then the first row, so exactly one row of a group is kept
    even if ids repeat. An empty table gives no rows.

    Fingerprints form the groups. A comparison of the texts then proves them;
    should it find different texts with one fingerprint, all is done anew with
    the next bases.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space) for every row.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    for pair in bases:
        prints = _fingerprints(texts, pair)
        order = F.struct(-F.col("points"), F.col("doc_id").isNull(), "doc_id", "row")
        # Written, so that the join below deals both sides anew and may split a hot group.
        groups = stored(prints.groupBy("print", "size").agg(F.count("*").alias("copies"), F.min(order).alias("best")), "groups")
        if not _collide(texts, groups, pair):
            return prints.join(groups, ["print", "size"]).select(
                "doc_id",
                F.col("best.doc_id").alias("keep_id"),
                F.col("copies").alias("group_size"),
                (F.col("row") == F.col("best.row")).alias("kept"),
                "text_sha256",
            )
    raise ValueError("different texts share a fingerprint under every pair of bases")
