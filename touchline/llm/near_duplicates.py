"""Near duplicates by SetSketch registers: banded, estimated by likelihood, then proven."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.key_filter import KeyFilter
from touchline.llm.linking import BLOCK, pack_set, similar_groups
from touchline.llm.shingles import mix, set_key, shingle_sets
from touchline.llm.storage import stored

# A pair at similarity 0.85 shares no band with a chance below 1 in a million.
BANDS, ROWS = 24, 5
REGISTERS = BANDS * ROWS
# Ratio of neighbouring register values, and their largest one.
STEP, TOP = 1.001, 2**16 - 1
# A pair is compared exactly unless its estimate lies this far below the threshold: six standard errors.
MARGIN = 0.2

_RNG = np.random.default_rng(7)
_FLIP = _RNG.integers(0, 1 << 32, (REGISTERS, 1), np.uint32)
_SCALE = _RNG.integers(0, 1 << 32, (REGISTERS, 1), np.uint32) | np.uint32(1)
_BAND = _RNG.integers(1, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)
# Exponentially spaced limits of the register values, in units of the smallest hash.
_LIMITS = -np.expm1(-np.float64(STEP) ** -np.arange(TOP, -1, -1.0)) * 2.0**32


def registers(hashes: np.ndarray) -> np.ndarray:
    """The sketch of a set: for each register the truncated logarithm of its least hash.

    Sketches merge: the registers of a union are the greater of both sides'.
    """
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    for first in range(0, len(high), 1024):
        drawn = high[first : first + 1024] ^ _FLIP
        drawn *= _SCALE
        np.minimum(least, drawn.min(axis=1), out=least)
    return (TOP - np.searchsorted(_LIMITS, least + 0.5)).clip(0, TOP).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One long for each band of registers."""
    sums = (mix(sketch.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _BAND).sum(axis=1, dtype=np.uint64)
    return mix(sums).astype(np.int64)


def likelihood_estimate(many: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """The most likely similarity of one sketched set to each of many.

    Sizes are known, so the similarity J alone decides how often a register of
    one side is greater, or both are equal. The likelihood of the counts is
    concave in J; it is taken at 64 values between 0 and the most that the
    sizes allow.
    """
    greater, less = (many > one).sum(axis=1), (many < one).sum(axis=1)
    equal = len(one) - greater - less
    u = sizes / (sizes + size)
    v = 1 - u
    most = np.minimum(u / v, v / u)
    trial = most[:, None] * np.linspace(0, 1, 64)
    chance = [-np.log1p(-x.clip(1e-9, 1) * (STEP - 1) / STEP) / np.log(STEP) for x in (u[:, None] - v[:, None] * trial, v[:, None] - u[:, None] * trial)]
    same = (1 - chance[0] - chance[1]).clip(1e-9, 1)
    score = greater[:, None] * np.log(chance[0]) + less[:, None] * np.log(chance[1]) + equal[:, None] * np.log(same)
    return trial[np.arange(len(trial)), score.argmax(axis=1)]


def _likely(floor: float, many: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    return likelihood_estimate(many, one, sizes, size) >= floor


# Bytes of sets that a worker gathers before it sends them on.
SENT_BYTES = 4 << 20


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands = [], [], []
            for hashes in shingle_sets(batch.column(1), words):
                sizes.append(len(hashes))
                keys.append(set_key(hashes))
                bands.append(band_keys(registers(hashes)) if len(hashes) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*keys))]
            if sizes:
                yield pa.RecordBatch.from_arrays([*columns, pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n", "h1", "h2", "keys"])

    return run


def _load_sets(texts: DataFrame, classes: DataFrame, words: int, wanted: DataFrame) -> DataFrame:
    """The whole sets of the wanted classes, from a second reading of the texts."""
    chosen = classes.join(wanted, "node").select("node", "n", "h1", "h2")
    bitmap = texts.sparkSession.sparkContext.broadcast(KeyFilter.of(chosen, "h1"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely, seen = KeyFilter(bitmap.value), set()
        for batch in batches:
            rows, size = [], 0
            for hashes in shingle_sets(batch.column(1), words):
                key = (len(hashes), *set_key(hashes))
                if len(hashes) and key[1] in likely and key not in seen:
                    seen.add(key)
                    rows.append((*key, pack_set(registers(hashes), hashes)))
                    size += hashes.nbytes
                    if size > SENT_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["n", "h1", "h2", "packed"])

    sets = texts.mapInArrow(run, "n long, h1 long, h2 long, packed binary")
    return sets.join(chosen, ["n", "h1", "h2"]).groupBy("node").agg(F.first("packed").alias("packed"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group documents linked by similar sets of word shingles.

    Takes ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked if the Jaccard similarity of their distinct ``words``-word shingles
    is ``percent`` or more; A-Z count as lower case and only ASCII white space
    separates words. A text with fewer words has them all as its one shingle. A
    null, empty or blank text has no set and is linked with nothing. Equal sets
    are one node from the start, so copies cost nothing further. Links are
    confirmed on the full sets. An empty table gives no rows.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` reachable over links) and ``kept`` for every row. Rows with the
    same ``doc_id`` and equal sets are all kept or all dropped. A null
    ``doc_id`` reaches others as usual but names a group only if all are null.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = texts.mapInArrow(_sketches(words), "doc_id long, n long, h1 long, h2 long, keys array<long>")
    rows = stored(sketched.withColumn("row", F.monotonically_increasing_id()), "sketches")
    same = ["n", "h1", "h2"]
    classes = stored(rows.where("n > 0").groupBy(*same).agg(F.min("row").alias("node"), F.min("doc_id").alias("first_id")), "classes")
    keyed = rows.join(classes.select("node"), F.col("row") == F.col("node")).select("node", "keys")

    load = partial(_load_sets, texts, classes, words)
    roots = similar_groups(keyed, load, REGISTERS, percent, partial(_likely, percent / 100 - MARGIN), block)
    grouped = classes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select(*same, "component_id")
    component = F.coalesce("component_id", "doc_id")
    return rows.join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
