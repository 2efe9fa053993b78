"""Hard negatives for contrastive training, found through one-bit codes with proven bounds.

Each vector is turned by one fixed rotation and kept as the signs of its
components, with its length and its alignment, the cosine between the vector
and its code. The inner product of code and query comes from bit counts. The
rest of the vector is at right angles to the code, so by the Cauchy-Schwarz
inequality it can add no more than the product of both rests' lengths. That
gives an interval which surely holds the score. Only vectors whose interval
reaches the wanted range are scored, in exact integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

# Vectors that are compared with a block of anchors at a time.
BLOCK, ANCHORS = 4096, 256
# Blocks of vectors that meet the anchors in one place, on average.
LANE = 16
_BLOCK = "ids binary, labels binary, vectors binary, codes binary, sizes binary, alignments binary"
_ANCHORS = "anchor_ids binary, anchor_labels binary, anchors binary, positives binary"


@lru_cache(maxsize=2)
def rotation(width: int) -> np.ndarray:
    """A random rotation, the same on every worker."""
    turned, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((width, width)))
    return turned


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(codes, lengths, alignments)`` of the rows; a code holds a sign bit for each rotated component."""
    sizes = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    turned = vectors @ rotation(vectors.shape[1]) / np.where(sizes > 0, sizes, 1)[:, None]
    codes = np.packbits(turned > 0, axis=1).view(np.uint64)
    return codes, sizes, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def score_bounds(codes: np.ndarray, sizes: np.ndarray, alignments: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of each query with each coded vector.

    Rotated queries are rounded to eight bits, so that bit counts of the code
    with eight bit planes add up to the inner product with the code. What
    rounding may change is part of the interval.
    """
    width = queries.shape[1]
    turned = queries @ rotation(width)
    low = turned.min(axis=1, keepdims=True)
    step = np.maximum((turned.max(axis=1, keepdims=True) - low) / 255, 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint8)
    rounded = low + step * levels
    slip = np.sqrt(((turned - rounded) ** 2).sum(axis=1, keepdims=True))
    held = np.zeros((len(queries), len(codes)))
    for bit in range(8):
        plane = np.packbits(levels >> bit & 1, axis=1).view(np.uint64)
        for word in range(codes.shape[1]):
            held += np.float64(1 << bit) * np.bitwise_count(plane[:, word, None] & codes[None, :, word])
    ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    along = (2 * (low * ones + step * held) - rounded.sum(axis=1, keepdims=True)) / np.sqrt(width)
    length = np.sqrt((queries.astype(float) ** 2).sum(axis=1, keepdims=True))
    across = np.sqrt(np.maximum(length**2 - np.maximum(np.abs(along) - slip, 0) ** 2, 0))
    middle = sizes * alignments * along
    reach = sizes * (alignments * slip + np.sqrt(np.maximum(1 - alignments**2, 0)) * across + 1e-9 * length)
    return middle - reach, middle + reach


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; through floating point only where that is exact."""
    if len(query) * float(np.abs(vectors).max(initial=0)) * float(np.abs(query).max(initial=0)) < 2.0**53:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors @ query


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def nearest_of_label(block: tuple, anchors: tuple, k: int) -> Iterator[tuple[int, int, int]]:
    """Each anchor's ``k`` best other vectors of its own label: anchor, vector, score."""
    ids, labels, vectors, *coded = block
    for row, (anchor, label) in enumerate(zip(anchors[0], anchors[1])):
        same = np.flatnonzero((labels == label) & (ids != anchor))
        if len(same):
            low, high = (b[0] for b in score_bounds(*(c[same] for c in coded), anchors[2][row : row + 1]))
            surely = np.partition(low, len(low) - min(k, len(low)))[len(low) - min(k, len(low))]
            same = same[high >= surely]
            scores = exact_scores(vectors[same], anchors[2][row])
            for i in _best(ids[same], scores, k):
                yield int(anchor), int(ids[same[i]]), int(scores[i])


def negatives_in_range(block: tuple, anchors: tuple, k: int, percent: int) -> Iterator[tuple[int, int, int, int, int]]:
    """For each anchor and positive, the ``k`` best vectors of other labels in the range below the positive."""
    ids, labels, vectors, *coded = block
    lows, highs = score_bounds(*coded, anchors[2])
    for row, (anchor, label) in enumerate(zip(anchors[0], anchors[1])):
        positives = [(p, s) for p, s in anchors[3][row].tolist() if s >= 0]  # no score lies between 0.8 s and s below 0
        if not positives:
            continue
        least, most = percent / 100 * min(s for _, s in positives), max(s for _, s in positives)
        others = np.flatnonzero((labels != label) & (highs[row] >= least) & (lows[row] <= most))
        scores = exact_scores(vectors[others], anchors[2][row])
        for positive, top in positives:
            # 100 * score >= percent * top, without products that could overflow
            inside = np.flatnonzero((scores >= -(-percent * top // 100)) & (scores <= top))
            for i in inside[_best(ids[others[inside]], scores[inside], k)]:
                yield int(anchor), int(positive), int(ids[others[i]]), int(top), int(scores[i])


def _padded(lists: list, width: int) -> np.ndarray:
    table = np.zeros((len(lists), width), np.int64)
    for row, values in zip(table, lists):
        row[: len(values)] = values
    return table


def _pack(width: int, size: int, anchors: bool):
    """Rows of (id, label, vector) and maybe positives as blocks of at most ``size``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                vectors = _padded(part.column(2).to_pylist(), width)
                columns = [part.column(0).to_numpy(), part.column(1).to_numpy(), vectors]
                if anchors:
                    # Positives in a table of equal rows; a score of -1 marks a free place.
                    listed = part.column(3).to_pylist()
                    table = np.full((len(listed), max(map(len, listed)), 2), -1, np.int64)
                    for row, found in zip(table, listed):
                        row[: len(found)] = [(p["vec_id"], p["score"]) for p in found]
                    columns.append(table)
                else:
                    columns += encode(vectors)
                names = [f.split()[0] for f in (_ANCHORS if anchors else _BLOCK).split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)

    return run


def _meet(blocks: DataFrame, anchors: DataFrame, lanes: int, width: int, search: Callable, schema: str) -> DataFrame:
    """``search`` for each pair of a block of vectors and a block of anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            for i in range(batch.num_rows):
                raw = [batch.column(c)[i].as_buffer() for c in range(10)]
                ids, labels, vectors, anchor_ids, anchor_labels, queries = (np.frombuffer(raw[c], np.int64) for c in (0, 1, 2, 6, 7, 8))
                n, m = len(ids), len(anchor_ids)
                block = (ids, labels, vectors.reshape(n, width), np.frombuffer(raw[3], np.uint64).reshape(n, -1),
                         np.frombuffer(raw[4]), np.frombuffer(raw[5]))
                positives = np.frombuffer(raw[9], np.int64).reshape(m, -1, 2)
                found = list(search(block, (anchor_ids, anchor_labels, queries.reshape(m, width), positives)))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*found)) or [[]] * len(names)], names)

    dealt = blocks.withColumn("lane", F.expr(f"pmod(xxhash64(ids), {lanes})"))
    everywhere = anchors.withColumn("lane", F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")))
    return dealt.join(everywhere, "lane").drop("lane").mapInArrow(run, schema)


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """Vectors of another label that score nearly as high for an anchor as one of its positives.

    Takes ``vec_id``, ``label`` and ``embedding``; other columns are ignored.
    Components become ``floor(scale * x)`` and scores are integer inner
    products, which must fit 64 bits. Anchors are the rows whose id is divisible
    by ``every``. An anchor's positives are its best rows of the same label; for
    each, negatives are the best rows of other labels with ``percent`` to 100 %
    of the positive's score. Higher scores come first, ties by smaller id. Rows
    without an id, label or vector, or with a component that is null or not
    finite, take no part. A shorter vector counts as zero beyond its end. If an
    id repeats, each of its rows can be found, none of them by itself, and equal
    anchors count once. An empty table gives no rows.

    Anchors meet all vectors in blocks of fixed size, and only the best few rows
    of an anchor leave a block. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    clean = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       F.col("embedding").cast("array<double>").alias("embedding"))
        .dropna()
        .where(F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"))
        .withColumn("embedding", F.expr(f"transform(embedding, x -> CAST(floor({scale} * x) AS BIGINT))"))
    )
    clean = stored(clean, "vectors")
    rows, widest = clean.agg(F.count("*"), F.max(F.size("embedding"))).first()
    width = 64 * max(1, -(-(widest or 1) // 64))
    lanes = max(8, rows // (BLOCK * LANE))
    blocks = stored(clean.mapInArrow(_pack(width, BLOCK, False), _BLOCK), "vector-blocks")
    anchors = clean.where(F.col("vec_id") % every == 0).distinct()

    none_yet = anchors.withColumn("found", F.expr("array(named_struct('vec_id', -1L, 'score', -1L))"))
    near = _meet(
        blocks, none_yet.mapInArrow(_pack(width, ANCHORS, True), _ANCHORS), lanes, width,
        lambda block, some: nearest_of_label(block, some, positives), "anchor_id long, vec_id long, score long",
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= positives)
    near = near.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
    known = anchors.join(near, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "embedding", "found")

    found = _meet(
        blocks, known.mapInArrow(_pack(width, ANCHORS, True), _ANCHORS), lanes, width,
        lambda block, some: negatives_in_range(block, some, negatives, percent),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", F.col("rank"), "negative_id", "positive_score", "negative_score")
