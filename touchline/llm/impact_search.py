"""Exact top-k inner products over an impact-ordered, score-at-a-time index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.storage import stored

# Vectors of one index block, and queries that search it together.
BLOCK = 4096
QUERIES = 1024
# Lanes over which the candidate blocks are spread.
LANES = 48
# Impact levels of the postings, from the largest components down.
LEVELS = 4
# Sums of products below this are exact as 64-bit integers.
EXACT = 2.0**62
LONG = 2**63 - 1


def impact_segments(vectors: np.ndarray, levels: int = LEVELS) -> list[np.ndarray]:
    """The block's postings by descending quantised impact.

    A posting is one component of one vector. Segment ``i`` holds those whose
    size falls into the ``i``-th level below the largest; all others are zero.
    """
    size = np.abs(vectors)
    edges = [np.inf, *(size.max(initial=0) * 2.0 ** -np.arange(1, levels)), -1]
    return [np.where((size <= high) & (size > low), vectors, 0) for high, low in zip(edges, edges[1:])]


def exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products of whole-number vectors; one beyond a 64-bit integer becomes its limit."""
    size = np.abs(vectors).max(axis=1, initial=0)
    small = vectors.shape[1] * np.maximum(size, 1) * max(np.abs(query).max(initial=0), 1) < EXACT
    scores = np.zeros(len(vectors), np.int64)
    if small.any():
        scores[small] = vectors[small].astype(np.int64) @ query.astype(np.int64)
    factors = [int(x) for x in query.tolist()]
    for i in np.flatnonzero(~small).tolist():
        score = sum(int(x) * y for x, y in zip(vectors[i].tolist(), factors))
        scores[i] = max(-LONG - 1, min(LONG, score))
    return scores


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """Each query's ``k`` best vectors of a block: query, vector, exact score.

    Scores grow one segment at a time for all queries. What the later segments
    can still add is at most the product of the lengths of the query and of the
    vector's rest. A vector whose score and rest cannot reach the k-th surest
    score is out. Segments are read until that leaves few possible members, or
    none remain; the possible members are then scored exactly. The bound allows
    for the rounding of large scores.
    """
    segments = impact_segments(vectors)
    rest = np.sqrt(np.cumsum([(s * s).sum(axis=1) for s in reversed(segments)], axis=0))[::-1]
    lengths = np.sqrt((queries * queries).sum(axis=1))
    rounding = rest[0] * (4 * (vectors.shape[1] + len(segments)) * np.finfo(float).eps)
    scores = np.zeros((len(queries), len(vectors)))
    rank = min(k, len(ids))
    own = np.nonzero(query_ids[:, None] == ids)  # a query's own id neither counts nor sets the bound
    for i, segment in enumerate(segments):
        scores += queries @ segment.T
        left = rest[i + 1] if i + 1 < len(segments) else np.zeros(len(ids))
        slack = lengths[:, None] * (left * (1 + 1e-9) + rounding)
        least = scores - slack
        least[own] = -np.inf
        sure = np.partition(least, len(ids) - rank, axis=1)[:, len(ids) - rank]
        possible = scores + slack >= sure[:, None]
        possible[own] = False
        if possible.sum() <= 8 * rank * len(queries):
            break
    for row, query_id in enumerate(query_ids.tolist()):
        members = np.flatnonzero(possible[row])
        found = exact_scores(vectors[members], queries[row])
        for best in np.lexsort((ids[members], ~found))[:k].tolist():
            yield query_id, int(ids[members[best]]), int(found[best])


def _blocks(size: int):
    """Pack rows of (id, components) into blocks of at most ``size`` vectors, zeros filling shorter ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, size):
                part = batch.slice(first, size)
                vectors = part.column(1).to_pylist()
                width = max(map(len, vectors))
                table = np.zeros((len(vectors), width), "<f8")
                for row, vector in zip(table, vectors):
                    row[: len(vector)] = vector
                columns = [part.column(0).to_numpy().astype("<i8").tobytes()], [table.tobytes()], [width]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.int32()))], ["ids", "vectors", "width"]
                )

    return run


def _unpack(ids: bytes, vectors: bytes, width: int, common: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    table = np.frombuffer(vectors, "<f8").reshape(len(numbers), width)
    return numbers, np.ascontiguousarray(table[:, :common])


def _best(k: int):
    """The best vectors of each pair of a query block and a candidate block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, vectors, width, query_ids, queries, query_width = (batch.column(c)[i].as_py() for c in range(6))
                common = min(width, query_width)
                found = list(search_block(*_unpack(ids, vectors, width, common), *_unpack(query_ids, queries, query_width, common), k))
                columns = list(zip(*found)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` largest inner products of each query vector with all others.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Components
    become ``floor(scale * x)``. Queries are the rows whose id is divisible by
    ``every``; candidates are all rows but those with the query's own id. Ties
    go to the smaller id. Rows take no part if their id or vector is null, or if
    a component is null or not finite. A component or score beyond the range of
    a long counts as the limit of that range. A shorter vector counts as zero beyond its
    end. If an id repeats, each of its rows is a candidate; as queries, equal rows
    count once and different vectors share one ranking. An empty table gives no rows.

    Queries and candidates travel in blocks of fixed size; each block of
    queries meets each block of candidates once, and only ``k`` rows for each
    query leave a pair of blocks. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    component = F.col("embedding")
    clean = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), component.cast("array<double>").alias("embedding"))
        .where("vec_id IS NOT NULL AND embedding IS NOT NULL")
        .where(F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"))
        .withColumn("embedding", F.expr(f"transform(embedding, x -> CAST(floor({scale} * x) AS DOUBLE))"))
    )
    clean = stored(clean, "vectors")
    block = "ids binary, vectors binary, width int"
    # Each candidate block lies in one lane, each query block in all of them.
    candidates = clean.mapInArrow(_blocks(BLOCK), block).withColumn("lane", F.expr(f"pmod(hash(ids), {LANES})"))
    queries = (
        clean.where(F.col("vec_id") % every == 0).distinct()
        .mapInArrow(_blocks(QUERIES), block)
        .toDF("query_ids", "queries", "query_width")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))
    )
    paired = candidates.join(queries, "lane").drop("lane")
    best = paired.mapInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
