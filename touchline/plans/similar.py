"""Players with the most similar season rates.

Rates are standardised and each player becomes a point in as many dimensions
as there are rates. Space is split into cells of a few thousand points. A
player's own cell gives a first set of neighbours; another cell is searched
only if its nearest edge is closer than the worst of these, less the allowed
error. So most pairs of distant players are never compared, and no task holds
more than one cell and its visitors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEASON_RATES = [
    "off_ball_runs_per_30_tip", "runs_in_behind_per_30_tip", "dangerous_runs_per_30_tip", "passing_options_per_30_tip",
    "dangerous_options_per_30_tip", "engagements_per_30_otip", "counter_press_per_30_otip",
]

# Points that a cell should hold; with more than CELLS times as many points, cells grow.
CELL_POINTS = 2048
CELLS = 4096
# Points from which the borders of the cells are worked out.
SAMPLE = 65_536
# Neighbouring cells whose visitors to another cell are handled together.
VISITING_CELLS = 8


def similar_players(seasons: DataFrame, neighbours: int = 5, error: float = 0.04, cell_points: int = CELL_POINTS) -> DataFrame:
    """``(player_id, rank, similar_player_id, distance)``: each player's nearest others by season rates.

    Players need over 45 minutes and every rate. Distances are Euclidean over
    standardised rates; one that is equal for all players adds nothing. At each
    rank the distance is at most ``1 + error`` times the true one. Players with
    equal rates are at distance 0 of each other.
    """
    rated = seasons.where("player_id IS NOT NULL AND minutes_played > 45").dropna(subset=SEASON_RATES)
    rated = rated.select("player_id", *SEASON_RATES).checkpoint()
    axes = [f"v{i}" for i in range(len(SEASON_RATES))]
    points = _standardised(rated, axes).checkpoint()

    # Players with equal rates share a point, so that no crowd of them has to fit into one cell.
    order = Window.partitionBy(*axes).orderBy("player_id")
    sharing = (
        points.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= neighbours + 1)
        .groupBy(*axes).agg(F.sort_array(F.collect_list("player_id")).alias("players"))
        .select(F.col("players")[0].alias("point"), "players", *axes).checkpoint()
    )
    near = _nearest_points(sharing.select("point", *axes), axes, neighbours, error, cell_points)

    others = near.join(sharing.select(F.col("point").alias("other"), "players"), "other")
    own = sharing.select("point", F.lit(0.0).alias("distance"), "players")
    offered = own.unionByName(others.select("point", "distance", "players")).groupBy("point").agg(
        F.sort_array(F.collect_list(F.struct("distance", "players"))).alias("near"))
    offered = offered.join(sharing.select("point", *axes), "point")
    listed = F.expr(
        "slice(filter(flatten(transform(near, n -> transform(n.players, p -> named_struct('id', p, 'distance', n.distance)))), "
        f"x -> x.id != player_id), 1, {neighbours})"
    )
    found = points.join(offered, axes).select("player_id", F.posexplode(listed).alias("_place", "_other"))
    return found.select(
        "player_id", (F.col("_place") + 1).cast("bigint").alias("rank"), F.col("_other.id").alias("similar_player_id"),
        F.col("_other.distance").alias("distance"),
    )


def _standardised(rated: DataFrame, axes: Sequence[str]) -> DataFrame:
    measures = [f(c).alias(f"{n}_{c}") for c in SEASON_RATES
                for n, f in (("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max))]
    of = rated.agg(*measures).first()
    columns = []
    for axis, rate in zip(axes, SEASON_RATES):
        if of[f"least_{rate}"] == of[f"most_{rate}"]:
            columns.append(F.lit(0.0).alias(axis))
        else:
            columns.append(((F.col(rate) - of[f"mean_{rate}"]) / of[f"spread_{rate}"]).alias(axis))
    return rated.select("player_id", *columns)


def cell_borders(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree of halvings, each across the widest axis at the median: ``(axis, border)`` of node 1 and its descendants."""
    axis, border = np.zeros(1 << levels, dtype=np.int64), np.zeros(1 << levels)
    held = {1: sample}
    for node in range(1, 1 << levels):
        points = held.pop(node)
        if len(points):
            axis[node] = np.argmax(points.max(axis=0) - points.min(axis=0))
            border[node] = np.median(points[:, axis[node]])
        above = points[:, axis[node]] > border[node]
        held[2 * node], held[2 * node + 1] = points[~above], points[above]
    return axis, border


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def _nearest_points(points: DataFrame, axes: Sequence[str], k: int, error: float, cell_points: int) -> DataFrame:
    """``(point, other, distance)``: the ``k`` nearest other points of each, within ``error``."""
    levels = min(int(np.ceil(np.log2(max(1.0, points.count() / cell_points)))), int(np.log2(CELLS)))
    sample = points.orderBy(F.xxhash64(*axes)).limit(SAMPLE).select(*axes).toPandas().to_numpy(dtype=float)
    axis, border = cell_borders(sample.reshape(-1, len(axes)), levels)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at, node = batch[axes].to_numpy(dtype=float), np.ones(len(batch), dtype=np.int64)
            for _ in range(levels):
                node = 2 * node + (at[np.arange(len(at)), axis[node]] > border[node])
            yield batch.assign(cell=node - (1 << levels))

    columns = ", ".join(f"{a} double" for a in axes)
    placed = points.mapInPandas(place, f"point long, {columns}, cell long").checkpoint()
    edges = placed.groupBy("cell").agg(*[F.min(a).alias(f"lo_{a}") for a in axes], *[F.max(a).alias(f"hi_{a}") for a in axes])
    edges = edges.orderBy("cell").toPandas()
    low, high = (edges[[f"{side}_{a}" for a in axes]].to_numpy(dtype=float) for side in ("lo", "hi"))
    cells = edges["cell"].to_numpy()

    def visits(members: pd.DataFrame) -> pd.DataFrame:
        at, home, parts = members[axes].to_numpy(dtype=float), members["cell"].iloc[0], []
        for start in range(0, len(at), 256):
            block = at[start:start + 256]
            apart = _distances(block, at)
            apart[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
            worst = np.partition(apart, k - 1, axis=1)[:, k - 1] if len(at) > k else np.full(len(block), np.inf)
            outside = np.maximum(np.maximum(low - block[:, None, :], block[:, None, :] - high), 0.0)
            close = np.sqrt((outside**2).sum(axis=2)) * (1 + error) < worst[:, None]
            close |= cells == home
            who, where = np.nonzero(close)
            parts.append(members.iloc[start + who][["point", *axes]].assign(cell=cells[where], origin=home // VISITING_CELLS))
        return pd.concat(parts)

    def meet(members: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        there, ids, parts = members[axes].to_numpy(dtype=float), members["point"].to_numpy(), []
        for start in range(0, len(visitors), 256):
            block = visitors.iloc[start:start + 256]
            own = block["point"].to_numpy()
            apart = _distances(block[axes].to_numpy(dtype=float), there)
            apart[own[:, None] == ids[None, :]] = np.inf
            nearest = np.argsort(apart, axis=1, kind="stable")[:, :k]
            found = np.take_along_axis(apart, nearest, axis=1)
            part = pd.DataFrame({"point": np.repeat(own, nearest.shape[1]), "other": ids[nearest].ravel(), "distance": found.ravel()})
            parts.append(part[np.isfinite(part["distance"])])
        return pd.concat(parts) if parts else pd.DataFrame({"point": [], "other": [], "distance": []})

    visitors = placed.groupBy("cell").applyInPandas(visits, f"point long, {columns}, cell long, origin long")
    origins = int(cells.max(initial=0)) // VISITING_CELLS
    hosts = placed.withColumn("origin", F.explode(F.expr(f"sequence(0L, {origins}L)")))
    met = hosts.groupBy("cell", "origin").cogroup(visitors.groupBy("cell", "origin")).applyInPandas(
        meet, "point long, other long, distance double")
    nearest = Window.partitionBy("point").orderBy("distance", "other")
    return met.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k).drop("_n")
