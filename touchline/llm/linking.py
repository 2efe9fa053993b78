"""Finding all groups of similar sets: candidates from shared keys, exact proof, components.

Sets that share a key are candidates. Each candidate belongs to a home, named
by the smallest candidate it shares a key with, and homes are cut into blocks
of bounded size. A block is compared as a whole in memory, and so is every
candidate from elsewhere that shares a key with one of its members. Only links
that connect something new leave a block, so a family of a million near copies
yields a million links and not their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

# Members of a block, and visitors that meet it in one task.
BLOCK = 512
# Up to so many sets are compared one by one, without a common vocabulary.
FEW = 8

Estimate = Callable[[np.ndarray, np.ndarray, np.ndarray, int], np.ndarray]
Opened = Callable[[list[bytes]], list[bytes]]


def pack_set(registers: np.ndarray, hashes: np.ndarray) -> bytes:
    """A set with its sketch, as it travels to its block."""
    return registers.astype("<u2").tobytes() + hashes.astype("<u8").tobytes()


class _Groups:
    """Union-find over the places in a block."""

    def __init__(self, n: int):
        self.top = np.arange(n)

    def join(self, one: int, others: np.ndarray) -> None:
        tops = np.unique(self.top[np.append(others, one)])
        self.top[np.isin(self.top, tops)] = tops[0]


def _links_of_few(
    nodes: list[int], registers: np.ndarray, sets: list[np.ndarray], members: int, among: bool, percent: int, estimate: Estimate
) -> list[tuple[int, int]]:
    links = []
    for i in range(0 if among else members, len(nodes)):
        for j in range(min(i, members)):
            low, high = sorted((len(sets[i]), len(sets[j])))
            if 100 * low < percent * high or not estimate(registers[j : j + 1], registers[i], np.array([len(sets[j])]), len(sets[i]))[0]:
                continue
            both = np.sort(np.concatenate([sets[i], sets[j]]))
            common = np.count_nonzero(both[1:] == both[:-1])
            if nodes[i] != nodes[j] and 100 * common >= percent * (low + high - common):
                links.append((max(nodes[i], nodes[j]), min(nodes[i], nodes[j])))
    return links


def block_links(
    nodes: list[int], packed: list[bytes], members: int, among: bool, width: int, percent: int, estimate: Estimate
) -> list[tuple[int, int]]:
    """Links that span the similar sets of one block and its visitors.

    The first ``members`` sets are the block. Visitors are compared with them;
    members with each other only if ``among``. The sketches decide which sets
    may be similar enough; exact intersections decide which are.
    """
    registers = np.frombuffer(b"".join([p[: 2 * width] for p in packed]), "<u2").reshape(-1, width)
    sets = [np.frombuffer(p, "<u8", offset=2 * width) for p in packed]
    if len(nodes) <= FEW:
        return _links_of_few(nodes, registers, sets, members, among, percent, estimate)
    sizes = np.array([len(s) for s in sets])
    vocabulary, places = np.unique(np.concatenate(sets[:members]), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes[:members])[:-1]])
    groups, mark = _Groups(len(nodes)), np.zeros(len(vocabulary) + 1, np.int32)
    for i in range(0 if among else members, len(nodes)):
        others = min(i, members)
        likely = estimate(registers[:others], registers[i], sizes[:others], sizes[i])
        likely &= groups.top[:others] != groups.top[i]
        if not likely.any():
            continue
        if i < members:
            own = places[starts[i] : starts[i] + sizes[i]]
        else:
            own = np.searchsorted(vocabulary, sets[i])
            own = own[vocabulary[np.minimum(own, len(vocabulary) - 1)] == sets[i]]
        mark[own] = 1
        common = np.add.reduceat(mark[places], starts)[:others]
        mark[own] = 0
        linked = np.flatnonzero(100 * common >= percent * (sizes[:others] + sizes[i] - common))
        if len(linked):
            groups.join(i, linked)
    order = np.argsort(nodes, kind="stable")
    first = {}
    for i in order.tolist():
        first.setdefault(int(groups.top[i]), nodes[i])
    links = [(node, first[int(top)]) for node, top in zip(nodes, groups.top)]
    return [(a, b) for a, b in links if a != b]


def _compare(width: int, percent: int, estimate: Estimate, opened: Opened | None):
    """Streams sorted rows and compares one block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, nodes, packed, members = None, [], [], 0

        def links() -> list[tuple[int, int]]:
            if len(nodes) < 2 or not members:
                return []
            return block_links(nodes, packed, members, block[2] == 0, width, percent, estimate)

        for batch in batches:
            found = []
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(5))))
            sets = batch.column(5).to_pylist()
            for (home, part, turn, visits, node), data in zip(keys, opened(sets) if opened else sets):
                if (home, part, turn) != block:
                    found += links()
                    block, nodes, packed, members = (home, part, turn), [], [], 0
                nodes.append(node)
                packed.append(data)
                members += not visits
            yield _pairs(found)
        yield _pairs(links())

    return run


def _pairs(links: list[tuple[int, int]]) -> pa.RecordBatch:
    columns = list(zip(*links)) or [[], []]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node`` and ``root``.

    Every round takes the best root among a node's neighbours and then that
    root's own root, so the number of rounds grows with the logarithm of the
    longest chain. Each round is a written table.
    """
    # Both directions come from one reading, as the links may be dear to find.
    both = links.select(F.explode(F.expr("array(struct(a, b), struct(b AS a, a AS b))")).alias("e")).select("e.*")
    edges = stored(both.distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("root")), "labels")
    while True:
        roots = labels.select(F.col("node").alias("at"), F.col("root").alias("next"))
        best = edges.join(roots, F.col("b") == F.col("at")).groupBy("a").agg(F.min("next").alias("best"))
        step = labels.join(best, F.col("node") == F.col("a")).select("node", "root", F.least("root", "best").alias("near"))
        moved = step.join(roots, F.col("near") == F.col("at")).select(
            "node", F.least("near", "next").alias("root"), (F.least("near", "next") < F.col("root")).alias("moved")
        )
        after = stored(moved, "labels")
        labels = after.select("node", "root")
        if after.where("moved").isEmpty():
            return labels


def similar_groups(
    keyed: DataFrame,
    load: Callable[[DataFrame], DataFrame],
    width: int,
    percent: int,
    estimate: Estimate,
    block: int = BLOCK,
    opened: Opened | None = None,
) -> DataFrame:
    """Components of the links between sets whose similarity is ``percent`` or more.

    ``keyed`` has ``node`` and ``keys`` for every distinct set; ``load`` gives
    ``node`` and ``packed`` for the candidates it is handed, once each; others
    may come too. What is loaded may travel in a shorter form, which ``opened``
    turns into packed sets before they are compared. Returns ``node`` and ``root`` for every set with a link.
    """
    rows = keyed.select("node", F.explode("keys").alias("key"))
    shared_keys = rows.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    shared = stored(rows.join(shared_keys, "key").select("node", "key", "first"), "shared-keys")

    homes = shared.groupBy("node").agg(F.min("first").alias("home"))
    counts = homes.groupBy("home").agg(F.count("*").alias("n"))
    homes = stored(
        homes.join(counts, "home").select("node", "home", F.expr(f"pmod(hash(node), n DIV {block} + 1)").alias("part")), "homes"
    )
    # Blocks other than its own where a candidate shares a key with a member.
    met = shared.join(homes, "node").select("key", "home", "part").distinct()
    own = homes.select("node", F.col("home").alias("own_home"), F.col("part").alias("own_part"))
    visits = (
        shared.select("node", "key").join(met, "key").select("node", "home", "part").distinct()
        .join(own, "node").where("home != own_home OR part != own_part").select("node", "home", "part")
    )
    visits = stored(visits, "visits")
    turns = visits.groupBy("home", "part").agg((F.expr(f"count(*) DIV {block}") + 1).alias("turns"))

    at_home = homes.join(turns, ["home", "part"], "left").select(
        "home", "part", F.explode(F.expr("sequence(0L, coalesce(turns, 0L))")).alias("turn"), F.lit(0).alias("visits"), "node"
    )
    visiting = visits.join(turns, ["home", "part"]).select(
        "home", "part", F.expr("1 + pmod(hash(node), turns)").alias("turn"), F.lit(1).alias("visits"), "node"
    )
    # Places are small, so they are settled first and each set is moved to all of its blocks at once.
    places = at_home.union(visiting)
    placed = load(homes.select("node")).join(places, "node").select(*places.columns, "packed")
    dealt = placed.repartition("home", "part", "turn").sortWithinPartitions("home", "part", "turn", "visits")
    return components(dealt.mapInArrow(_compare(width, percent, estimate, opened), "a long, b long"))
