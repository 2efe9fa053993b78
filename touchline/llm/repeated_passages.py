"""Passages that repeat across documents: MinHash banding of paragraphs and exact proof."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.key_filter import KeyFilter
from touchline.llm.linking import similar_groups
from touchline.llm.shingles import mix, runs_of_words, shingle_sets, text_blocks, word_hashes
from touchline.llm.storage import discard, shuffles_freed, store_and_locate, stored

WORDS = 5
# A word starts a new paragraph if its hash is the least among so many on either side.
REACH = 6
# Paragraphs at similarity 0.8 share a band with a chance of 98 %, equal ones always.
BANDS, ROWS = 4, 2
# Slots of the bitmap of shared keys: 8 MB.
SLOTS = 1 << 26

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_FLIP = np.random.default_rng(17).integers(1, 1 << 63, BANDS * ROWS, np.uint64)


def paragraph_starts(words: np.ndarray, texts: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """Which words start a paragraph.

    Line breaks always do. Within a line the words themselves decide: a pair
    of words whose hash is the least nearby. So a passage is cut alike
    wherever it stands, even in the middle of another text's line.
    ``texts`` numbers the text of each word; texts do not affect each other.
    """
    place = np.arange(len(words)) + (texts + 1) * REACH
    spread = np.full((place[-1] + REACH + 2) if len(place) else 0, _NONE)
    spread[place] = words
    pairs = mix(spread[:-1] + mix(spread[1:]))
    pairs[spread[:-1] == _NONE] = _NONE
    here, least = pairs[place], np.ones(len(words), bool)
    for step in range(1, REACH + 1):
        least &= (here < pairs[place - step]) & (here <= pairs[np.minimum(place + step, len(pairs) - 1)])
    return least | lines


def _paragraphs(column: pa.Array) -> Iterator[tuple]:
    """Blocks of texts: number of the first, and for all their paragraphs text, first and last word, and hashes.

    Each block comes once cut at lines and words, and once at lines only, for
    near copies whose changed words fall into short pieces. ``new`` marks the
    paragraphs that did not come before: those lines that were cut further.
    """
    for first, data, offsets in text_blocks(column):
        words, bounds, at = word_hashes(data, offsets)
        if not len(words):
            continue
        texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        breaks = np.cumsum(data == 10)
        lines = np.ones(len(words), bool)
        lines[1:] = (breaks[at[1:]] != breaks[at[:-1]]) | (texts[1:] != texts[:-1])
        cuts = paragraph_starts(words, texts, lines)
        runs = np.append(runs_of_words(words, WORDS), np.zeros(min(WORDS - 1, len(words)), np.uint64))[: len(words)]
        whole_lines = np.flatnonzero(lines)
        for whole, starts in (False, np.flatnonzero(cuts)), (True, whole_lines):
            new = np.add.reduceat(cuts.astype(np.int64), whole_lines) > 1 if whole else np.ones(len(starts), bool)
            if not new.any():
                continue
            ends = np.append(starts[1:], len(words))
            # Shingles that stay within their paragraph; a short one is its own only shingle.
            hashes, inside = runs.copy(), np.arange(len(words)) + WORDS <= np.repeat(ends, ends - starts)
            short = ends - starts < WORDS
            sums = mix(np.add.reduceat(words * (np.arange(len(words)) - np.repeat(starts, ends - starts) + 1).astype(np.uint64), starts))
            hashes[starts[short]], inside[starts[short]] = sums[short], True
            yield first, data, offsets, at, bounds, np.flatnonzero(cuts), texts[starts], whole, new, starts, ends, hashes, inside


def _registers(hashes: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash registers of each paragraph."""
    least = [np.minimum.reduceat(np.where(inside, mix(hashes ^ flip), _NONE), starts) for flip in _FLIP]
    return np.stack(least, axis=1)


def _band_keys(registers: np.ndarray) -> np.ndarray:
    bands = registers.reshape(len(registers), BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :] + np.uint64(1)
    for row in range(ROWS):
        keys = mix(keys + bands[:, :, row])
    return keys.astype(np.int64)


def _identities(hashes: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Three sums that are equal for equal paragraphs, and one hash of them."""
    sums = [np.add.reduceat(np.where(inside, x, 0).astype(np.uint64), starts) for x in (inside, hashes, mix(hashes + np.uint64(1)))]
    return sums, mix(sums[0] + mix(sums[1] + mix(sums[2])))


def _may_differ(n: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of up to ``n`` shingles can be similar to a set other than themselves: one shingle more must not be too much."""
    n = n.astype(np.int64)
    return 100 * n >= percent * (n + 1)


def _keys(percent: int):
    """Keys with a mark; a key that comes with different marks is worth a look.

    The key of a band is marked with the paragraph's identity, as equal
    paragraphs need no comparison. The identity is itself a key, marked with
    the text, as copies within one text are no repetition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(2).to_numpy()
            for first, *_, texts, _, new, starts, _, hashes, inside in _paragraphs(batch.column(1)):
                (n, *_), identity = _identities(hashes, inside, starts)
                large = new & _may_differ(n, percent)
                keys = np.append(_band_keys(_registers(hashes, inside, starts))[large].ravel(), identity[new].astype(np.int64))
                marks = np.append(np.repeat(identity[large].astype(np.int64), BANDS), ids[first + texts[new]])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(marks)], ["key", "mark"])

    return run


_FOUND = {
    "doc_id": "long", "text_id": "long", "whole": "boolean", "first_word": "long", "start": "long", "end": "long", "n_words": "long",
    "n": "long", "h1": "long", "h2": "long", "keys": "array<long>", "packed": "binary",
}


def _surroundings(data: np.ndarray, at: np.ndarray, cuts: np.ndarray, starts: np.ndarray, ends: np.ndarray, lows: np.ndarray, highs: np.ndarray, stops: np.ndarray) -> list[list[bytes]]:
    """The words before and after each paragraph, as far as copies can agree without being cut alike.

    That is the neighbouring paragraph and the words that set its far end.
    ``lows`` and ``highs`` are the first and last word of the text, ``stops`` its last byte.
    """
    raw, at, margin = data.tobytes(), np.append(at, len(data)), REACH + 2
    back = np.maximum(cuts[np.maximum(np.searchsorted(cuts, starts) - 1, 0)] - margin, lows)
    far = np.minimum(np.append(cuts, at.size - 1)[np.searchsorted(cuts, ends, "right")] + margin, highs)
    spans = (at[back], at[starts]), (np.minimum(at[ends], stops), np.minimum(at[np.maximum(far, ends)], stops))
    return [[raw[a:b] for a, b in zip(low.tolist(), high.tolist())] for low, high in spans]


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words before and after the listed paragraphs of each text."""
    for batch in batches:
        for first, data, offsets, at, bounds, cuts, _, whole, *_ in _paragraphs(batch.column(0)):
            if whole:
                continue
            listed = batch.column(1).slice(first, len(bounds) - 1)
            own = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy())
            rows, starts, ends = (x.to_numpy() for x in listed.flatten().flatten())
            starts, ends = bounds[own] + starts, bounds[own] + ends
            around = _surroundings(data, at, cuts, starts, ends, bounds[own], bounds[own + 1], offsets[own + 1])
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(x, pa.binary()) for x in around)], ["row", "before", "after"])


def _set_sizes(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many distinct hashes each of several sets has, which lie one after another."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    own = mix(hashes + mix(owner.astype(np.uint64)))
    order = np.sort(own)
    repeated, extra = np.unique(order[1:][order[1:] == order[:-1]], return_counts=True)
    if not len(repeated):
        return lengths
    place = np.minimum(np.searchsorted(repeated, own), len(repeated) - 1)
    at = np.flatnonzero(repeated[place] == own)
    owners = np.empty(len(repeated), np.int64)
    owners[place[at]] = owner[at]
    return lengths - np.bincount(owners, extra, len(lengths)).astype(np.int64)


def _sized(keys: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each row of keys, keys that only sets of about the same size have in common.

    Sizes are cut into classes, each so wide that similar sets lie in the same
    or in neighbouring ones; a set has keys for its own class and the next.
    """
    width = np.log(100 / percent) * (1 + 1e-9)  # a little wider, so that rounding parts no sets
    own = (np.log(sizes) / width).astype(np.uint64)[:, None]
    return np.concatenate([mix(keys.astype(np.uint64) + near) for near in (own, own + np.uint64(1))], axis=1).astype(np.int64)


def _candidates(bitmap, percent: int):
    """Paragraphs that may equal or resemble one elsewhere, with their places.

    Equal paragraphs have equal ``n``, ``h1`` and ``h2``. The first of them in
    a task also brings the keys it may share with different ones, its sketch
    and its words, which take less room than its set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, seen = KeyFilter(bitmap.value), set()
        for batch in batches:
            for first, data, offsets, at, bounds, _, texts, whole, new, starts, ends, hashes, inside in _paragraphs(batch.column(1)):
                registers = _registers(hashes, inside, starts)
                keys = _band_keys(registers)
                sums, identity = _identities(hashes, inside, starts)
                shared = bits.has(keys) & _may_differ(sums[0], percent)[:, None]
                chosen = np.flatnonzero(new & (shared.any(axis=1) | bits.has(identity.astype(np.int64))))
                points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                base = points[offsets[texts]]
                stops = np.minimum(np.append(at, len(data))[ends], offsets[texts + 1])
                same = [x[chosen].astype(np.int64) for x in sums]
                packed, bringing, raw = [None] * len(chosen), [], data.tobytes()
                sketches, low, high = registers.astype("<u2"), at[starts].tolist(), stops.tolist()
                near = np.flatnonzero(shared[chosen].any(axis=1))
                for place, key in zip(near.tolist(), zip(*(x[near].tolist() for x in same))):
                    if key not in seen:
                        seen.add(key)
                        i = chosen[place]
                        bringing.append(place)
                        packed[place] = sketches[i].tobytes() + raw[low[i] : high[i]]
                new_keys = np.zeros(len(chosen) + 1, np.int32)
                values = np.empty(0, np.int64)
                if bringing:
                    bring = np.zeros(len(starts), bool)
                    bring[chosen[bringing]] = True
                    sizes = _set_sizes(hashes[inside & np.repeat(bring, ends - starts)], sums[0][bring].astype(np.int64))
                    wanted = np.tile(shared[bring], 2)
                    values = _sized(keys[bring], sizes, percent)[wanted]
                    new_keys[np.array(bringing) + 1] = wanted.sum(axis=1)
                new_keys = pa.ListArray.from_arrays(pa.array(np.cumsum(new_keys, dtype=np.int32)), pa.array(values))
                text = pa.array(first + texts[chosen])
                places = (points[at[starts]] - base)[chosen], (points[stops] - base)[chosen], (ends - starts)[chosen]
                arrays = [batch.column(0).take(text), batch.column(2).take(text), *(pa.array(x) for x in (np.full(len(chosen), whole), (starts - bounds[texts])[chosen], *places, *same))]
                yield pa.RecordBatch.from_arrays([*arrays, new_keys, pa.array(packed, pa.binary())], list(_FOUND))

    return run


def _with_sets(packed: list[bytes]) -> list[bytes]:
    """Each sketch with the set of the words that travelled with it."""
    width = 2 * BANDS * ROWS
    sets = shingle_sets(pa.array([p[width:] for p in packed], pa.binary()), WORDS)
    return [p[:width] + hashes.astype("<u8").tobytes() for p, hashes in zip(packed, sets)]


def _share_a_band(many: np.ndarray, one: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    return (many == one).sum(axis=1) >= ROWS


def _agreements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many words next to a paragraph agree with an earlier copy, or for the copy that stays with a later one.

    Rows come sorted by group, side and nearest word, then in the order of the
    copies. The surroundings of all earlier copies form a tree of words.
    """
    names, key, tree, stays, most = ["row", "after", "words", "points"], None, {}, None, 0

    def extent(row: int, after: bool, covered: int, context: bytes, words: int) -> list[tuple]:
        if words <= covered:
            return []
        if after:
            rest = context.split(None, words)[words:]
            added = context[: len(context) - len(rest[0])] if rest else context
        else:
            rest = context.rsplit(None, words)[:-words]
            added = context[len(rest[0]) :].lstrip() if rest else context
        return [(row, after, words, len(added.decode()))]

    def table(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.bool_(), pa.int64(), pa.int64()))], names)

    for batch in batches:
        found = []
        for group, after, near, row, kept, covered, context in zip(*(c.to_pylist() for c in batch.columns)):
            if (group, after, near) != key:
                found += extent(*stays[:4], most) if stays else []
                key, tree, stays, most = (group, after, near), {}, None, 0
            words = context.lower().split()
            if not after:
                words.reverse()
            node, agree = tree, 0
            while agree < len(words) and words[agree] in node:
                node, agree = node[words[agree]], agree + 1
            for word in words[agree:]:
                node = node.setdefault(word, {})
            if kept:
                stays = row, after, covered, context, words
                continue
            found += extent(row, after, covered, context, agree)
            while stays and most < min(len(words), len(stays[4])) and words[: most + 1] == stays[4][: most + 1]:
                most += 1
        yield table(found)
    yield table(extent(*stays[:4], most) if stays else [])


def _extended(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Paragraphs moved out to where their copies stop agreeing, if that is beyond their passage.

    The words around them are read from ``texts`` only here, for paragraphs known to repeat.
    """
    rows = rows.withColumns({
        "covered_before": F.col("first_word") - F.col("passage_start"), "covered_after": F.col("passage_end") - F.col("last_word"),
    }).drop("passage_start", "passage_end")
    nearest = {"before": r"regexp_extract(reverse(lower(before)), '^\\s*(\\S+)', 1)", "after": r"regexp_extract(after, '^\\S+', 0)"}
    listed = rows.groupBy("text_id").agg(F.collect_list(F.struct("row", "first_word", "last_word")).alias("paragraphs"))
    words = texts.join(listed, "text_id").select("text", "paragraphs").mapInArrow(_around, "row long, before binary, after binary")
    words = stored(words.select("row", *(F.col(side).cast("string").alias(side) for side in ("before", "after"))), "surroundings")
    around = rows.select("group_id", "row", "kept", "doc_id", "start", "covered_before", "covered_after").join(words, "row")
    sides = [
        around.where(f"{side} != ''").select(
            "group_id", F.lit(side == "after").alias("after"), F.expr(f"xxhash64(lower({near}))").alias("near"),
            "row", "kept", F.col(f"covered_{side}").alias("covered"), F.col(side).cast("binary").alias("context"), "doc_id", "start",
        )
        for side, near in nearest.items()
    ]
    copies = ["group_id", "after", "near"]
    dealt = sides[0].union(sides[1]).repartition(*copies).sortWithinPartitions(*copies, "doc_id", "start", "row")
    agreed = dealt.drop("doc_id", "start").mapInArrow(_agreements, "row long, after boolean, words long, points long")
    moves = agreed.groupBy("row").agg(*(
        F.sum(F.when(F.col("after") == after, F.col(of)).otherwise(0)).alias(f"{of}_{side}")
        for side, after in (("before", False), ("after", True)) for of in ("words", "points")
    ))
    moved = rows.drop("covered_before", "covered_after").join(moves, "row", "left").fillna(0, moves.columns[1:])
    return moved.withColumns({
        "start": F.col("start") - F.col("points_before"), "end": F.col("end") + F.col("points_after"),
        "first_word": F.col("first_word") - F.col("words_before"), "last_word": F.col("last_word") + F.col("words_after"),
        "n_words": F.col("n_words") + F.col("words_before") + F.col("words_after"),
    })


def _passages(rows: DataFrame) -> DataFrame:
    """Add the first and last word of the unbroken stretch that each paragraph is in."""
    text = Window.partitionBy("text_id").orderBy("first_word", F.desc("whole"), "row")
    passage = Window.partitionBy("text_id", "passage")
    reached = F.max("last_word").over(text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        rows.withColumn("opens", F.coalesce(F.col("first_word") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(text.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumns({"passage_start": F.min("first_word").over(passage), "passage_end": F.max("last_word").over(passage)})
        .drop("opens", "passage")
    )


def _across_documents(groups: DataFrame) -> DataFrame:
    """Groups that span several documents, and the row of each that stays."""
    several = groups.where(~F.col("first.doc_id").eqNullSafe(F.col("last")))
    return several.select("group_id", F.col("first.row").alias("first_row"))


def repeated_passages(docs: DataFrame, percent: int = 80, least_words: int = 20) -> DataFrame:
    """Find passages that stand in several documents, and say which copy stays.

    Takes ``doc_id`` and ``text``; other columns are ignored. Texts are cut
    into paragraphs at line breaks and at places that the words themselves set
    (``paragraph_starts``); lines that are cut further also count as a whole, so
    a changed word does not hide a near copy. Two paragraphs are linked if the Jaccard similarity
    of their five-word shingles is ``percent`` or more; links are confirmed on
    the full sets and joined into groups. A group counts if it spans several
    documents. Its paragraphs are then extended word by word while they agree
    with an earlier copy, and the one that stays while it agrees with a later
    one. Neighbouring paragraphs of such groups form a passage; passages under
    ``least_words`` words are common phrases and are left alone.

    Returns one row per repeated paragraph: ``doc_id``, ``start`` and ``end``
    (code points, end exclusive), ``n_words``, ``passage_words``, ``group_id``
    and ``kept``, which is true for the first paragraph of a group by
    ``doc_id`` and place and false for those to remove. Null and empty texts
    have no passages. A line removed as a whole has no rows for its parts; a
    line that stays may have some, which overlap it. Rows that repeat a ``doc_id`` count as one document. A
    null ``doc_id`` comes first. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = stored(texts.withColumn("text_id", F.monotonically_increasing_id()), "texts")
    with shuffles_freed(docs.sparkSession):
        shared = texts.mapInArrow(_keys(percent), "key long, mark long").groupBy("key").agg(F.min("mark").alias("a"), F.max("mark").alias("b")).where("a < b")
        bitmap = docs.sparkSession.sparkContext.broadcast(KeyFilter.of(shared, "key", SLOTS))
    found = texts.mapInArrow(_candidates(bitmap, percent), ", ".join(f"{name} {kind}" for name, kind in _FOUND.items()))
    found, paragraphs = store_and_locate(found.withColumn("row", F.monotonically_increasing_id()), "paragraphs")

    same = ["n", "h1", "h2"]
    # What a group needs to know of its members is gathered here, before any join.
    first = F.min(F.struct("doc_id", "start", "row")).alias("first")
    classes = found.groupBy(*same).agg(F.min("row").alias("node"), first, F.max("doc_id").alias("last"))
    classes = stored(classes, "classes")
    chosen = found.join(classes.select("node"), F.col("row") == F.col("node"))

    def load(_: DataFrame) -> DataFrame:
        return found.where("packed IS NOT NULL").select(F.col("row").alias("node"), "packed")

    roots = similar_groups(chosen.select("node", "keys"), load, BANDS * ROWS, percent, _share_a_band, opened=_with_sets)
    grouped = classes.join(roots, "node", "left").withColumn("group_id", F.coalesce("root", "node"))
    groups = _across_documents(grouped.groupBy("group_id").agg(F.min("first").alias("first"), F.max("last").alias("last")))
    repeated = stored(grouped.select(*same, "group_id").join(groups, "group_id"), "repeated")

    # What lies in a line that goes as a whole cannot be the copy that stays.
    text = Window.partitionBy("text_id").orderBy("first_word", F.desc("whole"))
    before = text.rowsBetween(Window.unboundedPreceding, -1)
    gone = F.max(F.when(F.col("whole") & (F.col("row") != F.col("first_row")), F.col("last_word"))).over(before)
    members = (
        found.drop("keys", "packed").join(repeated, same).drop(*same)
        .withColumn("last_word", F.col("first_word") + F.col("n_words"))
        .withColumn("gone", gone).where("whole OR gone IS NULL OR last_word > gone").drop("gone", "first_row")
    )
    members = stored(members, "members")
    discard(docs.sparkSession, paragraphs)  # the largest table; what follows needs its members only
    groups = _across_documents(members.groupBy("group_id").agg(first, F.max("doc_id").alias("last")))

    rows = members.join(groups, "group_id").withColumn("kept", F.col("row") == F.col("first_row")).drop("first_row")
    return (
        _passages(_extended(stored(_passages(rows), "passages"), texts))
        .withColumn("passage_words", F.col("passage_end") - F.col("passage_start"))
        .where(F.col("passage_words") >= least_words)
        .select("doc_id", "start", "end", "n_words", "passage_words", "group_id", "kept")
    )
