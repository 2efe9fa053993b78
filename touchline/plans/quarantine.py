"""Events that are safe to join and count, and the others with the reason why not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.schemas import EVENT_TYPES

KEY = ["match_id", "event_id"]

# Bits that tell which keys may occur more than once: 1 MB for each task, and up to 32 MB where
# many keys do, so that few other rows share a bit with one of them.
_SLOTS = 1 << 23
_MOST_SLOTS = 1 << 28
_SLOTS_PER_KEY = 32

# Copies of one row that a single task writes out again.
_RUN_OF_COPIES = 100_000


def judge_events(events: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """``events`` with the column ``reason``, null for clean rows; no row is added or lost.

    The first reason that holds is given: ``missing_key`` (no match or event
    id), ``unknown_type`` (none of the accepted kinds, exactly), ``no_match``
    (no staged match document), ``conflicting_key`` (rows of one key differ in
    some column: all of them are rejected), ``repeated_row`` (of identical rows
    all but one are rejected). So the key is unique among clean rows.

    Whole rows are only shuffled for keys that occur more than once, and for
    the few that share a bit with one of these. Those keys are looked for once
    and stored in the checkpoint folder, however often the result is read.
    """
    known = stg_matches.where("match_id IS NOT NULL").select(F.col("match_id").alias("_known")).distinct()
    judged = events.join(known, F.col("match_id") == F.col("_known"), "left").withColumn(
        "reason",
        F.when(F.col("match_id").isNull() | F.col("event_id").isNull(), "missing_key")
        .when(F.col("event_type").isNull() | ~F.col("event_type").isin(EVENT_TYPES), "unknown_type")
        .when(F.col("_known").isNull(), "no_match"),
    ).drop("_known")

    usable = judged.where("reason IS NULL")
    again = usable.groupBy(*KEY).count().where("count > 1").select(*KEY).checkpoint()
    slots = _slots_for(again.count())
    perhaps_again = _in_bitmap(_bitmap(again, slots), slots)
    suspects = usable.where(perhaps_again).select(*events.columns)
    clean = F.lit(None).cast("string").alias("reason")
    return (
        judged.where("reason IS NOT NULL").select(*events.columns, "reason")
        .unionByName(usable.where(~perhaps_again).select(*events.columns, clean))
        .unionByName(suspects.join(again, KEY, "left_anti").select(*events.columns, clean))
        .unionByName(_judge_repeated(suspects.join(again, KEY, "left_semi").select(*events.columns)))
    )


def _slots_for(keys: int) -> int:
    return min(max(_SLOTS, 1 << (keys * _SLOTS_PER_KEY).bit_length()), _MOST_SLOTS)


def _slot(slots: int):
    return F.pmod(F.xxhash64(*KEY), F.lit(slots))


def _bitmap(keys: DataFrame, slots: int = _SLOTS) -> DataFrame:
    """One row with an array of longs, in which the bit of each key's slot is set."""
    words = (
        keys.select(_slot(slots).alias("slot")).groupBy(F.expr("slot DIV 64").alias("id"))
        .agg(F.expr("bit_or(shiftleft(1L, CAST(slot % 64 AS INT)))").alias("bits"))
    )
    every = words.unionByName(keys.sparkSession.range(slots // 64).withColumn("bits", F.lit(0).cast("long")))
    every = every.groupBy("id").agg(F.expr("bit_or(bits)").alias("bits"))
    return every.agg(F.expr("transform(array_sort(collect_list(struct(id, bits))), w -> w.bits)").alias("bitmap"))


def _in_bitmap(bitmap: DataFrame, slots: int = _SLOTS):
    word = F.get(bitmap.scalar(), F.floor(_slot(slots) / 64).cast("int"))
    return F.getbit(word, F.pmod(_slot(slots), F.lit(64)).cast("int")) == 1


def _judge_repeated(rows: DataFrame) -> DataFrame:
    """Reasons for rows whose key occurs more than once.

    Identical rows are added up before any key is looked at, so a row copied a
    million times is one row to move.
    """
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    versions = distinct.groupBy(*KEY).agg((F.count(F.lit(1)) > 1).alias("_conflict"))
    outcomes = F.when(
        F.col("_conflict"), F.expr("array(named_struct('reason', 'conflicting_key', 'n', _copies))"),
    ).otherwise(F.expr(
        "array(named_struct('reason', CAST(NULL AS STRING), 'n', 1L), named_struct('reason', 'repeated_row', 'n', _copies - 1))"
    ))
    counted = distinct.join(versions, KEY).select(*rows.columns, F.explode(outcomes).alias("_o")).where("_o.n > 0")
    runs = counted.withColumn("_run", F.explode(F.expr(f"sequence(0L, (_o.n - 1) DIV {_RUN_OF_COPIES})")))
    # Runs of copies of one row are dealt out, so that no single task writes them all.
    dealt = runs.repartition(*KEY, "_run")
    copies = F.expr(f"sequence(1L, least({_RUN_OF_COPIES}L, _o.n - _run * {_RUN_OF_COPIES}))")
    return dealt.select(*rows.columns, F.col("_o.reason").alias("reason"), F.explode(copies).alias("_copy")).drop("_copy")


# The rejected rows, by comparing whole rows within each key.
QUARANTINED_EVENTS_SQL = """
WITH judged AS (
    SELECT e AS event,
           CASE WHEN match_id IS NULL OR event_id IS NULL THEN 'missing_key'
                WHEN event_type IS NULL OR event_type NOT IN
                     ('off_ball_run', 'passing_option', 'on_ball_engagement', 'player_possession') THEN 'unknown_type'
                WHEN match_id NOT IN (SELECT id FROM match_documents WHERE id IS NOT NULL) THEN 'no_match' END AS reason
    FROM match_events e
), numbered AS (
    SELECT event, reason, row_number() OVER (PARTITION BY event) AS copy FROM judged
), versions AS (
    SELECT event.match_id AS match_id, event.event_id AS event_id, count(*) AS versions
    FROM numbered WHERE reason IS NULL AND copy = 1 GROUP BY ALL
)
SELECT event.source_file AS source_file, event.match_id AS match_id, event.event_id AS event_id, event.event_type AS event_type,
       coalesce(reason, CASE WHEN versions > 1 THEN 'conflicting_key' ELSE 'repeated_row' END) AS reason
FROM numbered LEFT JOIN versions v ON event.match_id = v.match_id AND event.event_id = v.event_id AND reason IS NULL
WHERE reason IS NOT NULL OR versions > 1 OR copy > 1
"""
