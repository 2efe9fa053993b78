"""Marts brought up to date for the matches that changed, without working out the others again.

Rows of the match-grain marts depend on their own match only. So the changed
matches are worked out from their documents and events, and their rows take the
place of the stored ones. The season mart is rolled up from the stored match
rows, two a match, and never reads events.

To find what changed, each match has a fingerprint over the values that the
marts use. It is stored after the marts, so an update that stops half-way finds
the same changes again, and working them out twice does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import marts
from touchline.plans.models import Models
from touchline.sources.layers import publish, read_layer

MATCH_MARTS = ("player_match_metrics", "team_match_summary")
FINGERPRINTS = "match_fingerprints"


def _hash(df: DataFrame, columns: list[str]):
    # A null leaves this hash as it was, so each value comes with whether it is there.
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(20,0)")


def match_fingerprints(documents: DataFrame, events: DataFrame) -> DataFrame:
    """``(match_id, rows, fingerprint)`` over a match's documents and measured events, in any order.

    A changed match keeps its fingerprint with a chance of about 2**-64.
    """
    measured = marts.measured_events(events)
    body = F.to_json(F.struct(*[c for c in documents.columns if c != "source_file"]))
    parts = measured.select("match_id", _hash(measured, measured.columns).alias("h")).unionByName(
        documents.select(F.col("id").alias("match_id"), F.xxhash64(F.lit("document"), body).cast("decimal(20,0)").alias("h")))
    return parts.where("match_id IS NOT NULL").groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("h").alias("fingerprint"))


def changed_matches(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """``(match_id, change)`` of the matches added, corrected or withdrawn between two sets of fingerprints."""
    if old is None:
        return new.select("match_id", F.lit("added").alias("change"))
    both = old.alias("o").join(new.alias("n"), F.col("o.match_id") == F.col("n.match_id"), "full")
    change = (
        F.when(F.col("o.match_id").isNull(), "added").when(F.col("n.match_id").isNull(), "withdrawn")
        .when((F.col("o.rows") != F.col("n.rows")) | (F.col("o.fingerprint") != F.col("n.fingerprint")), "corrected")
    )
    return both.select(F.coalesce("n.match_id", "o.match_id").alias("match_id"), change.alias("change")).where("change IS NOT NULL")


def stored_or_none(spark: SparkSession, warehouse: str, layer: str, name: str) -> DataFrame | None:
    """A stored model, or None before its first version."""
    try:
        return read_layer(spark, warehouse, layer, name)
    except FileNotFoundError:
        return None


def replace_matches(spark: SparkSession, warehouse: str, documents: DataFrame, events: DataFrame, changed: DataFrame) -> None:
    """Work out the marts' rows of ``changed`` matches anew and store the marts with them."""
    ids = changed.select(F.col("match_id").alias("_changed")).distinct()
    fresh = Models(spark, "", tables={
        "match_documents": documents.join(ids, F.col("id") == F.col("_changed"), "left_semi"),
        "match_events": events.join(ids, F.col("match_id") == F.col("_changed"), "left_semi"),
    })
    for name in MATCH_MARTS:
        rows, stored = getattr(fresh, name), stored_or_none(spark, warehouse, "marts", name)
        if stored is not None:
            rows = stored.join(ids, F.col("match_id") == F.col("_changed"), "left_anti").unionByName(rows)
        publish(spark, rows, "marts", name, root=warehouse)
    teams = read_layer(spark, warehouse, "marts", "team_match_summary")
    publish(spark, marts.team_season_summary(teams), "marts", "team_season_summary", root=warehouse)


def refresh_changed_matches(spark: SparkSession, warehouse: str, documents: DataFrame, events: DataFrame) -> DataFrame:
    """Bring the stored marts to the state of both tables; returns ``(match_id, change)`` of what changed."""
    now = match_fingerprints(documents, events).checkpoint()
    changed = changed_matches(stored_or_none(spark, warehouse, "checks", FINGERPRINTS), now).checkpoint()
    nothing_yet = stored_or_none(spark, warehouse, "marts", "team_season_summary") is None
    if nothing_yet or not changed.isEmpty():
        replace_matches(spark, warehouse, documents, events, changed)
        publish(spark, now, "checks", FINGERPRINTS, root=warehouse)
    return changed
