"""Mapping a second provider's matches onto our match ids.

A published id is trusted first; otherwise the date and the two team names,
compared after trimming and lower-casing, must single out exactly one match.
Unmapped rows stay, with null ids, so they remain visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normalise_team(name: Column) -> Column:
    """Outer white space removed and lower-cased; inner blanks and suffixes kept."""
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def map_partner_match_ids(partner: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """``(ext_match_id, match_id, method)`` for every partner row; ``ext_match_id`` is the partner's key."""
    ours = stg_matches.select(
        "match_id", "match_date",
        normalise_team(F.col("home_team_name")).alias("_home"),
        normalise_team(F.col("away_team_name")).alias("_away"),
    ).where(F.col("match_id").isNotNull())
    published = ours.select(F.col("match_id").alias("_published")).distinct()
    p = partner.select(
        "ext_match_id", "published_match_id", "match_date",
        normalise_team(F.col("home_team")).alias("_p_home"),
        normalise_team(F.col("away_team")).alias("_p_away"),
    )
    candidates = (
        p.join(
            ours.distinct().alias("o"),
            (p["match_date"] == F.col("o.match_date"))
            & (F.col("_p_home") == F.col("o._home"))
            & (F.col("_p_away") == F.col("o._away")),
            "inner",
        )
        .groupBy(p["ext_match_id"].alias("_row"))
        .agg(F.count_distinct(F.col("o.match_id")).alias("_n"), F.min(F.col("o.match_id")).alias("_candidate"))
    )
    joined = p.join(published, F.col("published_match_id") == F.col("_published"), "left").join(
        candidates, F.col("ext_match_id") == F.col("_row"), "left"
    )
    by_teams = F.when(F.col("_n") == 1, F.col("_candidate"))
    match_id = F.coalesce(F.col("_published"), by_teams)
    method = F.when(F.col("_published").isNotNull(), F.lit("published")).when(
        by_teams.isNotNull(), F.lit("date_and_teams")
    )
    return joined.select("ext_match_id", match_id.alias("match_id"), method.alias("method"))


def partner_mapping_check(mapping: DataFrame) -> DataFrame:
    """Rows, unmapped rows, repeated partner ids and our ids mapped more than once."""
    repeated_ext = (
        mapping.groupBy("ext_match_id").count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    )
    shared = (
        mapping.where(F.col("match_id").isNotNull()).groupBy("match_id").count()
        .where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
    )
    return mapping.agg(
        F.count(F.lit(1)).alias("partner_rows"),
        F.count_if(F.col("match_id").isNull()).alias("unmapped"),
    ).select("partner_rows", "unmapped", repeated_ext.alias("ext_ids_repeated"), shared.alias("match_ids_shared"))


def clean_team(name: Column) -> Column:
    """Lower-cased, with single blanks inside, none outside, and without one final ``fc``."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")), " fc$", "")


def _letter_pairs(name: str) -> Column:
    """Neighbouring characters of a name, its edges included.

    An edit changes two pairs at most, so names that differ in a quarter of
    their characters or less share one.
    """
    edged = f"concat('<', {name}, '>')"
    return F.expr(f"array_distinct(transform(sequence(1, length({name}) + 1), i -> substr({edged}, i, 2)))")


def _sides(matches: DataFrame, *columns: str) -> DataFrame:
    """One row per match and side, with ``side`` and the side's columns as ``team_name`` and, if given, ``team_id``."""
    names = ["team_name", "team_id"]
    return matches.select("match_date", F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), *(F.col(c.format(side)).alias(n) for c, n in zip(columns, names))) for side in ("home", "away")
    ))).alias("s")).select("match_date", "s.*").withColumn("team_name", clean_team(F.col("team_name")))


def resolve_partner_teams(partner: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Which of our teams each team name of the second provider means.

    A fixture supports a team that played on its side on the same date or a day
    later under a similar name: at most a quarter of the longer name's
    characters inserted, deleted or replaced. The team with most supporting
    fixtures is chosen, then the one spelled most alike; if none or several
    remain, the name stays open with nulls. Returns ``partner_team`` (cleaned),
    ``team_id``, ``shared_fixtures`` and ``edit_distance``.
    """
    # Equal fixtures are counted first, so a name that recurs meets a date once.
    theirs = _sides(partner, "{}_team").where("team_name IS NOT NULL").groupBy("match_date", "side", "team_name").agg(F.count("*").alias("n"))
    ours = _sides(stg_matches, "{}_team_name", "{}_team_id").dropna().distinct()
    dated = theirs.withColumn("played", F.explode(F.expr("array(match_date, date_add(match_date, 1))")))
    left = dated.withColumn("pair", F.explode(_letter_pairs("team_name"))).alias("p")
    right = ours.withColumn("pair", F.explode(_letter_pairs("team_name"))).alias("o")
    longer = F.greatest(F.length("p.team_name"), F.length("o.team_name"))
    met = left.join(
        right,
        (F.col("p.played") == F.col("o.match_date")) & (F.col("p.side") == F.col("o.side")) & (F.col("p.pair") == F.col("o.pair"))
        & (4 * F.abs(F.length("p.team_name") - F.length("o.team_name")) <= longer),
    ).select("p.match_date", "p.side", "p.n", F.col("p.team_name").alias("partner_team"), "o.team_id", F.col("o.team_name").alias("name")).distinct()
    similar = met.withColumn("d", F.levenshtein("partner_team", "name").cast("long")).where(
        4 * F.col("d") <= F.greatest(F.length("partner_team"), F.length("name"))
    )
    fixtures = similar.groupBy("partner_team", "team_id", "match_date", "side", "n").agg(F.min("d").alias("d"))
    support = fixtures.groupBy("partner_team", "team_id").agg(F.sum("n").alias("shared_fixtures"), F.min("d").alias("edit_distance"))
    best = Window.partitionBy("partner_team").orderBy(F.desc("shared_fixtures"), "edit_distance")
    chosen = support.withColumn("place", F.rank().over(best)).where("place = 1").groupBy("partner_team").agg(
        F.count("*").alias("teams"), *(F.first(c).alias(c) for c in ("team_id", "shared_fixtures", "edit_distance"))
    )
    return theirs.select(F.col("team_name").alias("partner_team")).distinct().join(chosen.where("teams = 1").drop("teams"), "partner_team", "left")
