"""What happened while a player had the ball, and while a player was on the pitch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import clock_millis
from touchline.functions.exact import exact_sum
from touchline.functions.keys import surrogate_key
from touchline.functions.rounding import per_30, round_columns, round_half_away
from touchline.operators.intervals import counts_within
from touchline.plans.intermediate import ENGAGEMENT, OPTION, POSSESSION, RUN

# Later than any match clock, in milliseconds.
_NEVER = 1 << 60


def possession_context(events: DataFrame) -> DataFrame:
    """Every player possession with the runs, options and engagements that began during it.

    An event began during a possession if its first frame is at or after the
    possession's first and before its last. Runs and options count for the
    possession's own team, engagements for any other team. Repeated rows count
    each time, and events without a match, team or frame belong nowhere.
    """
    kind = F.col("event_type")
    possessions = events.where(kind == POSSESSION).select(
        surrogate_key("match_id", "event_id").alias("possession_id"),
        "match_id", "player_id", "team_id", "end_type", "frame_start", "frame_end",
    )
    others = events.where(kind.isin(RUN, OPTION, ENGAGEMENT)).select("match_id", "team_id", "event_type", "frame_start")
    counted = counts_within(
        possessions, others, ["match_id", "team_id"], "frame_start", "frame_end", "frame_start",
        {"off_ball_runs": kind == RUN, "passing_options": kind == OPTION, "_own_engagements": kind == ENGAGEMENT},
        across={"_engagements": kind == ENGAGEMENT},
    )
    return counted.select(
        "possession_id", "match_id", "player_id", "team_id", "end_type", "off_ball_runs", "passing_options",
        (F.col("_engagements") - F.col("_own_engagements")).alias("on_ball_engagements"),
    )


# The same result stated by comparing every possession with the events of its match.
POSSESSION_CONTEXT_SQL = """
WITH possessions AS (
    SELECT row_number() OVER () AS n, * FROM match_events WHERE event_type = 'player_possession'
), during AS (
    SELECT p.n,
           count(*) FILTER (e.event_type = 'off_ball_run' AND e.team_id = p.team_id) AS runs,
           count(*) FILTER (e.event_type = 'passing_option' AND e.team_id = p.team_id) AS options,
           count(*) FILTER (e.event_type = 'on_ball_engagement' AND e.team_id <> p.team_id) AS engagements
    FROM possessions p JOIN match_events e
      ON e.match_id = p.match_id AND e.frame_start >= p.frame_start AND e.frame_start < p.frame_end
    GROUP BY p.n
)
SELECT CAST(match_id AS VARCHAR) || '-' || event_id AS possession_id, match_id, player_id, team_id, end_type,
       coalesce(runs, 0) AS off_ball_runs, coalesce(options, 0) AS passing_options, coalesce(engagements, 0) AS on_ball_engagements
FROM possessions LEFT JOIN during USING (n)
"""


def _appearances(players: DataFrame, chosen: DataFrame) -> DataFrame:
    """Line-up rows of the chosen documents with a complete clock, and the team's clocks in that match."""
    played = players.join(chosen.select(F.col("source_file").alias("_source_file")).distinct(), "_source_file", "left_semi")
    played = played.where("minutes_played > 0").dropna(
        subset=["match_id", "player_id", "team_id", "start_time", "minutes_tip", "minutes_otip"]
    )
    played = played.select(
        "match_id", "team_id", "player_id", "minutes_tip", "minutes_otip", clock_millis("start_time").alias("came_on"),
        F.when(F.col("end_time").isNull(), F.lit(_NEVER)).otherwise(clock_millis("end_time")).alias("went_off"),
    )
    teams = played.groupBy("match_id", "team_id").agg(
        round_half_away("max(minutes_tip)", 1).alias("team_tip"), round_half_away("max(minutes_otip)", 1).alias("team_otip"),
    )
    # Clocks of one decimal add up exactly as whole tenths.
    tenths = {c: F.rint(F.col(c) * 10).cast("bigint") for c in ("team_tip", "team_otip")}
    return played.join(teams.withColumns(tenths), ["match_id", "team_id"])


def player_on_off_rates(players: DataFrame, chosen: DataFrame, events: DataFrame) -> DataFrame:
    """Per team and player: the whole team's run and engagement rates with the player on the pitch and without.

    ``players`` are staged line-ups, ``chosen`` names the one document of each
    match to use. A player is on from ``start_time`` until before ``end_time``
    (null: until the end). Events without a time count on neither side, and
    matches in which the player did not play count nowhere. Minutes without the
    player are the team's clock less the player's own.
    """
    appearances = _appearances(players, chosen)
    kind = F.col("event_type")
    timed = events.where(kind.isin(RUN, ENGAGEMENT)).select(
        "match_id", "team_id", "event_type", clock_millis("time_start").alias("at")).where("at IS NOT NULL")
    measures = {"runs": kind == RUN, "engagements": kind == ENGAGEMENT}
    on = counts_within(appearances, timed, ["match_id", "team_id"], "came_on", "went_off", "at", measures)
    whole = timed.groupBy("match_id", "team_id").agg(*[F.count_if(m).alias(f"all_{n}") for n, m in measures.items()])
    rows = on.join(whole, ["match_id", "team_id"], "left").fillna(0, ["all_runs", "all_engagements"])

    totals = rows.groupBy("team_id", "player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        exact_sum("minutes_tip").alias("minutes_tip_on"), (F.sum("team_tip") / 10).alias("minutes_tip_off"),
        exact_sum("minutes_otip").alias("minutes_otip_on"), (F.sum("team_otip") / 10).alias("minutes_otip_off"),
        F.sum("runs").alias("off_ball_runs_on"), F.sum(F.expr("all_runs - runs")).alias("off_ball_runs_off"),
        F.sum("engagements").alias("on_ball_engagements_on"),
        F.sum(F.expr("all_engagements - engagements")).alias("on_ball_engagements_off"),
    )
    clocks = ("minutes_tip", "minutes_otip")
    totals = round_columns(totals, {f"{c}_on": 1 for c in clocks})
    totals = totals.withColumns({f"{c}_off": round_half_away(f"{c}_off - {c}_on", 1) for c in clocks})
    return totals.select(
        "*",
        per_30("off_ball_runs_on", "minutes_tip_on").alias("off_ball_runs_per_30_tip_on"),
        per_30("off_ball_runs_off", "minutes_tip_off").alias("off_ball_runs_per_30_tip_off"),
        per_30("on_ball_engagements_on", "minutes_otip_on").alias("engagements_per_30_otip_on"),
        per_30("on_ball_engagements_off", "minutes_otip_off").alias("engagements_per_30_otip_off"),
    )
