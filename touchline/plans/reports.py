"""Reports over the marts: leaderboards, distributions and coverage.

Sorted reports state their null order and end on a key, so the order is
total and repeatable. Top-k reports sort and limit in one step, which Spark
plans as a bounded per-partition top-k followed by a final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions.exact import exact_mean, exact_sum, exact_sum_sql
from touchline.functions.rounding import pct, per_30_sql, round_columns, round_half_away
from touchline.operators.shaping import union_all


def _asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def _desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def _one_match(df: DataFrame, match_id: int | None) -> DataFrame:
    """Rows of one match; by default the least match id present."""
    if match_id is not None:
        return df.where(F.col("match_id") == F.lit(match_id))
    least = df.agg(F.min("match_id").alias("_least"))
    return df.join(least, F.col("match_id") == F.col("_least"), "left_semi")


def match_lineup(metrics: DataFrame, match_id: int | None = None, k: int = 12) -> DataFrame:
    """One match's players with minutes and counts, by team then minutes played."""
    return (
        _one_match(metrics, match_id)
        .orderBy(_asc("team_name"), _desc("minutes_played"), _asc("player_match_id"))
        .limit(k)
        .select(
            "player_match_id", "player_name", "team_name", "position_acronym", "position_group",
            "minutes_played", "minutes_tip", "off_ball_runs", "passing_options", "on_ball_engagements",
        )
    )


def match_rate_leaders(
    metrics: DataFrame, match_id: int | None = None, min_minutes: float = 45, k: int = 12
) -> DataFrame:
    """One match's players with more than ``min_minutes`` played, by run rate."""
    return (
        _one_match(metrics, match_id)
        .where(F.col("minutes_played") > F.lit(float(min_minutes)))
        .orderBy(_desc("off_ball_runs_per_30_tip"), _asc("player_match_id"))
        .limit(k)
        .select(
            "player_match_id", "player_name", "position_acronym", "minutes_tip", "off_ball_runs",
            "off_ball_runs_per_30_tip", "minutes_otip", "on_ball_engagements", "engagements_per_30_otip",
        )
    )


def fixture_report(team_matches: DataFrame) -> DataFrame:
    """Both teams of every match with their main counts."""
    return team_matches.orderBy(
        _asc("match_date"), _asc("fixture"), _asc("team_name"), _asc("team_match_id")
    ).select(
        "match_date", "fixture", "team_match_id", "team_name", "off_ball_runs", "passing_options",
        "dangerous_options", "on_ball_engagements", "counter_press_engagements",
    )


def season_report(season: DataFrame) -> DataFrame:
    """Team totals and rates, largest sample first."""
    return season.orderBy(_desc("matches_in_sample"), _asc("team_name"), _asc("team_id")).select(
        "team_id", "team_name", "matches_in_sample", "minutes_tip", "off_ball_runs",
        "off_ball_runs_per_30_tip", "passing_options", "dangerous_options", "on_ball_engagements",
        "engagements_per_30_otip",
    )


def team_rate_ranking(season: DataFrame) -> DataFrame:
    """Teams by off-ball run rate, highest first."""
    return season.orderBy(_desc("off_ball_runs_per_30_tip"), _asc("team_id")).select(
        "team_id", "team_name", "matches_in_sample", "off_ball_runs_per_30_tip", "engagements_per_30_otip"
    )


def run_type_distribution(runs: DataFrame) -> DataFrame:
    """Per run type: runs, share received, mean distance and speed; most frequent first."""
    return (
        runs.groupBy("run_type")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if(F.col("was_received")).alias("_received"),
            exact_mean("distance_covered_m").alias("_distance"),
            exact_mean("speed_avg_kmh").alias("_speed"),
        )
        .select(
            "run_type",
            "runs",
            pct("_received", "runs").alias("pct_received"),
            round_half_away("_distance", 1).alias("avg_distance_m"),
            round_half_away("_speed", 1).alias("avg_speed_kmh"),
        )
        .orderBy(_desc("runs"), _asc("run_type"))
    )


def run_type_by_team(runs: DataFrame) -> DataFrame:
    """Per team and run type: runs, share of the team's runs, share received, means."""
    grouped = runs.groupBy("team_id", "run_type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("was_received")).alias("_received"),
        exact_mean("distance_covered_m").alias("_distance"),
        exact_mean("speed_avg_kmh").alias("_speed"),
    )
    team_runs = F.sum("runs").over(Window.partitionBy("team_id")).alias("_team_runs")
    return grouped.select("*", team_runs).select(
        "team_id",
        "run_type",
        "runs",
        pct("runs", "_team_runs").alias("pct_of_team_runs"),
        pct("_received", "runs").alias("pct_received"),
        round_half_away("_distance", 1).alias("avg_distance_m"),
        round_half_away("_speed", 1).alias("avg_speed_kmh"),
    )


def engagement_type_distribution(engagements: DataFrame) -> DataFrame:
    """Per engagement type: count, share forcing a backward pass, share beaten, closest distance."""
    beaten = F.col("was_beaten_by_ball") | F.col("was_beaten_by_movement")
    return engagements.groupBy("engagement_type").agg(
        F.count(F.lit(1)).alias("engagements"),
        F.count_if(F.col("forced_backward_pass")).alias("_forced"),
        F.count_if(beaten).alias("_beaten"),
        exact_mean("closest_distance_m").alias("_closest"),
    ).select(
        "engagement_type",
        "engagements",
        pct("_forced", "engagements").alias("pct_forced_backward"),
        pct("_beaten", "engagements").alias("pct_beaten"),
        round_half_away("_closest", 1).alias("avg_closest_distance_m"),
    )


def possession_end_types(possessions: DataFrame) -> DataFrame:
    """Per possession end type: possessions and mean shot and loss expectation."""
    return possessions.groupBy("end_type").agg(
        F.count(F.lit(1)).alias("possessions"),
        exact_mean("xshot").alias("avg_xshot"),
        exact_mean("xloss").alias("avg_xloss"),
    ).transform(lambda df: round_columns(df, {"avg_xshot": 4, "avg_xloss": 4}))


def most_active_runners(metrics: DataFrame, min_tip: float = 45, k: int = 12) -> DataFrame:
    """Players by unrounded off-ball runs per 30 possession minutes.

    Grouped by the written names, so namesakes in a team merge and a player
    who changed teams splits. The threshold is inclusive.
    """
    return (
        metrics.groupBy("player_name", "team_name")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            exact_sum("minutes_tip").alias("minutes_tip"),
            F.sum("off_ball_runs").alias("off_ball_runs"),
        )
        .where(F.col("minutes_tip") >= F.lit(float(min_tip)))
        .select(
            "player_name", "team_name", "matches", "minutes_tip", "off_ball_runs",
            (F.col("off_ball_runs").cast("double") / F.col("minutes_tip") * 30.0).alias("runs_per_30_tip"),
        )
        .orderBy(_desc("runs_per_30_tip"), _asc("player_name"), _asc("team_name"))
        .limit(k)
    )


def dataset_coverage(season: DataFrame, team_matches: DataFrame, metrics: DataFrame) -> DataFrame:
    """How much the marts cover: teams, distinct matches and distinct players, in one row."""
    teams = season.agg(F.count(F.lit(1))).scalar()
    matches = team_matches.agg(F.count_distinct("match_id")).scalar()
    players = metrics.agg(F.count_distinct("player_id")).scalar()
    return season.sparkSession.range(1).select(
        teams.alias("teams"), matches.alias("matches"), players.alias("players")
    )


def match_phase_profile(team_phases: DataFrame, match_id: int | None = None) -> DataFrame:
    """One match's share of possession time per team and phase type."""
    return (
        _one_match(team_phases, match_id)
        .orderBy(_asc("team_name"), _desc("pct_of_possession_time"), _asc("in_possession_phase"))
        .select("team_phase_id", "team_name", "in_possession_phase", "phases", "pct_of_possession_time")
    )


def table_inventory(models: dict[str, DataFrame], layers: dict[str, str]) -> DataFrame:
    """Layer, model and exact row count of every model, sorted by layer then model."""
    frames = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layers[name]).alias("layer"), F.lit(name).alias("model"), "rows"
        )
        for name, df in models.items()
    ]
    return union_all(frames).orderBy("layer", "model")


def player_possession_profile(possessions: DataFrame) -> DataFrame:
    """Per player: matches, possessions and mean shot and loss expectation of the player's possessions.

    Grouped by ``player_id`` (null forms a group); the name shown is the
    greatest spelling. Means skip missing expectations and are rounded to
    four places, like the possession end-type report.
    """
    return possessions.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count_distinct("match_id").alias("matches"),
        F.count(F.lit(1)).alias("possessions"),
        exact_mean("xshot").alias("avg_xshot"),
        exact_mean("xloss").alias("avg_xloss"),
    ).transform(lambda df: round_columns(df, {"avg_xshot": 4, "avg_xloss": 4}))


def player_form_rolling(metrics: DataFrame, stg_matches: DataFrame, matches: int = 5) -> DataFrame:
    """Each player's off-ball run and engagement rates over the player's last ``matches`` matches.

    One row per player and match (a match with repeated documents counts
    once); rows follow each player's matches in kick-off order; the window is
    partitioned by player and bounded to the preceding rows, so it never
    gathers more than one player's history in a task. Rates are recomputed
    from the window's summed counts and minutes, never averaged.
    """
    kickoffs = stg_matches.groupBy("match_id").agg(F.min("kicked_off_at").alias("kicked_off_at"))
    # Repeated documents repeat an appearance; keep one row per player and
    # match, the greatest by value, so the choice never depends on row order.
    appearance = F.max(F.struct(
        "minutes_played", "minutes_tip", "minutes_otip", "off_ball_runs", "on_ball_engagements", "player_name",
    )).alias("a")
    rows = (
        metrics.where(F.col("player_id").isNotNull())
        .groupBy("player_id", "match_id").agg(appearance)
        .select("player_id", "match_id", "a.*")
        .join(kickoffs, "match_id", "left")
    )
    last = (
        Window.partitionBy("player_id")
        .orderBy(F.col("kicked_off_at").asc_nulls_first(), F.col("match_id").asc_nulls_first())
        .rowsBetween(-(matches - 1), Window.currentRow)
    )
    frame = (
        " OVER (PARTITION BY player_id ORDER BY kicked_off_at ASC NULLS FIRST, match_id ASC NULLS FIRST"
        f" ROWS BETWEEN {matches - 1} PRECEDING AND CURRENT ROW)"
    )
    windowed = rows.select(
        "player_id", "player_name", "match_id", "kicked_off_at",
        F.count(F.lit(1)).over(last).alias("window_matches"),
        F.expr(exact_sum_sql("minutes_tip", frame)).alias("_tip"),
        F.expr(exact_sum_sql("minutes_otip", frame)).alias("_otip"),
        F.sum("off_ball_runs").over(last).alias("window_off_ball_runs"),
        F.sum("on_ball_engagements").over(last).alias("window_on_ball_engagements"),
    )
    windowed = windowed.withColumns({
        "window_minutes_tip": round_half_away("_tip", 1),
        "window_minutes_otip": round_half_away("_otip", 1),
    })
    return windowed.select(
        "player_id", "player_name", "match_id", "kicked_off_at", "window_matches",
        "window_minutes_tip", "window_minutes_otip", "window_off_ball_runs", "window_on_ball_engagements",
        F.expr(per_30_sql("window_off_ball_runs", "window_minutes_tip")).alias("off_ball_runs_per_30_tip"),
        F.expr(per_30_sql("window_on_ball_engagements", "window_minutes_otip")).alias("engagements_per_30_otip"),
    )


def team_pressing_by_third(engagements: DataFrame, clock: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Per team, season and pitch third where engagements start: count, share and rate per 30 OTIP.

    The rate divides by the team's summed out-of-possession minutes of the
    season (match clocks as rounded in the team clock), so thirds of one
    team and season share a denominator. Seasons come from the distinct
    (match, season) pairs of the documents, so a re-landed document does not
    count a match twice.
    """
    seasons = stg_matches.select("match_id", "season_name").distinct()
    per_match = engagements.groupBy("match_id", "team_id", "third_start").agg(F.count(F.lit(1)).alias("engagements"))
    counts = (
        per_match.join(seasons, "match_id", "inner")
        .groupBy("team_id", "season_name", "third_start")
        .agg(F.sum("engagements").alias("engagements"))
    )
    minutes = (
        clock.join(seasons, "match_id", "inner")
        .groupBy("team_id", "season_name")
        .agg(exact_sum("team_minutes_otip").alias("minutes_otip"))
        .transform(lambda df: round_columns(df, {"minutes_otip": 1}))
    )
    team_total = F.sum("engagements").over(Window.partitionBy("team_id", "season_name")).alias("_team_engagements")
    joined = counts.select("*", team_total).alias("c").join(
        minutes.alias("m"),
        F.col("c.team_id").eqNullSafe(F.col("m.team_id")) & F.col("c.season_name").eqNullSafe(F.col("m.season_name")),
        "left",
    )
    return joined.select(
        F.col("c.team_id").alias("team_id"), F.col("c.season_name").alias("season_name"), "third_start",
        "engagements", pct("engagements", "_team_engagements").alias("pct_of_team_engagements"),
        F.col("m.minutes_otip").alias("minutes_otip"),
        F.expr(per_30_sql("engagements", "m.minutes_otip")).alias("engagements_per_30_otip"),
    )
