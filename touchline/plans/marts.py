"""Mart models: exposure-normalised metrics at match, season and phase grain.

Events are aggregated before they meet an entity list, so every join is one
to one and nothing fans out; the entity list (the spine) keeps entities
without events, whose counts become zero. Rates are always recomputed from
summed counts and summed minutes, never averaged.

The staged events are read once, narrowed to what is measured and aggregated
in a single pass: one partial aggregation and one shuffle of already-combined
rows, whichever kinds a group holds. A hot team or player only grows its
map-side partial row, never a reducer's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.exact import exact_mean, exact_sum, exact_sum_over
from touchline.functions.keys import fixture_label, surrogate_key, zero_fill
from touchline.functions.rounding import pct, per_30, round_columns, round_half_away
from touchline.plans.intermediate import ENGAGEMENT, OPTION, RUN

def measured_events(events: DataFrame) -> DataFrame:
    """Staged runs, passing options and engagements, narrowed to what the marts measure."""
    return events.where(F.col("event_type").isin(RUN, OPTION, ENGAGEMENT)).selectExpr(
        "match_id", "player_id", "team_id", "event_type",
        "intended_run_behind AS in_behind", "dangerous", "received", "last_line_break AS last_line",
        f"CASE WHEN event_type = '{RUN}' THEN distance_covered END AS run_distance",
        f"CASE WHEN event_type = '{RUN}' THEN speed_avg END AS run_speed",
        f"CASE WHEN event_type = '{OPTION}' THEN xthreat END AS option_xthreat",
        "event_subtype AS engagement_type", "beaten_by_possession OR beaten_by_movement AS beaten",
        "force_backward AS forced_back", "stop_possession_danger AS stopped",
    )


def _is(kind: str) -> Column:
    return F.col("event_type") == kind


def _count(kind: str, flag: Column | None = None) -> Column:
    cond = _is(kind) if flag is None else (_is(kind) & flag)
    return F.count_if(cond)


def _engagement_type(value: str) -> Column:
    return F.col("engagement_type") == value


def player_event_measures(measured: DataFrame) -> DataFrame:
    """Per ``(match_id, player_id)``: every player-grain count and sum."""
    return measured.groupBy("match_id", "player_id").agg(
        _count(RUN).alias("off_ball_runs"),
        _count(RUN, F.col("in_behind")).alias("runs_in_behind"),
        _count(RUN, F.col("dangerous")).alias("dangerous_runs"),
        _count(RUN, F.col("received")).alias("runs_received"),
        exact_sum("run_distance").alias("_run_distance"),
        exact_mean("run_speed").alias("_run_speed"),
        _count(OPTION).alias("passing_options"),
        _count(OPTION, F.col("dangerous")).alias("dangerous_options"),
        _count(OPTION, F.col("received")).alias("options_received"),
        _count(OPTION, F.col("last_line")).alias("options_breaking_last_line"),
        exact_sum("option_xthreat").alias("_option_xthreat"),
        _count(ENGAGEMENT).alias("on_ball_engagements"),
        _count(ENGAGEMENT, _engagement_type("pressing")).alias("pressing_engagements"),
        _count(ENGAGEMENT, _engagement_type("counter_press")).alias("counter_press_engagements"),
        _count(ENGAGEMENT, _engagement_type("recovery_press")).alias("recovery_press_engagements"),
        _count(ENGAGEMENT, F.col("beaten")).alias("times_beaten"),
        _count(ENGAGEMENT, F.col("forced_back")).alias("forced_backward_passes"),
        _count(ENGAGEMENT, F.col("stopped")).alias("danger_stopped"),
    )


def match_facts(stg_matches: DataFrame) -> DataFrame:
    """``match_id``, ``match_date`` and the fixture label of every document."""
    return stg_matches.select(
        "match_id", "match_date", fixture_label("home_team_name", "away_team_name").alias("fixture")
    )


def player_match_metrics(player_matches: DataFrame, stg_matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per player and match: counts beside rates per 30 minutes of exposure.

    Attacking rates use minutes with the team in possession (TIP), defensive
    ones minutes with the opponent in possession (OTIP). Events of players
    absent from ``player_matches`` do not reach this table.
    """
    measures = player_event_measures(measured_events(events))
    return player_match_metrics_from_measures(player_matches, stg_matches, measures)


def player_match_metrics_from_measures(
    player_matches: DataFrame, stg_matches: DataFrame, measures: DataFrame
) -> DataFrame:
    """The player mart from per-player event measures (see ``player_event_measures``)."""
    spine = player_matches.join(match_facts(stg_matches), "match_id", "inner")
    m = spine.alias("s").join(
        measures.alias("m"),
        (F.col("s.match_id") == F.col("m.match_id")) & (F.col("s.player_id") == F.col("m.player_id")),
        "left",
    )

    counts = [
        "off_ball_runs", "runs_in_behind", "dangerous_runs", "runs_received", "passing_options",
        "dangerous_options", "options_received", "options_breaking_last_line", "on_ball_engagements",
        "pressing_engagements", "counter_press_engagements", "recovery_press_engagements",
        "times_beaten", "forced_backward_passes", "danger_stopped",
    ]
    spine_cols = [
        "player_match_id", "match_id", "match_date", "fixture", "player_id", "player_name", "team_name",
        "position_acronym", "position_group", "minutes_played", "minutes_tip", "minutes_otip",
    ]
    filled = m.select(
        *[F.col(f"s.{c}").alias(c) for c in spine_cols],
        *[zero_fill(F.col(f"m.{c}")).cast("bigint").alias(c) for c in counts],
        zero_fill(round_half_away("m._run_distance", 1), 0.0).alias("run_distance_m"),
        round_half_away("m._run_speed", 1).alias("avg_run_speed_kmh"),
        zero_fill(round_half_away("m._option_xthreat", 4), 0.0).alias("option_xthreat"),
    )
    return filled.select(
        *spine_cols,
        "off_ball_runs", "runs_in_behind", "dangerous_runs", "runs_received", "run_distance_m",
        "avg_run_speed_kmh", "passing_options", "dangerous_options", "options_received",
        "options_breaking_last_line", "option_xthreat",
        per_30("off_ball_runs", "minutes_tip").alias("off_ball_runs_per_30_tip"),
        per_30("runs_in_behind", "minutes_tip").alias("runs_in_behind_per_30_tip"),
        per_30("dangerous_runs", "minutes_tip").alias("dangerous_runs_per_30_tip"),
        per_30("passing_options", "minutes_tip").alias("passing_options_per_30_tip"),
        per_30("dangerous_options", "minutes_tip").alias("dangerous_options_per_30_tip"),
        "on_ball_engagements", "pressing_engagements", "counter_press_engagements",
        "recovery_press_engagements", "times_beaten", "forced_backward_passes", "danger_stopped",
        per_30("on_ball_engagements", "minutes_otip").alias("engagements_per_30_otip"),
        per_30("counter_press_engagements", "minutes_otip").alias("counter_press_per_30_otip"),
    )


def team_possession_clock(player_matches: DataFrame) -> DataFrame:
    """Team TIP and OTIP per match as squad maxima, each rounded to one place.

    The two maxima are independent and may come from different players.
    """
    return player_matches.groupBy("match_id", "team_id").agg(
        F.max("team_name").alias("team_name"),
        round_half_away("max(minutes_tip)", 1).alias("team_minutes_tip"),
        round_half_away("max(minutes_otip)", 1).alias("team_minutes_otip"),
    )


def team_event_measures(measured: DataFrame) -> DataFrame:
    """Per ``(match_id, team_id)``: every team-grain count and sum, whoever the player."""
    return measured.groupBy("match_id", "team_id").agg(
        _count(RUN).alias("off_ball_runs"),
        _count(RUN, F.col("in_behind")).alias("runs_in_behind"),
        _count(RUN, F.col("received")).alias("runs_received"),
        exact_sum("run_distance").alias("_run_distance"),
        _count(OPTION).alias("passing_options"),
        _count(OPTION, F.col("dangerous")).alias("dangerous_options"),
        _count(OPTION, F.col("last_line")).alias("options_breaking_last_line"),
        _count(ENGAGEMENT).alias("on_ball_engagements"),
        _count(ENGAGEMENT, _engagement_type("counter_press")).alias("counter_press_engagements"),
        _count(ENGAGEMENT, F.col("forced_back")).alias("forced_backward_passes"),
    )


TEAM_COUNTS = [
    "off_ball_runs", "runs_in_behind", "runs_received", "passing_options", "dangerous_options",
    "options_breaking_last_line", "on_ball_engagements", "counter_press_engagements",
    "forced_backward_passes",
]


def team_match_summary(player_matches: DataFrame, stg_matches: DataFrame, events: DataFrame) -> DataFrame:
    """Per team and match: counts of all the team's events and three rates.

    Counted from the events, not from the player mart, so events of players
    without minutes are included here.
    """
    clock = team_possession_clock(player_matches)
    measures = team_event_measures(measured_events(events))
    spine = clock.join(match_facts(stg_matches), "match_id", "inner")
    m = spine.alias("s").join(
        measures.alias("m"),
        (F.col("s.match_id") == F.col("m.match_id")) & (F.col("s.team_id") == F.col("m.team_id")),
        "left",
    )
    filled = m.select(
        surrogate_key("s.match_id", "s.team_id").alias("team_match_id"),
        *[F.col(f"s.{c}").alias(c) for c in [
            "match_id", "match_date", "fixture", "team_id", "team_name", "team_minutes_tip", "team_minutes_otip",
        ]],
        *[zero_fill(F.col(f"m.{c}")).cast("bigint").alias(c) for c in TEAM_COUNTS],
        zero_fill(round_half_away("m._run_distance", 1), 0.0).alias("run_distance_m"),
    )
    return filled.select(
        "team_match_id", "match_id", "match_date", "fixture", "team_id", "team_name",
        "team_minutes_tip", "team_minutes_otip", "off_ball_runs", "runs_in_behind", "runs_received",
        "run_distance_m", "passing_options", "dangerous_options", "options_breaking_last_line",
        "on_ball_engagements", "counter_press_engagements", "forced_backward_passes",
        per_30("off_ball_runs", "team_minutes_tip").alias("off_ball_runs_per_30_tip"),
        per_30("dangerous_options", "team_minutes_tip").alias("dangerous_options_per_30_tip"),
        per_30("on_ball_engagements", "team_minutes_otip").alias("engagements_per_30_otip"),
    )


SEASON_COUNTS = [
    "off_ball_runs", "runs_in_behind", "runs_received", "passing_options", "dangerous_options",
    "options_breaking_last_line", "on_ball_engagements", "counter_press_engagements",
    "forced_backward_passes",
]


def rollup_team_matches(team_matches: DataFrame, keys: Sequence[str] = ("team_id",)) -> DataFrame:
    """Team match rows rolled up to ``keys``: summed counts and minutes, recomputed rates.

    Minutes and distance sum the already rounded match values and round
    again; rates divide the summed counts by the rounded summed minutes.
    """
    agg = team_matches.groupBy(*keys).agg(
        F.max("team_name").alias("team_name"),
        F.count(F.lit(1)).alias("matches_in_sample"),
        F.min("match_date").alias("first_match_date"),
        F.max("match_date").alias("last_match_date"),
        exact_sum("team_minutes_tip").alias("minutes_tip"),
        exact_sum("team_minutes_otip").alias("minutes_otip"),
        F.sum("off_ball_runs").alias("off_ball_runs"),
        F.sum("runs_in_behind").alias("runs_in_behind"),
        F.sum("runs_received").alias("runs_received"),
        exact_sum("run_distance_m").alias("run_distance_m"),
        *[F.sum(c).alias(c) for c in SEASON_COUNTS[3:]],
    )
    agg = round_columns(agg, {"minutes_tip": 1, "minutes_otip": 1, "run_distance_m": 1})
    tip, otip = "minutes_tip", "minutes_otip"
    return agg.select(
        *keys,
        "team_name", "matches_in_sample", "first_match_date", "last_match_date",
        "minutes_tip", "minutes_otip", *SEASON_COUNTS[:3], "run_distance_m", *SEASON_COUNTS[3:],
        per_30("off_ball_runs", tip).alias("off_ball_runs_per_30_tip"),
        per_30("runs_in_behind", tip).alias("runs_in_behind_per_30_tip"),
        per_30("passing_options", tip).alias("passing_options_per_30_tip"),
        per_30("dangerous_options", tip).alias("dangerous_options_per_30_tip"),
        per_30("on_ball_engagements", otip).alias("engagements_per_30_otip"),
        per_30("counter_press_engagements", otip).alias("counter_press_per_30_otip"),
    )


def team_season_summary(team_matches: DataFrame) -> DataFrame:
    """Per team across all loaded matches; seasons and competitions merge."""
    return rollup_team_matches(team_matches, ("team_id",))


def team_competition_season_summary(team_matches: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """The season summary split by competition and season, so editions never merge."""
    editions = stg_matches.select("match_id", "competition_name", "season_name")
    return rollup_team_matches(
        team_matches.join(editions, "match_id", "inner"),
        ("team_id", "competition_name", "season_name"),
    )


def team_phase_summary(phases: DataFrame) -> DataFrame:
    """Per match, team and phase type: count, seconds, shots and share of possession time.

    The share divides by the rounded seconds of all of that team's rows in
    the match, whatever spelling of the team name they carry.
    """
    grouped = phases.groupBy(
        "match_id", "team_in_possession_id", "team_in_possession_name", "in_possession_phase"
    ).agg(
        F.count(F.lit(1)).alias("phases"),
        exact_sum("duration_seconds").alias("seconds"),
        F.count_if(F.col("led_to_shot")).alias("phases_leading_to_shot"),
    )
    grouped = round_columns(grouped, {"seconds": 1})
    total = exact_sum_over("seconds", ["match_id", "team_in_possession_id"]).alias("_team_seconds")
    return grouped.select("*", total).select(
        surrogate_key("match_id", "team_in_possession_id", "in_possession_phase").alias("team_phase_id"),
        "match_id",
        F.col("team_in_possession_id").alias("team_id"),
        F.col("team_in_possession_name").alias("team_name"),
        "in_possession_phase",
        "phases",
        "seconds",
        "phases_leading_to_shot",
        pct("seconds", "_team_seconds").alias("pct_of_possession_time"),
    )


def team_phase_season_summary(team_phases: DataFrame) -> DataFrame:
    """Per team and phase type across matches, with the share of the team's possession time."""
    grouped = team_phases.groupBy("team_id", "in_possession_phase").agg(
        F.max("team_name").alias("team_name"),
        F.count_distinct("match_id").alias("matches"),
        F.sum("phases").alias("phases"),
        exact_sum("seconds").alias("seconds"),
        F.sum("phases_leading_to_shot").alias("phases_leading_to_shot"),
    )
    grouped = round_columns(grouped, {"seconds": 1})
    team_total = team_phases.groupBy("team_id").agg(exact_sum("seconds").alias("_team_seconds"))
    joined = grouped.join(team_total, grouped["team_id"].eqNullSafe(team_total["team_id"]), "left")
    return joined.select(
        grouped["team_id"],
        "in_possession_phase",
        "team_name",
        "matches",
        "phases",
        "seconds",
        "phases_leading_to_shot",
        pct("seconds", "_team_seconds").alias("pct_of_possession_time"),
    )


def player_season_metrics(metrics: DataFrame) -> DataFrame:
    """Per player across all matches: summed clocks and counts, recomputed rates."""
    counts = [
        "off_ball_runs", "runs_in_behind", "dangerous_runs", "passing_options",
        "dangerous_options", "on_ball_engagements", "counter_press_engagements",
    ]
    agg = metrics.groupBy("player_id").agg(
        F.max("player_name").alias("player_name"),
        F.count(F.lit(1)).alias("matches"),
        exact_sum("minutes_played").alias("minutes_played"),
        exact_sum("minutes_tip").alias("minutes_tip"),
        exact_sum("minutes_otip").alias("minutes_otip"),
        *[F.sum(c).alias(c) for c in counts],
    )
    agg = round_columns(agg, {"minutes_played": 1, "minutes_tip": 1, "minutes_otip": 1})
    tip, otip = "minutes_tip", "minutes_otip"
    return agg.select(
        "player_id", "player_name", "matches", "minutes_played", "minutes_tip", "minutes_otip",
        *counts,
        per_30("off_ball_runs", tip).alias("off_ball_runs_per_30_tip"),
        per_30("runs_in_behind", tip).alias("runs_in_behind_per_30_tip"),
        per_30("dangerous_runs", tip).alias("dangerous_runs_per_30_tip"),
        per_30("passing_options", tip).alias("passing_options_per_30_tip"),
        per_30("dangerous_options", tip).alias("dangerous_options_per_30_tip"),
        per_30("on_ball_engagements", otip).alias("engagements_per_30_otip"),
        per_30("counter_press_engagements", otip).alias("counter_press_per_30_otip"),
    )


def position_group_rates(metrics: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Per competition, season and position group: exposure, counts and rates from sums."""
    editions = stg_matches.select("match_id", "competition_name", "season_name")
    agg = (
        metrics.join(editions, "match_id", "inner")
        .groupBy("competition_name", "season_name", "position_group")
        .agg(
            F.count(F.lit(1)).alias("player_matches"),
            exact_sum("minutes_tip").alias("minutes_tip"),
            exact_sum("minutes_otip").alias("minutes_otip"),
            F.sum("off_ball_runs").alias("off_ball_runs"),
            F.sum("passing_options").alias("passing_options"),
            F.sum("on_ball_engagements").alias("on_ball_engagements"),
        )
    )
    agg = round_columns(agg, {"minutes_tip": 1, "minutes_otip": 1})
    return agg.select(
        "competition_name", "season_name", "position_group", "player_matches",
        "minutes_tip", "minutes_otip", "off_ball_runs", "passing_options", "on_ball_engagements",
        per_30("off_ball_runs", "minutes_tip").alias("off_ball_runs_per_30_tip"),
        per_30("passing_options", "minutes_tip").alias("passing_options_per_30_tip"),
        per_30("on_ball_engagements", "minutes_otip").alias("engagements_per_30_otip"),
    )
