"""Intermediate models: typed, keyed tables split from the staged inputs.

Each event kind keeps only its own columns of the wide stacked table and
renames them. Keeping the projection narrow early matters: it prunes the
Parquet scan and keeps the plan under the field limit of whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.keys import surrogate_key

# The event kinds that become typed tables.
RUN = "off_ball_run"
OPTION = "passing_option"
ENGAGEMENT = "on_ball_engagement"
POSSESSION = "player_possession"


def match_teams(stg_matches: DataFrame) -> DataFrame:
    """Distinct ``(match_id, team_id, team_name)`` of both sides of every document."""
    sides = F.array(
        F.struct(
            F.col("match_id"),
            F.col("home_team_id").alias("team_id"),
            F.col("home_team_name").alias("team_name"),
        ),
        F.struct(
            F.col("match_id"),
            F.col("away_team_id").alias("team_id"),
            F.col("away_team_name").alias("team_name"),
        ),
    )
    return stg_matches.select(F.inline(sides)).distinct()


def player_matches(stg_match_players: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per player who played, with the team's name and three clocks."""
    played = stg_match_players.where(F.col("minutes_played") > 0)
    joined = played.alias("p").join(
        teams.alias("t"),
        (F.col("p.match_id") == F.col("t.match_id")) & (F.col("p.team_id") == F.col("t.team_id")),
        "left",
    )
    return joined.select(
        surrogate_key("p.match_id", "p.player_id").alias("player_match_id"),
        F.col("p.match_id").alias("match_id"),
        F.col("p.player_id").alias("player_id"),
        F.col("p.team_id").alias("team_id"),
        F.col("t.team_name").alias("team_name"),
        F.col("p.player_short_name").alias("player_name"),
        F.col("p.position_acronym").alias("position_acronym"),
        F.col("p.position_group").alias("position_group"),
        F.col("p.shirt_number").alias("shirt_number"),
        F.col("p.minutes_played").alias("minutes_played"),
        F.col("p.minutes_tip").alias("minutes_tip"),
        F.col("p.minutes_otip").alias("minutes_otip"),
        F.col("p.goals").alias("goals"),
        F.col("p.yellow_cards").alias("yellow_cards"),
        F.col("p.red_cards").alias("red_cards"),
    )


def split_by_type(events: DataFrame, event_type: str, key: str, spec: list[tuple[str, str]]) -> DataFrame:
    """One event kind of the stacked table as a typed, keyed table.

    The kind is matched exactly, so case, blanks and nulls never slip in.
    ``spec`` lists ``(output, input)`` column pairs after the shared leading
    columns. Repeated rows stay, so the key may repeat for the rules to find.
    """
    leading = [
        f"CASE WHEN match_id IS NULL OR event_id IS NULL THEN NULL "
        f"ELSE concat(CAST(match_id AS STRING), '-', event_id) END AS {key}",
        "event_id", "match_id", "period", "minute_start", "duration AS duration_seconds", "player_id",
        "player_name", "team_id", "team_shortname AS team_name", "player_position AS position_acronym",
    ]
    rest = [f"`{src}` AS `{out}`" for out, src in spec]
    return events.where(F.col("event_type") == F.lit(event_type)).selectExpr(*leading, *rest)


RUN_SPEC = [
    ("run_type", "event_subtype"), ("x_start", "x_start"), ("y_start", "y_start"),
    ("x_end", "x_end"), ("y_end", "y_end"), ("third_start", "third_start"),
    ("third_end", "third_end"), ("distance_covered_m", "distance_covered"),
    ("speed_avg_kmh", "speed_avg"), ("is_dangerous", "dangerous"),
    ("was_targeted", "targeted"), ("was_received", "received"),
    ("is_run_in_behind", "intended_run_behind"),
    ("breaks_defensive_line", "break_defensive_line"), ("xthreat", "xthreat"),
    ("led_to_shot", "lead_to_shot"), ("led_to_goal", "lead_to_goal"),
]

OPTION_SPEC = [
    ("player_in_possession_id", "player_in_possession_id"),
    ("player_in_possession_name", "player_in_possession_name"),
    ("x_start", "x_start"), ("y_start", "y_start"), ("third_start", "third_start"),
    ("xthreat", "xthreat"), ("is_dangerous", "dangerous"),
    ("is_difficult_target", "difficult_pass_target"), ("was_targeted", "targeted"),
    ("was_received", "received"), ("was_received_in_space", "received_in_space"),
    ("breaks_first_line", "first_line_break"), ("breaks_last_line", "last_line_break"),
]

ENGAGEMENT_SPEC = [
    ("engagement_type", "event_subtype"),
    ("player_in_possession_id", "player_in_possession_id"),
    ("player_in_possession_name", "player_in_possession_name"),
    ("x_start", "x_start"), ("y_start", "y_start"), ("third_start", "third_start"),
    ("distance_covered_m", "distance_covered"), ("speed_avg_kmh", "speed_avg"),
    ("closest_distance_m", "interplayer_distance_min"),
    ("was_beaten_by_ball", "beaten_by_possession"),
    ("was_beaten_by_movement", "beaten_by_movement"),
    ("stopped_danger", "stop_possession_danger"),
    ("reduced_danger", "reduce_possession_danger"),
    ("forced_backward_pass", "force_backward"),
    ("part_of_pressing_chain", "pressing_chain"),
]

POSSESSION_SPEC = [
    ("x_start", "x_start"), ("y_start", "y_start"), ("third_start", "third_start"),
    ("xshot", "xshot"), ("xloss", "xloss"), ("end_type", "end_type"),
]


def off_ball_runs(stg_events: DataFrame) -> DataFrame:
    """Runs without the ball: type, start and end, effort and outcomes."""
    return split_by_type(stg_events, RUN, "run_id", RUN_SPEC)


def passing_options(stg_events: DataFrame) -> DataFrame:
    """Passing options offered to the carrier: threat, line breaks, outcomes."""
    return split_by_type(stg_events, OPTION, "passing_option_id", OPTION_SPEC)


def on_ball_engagements(stg_events: DataFrame) -> DataFrame:
    """Defensive engagements of the carrier: type, closest distance, outcomes."""
    return split_by_type(stg_events, ENGAGEMENT, "engagement_id", ENGAGEMENT_SPEC)


def player_possessions(stg_events: DataFrame) -> DataFrame:
    """Player possessions with shot and loss expectations and how they ended."""
    return split_by_type(stg_events, POSSESSION, "possession_id", POSSESSION_SPEC)


def phases_of_play(stg_phases: DataFrame) -> DataFrame:
    """Typed, keyed phases of play, one per staged row, no filter."""
    return stg_phases.select(
        surrogate_key("match_id", "index").alias("phase_id"),
        F.col("index").alias("phase_index"),
        "match_id",
        "period",
        "minute_start",
        F.col("duration").alias("duration_seconds"),
        "team_in_possession_id",
        F.col("team_in_possession_shortname").alias("team_in_possession_name"),
        F.col("team_in_possession_phase_type").alias("in_possession_phase"),
        F.col("team_out_of_possession_phase_type").alias("out_of_possession_phase"),
        "third_start",
        "third_end",
        F.col("team_possession_loss_in_phase").alias("lost_possession"),
        F.col("team_possession_lead_to_shot").alias("led_to_shot"),
        F.col("team_possession_lead_to_goal").alias("led_to_goal"),
    )
