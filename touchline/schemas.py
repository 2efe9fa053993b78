"""Declared schemas of the raw inputs and the accepted values of coded columns."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the stacked event files, in delivery order, with their types.
EVENT_COLUMNS: list[tuple[str, str]] = [
    ("match_id", "bigint"), ("event_id", "string"), ("frame_start", "bigint"),
    ("frame_end", "bigint"), ("time_start", "string"), ("time_end", "string"),
    ("event_type", "string"), ("event_subtype", "string"), ("period", "bigint"),
    ("minute_start", "bigint"), ("duration", "double"), ("player_id", "bigint"),
    ("player_name", "string"), ("team_id", "bigint"), ("team_shortname", "string"),
    ("player_position", "string"), ("x_start", "double"), ("y_start", "double"),
    ("x_end", "double"), ("y_end", "double"), ("third_start", "string"),
    ("third_end", "string"), ("distance_covered", "double"), ("speed_avg", "double"),
    ("xthreat", "double"), ("dangerous", "boolean"), ("targeted", "boolean"),
    ("received", "boolean"), ("intended_run_behind", "boolean"),
    ("break_defensive_line", "boolean"), ("lead_to_shot", "boolean"),
    ("lead_to_goal", "boolean"), ("player_in_possession_id", "bigint"),
    ("player_in_possession_name", "string"), ("difficult_pass_target", "boolean"),
    ("received_in_space", "boolean"), ("first_line_break", "boolean"),
    ("last_line_break", "boolean"), ("interplayer_distance_min", "double"),
    ("beaten_by_possession", "boolean"), ("beaten_by_movement", "boolean"),
    ("stop_possession_danger", "boolean"), ("reduce_possession_danger", "boolean"),
    ("force_backward", "boolean"), ("pressing_chain", "boolean"), ("xshot", "double"),
    ("xloss", "double"), ("end_type", "string"), ("game_state", "string"),
    ("xpass_completion", "double"), ("separation_end", "double"),
    ("n_passing_options", "bigint"),
]

# Columns of the phase-of-play files, in delivery order, with their types.
PHASE_COLUMNS: list[tuple[str, str]] = [
    ("match_id", "bigint"), ("index", "bigint"), ("period", "bigint"),
    ("minute_start", "bigint"), ("duration", "double"),
    ("team_in_possession_id", "bigint"), ("team_in_possession_shortname", "string"),
    ("team_in_possession_phase_type", "string"),
    ("team_out_of_possession_phase_type", "string"), ("third_start", "string"),
    ("third_end", "string"), ("team_possession_loss_in_phase", "boolean"),
    ("team_possession_lead_to_shot", "boolean"), ("team_possession_lead_to_goal", "boolean"),
]


def ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


_TYPES = {
    "bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in columns])


EVENT_SCHEMA = struct_of(EVENT_COLUMNS)
PHASE_SCHEMA = struct_of(PHASE_COLUMNS)

# One match document: fixture, teams, venue and the nested line-up.
MATCH_DOCUMENT_DDL = (
    "id bigint, date_time string, "
    "competition_edition struct<competition: struct<name: string>, season: struct<name: string>>, "
    "home_team struct<id: bigint, short_name: string>, "
    "away_team struct<id: bigint, short_name: string>, "
    "home_team_score bigint, away_team_score bigint, stadium struct<name: string>, "
    "pitch_length double, pitch_width double, "
    "players array<struct<id: bigint, team_id: bigint, number: bigint, short_name: string, "
    "first_name: string, last_name: string, birthday: date, "
    "player_role: struct<acronym: string, position_group: string>, "
    "start_time: string, end_time: string, goal: bigint, own_goal: bigint, "
    "yellow_card: bigint, red_card: bigint, "
    "playing_time: struct<total: struct<minutes_played: double, minutes_tip: double, "
    "minutes_otip: double>>>>"
)
MATCH_DOCUMENT_SCHEMA = MATCH_DOCUMENT_DDL

# Accepted values of the coded columns.
EVENT_TYPES = ["off_ball_run", "passing_option", "on_ball_engagement", "player_possession"]
POSITION_GROUPS = ["Center Forward", "Central Defender", "Full Back", "Midfield", "Wide Attacker", "Other"]
RUN_TYPES = [
    "behind", "coming_short", "cross_receiver", "dropping_off", "overlap",
    "pulling_half_space", "pulling_wide", "run_ahead_of_the_ball", "support", "underlap",
]
ENGAGEMENT_TYPES = ["pressing", "pressure", "counter_press", "recovery_press", "other"]
PHASE_TYPES = ["build_up", "create", "finish", "direct", "chaotic", "set_play", "transition", "quick_break"]

# Raw file types a match is expected to land, by folder.
MATCH_FILE_TYPES = {
    "match_info": "{id}_match.json",
    "dynamic_events": "{id}_dynamic_events.csv",
}
PHASE_FILE_TYPE = {"phases_of_play": "{id}_phases_of_play.csv"}
