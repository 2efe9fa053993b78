"""Staging models: raw inputs as delivered, flattened where nested, plus provenance.

Staging never filters, deduplicates or joins; that keeps it a faithful copy
that the data rules can inspect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.shaping import flatten
from touchline.sources.provenance import build_timestamp, with_provenance


def _loaded(loaded_at: Column | None) -> Column:
    return loaded_at if loaded_at is not None else build_timestamp()


def kickoff_wall_clock(date_time: Column) -> Column:
    """The wall-clock date-time written in the text, any zone suffix ignored."""
    local = F.regexp_extract(date_time, r"^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)", 1)
    return F.when(local != "", local).try_cast("timestamp_ntz")


def stg_matches(documents: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One flat row per match document, every document kept."""
    kicked_off = kickoff_wall_clock(F.col("date_time"))
    flat = flatten(documents.withColumn("_kicked_off_at", kicked_off), {
        "match_id": "id",
        "kicked_off_at": "_kicked_off_at",
        "competition_name": "competition_edition.competition.name",
        "season_name": "competition_edition.season.name",
        "home_team_id": "home_team.id",
        "home_team_name": "home_team.short_name",
        "away_team_id": "away_team.id",
        "away_team_name": "away_team.short_name",
        "home_team_score": "home_team_score",
        "away_team_score": "away_team_score",
        "stadium_name": "stadium.name",
        "pitch_length": "pitch_length",
        "pitch_width": "pitch_width",
        "_source_file": "source_file",
    })
    return flat.select(
        "match_id", "kicked_off_at", F.col("kicked_off_at").cast("date").alias("match_date"),
        *flat.columns[2:], _loaded(loaded_at).alias("_loaded_at"),
    )


def stg_match_players(documents: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One row per listed player of every document, unused substitutes included.

    ``explode`` (not ``explode_outer``) drops documents with a null or empty
    line-up, which have no player to list.
    """
    p = F.col("p")
    return (
        documents.select(F.col("id").alias("match_id"), F.explode("players").alias("p"), "source_file")
        .select(
            "match_id",
            p["id"].alias("player_id"),
            p["team_id"].alias("team_id"),
            p["short_name"].alias("player_short_name"),
            p["first_name"].alias("player_first_name"),
            p["last_name"].alias("player_last_name"),
            p["birthday"].alias("birthday"),
            p["number"].alias("shirt_number"),
            p["player_role"]["acronym"].alias("position_acronym"),
            p["player_role"]["position_group"].alias("position_group"),
            p["start_time"].alias("start_time"),
            p["end_time"].alias("end_time"),
            p["goal"].alias("goals"),
            p["own_goal"].alias("own_goals"),
            p["yellow_card"].alias("yellow_cards"),
            p["red_card"].alias("red_cards"),
            p["playing_time"]["total"]["minutes_played"].alias("minutes_played"),
            p["playing_time"]["total"]["minutes_tip"].alias("minutes_tip"),
            p["playing_time"]["total"]["minutes_otip"].alias("minutes_otip"),
            F.col("source_file").alias("_source_file"),
            _loaded(loaded_at).alias("_loaded_at"),
        )
    )


def stg_dynamic_events(events: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Stacked event rows exactly as delivered, every raw column kept."""
    return with_provenance(events, "source_file", _loaded(loaded_at))


def stg_phases_of_play(phases: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """Phase-of-play rows exactly as delivered."""
    return with_provenance(phases, "source_file", _loaded(loaded_at))
