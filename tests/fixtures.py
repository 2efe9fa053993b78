"""Small raw tables built in tests; every name and value is made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from touchline.schemas import EVENT_COLUMNS, MATCH_DOCUMENT_DDL, PHASE_COLUMNS, ddl

DOCUMENT_DDL = "source_file string, " + MATCH_DOCUMENT_DDL
EVENT_DDL = "source_file string, " + ddl(EVENT_COLUMNS)
PHASE_DDL = "source_file string, " + ddl(PHASE_COLUMNS)


def player(pid, team, minutes, tip=None, otip=None, name=None, group="Midfield"):
    clock = None if minutes is None and tip is None else Row(total=Row(minutes_played=minutes, minutes_tip=tip, minutes_otip=otip))
    return Row(id=pid, team_id=team, number=pid % 100, short_name=name or f"P. {pid}", first_name="P", last_name=str(pid),
               birthday=None, player_role=Row(acronym="CM", position_group=group), start_time="00:00:00",
               end_time="01:30:00", goal=0, own_goal=0, yellow_card=0, red_card=0, playing_time=clock)


def document(match_id, home, away, players, date_time="2024-08-17T19:45:00Z", home_score=1, away_score=0,
             source=None, competition="League", season="2024/2025"):
    return Row(
        source_file=source or f"match_info/{match_id}_match.json", id=match_id, date_time=date_time,
        competition_edition=Row(competition=Row(name=competition), season=Row(name=season)),
        home_team=Row(id=home[0], short_name=home[1]), away_team=Row(id=away[0], short_name=away[1]),
        home_team_score=home_score, away_team_score=away_score, stadium=Row(name="Ground"),
        pitch_length=105.0, pitch_width=68.0, players=players,
    )


def documents(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, DOCUMENT_DDL)


def event(match_id, event_id, event_type, player_id, team_id, **values):
    base = {name: None for name, _ in EVENT_COLUMNS}
    base.update(match_id=match_id, event_id=str(event_id), event_type=event_type, player_id=player_id, team_id=team_id)
    base.update(values)
    return {"source_file": f"dynamic_events/{match_id}_dynamic_events.csv", **base}


def events(spark: SparkSession, rows) -> DataFrame:
    names = ["source_file"] + [n for n, _ in EVENT_COLUMNS]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], EVENT_DDL)


def phase(match_id, index, team_id, team_name, phase_type, duration, shot=False):
    base = {name: None for name, _ in PHASE_COLUMNS}
    base.update({"match_id": match_id, "index": index, "team_in_possession_id": team_id,
                 "team_in_possession_shortname": team_name, "team_in_possession_phase_type": phase_type,
                 "duration": duration, "team_possession_lead_to_shot": shot})
    return {"source_file": f"phases_of_play/{match_id}_phases_of_play.csv", **base}


def phases(spark: SparkSession, rows) -> DataFrame:
    names = ["source_file"] + [n for n, _ in PHASE_COLUMNS]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], PHASE_DDL)
