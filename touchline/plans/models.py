"""All models of one build, derived lazily from a folder of raw tables.

Each attribute is a DataFrame built from the raw tables or from other
models, so a job that needs a mart plans only what that mart reads. The
plans are lazy: nothing runs until a job writes or collects.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.plans import intermediate, marts, staging
from touchline.sources.provenance import build_timestamp
from touchline.sources.raw import read_table


class Models:
    """The staging, intermediate and mart models over raw tables under ``root``.

    ``tables`` gives raw tables that lie elsewhere, by name.
    """

    def __init__(self, spark: SparkSession, root: str, loaded_at: Column | None = None,
                 tables: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.tables = tables or {}
        self.loaded_at = loaded_at if loaded_at is not None else build_timestamp()

    def raw(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.root, name)

    # staging
    @cached_property
    def stg_matches(self) -> DataFrame:
        return staging.stg_matches(self.raw("match_documents"), self.loaded_at)

    @cached_property
    def stg_match_players(self) -> DataFrame:
        return staging.stg_match_players(self.raw("match_documents"), self.loaded_at)

    @cached_property
    def stg_dynamic_events(self) -> DataFrame:
        return staging.stg_dynamic_events(self.raw("match_events"), self.loaded_at)

    @cached_property
    def stg_phases_of_play(self) -> DataFrame:
        return staging.stg_phases_of_play(self.raw("phase_events"), self.loaded_at)

    # intermediate
    @cached_property
    def match_teams(self) -> DataFrame:
        return intermediate.match_teams(self.stg_matches)

    @cached_property
    def player_matches(self) -> DataFrame:
        return intermediate.player_matches(self.stg_match_players, self.match_teams)

    @cached_property
    def off_ball_runs(self) -> DataFrame:
        return intermediate.off_ball_runs(self.stg_dynamic_events)

    @cached_property
    def passing_options(self) -> DataFrame:
        return intermediate.passing_options(self.stg_dynamic_events)

    @cached_property
    def on_ball_engagements(self) -> DataFrame:
        return intermediate.on_ball_engagements(self.stg_dynamic_events)

    @cached_property
    def player_possessions(self) -> DataFrame:
        return intermediate.player_possessions(self.stg_dynamic_events)

    @cached_property
    def phases_of_play(self) -> DataFrame:
        return intermediate.phases_of_play(self.stg_phases_of_play)

    # marts
    @cached_property
    def player_match_metrics(self) -> DataFrame:
        return marts.player_match_metrics(self.player_matches, self.stg_matches, self.stg_dynamic_events)

    @cached_property
    def team_possession_clock(self) -> DataFrame:
        return marts.team_possession_clock(self.player_matches)

    @cached_property
    def team_match_summary(self) -> DataFrame:
        return marts.team_match_summary(self.player_matches, self.stg_matches, self.stg_dynamic_events)

    @cached_property
    def team_season_summary(self) -> DataFrame:
        return marts.team_season_summary(self.team_match_summary)

    @cached_property
    def team_competition_season_summary(self) -> DataFrame:
        return marts.team_competition_season_summary(self.team_match_summary, self.stg_matches)

    @cached_property
    def team_phase_summary(self) -> DataFrame:
        return marts.team_phase_summary(self.phases_of_play)

    @cached_property
    def player_season_metrics(self) -> DataFrame:
        return marts.player_season_metrics(self.player_match_metrics)

    @cached_property
    def team_phase_season_summary(self) -> DataFrame:
        return marts.team_phase_season_summary(self.team_phase_summary)

    @cached_property
    def position_group_rates(self) -> DataFrame:
        return marts.position_group_rates(self.player_match_metrics, self.stg_matches)


# Stored models by layer, in build order.
MODEL_LAYERS: dict[str, str] = {
    "stg_matches": "staging",
    "stg_match_players": "staging",
    "stg_dynamic_events": "staging",
    "stg_phases_of_play": "staging",
    "player_matches": "intermediate",
    "off_ball_runs": "intermediate",
    "passing_options": "intermediate",
    "on_ball_engagements": "intermediate",
    "player_possessions": "intermediate",
    "phases_of_play": "intermediate",
    "player_match_metrics": "marts",
    "team_match_summary": "marts",
    "team_season_summary": "marts",
    "team_phase_summary": "marts",
}

# Storage partitioning of stored models; the stacked events split by kind so
# that each typed table prunes to its own files.
PARTITIONING: dict[str, tuple[str, ...]] = {"stg_dynamic_events": ("event_type",)}
