"""The declared data rules of the models, reconciliations and key profiles.

Rules are data, evaluated as Spark jobs: each model's not-null rules share
one aggregation, key rules are grouped counts and relationship rules are
anti-joins against distinct parent keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import checks
from touchline.operators.shaping import union_all
from touchline.plans.intermediate import ENGAGEMENT, OPTION, RUN

# Declared not-null rules per model.
NOT_NULL_RULES: dict[str, list[str]] = {
    "stg_matches": ["match_id", "match_date", "home_team_name", "away_team_name"],
    "stg_match_players": ["match_id", "player_id"],
    "stg_dynamic_events": ["event_id", "match_id", "event_type", "_source_file"],
    "player_matches": ["player_match_id", "match_id", "player_id", "team_name", "minutes_played"],
    "off_ball_runs": ["run_id", "match_id", "player_id", "run_type"],
    "passing_options": ["passing_option_id", "match_id", "player_id"],
    "on_ball_engagements": ["engagement_id", "match_id", "engagement_type"],
    "player_match_metrics": ["player_match_id", "player_name", "minutes_tip", "off_ball_runs"],
    "team_match_summary": ["team_match_id", "team_name"],
    "team_season_summary": ["team_id", "team_name", "matches_in_sample", "minutes_tip"],
    "stg_phases_of_play": ["match_id", "index", "_source_file"],
    "phases_of_play": ["phase_id", "match_id"],
}

# Declared unique keys; the build gates on all but the phase mart's, which
# the key check still reports.
UNIQUE_RULES: dict[str, str] = {
    "stg_matches": "match_id",
    "player_matches": "player_match_id",
    "off_ball_runs": "run_id",
    "passing_options": "passing_option_id",
    "on_ball_engagements": "engagement_id",
    "phases_of_play": "phase_id",
    "player_match_metrics": "player_match_id",
    "team_match_summary": "team_match_id",
    "team_season_summary": "team_id",
}
KEY_CHECKS: dict[str, str] = {**UNIQUE_RULES, "team_phase_summary": "team_phase_id"}

# Accepted values per model column.
ACCEPTED_VALUE_RULES: dict[str, tuple[str, list[str]]] = {
    "stg_dynamic_events": ("event_type", schemas.EVENT_TYPES),
    "player_matches": ("position_group", schemas.POSITION_GROUPS),
    "off_ball_runs": ("run_type", schemas.RUN_TYPES),
    "on_ball_engagements": ("engagement_type", schemas.ENGAGEMENT_TYPES),
    "phases_of_play": ("in_possession_phase", schemas.PHASE_TYPES),
}

# Models whose match_id must name a staged match document.
MATCH_LINK_CHILDREN = ["player_matches", "off_ball_runs", "passing_options", "on_ball_engagements", "phases_of_play"]


def not_null_counts(model: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """``(model, column_name, null_rows)`` for the given columns, from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    rows = F.array(*[
        F.struct(F.lit(model).alias("model"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(columns)
    ])
    return counts.select(F.inline(rows))


def _union(frames: list[DataFrame]) -> DataFrame:
    return union_all(frames)


def not_null_check(models: Mapping[str, DataFrame], rules: Mapping[str, list[str]] = NOT_NULL_RULES) -> DataFrame:
    """Null counts of every declared not-null rule, passing rules included."""
    return _union([not_null_counts(m, models[m], cols) for m, cols in rules.items()])


def unique_key_check(models: Mapping[str, DataFrame], rules: Mapping[str, str] = KEY_CHECKS) -> DataFrame:
    """Key values occurring more than once, per model."""
    frames = []
    for model, key in rules.items():
        dup = checks.check_unique(models[model], key)
        frames.append(dup.select(
            F.lit(model).alias("model"), F.lit(key).alias("key_column"),
            F.col(f"`{key}`").cast("string").alias("key_value"), F.col("n").cast("bigint").alias("n"),
        ))
    return _union(frames)


def accepted_values_check(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside the accepted list, with their counts."""
    return checks.check_accepted_values(df, column, values).select(
        F.col(f"`{column}`").alias(column), F.col("n").cast("bigint").alias("n")
    )


def event_grain_check(stg_events: DataFrame) -> DataFrame:
    """Repeated ``(match_id, event_id)`` keys of the staged events."""
    return checks.check_grain(stg_events, ["match_id", "event_id"])


def phase_grain_check(stg_phases: DataFrame) -> DataFrame:
    """Repeated ``(match_id, index)`` keys of the staged phases."""
    return checks.check_grain(stg_phases, ["match_id", "index"])


def two_teams_per_match_check(team_matches: DataFrame) -> DataFrame:
    """Matches of the team mart without exactly two team rows."""
    return checks.check_group_size(team_matches, ["match_id"], 2, "teams")


def runs_received_check(metrics: DataFrame) -> DataFrame:
    """Player-match rows with more received runs than runs made."""
    return checks.check_part_within_whole(metrics, "runs_received", "off_ball_runs").select(
        "player_match_id", "off_ball_runs", "runs_received"
    )


def _rows_by_match(model: DataFrame) -> DataFrame:
    """Row counts per match, so that a match with many rows meets a join as one."""
    return model.groupBy("match_id").agg(F.count(F.lit(1)).alias("rows"))


def match_link_check(models: Mapping[str, DataFrame], children: list[str] = MATCH_LINK_CHILDREN) -> DataFrame:
    """Per child model, non-null match ids without a staged match document, with row counts."""
    parent = models["stg_matches"]
    frames = []
    for child in children:
        orphans = checks.check_relationship(_rows_by_match(models[child]), "match_id", parent, "match_id")
        frames.append(orphans.select(F.lit(child).alias("model"), "match_id", "rows"))
    return _union(frames)


def rule_counts(name: str, models: Mapping[str, DataFrame]) -> list[DataFrame]:
    """``(rule_type, model, column_name, failures)`` of the rules declared on one model."""
    df, frames = models[name], []

    def add(rule: str, column: str, violations: DataFrame, failures: Column = F.count(F.lit(1))) -> None:
        frames.append(violations.agg(failures.alias("failures")).select(
            F.lit(rule).alias("rule_type"), F.lit(name).alias("model"), F.lit(column).alias("column_name"), "failures"
        ))

    if name in NOT_NULL_RULES:
        frames.append(not_null_counts(name, df, NOT_NULL_RULES[name]).select(
            F.lit("not_null").alias("rule_type"), "model", "column_name", F.col("null_rows").alias("failures")
        ))
    if name in UNIQUE_RULES:
        add("unique", UNIQUE_RULES[name], checks.check_unique(df, UNIQUE_RULES[name]))
    if name in ACCEPTED_VALUE_RULES:
        column, values = ACCEPTED_VALUE_RULES[name]
        add("accepted_values", column, checks.check_accepted_values(df, column, values))
    if name in MATCH_LINK_CHILDREN:
        orphans = checks.check_relationship(_rows_by_match(df), "match_id", models["stg_matches"], "match_id")
        add("relationships", "match_id", orphans, F.coalesce(F.sum("rows"), F.lit(0)))
    if name == "stg_dynamic_events":
        add("grain", "match_id,event_id", event_grain_check(df))
    if name == "team_match_summary":
        add("group_size", "match_id", two_teams_per_match_check(df))
    if name == "player_match_metrics":
        add("part_within_whole", "runs_received", runs_received_check(df))
    return frames


def quality_report(models: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> DataFrame:
    """Failures per rule declared on the named models, or on all; ``passed`` when a rule has none."""
    frames = [frame for name in names or models for frame in rule_counts(name, models)]
    report = _union(frames)
    return report.select(
        "rule_type", "model", "column_name", F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


def event_layer_reconciliation(stg_events: DataFrame, runs: DataFrame, options: DataFrame, engagements: DataFrame) -> DataFrame:
    """Staged rows of each modelled event kind beside the rows of its typed table."""
    kinds = [RUN, OPTION, ENGAGEMENT]
    staged = stg_events.agg(*[F.count_if(F.col("event_type") == k).alias(k) for k in kinds])
    staged_rows = staged.select(F.inline(F.array(*[
        F.struct(F.lit("staging (filtered)").alias("layer"), F.lit(k).alias("event_type"), F.col(k).alias("events"))
        for k in kinds
    ])))
    typed = [
        t.agg(F.count(F.lit(1)).alias("events")).select(
            F.lit("intermediate").alias("layer"), F.lit(k).alias("event_type"), "events"
        )
        for k, t in zip(kinds, [runs, options, engagements], strict=True)
    ]
    return _union([staged_rows, *typed]).orderBy("event_type", "layer")


def phase_layer_reconciliation(stg_phases: DataFrame, phases: DataFrame) -> DataFrame:
    """Staged and typed phase row counts side by side in one row."""
    return stg_phases.agg(F.count(F.lit(1)).alias("staging_rows")).select(
        "staging_rows", checks.count_rows(phases).alias("intermediate_rows")
    )


def season_match_reconciliation(season: DataFrame, team_matches: DataFrame) -> DataFrame:
    """Season totals against sums of the match rows, per team."""
    from touchline.functions.exact import exact_sum
    from touchline.functions.rounding import round_columns

    sums = team_matches.groupBy("team_id").agg(
        F.sum("off_ball_runs").alias("match_off_ball_runs"),
        F.sum("on_ball_engagements").alias("match_on_ball_engagements"),
        exact_sum("team_minutes_tip").alias("match_minutes_tip"),
    )
    sums = round_columns(sums, {"match_minutes_tip": 1})
    s = season.alias("s").join(sums.alias("m"), F.col("s.team_id").eqNullSafe(F.col("m.team_id")), "left")
    return s.select(
        F.col("s.team_id").alias("team_id"),
        F.col("s.off_ball_runs").alias("season_off_ball_runs"),
        F.col("m.match_off_ball_runs").cast("bigint").alias("match_off_ball_runs"),
        F.col("s.on_ball_engagements").alias("season_on_ball_engagements"),
        F.col("m.match_on_ball_engagements").cast("bigint").alias("match_on_ball_engagements"),
        F.col("s.minutes_tip").alias("season_minutes_tip"),
        F.col("m.match_minutes_tip").alias("match_minutes_tip"),
        (
            F.col("s.off_ball_runs").eqNullSafe(F.col("m.match_off_ball_runs"))
            & F.col("s.on_ball_engagements").eqNullSafe(F.col("m.match_on_ball_engagements"))
            & F.col("s.minutes_tip").eqNullSafe(F.col("m.match_minutes_tip"))
        ).alias("agrees"),
    )


def unattributed_player_events(
    runs: DataFrame, options: DataFrame, engagements: DataFrame, player_matches: DataFrame
) -> DataFrame:
    """Events the team mart counts but the player mart drops, per match, team and kind.

    Events are first counted per ``(match_id, player_id, team_id, kind)``,
    so the anti-join probes one row per player and match instead of every
    event, and a hot team never floods one reducer.
    """
    kinds = [(RUN, runs), (OPTION, options), (ENGAGEMENT, engagements)]
    stacked = _union([
        t.select("match_id", "player_id", "team_id", F.lit(k).alias("event_type")) for k, t in kinds
    ])
    per_player = stacked.groupBy("match_id", "player_id", "team_id", "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )
    played = player_matches.select("match_id", "player_id").distinct()
    unattributed = per_player.alias("e").join(
        played.alias("p"),
        (F.col("e.match_id") == F.col("p.match_id")) & (F.col("e.player_id") == F.col("p.player_id")),
        "left_anti",
    )
    return unattributed.groupBy("match_id", "team_id", "event_type").agg(
        F.sum("events").cast("bigint").alias("events")
    )


def event_key_profile(stg_events: DataFrame) -> DataFrame:
    """Rows against distinct event ids and distinct ``(match_id, event_id)`` pairs."""
    return checks.key_profile(
        stg_events, "event_id", ["match_id", "event_id"],
        ["rows", "distinct_event_ids", "distinct_match_event_pairs"],
    )


def phase_key_profile(stg_phases: DataFrame) -> DataFrame:
    """Rows against distinct phase indexes and distinct ``(match_id, index)`` pairs."""
    return checks.key_profile(
        stg_phases, "index", ["match_id", "index"],
        ["rows", "distinct_indexes", "distinct_match_index_pairs"],
    )
