"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each query reads the raw tables registered as views under their names and
computes a job's result independently of Spark, with the same exact sums
and rounding. Tests compare every job with its statement here. Staging
tables carry a load time that differs per build, so the staged models are
stated without it and only used inside other statements.
"""

from __future__ import annotations

from touchline.functions import duckdb_text as X

# --- staged and typed models as common table expressions ---------------------------

STG_MATCHES = r"""
stg_matches AS (
  SELECT id AS match_id,
         TRY_CAST(NULLIF(regexp_extract(date_time, '^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)', 1), '') AS TIMESTAMP) AS kicked_off_at,
         CAST(TRY_CAST(NULLIF(regexp_extract(date_time, '^\s*(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)', 1), '') AS TIMESTAMP) AS DATE) AS match_date,
         competition_edition.competition.name AS competition_name,
         competition_edition.season.name AS season_name,
         home_team.id AS home_team_id, home_team.short_name AS home_team_name,
         away_team.id AS away_team_id, away_team.short_name AS away_team_name,
         home_team_score, away_team_score, stadium.name AS stadium_name,
         pitch_length, pitch_width, source_file AS _source_file
  FROM match_documents
)"""

STG_MATCH_PLAYERS = """
stg_match_players AS (
  SELECT match_id, p.id AS player_id, p.team_id AS team_id, p.short_name AS player_short_name,
         p.first_name AS player_first_name, p.last_name AS player_last_name, p.birthday AS birthday,
         p.number AS shirt_number, p.player_role.acronym AS position_acronym,
         p.player_role.position_group AS position_group, p.start_time AS start_time, p.end_time AS end_time,
         p.goal AS goals, p.own_goal AS own_goals, p.yellow_card AS yellow_cards, p.red_card AS red_cards,
         p.playing_time.total.minutes_played AS minutes_played,
         p.playing_time.total.minutes_tip AS minutes_tip,
         p.playing_time.total.minutes_otip AS minutes_otip,
         _source_file
  FROM (SELECT id AS match_id, unnest(players) AS p, source_file AS _source_file FROM match_documents)
)"""

MATCH_TEAMS = """
match_teams AS (
  SELECT DISTINCT match_id, home_team_id AS team_id, home_team_name AS team_name FROM stg_matches
  UNION
  SELECT DISTINCT match_id, away_team_id, away_team_name FROM stg_matches
)"""

PLAYER_MATCHES = """
player_matches AS (
  SELECT CAST(p.match_id AS VARCHAR) || '-' || CAST(p.player_id AS VARCHAR) AS player_match_id,
         p.match_id, p.player_id, p.team_id, t.team_name, p.player_short_name AS player_name,
         p.position_acronym, p.position_group, p.shirt_number, p.minutes_played, p.minutes_tip,
         p.minutes_otip, p.goals, p.yellow_cards, p.red_cards
  FROM stg_match_players p
  LEFT JOIN match_teams t ON p.match_id = t.match_id AND p.team_id = t.team_id
  WHERE p.minutes_played > 0
)"""

_LEADING = """CAST(match_id AS VARCHAR) || '-' || event_id AS {key}, event_id, match_id, period, minute_start,
         duration AS duration_seconds, player_id, player_name, team_id, team_shortname AS team_name,
         player_position AS position_acronym"""

OFF_BALL_RUNS = f"""
off_ball_runs AS (
  SELECT {_LEADING.format(key="run_id")},
         event_subtype AS run_type, x_start, y_start, x_end, y_end, third_start, third_end,
         distance_covered AS distance_covered_m, speed_avg AS speed_avg_kmh, dangerous AS is_dangerous,
         targeted AS was_targeted, received AS was_received, intended_run_behind AS is_run_in_behind,
         break_defensive_line AS breaks_defensive_line, xthreat, lead_to_shot AS led_to_shot,
         lead_to_goal AS led_to_goal
  FROM match_events WHERE event_type = 'off_ball_run'
)"""

PASSING_OPTIONS = f"""
passing_options AS (
  SELECT {_LEADING.format(key="passing_option_id")},
         player_in_possession_id, player_in_possession_name, x_start, y_start, third_start, xthreat,
         dangerous AS is_dangerous, difficult_pass_target AS is_difficult_target, targeted AS was_targeted,
         received AS was_received, received_in_space AS was_received_in_space,
         first_line_break AS breaks_first_line, last_line_break AS breaks_last_line
  FROM match_events WHERE event_type = 'passing_option'
)"""

ON_BALL_ENGAGEMENTS = f"""
on_ball_engagements AS (
  SELECT {_LEADING.format(key="engagement_id")},
         event_subtype AS engagement_type, player_in_possession_id, player_in_possession_name,
         x_start, y_start, third_start, distance_covered AS distance_covered_m, speed_avg AS speed_avg_kmh,
         interplayer_distance_min AS closest_distance_m, beaten_by_possession AS was_beaten_by_ball,
         beaten_by_movement AS was_beaten_by_movement, stop_possession_danger AS stopped_danger,
         reduce_possession_danger AS reduced_danger, force_backward AS forced_backward_pass,
         pressing_chain AS part_of_pressing_chain
  FROM match_events WHERE event_type = 'on_ball_engagement'
)"""

PLAYER_POSSESSIONS = f"""
player_possessions AS (
  SELECT {_LEADING.format(key="possession_id")},
         x_start, y_start, third_start, xshot, xloss, end_type
  FROM match_events WHERE event_type = 'player_possession'
)"""

PHASES_OF_PLAY = """
phases_of_play AS (
  SELECT CAST(match_id AS VARCHAR) || '-' || CAST("index" AS VARCHAR) AS phase_id, "index" AS phase_index,
         match_id, period, minute_start, duration AS duration_seconds, team_in_possession_id,
         team_in_possession_shortname AS team_in_possession_name,
         team_in_possession_phase_type AS in_possession_phase,
         team_out_of_possession_phase_type AS out_of_possession_phase, third_start, third_end,
         team_possession_loss_in_phase AS lost_possession, team_possession_lead_to_shot AS led_to_shot,
         team_possession_lead_to_goal AS led_to_goal
  FROM phase_events
)"""

STACKED_MEASURES = """
stacked AS (
  SELECT match_id, player_id, team_id, 'run' AS kind, is_run_in_behind AS in_behind, is_dangerous AS dangerous,
         was_received AS received, CAST(NULL AS BOOLEAN) AS last_line, distance_covered_m AS run_distance,
         speed_avg_kmh AS run_speed, CAST(NULL AS DOUBLE) AS option_xthreat, CAST(NULL AS VARCHAR) AS engagement_type,
         CAST(NULL AS BOOLEAN) AS beaten, CAST(NULL AS BOOLEAN) AS forced_back, CAST(NULL AS BOOLEAN) AS stopped
  FROM off_ball_runs
  UNION ALL
  SELECT match_id, player_id, team_id, 'option', NULL, is_dangerous, was_received, breaks_last_line, NULL, NULL,
         xthreat, NULL, NULL, NULL, NULL
  FROM passing_options
  UNION ALL
  SELECT match_id, player_id, team_id, 'engagement', NULL, NULL, NULL, NULL, NULL, NULL, NULL, engagement_type,
         was_beaten_by_ball OR was_beaten_by_movement, forced_backward_pass, stopped_danger
  FROM on_ball_engagements
)"""

PLAYER_MEASURES = f"""
player_measures AS (
  SELECT match_id, player_id,
    count(*) FILTER (WHERE kind = 'run') AS off_ball_runs,
    count(*) FILTER (WHERE kind = 'run' AND in_behind) AS runs_in_behind,
    count(*) FILTER (WHERE kind = 'run' AND dangerous) AS dangerous_runs,
    count(*) FILTER (WHERE kind = 'run' AND received) AS runs_received,
    {X.exact_sum("run_distance")} AS run_distance,
    {X.exact_mean("run_speed")} AS run_speed,
    count(*) FILTER (WHERE kind = 'option') AS passing_options,
    count(*) FILTER (WHERE kind = 'option' AND dangerous) AS dangerous_options,
    count(*) FILTER (WHERE kind = 'option' AND received) AS options_received,
    count(*) FILTER (WHERE kind = 'option' AND last_line) AS options_breaking_last_line,
    {X.exact_sum("option_xthreat")} AS option_xthreat,
    count(*) FILTER (WHERE kind = 'engagement') AS on_ball_engagements,
    count(*) FILTER (WHERE kind = 'engagement' AND engagement_type = 'pressing') AS pressing_engagements,
    count(*) FILTER (WHERE kind = 'engagement' AND engagement_type = 'counter_press') AS counter_press_engagements,
    count(*) FILTER (WHERE kind = 'engagement' AND engagement_type = 'recovery_press') AS recovery_press_engagements,
    count(*) FILTER (WHERE kind = 'engagement' AND beaten) AS times_beaten,
    count(*) FILTER (WHERE kind = 'engagement' AND forced_back) AS forced_backward_passes,
    count(*) FILTER (WHERE kind = 'engagement' AND stopped) AS danger_stopped
  FROM stacked GROUP BY match_id, player_id
)"""

_PMM_COUNTS = [
    "off_ball_runs", "runs_in_behind", "dangerous_runs", "runs_received", "passing_options",
    "dangerous_options", "options_received", "options_breaking_last_line", "on_ball_engagements",
    "pressing_engagements", "counter_press_engagements", "recovery_press_engagements",
    "times_beaten", "forced_backward_passes", "danger_stopped",
]
_PMM_FILLED = ",\n    ".join(f"CAST(coalesce(m.{c}, 0) AS BIGINT) AS {c}" for c in _PMM_COUNTS)

PLAYER_MATCH_METRICS = f"""
pmm_filled AS (
  SELECT s.player_match_id, s.match_id, f.match_date, f.home_team_name || ' v ' || f.away_team_name AS fixture,
    s.player_id, s.player_name, s.team_name, s.position_acronym, s.position_group,
    s.minutes_played, s.minutes_tip, s.minutes_otip,
    {_PMM_FILLED},
    coalesce({X.round_half_away("m.run_distance", 1)}, 0) AS run_distance_m,
    {X.round_half_away("m.run_speed", 1)} AS avg_run_speed_kmh,
    coalesce({X.round_half_away("m.option_xthreat", 4)}, 0) AS option_xthreat
  FROM player_matches s
  JOIN stg_matches f ON s.match_id = f.match_id
  LEFT JOIN player_measures m ON s.match_id = m.match_id AND s.player_id = m.player_id
),
player_match_metrics AS (
  SELECT player_match_id, match_id, match_date, fixture, player_id, player_name, team_name, position_acronym,
    position_group, minutes_played, minutes_tip, minutes_otip, off_ball_runs, runs_in_behind, dangerous_runs,
    runs_received, run_distance_m, avg_run_speed_kmh, passing_options, dangerous_options, options_received,
    options_breaking_last_line, option_xthreat,
    {X.per_30("off_ball_runs", "minutes_tip")} AS off_ball_runs_per_30_tip,
    {X.per_30("runs_in_behind", "minutes_tip")} AS runs_in_behind_per_30_tip,
    {X.per_30("dangerous_runs", "minutes_tip")} AS dangerous_runs_per_30_tip,
    {X.per_30("passing_options", "minutes_tip")} AS passing_options_per_30_tip,
    {X.per_30("dangerous_options", "minutes_tip")} AS dangerous_options_per_30_tip,
    on_ball_engagements, pressing_engagements, counter_press_engagements, recovery_press_engagements,
    times_beaten, forced_backward_passes, danger_stopped,
    {X.per_30("on_ball_engagements", "minutes_otip")} AS engagements_per_30_otip,
    {X.per_30("counter_press_engagements", "minutes_otip")} AS counter_press_per_30_otip
  FROM pmm_filled
)"""

TEAM_POSSESSION_CLOCK = f"""
team_possession_clock AS (
  SELECT match_id, team_id, max(team_name) AS team_name,
    {X.round_half_away("max(minutes_tip)", 1)} AS team_minutes_tip,
    {X.round_half_away("max(minutes_otip)", 1)} AS team_minutes_otip
  FROM player_matches GROUP BY match_id, team_id
)"""

_TMS_COUNTS = [
    "off_ball_runs", "runs_in_behind", "runs_received", "passing_options", "dangerous_options",
    "options_breaking_last_line", "on_ball_engagements", "counter_press_engagements", "forced_backward_passes",
]

TEAM_MATCH_SUMMARY = f"""
team_measures AS (
  SELECT match_id, team_id,
    count(*) FILTER (WHERE kind = 'run') AS off_ball_runs,
    count(*) FILTER (WHERE kind = 'run' AND in_behind) AS runs_in_behind,
    count(*) FILTER (WHERE kind = 'run' AND received) AS runs_received,
    {X.exact_sum("run_distance")} AS run_distance,
    count(*) FILTER (WHERE kind = 'option') AS passing_options,
    count(*) FILTER (WHERE kind = 'option' AND dangerous) AS dangerous_options,
    count(*) FILTER (WHERE kind = 'option' AND last_line) AS options_breaking_last_line,
    count(*) FILTER (WHERE kind = 'engagement') AS on_ball_engagements,
    count(*) FILTER (WHERE kind = 'engagement' AND engagement_type = 'counter_press') AS counter_press_engagements,
    count(*) FILTER (WHERE kind = 'engagement' AND forced_back) AS forced_backward_passes
  FROM stacked GROUP BY match_id, team_id
),
tms_filled AS (
  SELECT CAST(s.match_id AS VARCHAR) || '-' || CAST(s.team_id AS VARCHAR) AS team_match_id,
    s.match_id, f.match_date, f.home_team_name || ' v ' || f.away_team_name AS fixture, s.team_id, s.team_name,
    s.team_minutes_tip, s.team_minutes_otip,
    {", ".join(f"CAST(coalesce(m.{c}, 0) AS BIGINT) AS {c}" for c in _TMS_COUNTS)},
    coalesce({X.round_half_away("m.run_distance", 1)}, 0) AS run_distance_m
  FROM team_possession_clock s
  JOIN stg_matches f ON s.match_id = f.match_id
  LEFT JOIN team_measures m ON s.match_id = m.match_id AND s.team_id = m.team_id
),
team_match_summary AS (
  SELECT team_match_id, match_id, match_date, fixture, team_id, team_name, team_minutes_tip, team_minutes_otip,
    off_ball_runs, runs_in_behind, runs_received, run_distance_m, passing_options, dangerous_options,
    options_breaking_last_line, on_ball_engagements, counter_press_engagements, forced_backward_passes,
    {X.per_30("off_ball_runs", "team_minutes_tip")} AS off_ball_runs_per_30_tip,
    {X.per_30("dangerous_options", "team_minutes_tip")} AS dangerous_options_per_30_tip,
    {X.per_30("on_ball_engagements", "team_minutes_otip")} AS engagements_per_30_otip
  FROM tms_filled
)"""


def _rollup(name: str, source: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    return f"""
{name}_sums AS (
  SELECT {key_list}, max(team_name) AS team_name, count(*) AS matches_in_sample,
    min(match_date) AS first_match_date, max(match_date) AS last_match_date,
    {X.round_half_away(X.exact_sum("team_minutes_tip"), 1)} AS minutes_tip,
    {X.round_half_away(X.exact_sum("team_minutes_otip"), 1)} AS minutes_otip,
    CAST(sum(off_ball_runs) AS BIGINT) AS off_ball_runs, CAST(sum(runs_in_behind) AS BIGINT) AS runs_in_behind,
    CAST(sum(runs_received) AS BIGINT) AS runs_received,
    {X.round_half_away(X.exact_sum("run_distance_m"), 1)} AS run_distance_m,
    CAST(sum(passing_options) AS BIGINT) AS passing_options, CAST(sum(dangerous_options) AS BIGINT) AS dangerous_options,
    CAST(sum(options_breaking_last_line) AS BIGINT) AS options_breaking_last_line,
    CAST(sum(on_ball_engagements) AS BIGINT) AS on_ball_engagements,
    CAST(sum(counter_press_engagements) AS BIGINT) AS counter_press_engagements,
    CAST(sum(forced_backward_passes) AS BIGINT) AS forced_backward_passes
  FROM {source} GROUP BY {key_list}
),
{name} AS (
  SELECT *,
    {X.per_30("off_ball_runs", "minutes_tip")} AS off_ball_runs_per_30_tip,
    {X.per_30("runs_in_behind", "minutes_tip")} AS runs_in_behind_per_30_tip,
    {X.per_30("passing_options", "minutes_tip")} AS passing_options_per_30_tip,
    {X.per_30("dangerous_options", "minutes_tip")} AS dangerous_options_per_30_tip,
    {X.per_30("on_ball_engagements", "minutes_otip")} AS engagements_per_30_otip,
    {X.per_30("counter_press_engagements", "minutes_otip")} AS counter_press_per_30_otip
  FROM {name}_sums
)"""


TEAM_SEASON_SUMMARY = _rollup("team_season_summary", "team_match_summary", ["team_id"])
TEAM_COMPETITION_SEASON_SUMMARY = """
tms_editions AS (
  SELECT t.*, s.competition_name, s.season_name
  FROM team_match_summary t JOIN stg_matches s ON t.match_id = s.match_id
),""" + _rollup(
    "team_competition_season_summary", "tms_editions", ["team_id", "competition_name", "season_name"]
)

TEAM_PHASE_SUMMARY = f"""
tps_groups AS (
  SELECT match_id, team_in_possession_id AS team_id, team_in_possession_name AS team_name, in_possession_phase,
    count(*) AS phases, {X.round_half_away(X.exact_sum("duration_seconds"), 1)} AS seconds,
    count(*) FILTER (WHERE led_to_shot) AS phases_leading_to_shot
  FROM phases_of_play
  GROUP BY match_id, team_in_possession_id, team_in_possession_name, in_possession_phase
),
tps_totals AS (
  SELECT match_id, team_id, {X.exact_sum("seconds")} AS total_seconds
  FROM tps_groups GROUP BY match_id, team_id
),
team_phase_summary AS (
  SELECT CAST(g.match_id AS VARCHAR) || '-' || CAST(g.team_id AS VARCHAR) || '-' || g.in_possession_phase AS team_phase_id,
    g.match_id, g.team_id, g.team_name, g.in_possession_phase, g.phases, g.seconds, g.phases_leading_to_shot,
    {X.pct("g.seconds", "t.total_seconds")} AS pct_of_possession_time
  FROM tps_groups g
  JOIN tps_totals t ON g.match_id IS NOT DISTINCT FROM t.match_id AND g.team_id IS NOT DISTINCT FROM t.team_id
)"""

PLAYER_SEASON_METRICS = f"""
psm_sums AS (
  SELECT player_id, max(player_name) AS player_name, count(*) AS matches,
    {X.round_half_away(X.exact_sum("minutes_played"), 1)} AS minutes_played,
    {X.round_half_away(X.exact_sum("minutes_tip"), 1)} AS minutes_tip,
    {X.round_half_away(X.exact_sum("minutes_otip"), 1)} AS minutes_otip,
    {", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in ["off_ball_runs", "runs_in_behind", "dangerous_runs", "passing_options", "dangerous_options", "on_ball_engagements", "counter_press_engagements"])}
  FROM player_match_metrics GROUP BY player_id
),
player_season_metrics AS (
  SELECT *,
    {X.per_30("off_ball_runs", "minutes_tip")} AS off_ball_runs_per_30_tip,
    {X.per_30("runs_in_behind", "minutes_tip")} AS runs_in_behind_per_30_tip,
    {X.per_30("dangerous_runs", "minutes_tip")} AS dangerous_runs_per_30_tip,
    {X.per_30("passing_options", "minutes_tip")} AS passing_options_per_30_tip,
    {X.per_30("dangerous_options", "minutes_tip")} AS dangerous_options_per_30_tip,
    {X.per_30("on_ball_engagements", "minutes_otip")} AS engagements_per_30_otip,
    {X.per_30("counter_press_engagements", "minutes_otip")} AS counter_press_per_30_otip
  FROM psm_sums
)"""

TEAM_PHASE_SEASON_SUMMARY = f"""
tpss_groups AS (
  SELECT team_id, in_possession_phase, max(team_name) AS team_name, count(DISTINCT match_id) AS matches,
    CAST(sum(phases) AS BIGINT) AS phases, {X.round_half_away(X.exact_sum("seconds"), 1)} AS seconds,
    CAST(sum(phases_leading_to_shot) AS BIGINT) AS phases_leading_to_shot
  FROM team_phase_summary GROUP BY team_id, in_possession_phase
),
tpss_totals AS (
  SELECT team_id, {X.exact_sum("seconds")} AS total_seconds FROM team_phase_summary GROUP BY team_id
),
team_phase_season_summary AS (
  SELECT g.team_id, g.in_possession_phase, g.team_name, g.matches, g.phases, g.seconds, g.phases_leading_to_shot,
    {X.pct("g.seconds", "t.total_seconds")} AS pct_of_possession_time
  FROM tpss_groups g LEFT JOIN tpss_totals t ON g.team_id IS NOT DISTINCT FROM t.team_id
)"""

POSITION_GROUP_RATES = f"""
pgr_sums AS (
  SELECT s.competition_name, s.season_name, m.position_group, count(*) AS player_matches,
    {X.round_half_away(X.exact_sum("m.minutes_tip"), 1)} AS minutes_tip,
    {X.round_half_away(X.exact_sum("m.minutes_otip"), 1)} AS minutes_otip,
    CAST(sum(m.off_ball_runs) AS BIGINT) AS off_ball_runs, CAST(sum(m.passing_options) AS BIGINT) AS passing_options,
    CAST(sum(m.on_ball_engagements) AS BIGINT) AS on_ball_engagements
  FROM player_match_metrics m JOIN stg_matches s ON m.match_id = s.match_id
  GROUP BY s.competition_name, s.season_name, m.position_group
),
position_group_rates AS (
  SELECT *,
    {X.per_30("off_ball_runs", "minutes_tip")} AS off_ball_runs_per_30_tip,
    {X.per_30("passing_options", "minutes_tip")} AS passing_options_per_30_tip,
    {X.per_30("on_ball_engagements", "minutes_otip")} AS engagements_per_30_otip
  FROM pgr_sums
)"""

# Dependencies between the expressions above, in the order they must appear.
_CTES: list[tuple[str, str, list[str]]] = [
    ("stg_matches", STG_MATCHES, []),
    ("stg_match_players", STG_MATCH_PLAYERS, []),
    ("match_teams", MATCH_TEAMS, ["stg_matches"]),
    ("player_matches", PLAYER_MATCHES, ["stg_match_players", "match_teams"]),
    ("off_ball_runs", OFF_BALL_RUNS, []),
    ("passing_options", PASSING_OPTIONS, []),
    ("on_ball_engagements", ON_BALL_ENGAGEMENTS, []),
    ("player_possessions", PLAYER_POSSESSIONS, []),
    ("phases_of_play", PHASES_OF_PLAY, []),
    ("stacked", STACKED_MEASURES, ["off_ball_runs", "passing_options", "on_ball_engagements"]),
    ("player_measures", PLAYER_MEASURES, ["stacked"]),
    ("player_match_metrics", PLAYER_MATCH_METRICS, ["player_matches", "stg_matches", "player_measures"]),
    ("team_possession_clock", TEAM_POSSESSION_CLOCK, ["player_matches"]),
    ("team_match_summary", TEAM_MATCH_SUMMARY, ["team_possession_clock", "stg_matches", "stacked"]),
    ("team_season_summary", TEAM_SEASON_SUMMARY, ["team_match_summary"]),
    ("team_competition_season_summary", TEAM_COMPETITION_SEASON_SUMMARY, ["team_match_summary", "stg_matches"]),
    ("team_phase_summary", TEAM_PHASE_SUMMARY, ["phases_of_play"]),
    ("player_season_metrics", PLAYER_SEASON_METRICS, ["player_match_metrics"]),
    ("team_phase_season_summary", TEAM_PHASE_SEASON_SUMMARY, ["team_phase_summary"]),
    ("position_group_rates", POSITION_GROUP_RATES, ["player_match_metrics", "stg_matches"]),
]


def with_models(select: str, *models: str) -> str:
    """``select`` preceded by the common table expressions of ``models`` and their inputs."""
    deps = {name: needs for name, _, needs in _CTES}
    wanted: set[str] = set()

    def visit(name: str) -> None:
        if name in wanted:
            return
        wanted.add(name)
        for dep in deps[name]:
            visit(dep)

    for model in models:
        visit(model)
    parts = [body.strip() for name, body, _ in _CTES if name in wanted]
    return "WITH " + ",\n".join(parts) + "\n" + select.strip()
