"""Reference SQL (DuckDB dialect) by query name, for testing the Spark jobs.

The statements read the raw tables registered as views under their names.
Jobs whose results depend on the load time, on sampling sketches, on model
training or on a stream have no statement here; their tests check them by
other means.
"""

from __future__ import annotations

from touchline.functions import duckdb_text as X
from touchline.plans.reference_sql import with_models


def _model(name: str) -> str:
    return with_models(f"SELECT * FROM {name}", name)


_ONE_MATCH = "match_id = (SELECT min(match_id) FROM {table})"

ORACLE_SQL: dict[str, str] = {
    "match_teams": _model("match_teams"),
    "player_matches": _model("player_matches"),
    "off_ball_runs": _model("off_ball_runs"),
    "passing_options": _model("passing_options"),
    "on_ball_engagements": _model("on_ball_engagements"),
    "player_possessions": _model("player_possessions"),
    "phases_of_play": _model("phases_of_play"),
    "player_match_metrics": _model("player_match_metrics"),
    "team_possession_clock": _model("team_possession_clock"),
    "team_match_summary": _model("team_match_summary"),
    "team_season_summary": with_models(
        """SELECT team_id, team_name, matches_in_sample, first_match_date, last_match_date, minutes_tip,
        minutes_otip, off_ball_runs, runs_in_behind, runs_received, run_distance_m, passing_options,
        dangerous_options, options_breaking_last_line, on_ball_engagements, counter_press_engagements,
        forced_backward_passes, off_ball_runs_per_30_tip, runs_in_behind_per_30_tip, passing_options_per_30_tip,
        dangerous_options_per_30_tip, engagements_per_30_otip, counter_press_per_30_otip
        FROM team_season_summary""",
        "team_season_summary",
    ),
    "team_competition_season_summary": with_models(
        """SELECT team_id, competition_name, season_name, team_name, matches_in_sample, first_match_date,
        last_match_date, minutes_tip, minutes_otip, off_ball_runs, runs_in_behind, runs_received, run_distance_m,
        passing_options, dangerous_options, options_breaking_last_line, on_ball_engagements,
        counter_press_engagements, forced_backward_passes, off_ball_runs_per_30_tip, runs_in_behind_per_30_tip,
        passing_options_per_30_tip, dangerous_options_per_30_tip, engagements_per_30_otip, counter_press_per_30_otip
        FROM team_competition_season_summary""",
        "team_competition_season_summary",
    ),
    "team_phase_summary": _model("team_phase_summary"),
    "player_season_metrics": _model("player_season_metrics"),
    "team_phase_season_summary": _model("team_phase_season_summary"),
    "position_group_rates": _model("position_group_rates"),
    "match_lineup": with_models(
        f"""SELECT player_match_id, player_name, team_name, position_acronym, position_group, minutes_played,
        minutes_tip, off_ball_runs, passing_options, on_ball_engagements
        FROM player_match_metrics WHERE {_ONE_MATCH.format(table="player_match_metrics")}
        ORDER BY team_name ASC NULLS LAST, minutes_played DESC NULLS LAST, player_match_id ASC NULLS LAST
        LIMIT 12""",
        "player_match_metrics",
    ),
    "match_rate_leaders": with_models(
        f"""SELECT player_match_id, player_name, position_acronym, minutes_tip, off_ball_runs,
        off_ball_runs_per_30_tip, minutes_otip, on_ball_engagements, engagements_per_30_otip
        FROM player_match_metrics
        WHERE {_ONE_MATCH.format(table="player_match_metrics")} AND minutes_played > 45
        ORDER BY off_ball_runs_per_30_tip DESC NULLS LAST, player_match_id ASC NULLS LAST
        LIMIT 12""",
        "player_match_metrics",
    ),
    "fixture_report": with_models(
        """SELECT match_date, fixture, team_match_id, team_name, off_ball_runs, passing_options, dangerous_options,
        on_ball_engagements, counter_press_engagements FROM team_match_summary
        ORDER BY match_date ASC NULLS LAST, fixture ASC NULLS LAST, team_name ASC NULLS LAST,
                 team_match_id ASC NULLS LAST""",
        "team_match_summary",
    ),
    "season_report": with_models(
        """SELECT team_id, team_name, matches_in_sample, minutes_tip, off_ball_runs, off_ball_runs_per_30_tip,
        passing_options, dangerous_options, on_ball_engagements, engagements_per_30_otip FROM team_season_summary
        ORDER BY matches_in_sample DESC NULLS LAST, team_name ASC NULLS LAST, team_id ASC NULLS LAST""",
        "team_season_summary",
    ),
    "team_rate_ranking": with_models(
        """SELECT team_id, team_name, matches_in_sample, off_ball_runs_per_30_tip, engagements_per_30_otip
        FROM team_season_summary ORDER BY off_ball_runs_per_30_tip DESC NULLS LAST, team_id ASC NULLS LAST""",
        "team_season_summary",
    ),
    "run_type_distribution": with_models(
        f"""SELECT run_type, count(*) AS runs,
        {X.pct("count(*) FILTER (WHERE was_received)", "count(*)")} AS pct_received,
        {X.round_half_away(X.exact_mean("distance_covered_m"), 1)} AS avg_distance_m,
        {X.round_half_away(X.exact_mean("speed_avg_kmh"), 1)} AS avg_speed_kmh
        FROM off_ball_runs GROUP BY run_type ORDER BY runs DESC, run_type ASC NULLS LAST""",
        "off_ball_runs",
    ),
    "run_type_by_team": with_models(
        f"""SELECT team_id, run_type, runs, {X.pct("runs", "sum(runs) OVER (PARTITION BY team_id)")} AS pct_of_team_runs,
        pct_received, avg_distance_m, avg_speed_kmh FROM (
          SELECT team_id, run_type, count(*) AS runs,
          {X.pct("count(*) FILTER (WHERE was_received)", "count(*)")} AS pct_received,
          {X.round_half_away(X.exact_mean("distance_covered_m"), 1)} AS avg_distance_m,
          {X.round_half_away(X.exact_mean("speed_avg_kmh"), 1)} AS avg_speed_kmh
          FROM off_ball_runs GROUP BY team_id, run_type)""",
        "off_ball_runs",
    ),
    "engagement_type_distribution": with_models(
        f"""SELECT engagement_type, count(*) AS engagements,
        {X.pct("count(*) FILTER (WHERE forced_backward_pass)", "count(*)")} AS pct_forced_backward,
        {X.pct("count(*) FILTER (WHERE was_beaten_by_ball OR was_beaten_by_movement)", "count(*)")} AS pct_beaten,
        {X.round_half_away(X.exact_mean("closest_distance_m"), 1)} AS avg_closest_distance_m
        FROM on_ball_engagements GROUP BY engagement_type""",
        "on_ball_engagements",
    ),
    "possession_end_types": with_models(
        f"""SELECT end_type, count(*) AS possessions,
        {X.round_half_away(X.exact_mean("xshot"), 4)} AS avg_xshot,
        {X.round_half_away(X.exact_mean("xloss"), 4)} AS avg_xloss
        FROM player_possessions GROUP BY end_type""",
        "player_possessions",
    ),
    "player_possession_profile": with_models(
        f"""SELECT player_id, max(player_name) AS player_name, count(DISTINCT match_id) AS matches,
        count(*) AS possessions,
        {X.round_half_away(X.exact_mean("xshot"), 4)} AS avg_xshot,
        {X.round_half_away(X.exact_mean("xloss"), 4)} AS avg_xloss
        FROM player_possessions GROUP BY player_id""",
        "player_possessions",
    ),
    "team_pressing_by_third": with_models(
        f"""SELECT c.team_id, c.season_name, c.third_start, c.engagements,
          {X.pct("c.engagements", "sum(c.engagements) OVER (PARTITION BY c.team_id, c.season_name)")} AS pct_of_team_engagements,
          m.minutes_otip,
          {X.per_30("c.engagements", "m.minutes_otip")} AS engagements_per_30_otip
        FROM (
          SELECT e.team_id, s.season_name, e.third_start, count(*) AS engagements
          FROM on_ball_engagements e JOIN (SELECT DISTINCT match_id, season_name FROM stg_matches) s
            ON e.match_id = s.match_id
          GROUP BY e.team_id, s.season_name, e.third_start) c
        LEFT JOIN (
          SELECT k.team_id, s.season_name,
                 {X.round_half_away(X.exact_sum("k.team_minutes_otip"), 1)} AS minutes_otip
          FROM team_possession_clock k JOIN (SELECT DISTINCT match_id, season_name FROM stg_matches) s
            ON k.match_id = s.match_id
          GROUP BY k.team_id, s.season_name) m
          ON c.team_id IS NOT DISTINCT FROM m.team_id AND c.season_name IS NOT DISTINCT FROM m.season_name""",
        "on_ball_engagements", "team_possession_clock", "stg_matches",
    ),
    "table_inventory": with_models(
        " UNION ALL ".join(
            f"SELECT '{layer}' AS layer, '{model}' AS model, (SELECT count(*) FROM {source}) AS rows"
            for layer, model, source in [
                ("staging", "stg_matches", "stg_matches"), ("staging", "stg_match_players", "stg_match_players"),
                ("staging", "stg_dynamic_events", "match_events"), ("staging", "stg_phases_of_play", "phase_events"),
                ("intermediate", "player_matches", "player_matches"), ("intermediate", "off_ball_runs", "off_ball_runs"),
                ("intermediate", "passing_options", "passing_options"),
                ("intermediate", "on_ball_engagements", "on_ball_engagements"),
                ("intermediate", "player_possessions", "player_possessions"),
                ("intermediate", "phases_of_play", "phases_of_play"),
                ("marts", "player_match_metrics", "player_match_metrics"),
                ("marts", "team_match_summary", "team_match_summary"),
                ("marts", "team_season_summary", "team_season_summary"),
                ("marts", "team_phase_summary", "team_phase_summary"),
            ]
        ) + " ORDER BY layer, model",
        "stg_matches", "stg_match_players", "player_matches", "off_ball_runs", "passing_options",
        "on_ball_engagements", "player_possessions", "phases_of_play", "player_match_metrics",
        "team_match_summary", "team_season_summary", "team_phase_summary",
    ),
    "most_active_runners": with_models(
        f"""SELECT player_name, team_name, matches, minutes_tip, off_ball_runs,
        CAST(off_ball_runs AS DOUBLE) / minutes_tip * 30 AS runs_per_30_tip FROM (
          SELECT player_name, team_name, count(*) AS matches, {X.exact_sum("minutes_tip")} AS minutes_tip,
          CAST(sum(off_ball_runs) AS BIGINT) AS off_ball_runs
          FROM player_match_metrics GROUP BY player_name, team_name)
        WHERE minutes_tip >= 45
        ORDER BY runs_per_30_tip DESC NULLS LAST, player_name ASC NULLS LAST, team_name ASC NULLS LAST
        LIMIT 12""",
        "player_match_metrics",
    ),
    "dataset_coverage": with_models(
        """SELECT (SELECT count(*) FROM team_season_summary) AS teams,
        (SELECT count(DISTINCT match_id) FROM team_match_summary) AS matches,
        (SELECT count(DISTINCT player_id) FROM player_match_metrics) AS players""",
        "team_season_summary", "player_match_metrics",
    ),
    "match_phase_profile": with_models(
        f"""SELECT team_phase_id, team_name, in_possession_phase, phases, pct_of_possession_time
        FROM team_phase_summary WHERE {_ONE_MATCH.format(table="team_phase_summary")}
        ORDER BY team_name ASC NULLS LAST, pct_of_possession_time DESC NULLS LAST,
                 in_possession_phase ASC NULLS LAST""",
        "team_phase_summary",
    ),
    "event_grain_check": """SELECT match_id, event_id, count(*) AS n FROM match_events
        GROUP BY match_id, event_id HAVING count(*) > 1""",
    "phase_grain_check": """SELECT match_id, "index", count(*) AS n FROM phase_events
        GROUP BY match_id, "index" HAVING count(*) > 1""",
    "two_teams_per_match_check": with_models(
        "SELECT match_id, count(*) AS teams FROM team_match_summary GROUP BY match_id HAVING count(*) <> 2",
        "team_match_summary",
    ),
    "runs_received_check": with_models(
        """SELECT player_match_id, off_ball_runs, runs_received FROM player_match_metrics
        WHERE runs_received > off_ball_runs""",
        "player_match_metrics",
    ),
    "event_type_values_check": """SELECT event_type, count(*) AS n FROM match_events
        WHERE event_type NOT IN ('off_ball_run', 'passing_option', 'on_ball_engagement', 'player_possession')
        GROUP BY event_type""",
    "position_group_values_check": with_models(
        """SELECT position_group, count(*) AS n FROM player_matches
        WHERE position_group NOT IN ('Center Forward', 'Central Defender', 'Full Back', 'Midfield',
                                     'Wide Attacker', 'Other')
        GROUP BY position_group""",
        "player_matches",
    ),
    "run_type_values_check": with_models(
        """SELECT run_type, count(*) AS n FROM off_ball_runs
        WHERE run_type NOT IN ('behind', 'coming_short', 'cross_receiver', 'dropping_off', 'overlap',
                               'pulling_half_space', 'pulling_wide', 'run_ahead_of_the_ball', 'support', 'underlap')
        GROUP BY run_type""",
        "off_ball_runs",
    ),
    "engagement_type_values_check": with_models(
        """SELECT engagement_type, count(*) AS n FROM on_ball_engagements
        WHERE engagement_type NOT IN ('pressing', 'pressure', 'counter_press', 'recovery_press', 'other')
        GROUP BY engagement_type""",
        "on_ball_engagements",
    ),
    "phase_type_values_check": with_models(
        """SELECT in_possession_phase, count(*) AS n FROM phases_of_play
        WHERE in_possession_phase NOT IN ('build_up', 'create', 'finish', 'direct', 'chaotic', 'set_play',
                                          'transition', 'quick_break')
        GROUP BY in_possession_phase""",
        "phases_of_play",
    ),
    "match_link_check": with_models(
        " UNION ALL ".join(
            f"""SELECT '{child}' AS model, match_id, count(*) AS rows FROM {child}
            WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_id FROM stg_matches WHERE match_id IS NOT NULL)
            GROUP BY match_id"""
            for child in ["player_matches", "off_ball_runs", "passing_options", "on_ball_engagements", "phases_of_play"]
        ),
        "stg_matches", "player_matches", "off_ball_runs", "passing_options", "on_ball_engagements", "phases_of_play",
    ),
    "unique_key_check": with_models(
        " UNION ALL ".join(
            f"""SELECT '{model}' AS model, '{key}' AS key_column, CAST({key} AS VARCHAR) AS key_value, count(*) AS n
            FROM {model} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
            for model, key in [
                ("stg_matches", "match_id"), ("player_matches", "player_match_id"), ("off_ball_runs", "run_id"),
                ("passing_options", "passing_option_id"), ("on_ball_engagements", "engagement_id"),
                ("phases_of_play", "phase_id"), ("player_match_metrics", "player_match_id"),
                ("team_match_summary", "team_match_id"), ("team_season_summary", "team_id"),
                ("team_phase_summary", "team_phase_id"),
            ]
        ),
        "stg_matches", "player_matches", "off_ball_runs", "passing_options", "on_ball_engagements",
        "phases_of_play", "player_match_metrics", "team_match_summary", "team_season_summary", "team_phase_summary",
    ),
    "event_layer_reconciliation": with_models(
        """SELECT * FROM (
          SELECT 'staging (filtered)' AS layer, k.event_type,
                 (SELECT count(*) FROM match_events e WHERE e.event_type = k.event_type) AS events
          FROM (VALUES ('off_ball_run'), ('passing_option'), ('on_ball_engagement')) k(event_type)
          UNION ALL SELECT 'intermediate', 'off_ball_run', (SELECT count(*) FROM off_ball_runs)
          UNION ALL SELECT 'intermediate', 'passing_option', (SELECT count(*) FROM passing_options)
          UNION ALL SELECT 'intermediate', 'on_ball_engagement', (SELECT count(*) FROM on_ball_engagements)
        ) ORDER BY event_type, layer""",
        "off_ball_runs", "passing_options", "on_ball_engagements",
    ),
    "phase_layer_reconciliation": with_models(
        """SELECT (SELECT count(*) FROM phase_events) AS staging_rows,
        (SELECT count(*) FROM phases_of_play) AS intermediate_rows""",
        "phases_of_play",
    ),
    "season_match_reconciliation": with_models(
        f"""SELECT s.team_id, s.off_ball_runs AS season_off_ball_runs, m.match_off_ball_runs,
        s.on_ball_engagements AS season_on_ball_engagements, m.match_on_ball_engagements,
        s.minutes_tip AS season_minutes_tip, m.match_minutes_tip,
        (s.off_ball_runs IS NOT DISTINCT FROM m.match_off_ball_runs
         AND s.on_ball_engagements IS NOT DISTINCT FROM m.match_on_ball_engagements
         AND s.minutes_tip IS NOT DISTINCT FROM m.match_minutes_tip) AS agrees
        FROM team_season_summary s LEFT JOIN (
          SELECT team_id, CAST(sum(off_ball_runs) AS BIGINT) AS match_off_ball_runs,
          CAST(sum(on_ball_engagements) AS BIGINT) AS match_on_ball_engagements,
          {X.round_half_away(X.exact_sum("team_minutes_tip"), 1)} AS match_minutes_tip
          FROM team_match_summary GROUP BY team_id) m ON s.team_id IS NOT DISTINCT FROM m.team_id""",
        "team_season_summary",
    ),
    "unattributed_player_events": with_models(
        """SELECT match_id, team_id, event_type, count(*) AS events FROM (
          SELECT match_id, player_id, team_id, 'off_ball_run' AS event_type FROM off_ball_runs
          UNION ALL SELECT match_id, player_id, team_id, 'passing_option' FROM passing_options
          UNION ALL SELECT match_id, player_id, team_id, 'on_ball_engagement' FROM on_ball_engagements) e
        WHERE NOT EXISTS (SELECT 1 FROM player_matches p WHERE p.match_id = e.match_id AND p.player_id = e.player_id)
        GROUP BY match_id, team_id, event_type""",
        "off_ball_runs", "passing_options", "on_ball_engagements", "player_matches",
    ),
    "event_key_profile": """SELECT count(*) AS rows, count(DISTINCT event_id) AS distinct_event_ids,
        count(DISTINCT {'m': match_id, 'e': event_id}) AS distinct_match_event_pairs FROM match_events""",
    "phase_key_profile": """SELECT count(*) AS rows, count(DISTINCT "index") AS distinct_indexes,
        count(DISTINCT {'m': match_id, 'i': "index"}) AS distinct_match_index_pairs FROM phase_events""",
}

_CURRENT_IDS = """current_ids AS (
  SELECT DISTINCT id AS match_id FROM match_index
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM match_index) AND id IS NOT NULL
)"""


def _expected(types: list[tuple[str, str]], ids: str = "current_ids") -> str:
    return " UNION ALL ".join(
        f"SELECT match_id, '{folder}' AS file_type, '{folder}/' || CAST(match_id AS VARCHAR) || '{suffix}' AS path FROM {ids}"
        for folder, suffix in types
    )


_MATCH_TYPES = [("match_info", "_match.json"), ("dynamic_events", "_dynamic_events.csv")]
_ALL_TYPES = [*_MATCH_TYPES, ("phases_of_play", "_phases_of_play.csv")]

_MARKERS = """markers AS (
  SELECT snapshot_at, id, max(updated_at) AS updated_at FROM match_index WHERE id IS NOT NULL GROUP BY snapshot_at, id
),
snaps AS (
  SELECT max(snapshot_at) AS cur,
         (SELECT max(snapshot_at) FROM match_index WHERE snapshot_at < (SELECT max(snapshot_at) FROM match_index)) AS prev
  FROM match_index
),
changed AS (
  SELECT c.id, CASE WHEN p.id IS NULL THEN 'new' ELSE 'changed' END AS change,
         p.updated_at AS previous_updated_at, c.updated_at
  FROM (SELECT * FROM markers WHERE snapshot_at = (SELECT cur FROM snaps)) c
  LEFT JOIN (SELECT * FROM markers WHERE snapshot_at = (SELECT prev FROM snaps)) p ON c.id = p.id
  WHERE p.id IS NULL OR c.updated_at IS DISTINCT FROM p.updated_at
)"""

ORACLE_SQL.update({
    "pending_files": f"""WITH {_CURRENT_IDS}
        SELECT * FROM ({_expected(_MATCH_TYPES)}) WHERE path NOT IN (SELECT path FROM landed_files)""",
    "pending_files_with_phases": f"""WITH {_CURRENT_IDS}
        SELECT * FROM ({_expected(_ALL_TYPES)}) WHERE path NOT IN (SELECT path FROM landed_files)""",
    "landing_status": f"""WITH {_CURRENT_IDS},
        per_match AS (
          SELECT e.match_id, bool_and(e.path IN (SELECT path FROM landed_files)) AS complete
          FROM ({_expected(_MATCH_TYPES)}) e GROUP BY e.match_id)
        SELECT count(*) AS indexed, count(*) FILTER (WHERE complete) AS complete,
               count(*) - count(*) FILTER (WHERE complete) AS pending FROM per_match""",
    "changed_index_items": f"WITH {_MARKERS} SELECT * FROM changed",
    "refetch_changed_files": f"""WITH {_MARKERS},
        changed_ids AS (SELECT id AS match_id FROM changed WHERE change = 'changed')
        SELECT match_id, path, path IN (SELECT path FROM landed_files) AS landed
        FROM ({_expected(_MATCH_TYPES, "changed_ids")})""",
    "latest_match_documents": """SELECT match_id, source_file, documents FROM (
        SELECT d.id AS match_id, d.source_file, count(*) OVER (PARTITION BY d.id) AS documents,
               row_number() OVER (PARTITION BY d.id ORDER BY l.modified_at DESC NULLS LAST, d.source_file) AS rn
        FROM match_documents d LEFT JOIN landed_files l ON d.source_file = l.path
        WHERE d.id IS NOT NULL) WHERE rn = 1""",
    "map_partner_match_ids": with_models(
        r"""SELECT p.ext_match_id,
        CASE WHEN pub.match_id IS NOT NULL THEN pub.match_id WHEN c.n = 1 THEN c.match_id END AS match_id,
        CASE WHEN pub.match_id IS NOT NULL THEN 'published' WHEN c.n = 1 THEN 'date_and_teams' END AS method
        FROM partner_matches p
        LEFT JOIN (SELECT DISTINCT match_id FROM stg_matches WHERE match_id IS NOT NULL) pub
               ON p.published_match_id = pub.match_id
        LEFT JOIN (
          SELECT p2.ext_match_id, count(DISTINCT s.match_id) AS n, min(s.match_id) AS match_id
          FROM partner_matches p2 JOIN stg_matches s
            ON p2.match_date = s.match_date
           AND lower(regexp_replace(p2.home_team, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.home_team_name, '^\s+|\s+$', '', 'g'))
           AND lower(regexp_replace(p2.away_team, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(s.away_team_name, '^\s+|\s+$', '', 'g'))
          WHERE s.match_id IS NOT NULL
          GROUP BY p2.ext_match_id) c ON p.ext_match_id = c.ext_match_id""",
        "stg_matches",
    ),
})
