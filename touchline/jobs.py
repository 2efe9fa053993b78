"""Jobs: one function per published table or report, taking ``(spark, root)``.

``root`` is the folder holding the raw tables (``match_documents``,
``match_events``, ``phase_events``, ``match_index``, ``landed_files``,
``partner_matches``). Model jobs replace their stored table whole and
return it as stored; report and check jobs return lazy DataFrames that the
caller collects or writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import analytics, context, drift, landing, mapping, quality, reports
from touchline.plans.models import MODEL_LAYERS, PARTITIONING, Models
from touchline.schemas import ENGAGEMENT_TYPES, EVENT_TYPES, PHASE_TYPES, POSITION_GROUPS, RUN_TYPES
from touchline.sources.layers import publish, read_latest, read_layer, warehouse_of, warehouse_root
from touchline.session import shared_dir
from touchline.sources.raw import read_table


def _publish(spark: SparkSession, models: Models, name: str) -> DataFrame:
    df = getattr(models, name)
    return publish(spark, df, MODEL_LAYERS[name], name, PARTITIONING.get(name, ()), warehouse_of(spark, models.root))


# --- staging -----------------------------------------------------------------

def stg_matches(spark: SparkSession, root: str) -> DataFrame:
    """Stage every match document as one flat row with provenance."""
    return _publish(spark, Models(spark, root), "stg_matches")


def stg_match_players(spark: SparkSession, root: str) -> DataFrame:
    """Stage every listed player of every document, unused substitutes included."""
    return _publish(spark, Models(spark, root), "stg_match_players")


def stg_dynamic_events(spark: SparkSession, root: str) -> DataFrame:
    """Stage the stacked event rows as delivered, stored partitioned by event kind."""
    return _publish(spark, Models(spark, root), "stg_dynamic_events")


def stg_phases_of_play(spark: SparkSession, root: str) -> DataFrame:
    """Stage the phase-of-play rows as delivered."""
    return _publish(spark, Models(spark, root), "stg_phases_of_play")


# --- intermediate ------------------------------------------------------------

def match_teams(spark: SparkSession, root: str) -> DataFrame:
    """Distinct home and away sides of every match with their names."""
    return Models(spark, root).match_teams


def player_matches(spark: SparkSession, root: str) -> DataFrame:
    """Players who played, with team name and three exposure clocks."""
    return _publish(spark, Models(spark, root), "player_matches")


def off_ball_runs(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed off-ball runs."""
    return _publish(spark, Models(spark, root), "off_ball_runs")


def passing_options(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed passing options."""
    return _publish(spark, Models(spark, root), "passing_options")


def on_ball_engagements(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed defensive on-ball engagements."""
    return _publish(spark, Models(spark, root), "on_ball_engagements")


def player_possessions(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed player possessions."""
    return _publish(spark, Models(spark, root), "player_possessions")


def phases_of_play(spark: SparkSession, root: str) -> DataFrame:
    """Typed, keyed phases of play."""
    return _publish(spark, Models(spark, root), "phases_of_play")


# --- marts -------------------------------------------------------------------

def player_match_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per player and match: counts beside per-30 rates of possession exposure."""
    return _publish(spark, Models(spark, root), "player_match_metrics")


def team_possession_clock(spark: SparkSession, root: str) -> DataFrame:
    """Team in- and out-of-possession minutes per match as squad maxima."""
    return Models(spark, root).team_possession_clock


def team_match_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team and match: counts of all the team's events and three rates."""
    return _publish(spark, Models(spark, root), "team_match_summary")


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team across all loaded matches, rates recomputed from sums."""
    return _publish(spark, Models(spark, root), "team_season_summary")


def team_competition_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """The season summary split by competition and season."""
    return Models(spark, root).team_competition_season_summary


def team_phase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per match, team and phase type: phases, seconds, shots and share of possession."""
    return _publish(spark, Models(spark, root), "team_phase_summary")


def player_season_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per player across all matches, rates recomputed from sums."""
    return Models(spark, root).player_season_metrics


def team_phase_season_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per team and phase type across all matches."""
    return Models(spark, root).team_phase_season_summary


def position_group_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per competition, season and position group: exposure, counts and rates."""
    return Models(spark, root).position_group_rates


# --- reports -----------------------------------------------------------------

def match_lineup(spark: SparkSession, root: str) -> DataFrame:
    """The first twelve players of the first match, by team and minutes."""
    return reports.match_lineup(Models(spark, root).player_match_metrics)


def match_rate_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The first match's players over 45 minutes, by off-ball run rate."""
    return reports.match_rate_leaders(Models(spark, root).player_match_metrics)


def fixture_report(spark: SparkSession, root: str) -> DataFrame:
    """Both teams of every match with their main counts."""
    return reports.fixture_report(Models(spark, root).team_match_summary)


def season_report(spark: SparkSession, root: str) -> DataFrame:
    """Team totals and rates, largest sample first."""
    return reports.season_report(Models(spark, root).team_season_summary)


def run_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per run type: runs, share received, mean distance and speed."""
    return reports.run_type_distribution(Models(spark, root).off_ball_runs)


def most_active_runners(spark: SparkSession, root: str) -> DataFrame:
    """Players with the most off-ball runs per 30 possession minutes."""
    return reports.most_active_runners(Models(spark, root).player_match_metrics)


def team_rate_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Teams by off-ball run rate."""
    return reports.team_rate_ranking(Models(spark, root).team_season_summary)


def dataset_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Teams, matches and players the marts cover."""
    m = Models(spark, root)
    return reports.dataset_coverage(m.team_season_summary, m.team_match_summary, m.player_match_metrics)


def match_phase_profile(spark: SparkSession, root: str) -> DataFrame:
    """The first match's share of possession time per team and phase type."""
    return reports.match_phase_profile(Models(spark, root).team_phase_summary)


def engagement_type_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Per engagement type: count, backward passes forced, times beaten, closest distance."""
    return reports.engagement_type_distribution(Models(spark, root).on_ball_engagements)


def run_type_by_team(spark: SparkSession, root: str) -> DataFrame:
    """Per team and run type: runs, share of the team's runs, share received, means."""
    return reports.run_type_by_team(Models(spark, root).off_ball_runs)


def possession_end_types(spark: SparkSession, root: str) -> DataFrame:
    """Per possession end type: possessions and mean shot and loss expectation."""
    return reports.possession_end_types(Models(spark, root).player_possessions)


def player_possession_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per player: matches, possessions and mean shot and loss expectation."""
    return reports.player_possession_profile(Models(spark, root).player_possessions)


def player_form_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Each player's run and engagement rates over the last five matches, match by match."""
    m = Models(spark, root)
    return reports.player_form_rolling(m.player_match_metrics, m.stg_matches)


def team_pressing_by_third(spark: SparkSession, root: str) -> DataFrame:
    """Per team, season and pitch third: engagements, share and rate per 30 OTIP."""
    m = Models(spark, root)
    return reports.team_pressing_by_third(m.on_ball_engagements, m.team_possession_clock, m.stg_matches)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Layer, model and exact row count of every stored model."""
    m = Models(spark, root)
    return reports.table_inventory({name: getattr(m, name) for name in MODEL_LAYERS}, MODEL_LAYERS)


# --- data rules and reconciliation -------------------------------------------

def _rule_models(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    m = Models(spark, root)
    names = set(MODEL_LAYERS) | {"team_phase_summary"}
    return {name: getattr(m, name) for name in names}


def event_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (match_id, event_id) keys in the staged events."""
    return quality.event_grain_check(Models(spark, root).stg_dynamic_events)


def phase_grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated (match_id, index) keys in the staged phases."""
    return quality.phase_grain_check(Models(spark, root).stg_phases_of_play)


def two_teams_per_match_check(spark: SparkSession, root: str) -> DataFrame:
    """Matches of the team mart without exactly two teams."""
    return quality.two_teams_per_match_check(Models(spark, root).team_match_summary)


def runs_received_check(spark: SparkSession, root: str) -> DataFrame:
    """Player-match rows with more received runs than runs made."""
    return quality.runs_received_check(Models(spark, root).player_match_metrics)


def event_type_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Event kinds outside the accepted four."""
    return quality.accepted_values_check(Models(spark, root).stg_dynamic_events, "event_type", EVENT_TYPES)


def position_group_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Position groups outside the accepted list among players who played."""
    return quality.accepted_values_check(Models(spark, root).player_matches, "position_group", POSITION_GROUPS)


def run_type_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Run types outside the accepted ten."""
    return quality.accepted_values_check(Models(spark, root).off_ball_runs, "run_type", RUN_TYPES)


def engagement_type_values_check(spark: SparkSession, root: str) -> DataFrame:
    """Engagement types outside the accepted five."""
    return quality.accepted_values_check(Models(spark, root).on_ball_engagements, "engagement_type", ENGAGEMENT_TYPES)


def phase_type_values_check(spark: SparkSession, root: str) -> DataFrame:
    """In-possession phase types outside the accepted eight."""
    return quality.accepted_values_check(Models(spark, root).phases_of_play, "in_possession_phase", PHASE_TYPES)


def match_link_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of refined tables whose match has no staged document."""
    return quality.match_link_check(_rule_models(spark, root))


def unique_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of declared unique keys."""
    return quality.unique_key_check(_rule_models(spark, root))


def not_null_check(spark: SparkSession, root: str) -> DataFrame:
    """Null counts of every declared not-null rule."""
    return quality.not_null_check(_rule_models(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Write every layer, evaluate its declared rules and report the failures of each rule."""
    from touchline.plans import build

    return build.quality_report_of_build(spark, root, warehouse_of(spark, root))


def event_layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Staged against typed row counts of the three modelled event kinds."""
    m = Models(spark, root)
    return quality.event_layer_reconciliation(m.stg_dynamic_events, m.off_ball_runs, m.passing_options, m.on_ball_engagements)


def phase_layer_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Staged against typed phase row counts."""
    m = Models(spark, root)
    return quality.phase_layer_reconciliation(m.stg_phases_of_play, m.phases_of_play)


def season_match_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Season totals against sums of match rows per team."""
    m = Models(spark, root)
    return quality.season_match_reconciliation(m.team_season_summary, m.team_match_summary)


def unattributed_player_events(spark: SparkSession, root: str) -> DataFrame:
    """Events counted for teams but missing from the player mart."""
    m = Models(spark, root)
    return quality.unattributed_player_events(m.off_ball_runs, m.passing_options, m.on_ball_engagements, m.player_matches)


def event_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count against distinct candidate keys of the staged events."""
    return quality.event_key_profile(Models(spark, root).stg_dynamic_events)


def phase_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count against distinct candidate keys of the staged phases."""
    return quality.phase_key_profile(Models(spark, root).stg_phases_of_play)


# --- landing and id mapping --------------------------------------------------

def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Expected files of indexed matches that have not landed."""
    return landing.pending_files(read_table(spark, root, "match_index"), read_table(spark, root, "landed_files"))


def pending_files_with_phases(spark: SparkSession, root: str) -> DataFrame:
    """Pending files once phases of play are a third expected file type."""
    return landing.pending_files(
        read_table(spark, root, "match_index"), read_table(spark, root, "landed_files"),
        file_types=landing.WITH_PHASES,
    )


def landing_status(spark: SparkSession, root: str) -> DataFrame:
    """Indexed, complete and pending match counts."""
    return landing.landing_status(read_table(spark, root, "match_index"), read_table(spark, root, "landed_files"))


def changed_index_items(spark: SparkSession, root: str) -> DataFrame:
    """Indexed matches that are new or changed since the previous snapshot."""
    return landing.changed_index_items(read_table(spark, root, "match_index"))


def refetch_changed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files to download again because their match changed."""
    changed = landing.changed_index_items(read_table(spark, root, "match_index"))
    return landing.refetch_changed_files(changed, read_table(spark, root, "landed_files"))


def latest_match_documents(spark: SparkSession, root: str) -> DataFrame:
    """One document per match among re-landed copies."""
    return landing.latest_match_documents(read_table(spark, root, "match_documents"), read_table(spark, root, "landed_files"))


def map_partner_match_ids(spark: SparkSession, root: str) -> DataFrame:
    """The second provider's matches mapped onto our match ids."""
    return mapping.map_partner_match_ids(read_table(spark, root, "partner_matches"), Models(spark, root).stg_matches)


def resolve_partner_teams(spark: SparkSession, root: str) -> DataFrame:
    """Which of our teams each team name of the second provider means; doubtful names stay open."""
    return mapping.resolve_partner_teams(read_table(spark, root, "partner_matches"), Models(spark, root).stg_matches)


def partner_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness and coverage of the partner id mapping."""
    return mapping.partner_mapping_check(map_partner_match_ids(spark, root))


# --- events in context -------------------------------------------------------

def possession_context(spark: SparkSession, root: str) -> DataFrame:
    """Every player possession with the runs, options and engagements that began during it."""
    return context.possession_context(read_table(spark, root, "match_events"))


def event_file_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each event file's measurements stray from those of all files."""
    shared_dir(spark)  # names the folder for checkpoints
    return drift.event_file_drift(read_table(spark, root, "match_events"))


def player_on_off_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per team and player: the team's run and engagement rates with the player on the pitch and without."""
    m = Models(spark, root)
    chosen = landing.latest_match_documents(m.raw("match_documents"), m.raw("landed_files"))
    return context.player_on_off_rates(m.stg_match_players, chosen, m.raw("match_events"))


def similar_players(spark: SparkSession, root: str) -> DataFrame:
    """For every player the five players whose season rates are most alike."""
    from touchline.plans import similar

    shared_dir(spark)  # names the folder for checkpoints
    return similar.similar_players(Models(spark, root).player_season_metrics)


def quarantine_bad_events(spark: SparkSession, root: str) -> DataFrame:
    """Store clean and quarantined events apart; returns the quarantined rows with the reason for each."""
    from touchline.plans.quarantine import judge_events

    shared_dir(spark)  # names the folder for checkpoints
    m, warehouse = Models(spark, root), warehouse_of(spark, root)
    events = m.raw("match_events")
    judged = judge_events(events, m.stg_matches)
    publish(spark, judged.where("reason IS NULL").select(*events.columns), "intermediate", "clean_events", root=warehouse)
    rejected = publish(spark, judged.where("reason IS NOT NULL"), "checks", "quarantined_events", root=warehouse)
    return rejected.select("source_file", "match_id", "event_id", "event_type", "reason")


# --- builds ------------------------------------------------------------------

def full_refresh_build(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every layer in dependency order, checking rules after each model."""
    from touchline.plans import build

    return build.full_refresh_build(spark, root, warehouse_of(spark, root))


def update_run(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Take in the raw files that arrived in ``landing``, then rebuild every layer in full."""
    from touchline.plans import build

    return build.update_run(spark, root, warehouse_of(spark, root), landing=landing)


# --- streams -----------------------------------------------------------------

def _stream_home(spark: SparkSession, name: str, root: str) -> str:
    """A stable folder per stream and source, holding its checkpoint and output."""
    import hashlib

    digest = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/streams/{name}-{digest}"


def stream_staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Stage the event files of ``root`` as a stream; returns the staged table once caught up."""
    from touchline.streaming import event_file_stream, run_staged_events

    home = _stream_home(spark, "staged_events", root)
    events = event_file_stream(spark, f"{root.rstrip('/')}/match_events.parquet")
    run_staged_events(events, f"{home}/table", f"{home}/checkpoint").awaitTermination()
    staged = Models(spark, root).stg_dynamic_events.schema
    return spark.read.schema(staged).parquet(f"{home}/table").select(*[f"`{c}`" for c in staged.fieldNames()])


def stream_event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running event counts per match and kind over the streamed event files of ``root``."""
    from touchline.streaming import event_file_stream, run_event_type_counts

    home = _stream_home(spark, "event_type_counts", root)
    events = event_file_stream(spark, f"{root.rstrip('/')}/match_events.parquet")
    run_event_type_counts(events, f"{home}/table", f"{home}/checkpoint").awaitTermination()
    return read_latest(spark, f"{home}/table")


def stream_player_match_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The player-match mart kept current from the streamed event files of ``root``."""
    from touchline.streaming import event_file_stream, refresh_player_match_metrics, run_player_match_metrics

    home = _stream_home(spark, "player_match_metrics", root)

    def spine():
        m = Models(spark, root)
        return m.player_matches, m.stg_matches

    events = event_file_stream(spark, f"{root.rstrip('/')}/match_events.parquet")
    run_player_match_metrics(events, spine, f"{home}/warehouse", f"{home}/checkpoint").awaitTermination()
    # Documents may have landed without any new events.
    refresh_player_match_metrics(spark, spine, f"{home}/warehouse")
    schema = Models(spark, root).player_match_metrics.schema
    return read_layer(spark, f"{home}/warehouse", "marts", "player_match_metrics", schema)


# --- analytics ---------------------------------------------------------------

def approx_rate_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the run rate per position group."""
    return analytics.approx_rate_quantiles(Models(spark, root).player_match_metrics)


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players per competition and season."""
    m = Models(spark, root)
    return analytics.approx_distinct_players(m.player_matches, m.stg_matches)


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Final Elo rating of every team over its results in kick-off order."""
    m = Models(spark, root)
    chosen = landing.latest_match_documents(m.raw("match_documents"), m.raw("landed_files"))
    return analytics.team_elo_ratings(m.stg_matches, chosen)


def passing_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Players ranked by centrality as passing targets within their team."""
    return analytics.passing_network_rank(Models(spark, root).passing_options)


def run_shot_model(spark: SparkSession, root: str) -> DataFrame:
    """Every run scored with its learned chance of leading to a shot."""
    return analytics.run_shot_model(Models(spark, root).off_ball_runs)


def player_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Player seasons grouped into playing styles by their per-30 rates."""
    m = Models(spark, root)
    return analytics.player_style_clusters(m.player_match_metrics, m.stg_matches)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {
    "DataFrame", "SparkSession", "Models", "annotations", "analytics", "landing", "mapping",
    "quality", "reports", "context", "publish", "read_table", "shared_dir", "MODEL_LAYERS", "PARTITIONING",
    "ENGAGEMENT_TYPES", "EVENT_TYPES", "PHASE_TYPES", "POSITION_GROUPS", "RUN_TYPES",
}]
