"""Full-refresh builds: every layer rebuilt from the raw tables, rules after each model.

Models are built in dependency order. Each model reads the stored tables of
the models it depends on, is written whole to its layer and then checked
against its declared rules; a model whose rules fail stops everything that
depends on it, so no mart is built from data known to be wrong. The result
is a status table with one row per step.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession

from touchline.operators.shaping import union_all
from touchline.plans import intake, intermediate, marts, quality, staging
from touchline.plans import landing as landing_plan
from touchline.plans.models import MODEL_LAYERS, PARTITIONING
from touchline.sources.batches import Batches
from touchline.sources.layers import accept, publish, warehouse_root, write_candidate
from touchline.sources.provenance import build_timestamp
from touchline.sources.raw import read_table

Stored = dict[str, DataFrame]
Raw = Callable[[str], DataFrame]

TYPED_EVENTS = ["off_ball_runs", "passing_options", "on_ball_engagements"]

# Each model with the stored models it reads and how it is built from them and the raw tables.
BUILD_GRAPH: list[tuple[str, list[str], Callable[[SparkSession, Raw, Stored, Column], DataFrame]]] = [
    ("stg_matches", [], lambda s, r, m, t: staging.stg_matches(r("match_documents"), t)),
    ("stg_match_players", [], lambda s, r, m, t: staging.stg_match_players(r("match_documents"), t)),
    ("stg_dynamic_events", [], lambda s, r, m, t: staging.stg_dynamic_events(r("match_events"), t)),
    ("stg_phases_of_play", [], lambda s, r, m, t: staging.stg_phases_of_play(r("phase_events"), t)),
    ("player_matches", ["stg_match_players", "stg_matches"],
     lambda s, r, m, t: intermediate.player_matches(m["stg_match_players"], intermediate.match_teams(m["stg_matches"]))),
    ("off_ball_runs", ["stg_dynamic_events"], lambda s, r, m, t: intermediate.off_ball_runs(m["stg_dynamic_events"])),
    ("passing_options", ["stg_dynamic_events"], lambda s, r, m, t: intermediate.passing_options(m["stg_dynamic_events"])),
    ("on_ball_engagements", ["stg_dynamic_events"],
     lambda s, r, m, t: intermediate.on_ball_engagements(m["stg_dynamic_events"])),
    ("player_possessions", ["stg_dynamic_events"],
     lambda s, r, m, t: intermediate.player_possessions(m["stg_dynamic_events"])),
    ("phases_of_play", ["stg_phases_of_play"], lambda s, r, m, t: intermediate.phases_of_play(m["stg_phases_of_play"])),
    # The marts measure staged events; the typed tables are listed because their rules must hold first.
    ("player_match_metrics", ["player_matches", "stg_matches", "stg_dynamic_events", *TYPED_EVENTS],
     lambda s, r, m, t: marts.player_match_metrics(m["player_matches"], m["stg_matches"], m["stg_dynamic_events"])),
    ("team_match_summary", ["player_matches", "stg_matches", "stg_dynamic_events", *TYPED_EVENTS],
     lambda s, r, m, t: marts.team_match_summary(m["player_matches"], m["stg_matches"], m["stg_dynamic_events"])),
    ("team_season_summary", ["team_match_summary"], lambda s, r, m, t: marts.team_season_summary(m["team_match_summary"])),
    ("team_phase_summary", ["phases_of_play"], lambda s, r, m, t: marts.team_phase_summary(m["phases_of_play"])),
]


def _raw_tables(spark: SparkSession, root: str, tables: Stored | None = None) -> Raw:
    return lambda name: tables[name] if tables and name in tables else read_table(spark, root, name)


def build_layers(
    spark: SparkSession, root: str, warehouse: str | None = None, loaded_at: Column | None = None,
    stop_on_failure: bool = True, tables: Stored | None = None,
) -> tuple[list[tuple], Stored]:
    """Write every model in dependency order; returns status rows and the stored tables.

    The tables become current together, once every rule has held. A build with
    a failure leaves the tables of the last good one in place.
    """
    loaded = loaded_at if loaded_at is not None else build_timestamp()
    raw = _raw_tables(spark, root, tables)
    stored: Stored = {}
    state: dict[str, str] = {}
    rows, written = [], []
    for step, (name, deps, build) in enumerate(BUILD_GRAPH, start=1):
        layer = MODEL_LAYERS[name]
        blocked = [d for d in deps if state.get(d) != "success"] if stop_on_failure else []
        if blocked:
            state[name] = "skipped"
            rows.append((step, layer, name, "skipped", None, None, "upstream: " + ", ".join(blocked)))
            continue
        stored[name], version = write_candidate(spark, build(spark, raw, stored, loaded), layer, name,
                                                PARTITIONING.get(name, ()), warehouse)
        written.append(version)
        rules = quality.rule_counts(name, stored)
        failed = [
            f"{r['rule_type']}({r['column_name']})={r['failures']}"
            for r in (union_all(rules).where("failures > 0").collect() if rules else [])
        ]
        state[name] = "failed rules" if failed else "success"
        rows.append((step, layer, name, state[name], stored[name].count(), len(failed), "; ".join(failed) or None))
    if all(outcome == "success" for outcome in state.values()) or not stop_on_failure:
        accept(spark, written)
    return rows, stored


STATUS_SCHEMA = "step int, layer string, model string, status string, rows bigint, failed_rules int, detail string"


def full_refresh_build(
    spark: SparkSession, root: str, warehouse: str | None = None, loaded_at: Column | None = None,
    stop_on_failure: bool = True, tables: Stored | None = None,
) -> DataFrame:
    """Rebuild every layer from the raw tables under ``root``; returns one status row per model.

    ``tables`` gives raw tables that lie elsewhere, by name.

    ``status`` is ``success``, ``failed rules`` or ``skipped`` (an upstream
    model failed); with either of these no table of the build becomes current.
    With ``stop_on_failure`` false, failures are reported but everything builds
    and counts.
    """
    rows, _ = build_layers(spark, root, warehouse, loaded_at, stop_on_failure, tables)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def quality_report_of_build(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write each layer, evaluate its rules on the stored tables, and report every declared rule.

    All layers are written, so that every rule gets its count. The outcome of
    each layer is stored as the table ``build_status`` of the layer ``checks``.
    If any rule fails, the build has failed and none of its tables becomes
    current. Models of a layer that do not read each other are written at the
    same time.
    """
    loaded, stored, report, outcome, versions = build_timestamp(), {}, [], [], []
    raw = _raw_tables(spark, root)

    def write(model: tuple) -> DataFrame:
        name, _, build = model
        table, version = write_candidate(spark, build(spark, raw, stored, loaded), MODEL_LAYERS[name], name,
                                         PARTITIONING.get(name, ()), warehouse)
        versions.append(version)
        return table

    for layer in dict.fromkeys(MODEL_LAYERS.values()):
        waiting = [model for model in BUILD_GRAPH if MODEL_LAYERS[model[0]] == layer]
        names = [name for name, *_ in waiting]
        while waiting:
            ready = [model for model in waiting if all(d in stored for d in model[1])]
            with ThreadPoolExecutor(len(ready)) as pool:
                stored.update(zip([name for name, *_ in ready], list(pool.map(write, ready))))
            waiting = [model for model in waiting if model[0] not in stored]
        rules = quality.quality_report(stored, names)
        found = rules.collect()
        report += found
        failed = sum(not r.passed for r in found)
        outcome.append((layer, "failed" if failed else "success", failed))
    if not any(failed for *_, failed in outcome):
        accept(spark, versions)
    status = spark.createDataFrame(outcome, "layer string, status string, failed_rules int")
    publish(spark, status, "checks", "build_status", root=warehouse)
    return spark.createDataFrame(report, rules.schema)


def update_run(
    spark: SparkSession, root: str, warehouse: str | None = None, force: bool = False, landing: str | None = None
) -> DataFrame:
    """Take in the raw files that arrived, then rebuild every layer in full.

    With a ``landing`` folder, match documents and event files in it that were
    not taken in before are, each once, and the build reads all taken in so
    far; else it reads the raw tables under ``root``. The first status rows
    report the files still to fetch, by the index and the landing listing
    (fetching itself belongs to the transfer tool), and those taken in.
    """
    pending = landing_plan.pending_files(read_table(spark, root, "match_index"), read_table(spark, root, "landed_files"), force)
    steps, tables = [(0, "landing", "pending_files", "planned", pending.count(), 0, None)], None
    if landing:
        store = Batches(spark, f"{warehouse or warehouse_root(spark)}/taken_in")
        steps.append((0, "landing", "new_files", "taken in", intake.take_in_files(spark, landing, store), 0, None))
        tables = intake.taken_tables(spark, store)
    build = full_refresh_build(spark, root, warehouse, tables=tables)
    return spark.createDataFrame(steps, STATUS_SCHEMA).unionByName(build)
