"""Analytics over the marts: approximate summaries, ratings, networks and models.

Each job is distributed: sketches run inside partial aggregations, the Elo
ratings advance many matches per Spark step, unlinked leagues side by side, network
ranks are solved per team on pre-aggregated edges, and the models train with
Spark ML's distributed optimisers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from touchline.functions.exact import exact_sum
from touchline.functions.rounding import per_30, round_columns
from touchline.operators.running import with_total_before
from touchline.session import shared_dir


# --- approximate summaries -----------------------------------------------------

def approx_rate_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the run rate per position group.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions; its rank error is at most ``rows / accuracy``.
    """
    rate = F.col("off_ball_runs_per_30_tip")
    q = F.percentile_approx(rate, [0.5, 0.9], accuracy)
    return (
        metrics.where(rate.isNotNull())
        .groupBy("position_group")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "position_group", "rows",
            F.col("_q")[0].alias("p50_runs_per_30_tip"),
            F.col("_q")[1].alias("p90_runs_per_30_tip"),
        )
    )


def approx_distinct_players(player_matches: DataFrame, stg_matches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players who played, per competition and season (HyperLogLog++)."""
    editions = stg_matches.select("match_id", "competition_name", "season_name")
    return (
        player_matches.join(editions, "match_id", "inner")
        .groupBy("competition_name", "season_name")
        .agg(F.approx_count_distinct("player_id", rsd).alias("players"))
    )


# --- Elo ratings ----------------------------------------------------------------

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0


def _elo_games(stg_matches: DataFrame, chosen: DataFrame) -> DataFrame:
    picked = chosen.select(F.col("source_file").alias("_chosen"))
    games = stg_matches.join(picked, F.col("_source_file") == F.col("_chosen"), "left_semi").where(
        F.col("kicked_off_at").isNotNull()
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
        & F.col("home_team_score").isNotNull()
        & F.col("away_team_score").isNotNull()
        & F.col("match_id").isNotNull()
    )
    return games.select(
        "match_id", "kicked_off_at",
        F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"),
        F.signum(F.col("home_team_score") - F.col("away_team_score")).alias("_sign"),
    ).dropDuplicates(["match_id"])


# Matches that one step rates; a step's tasks hold no more than these and their teams.
ELO_STEP = 100_000

_ELO_STATE = "league bigint, team_id bigint, matches bigint, rating double"


def _leagues(games: DataFrame, stored: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``team_id`` and ``league``: the smallest team it is linked with through any chain of matches."""
    pair = F.expr("array(struct(home AS team_id, away AS other), struct(away AS team_id, home AS other))")
    pairs = stored(games.select("home", "away").distinct().select(F.explode(pair).alias("p")).select("p.*").distinct())
    leagues = stored(pairs.groupBy("team_id").agg(F.least("team_id", F.min("other")).alias("league")))
    while True:
        known = leagues.select(F.col("team_id").alias("other"), F.col("league").alias("near"))
        nearest = pairs.join(known, "other").groupBy("team_id").agg(F.min("near").alias("near"))
        further = known.select(F.col("other").alias("near"), F.col("near").alias("far"))
        after = stored(
            leagues.join(nearest, "team_id").withColumn("near", F.least("league", "near")).join(further, "near")
            .select("team_id", F.least("near", "far").alias("league"), (F.least("near", "far") < F.col("league")).alias("moved"))
        )
        leagues = after.drop("moved")
        if after.where("moved").isEmpty():
            return leagues


def _rate(games: pd.DataFrame, teams: pd.DataFrame) -> pd.DataFrame:
    """The teams of one league after its next matches."""
    ratings, matches = (dict(zip(teams["team_id"], teams[c])) for c in ("rating", "matches"))
    ordered = games.sort_values("before")
    for home, away, sign in zip(*(ordered[c].tolist() for c in ("home", "away", "_sign"))):
        matches[home] += 1
        if home == away:
            continue
        matches[away] += 1
        gain = ELO_K * ((sign + 1.0) / 2.0 - 1.0 / (1.0 + 10.0 ** ((ratings[away] - ratings[home]) / ELO_SCALE)))
        ratings[home], ratings[away] = ratings[home] + gain, ratings[away] - gain
    return teams.assign(rating=teams["team_id"].map(ratings), matches=teams["team_id"].map(matches))


def team_elo_ratings(stg_matches: DataFrame, chosen_documents: DataFrame, step: int = ELO_STEP) -> DataFrame:
    """Final Elo rating per team over results in kick-off order.

    A rating depends on all earlier ones of the teams met, so matches are rated
    in order, ``step`` of them at a time. Teams that no chain of matches links
    never affect each other: such leagues are rated side by side. The ratings
    after each step are written to the shared folder and read back.
    """
    spark = stg_matches.sparkSession
    folder = f"{shared_dir(spark)}/elo-{uuid.uuid4().hex}"
    numbers = count()

    def stored(df: DataFrame) -> DataFrame:
        path, schema = f"{folder}/{next(numbers)}", df.schema
        df.write.parquet(path)
        return spark.read.schema(schema).parquet(path)

    games = _elo_games(stg_matches, chosen_documents)
    games = games.select("home", "away", "_sign", F.struct("kicked_off_at", "match_id").alias("at"), F.lit(1).alias("one"))
    games = stored(with_total_before(games, [], "at", "one", "before").drop("at", "one"))
    leagues = _leagues(games, stored)
    games = stored(games.join(leagues.withColumnRenamed("team_id", "home"), "home"))
    state = leagues.select("league", "team_id", F.lit(0).cast("bigint").alias("matches"), F.lit(ELO_START).alias("rating"))
    for first in range(0, games.count(), step):
        due = games.where((F.col("before") >= first) & (F.col("before") < first + step))
        state = stored(state.groupBy("league").cogroup(due.groupBy("league")).applyInPandas(lambda teams, games: _rate(games, teams), _ELO_STATE))
    return state.select("team_id", "matches", "rating")


# --- passing network ranks -------------------------------------------------------

DAMPING = 0.85

_RANK_SCHEMA = "team_id bigint, player_id bigint, rank double, options_offered bigint"


def _team_ranks(edges: pd.DataFrame) -> pd.DataFrame:
    """Exact PageRank of one team's weighted carrier-to-option graph."""
    team = edges["team_id"].iloc[0]
    nodes = np.unique(np.concatenate([edges["carrier"].to_numpy(), edges["target"].to_numpy()]))
    n = len(nodes)
    pos = {int(v): i for i, v in enumerate(nodes)}
    src = np.array([pos[int(v)] for v in edges["carrier"]])
    dst = np.array([pos[int(v)] for v in edges["target"]])
    w = edges["weight"].to_numpy(dtype=float)
    out_weight = np.bincount(src, weights=w, minlength=n)
    transition = np.zeros((n, n))
    np.add.at(transition, (dst, src), w / out_weight[src])
    dangling = (out_weight == 0).astype(float)
    system = np.eye(n) - DAMPING * (transition + np.outer(np.ones(n), dangling) / n)
    ranks = np.linalg.solve(system, np.full(n, (1.0 - DAMPING) / n))
    ranks = ranks / ranks.sum()
    incoming = np.bincount(dst, weights=w, minlength=n)
    return pd.DataFrame({
        "team_id": np.full(n, team, dtype="int64"),
        "player_id": nodes.astype("int64"),
        "rank": ranks,
        "options_offered": incoming.astype("int64"),
    })


def passing_network_rank(options: DataFrame) -> DataFrame:
    """PageRank of players as passing targets within each team's network.

    Options are first counted per ``(team, carrier, target)`` edge, so a team
    hands its solver one row per distinct pair of its players, however many
    events it has. The ranks are then solved exactly per team.
    """
    edges = (
        options.where(
            F.col("team_id").isNotNull() & F.col("player_id").isNotNull()
            & F.col("player_in_possession_id").isNotNull()
            & (F.col("player_id") != F.col("player_in_possession_id"))
        )
        .groupBy("team_id", F.col("player_in_possession_id").alias("carrier"), F.col("player_id").alias("target"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    return edges.groupBy("team_id").applyInPandas(_team_ranks, _RANK_SCHEMA)


# --- models ----------------------------------------------------------------------

RUN_FEATURES = ["x_start", "y_start", "x_end", "y_end", "distance_covered_m", "speed_avg_kmh", "xthreat"]


def shot_model_pipeline() -> Pipeline:
    """Imputation, one-hot run type and logistic regression in one pipeline."""
    imputed = [f"{c}_filled" for c in RUN_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=RUN_FEATURES, outputCols=imputed, strategy="mean"),
        StringIndexer(inputCol="_run_type", outputCol="_run_type_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_run_type_ix"], outputCols=["_run_type_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=[*imputed, "_run_type_vec"], outputCol="features", handleInvalid="keep"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ])


def _run_frame(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id", "match_id", "player_id", "run_type",
        *[F.col(c).cast("double").alias(c) for c in RUN_FEATURES],
        F.coalesce(F.col("run_type"), F.lit("(none)")).alias("_run_type"),
        "led_to_shot",
        F.col("led_to_shot").cast("double").alias("label"),
    )


def fit_shot_model(runs: DataFrame):
    """Fit the shot model on runs whose outcome is known."""
    return shot_model_pipeline().fit(runs.transform(_run_frame).where(F.col("label").isNotNull()))


def score_runs(model, runs: DataFrame) -> DataFrame:
    """Every run with its modelled chance of leading to a shot."""
    scored = model.transform(_run_frame(runs))
    return scored.select(
        "run_id", "match_id", "player_id", "run_type", "led_to_shot",
        vector_to_array("probability")[1].alias("shot_probability"),
    )


def _materialised(df: DataFrame) -> DataFrame:
    """``df`` checkpointed to the shared folder, so repeated passes scan it instead of its plan."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_shot_model(runs: DataFrame) -> DataFrame:
    """Learn the chance that a run leads to a shot, then score every run.

    The several passes of fitting read a checkpointed copy of the runs.
    """
    stored = _materialised(runs.select(
        "run_id", "match_id", "player_id", "run_type", *RUN_FEATURES, "led_to_shot"
    ))
    return score_runs(fit_shot_model(stored), stored)


STYLE_RATES = [
    "off_ball_runs_per_30_tip", "runs_in_behind_per_30_tip", "dangerous_runs_per_30_tip",
    "passing_options_per_30_tip", "dangerous_options_per_30_tip", "engagements_per_30_otip",
    "counter_press_per_30_otip",
]


def player_seasons(metrics: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Per player and season: summed minutes and counts with per-30 rates from the sums."""
    seasons = stg_matches.select("match_id", "season_name").distinct()
    counts = ["off_ball_runs", "runs_in_behind", "dangerous_runs", "passing_options",
              "dangerous_options", "on_ball_engagements", "counter_press_engagements"]
    agg = (
        metrics.join(seasons, "match_id", "inner")
        .groupBy("player_id", "season_name")
        .agg(
            F.max("player_name").alias("player_name"),
            F.count(F.lit(1)).alias("matches"),
            exact_sum("minutes_tip").alias("minutes_tip"),
            exact_sum("minutes_otip").alias("minutes_otip"),
            *[F.sum(c).alias(c) for c in counts],
        )
    )
    agg = round_columns(agg, {"minutes_tip": 1, "minutes_otip": 1})
    tip, otip = "minutes_tip", "minutes_otip"
    return agg.select(
        "player_id", "season_name", "player_name", "matches", "minutes_tip", "minutes_otip",
        per_30("off_ball_runs", tip).alias(STYLE_RATES[0]),
        per_30("runs_in_behind", tip).alias(STYLE_RATES[1]),
        per_30("dangerous_runs", tip).alias(STYLE_RATES[2]),
        per_30("passing_options", tip).alias(STYLE_RATES[3]),
        per_30("dangerous_options", tip).alias(STYLE_RATES[4]),
        per_30("on_ball_engagements", otip).alias(STYLE_RATES[5]),
        per_30("counter_press_engagements", otip).alias(STYLE_RATES[6]),
    )


def player_style_clusters(metrics: DataFrame, stg_matches: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster player seasons by standardised per-30 rate profiles (k-means).

    Player seasons without exposure in or out of possession have no rates
    and are left out; every other player season gets a style.
    """
    seasons = _materialised(player_seasons(metrics, stg_matches).where(
        F.col("minutes_tip").isNotNull() & (F.col("minutes_tip") > 0)
        & F.col("minutes_otip").isNotNull() & (F.col("minutes_otip") > 0)
    ))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=STYLE_RATES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="style", k=k, seed=seed),
    ])
    model = pipeline.fit(seasons)
    return model.transform(seasons).select(
        "player_id", "season_name", "player_name", "matches", "minutes_tip", "minutes_otip",
        *STYLE_RATES, F.col("style").cast("int").alias("style"),
    )
