"""Entry points of the outcome-model workflow, each ``(spark, data_dir) -> DataFrame``.

Fitted models are saved under the storage root. Every fit is recorded in a runs
table together with a fingerprint of the rows it was trained on; a later job
(scoring, importance, comparison) loads the model recorded for the same rows
and fits one only when none exists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.labels import timestamp_sql
from pitchline.operators import boosting
from pitchline.operators import model as md
from pitchline.operators.forecast import GROUP
from pitchline.operators.forecast import group_forecast as group_forecast_of
from pitchline.operators.perspectives import team_match_log
from pitchline.operators.tournament_marts import group_standings
from pitchline.plans import match_queries as mq
from pitchline.plans.context import RunContext, default_context
from pitchline.plans.matches import conformed_matches
from pitchline.sources.readers import dataset_path
from pitchline.sources.scratch import intermediates, stored
from pitchline.sources.sinks import append_table, table_exists

RUNS_TABLE = ("model", "outcome_runs")
TRIALS_TABLE = ("model", "outcome_trials")
PREDICTION_LOG = ("model", "outcome_predictions")
#: Settings that the search tries.
TRIALS = 30


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.training_set(mq.point_in_time_features(spark, data_dir))


def outcome_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled leak-free model rows with the chronological split at 2014."""
    return training_rows(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each class per split and overall."""
    return md.class_distribution(training_rows(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and date range per model feature."""
    return md.feature_profile(mq.point_in_time_features(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the encoded label."""
    return md.target_correlation(mq.point_in_time_features(spark, data_dir))


# ----------------------------------------------------------------------------- runs


def fingerprint(rows: DataFrame) -> str:
    """Order-independent fingerprint of a frame's rows (row count and summed row hashes)."""
    r = rows.agg(F.expr("count(1) AS n"), F.expr(f"sum(CAST(xxhash64({', '.join(rows.columns)}) AS DECIMAL(38, 0))) AS h")).first()
    return f"{r['n']}-{r['h']}"


def _model_dir(ctx: RunContext) -> str:
    return ctx.folder("models", "outcome")


def record_run(
    spark: SparkSession, ctx: RunContext, run_name: str, key: str, version: str, params: md.BoostParams,
    train_rows: int, test_rows: int, metrics: dict,
) -> None:
    row = [(
        ctx.run_id, run_name, key, version, params.describe(), train_rows, test_rows,
        metrics.get("accuracy"), metrics.get("macro_f1"), metrics.get("weighted_f1"), metrics.get("log_loss"),
    )]
    df = spark.createDataFrame(
        row,
        "run_id string, run_name string, data_key string, model_version string, params string, train_rows bigint, "
        "test_rows bigint, accuracy double, macro_f1 double, weighted_f1 double, log_loss double",
    ).withColumn("run_at", F.expr(f"TIMESTAMP '{ctx.now.isoformat(sep=' ')}'"))
    append_table(df, ctx.table(*RUNS_TABLE))


def latest_run(spark: SparkSession, ctx: RunContext, run_name: str, key: str):
    name = ctx.table(*RUNS_TABLE)
    if not table_exists(spark, name):
        return None
    return (
        spark.table(name)
        .filter(F.col("run_name") == run_name)
        .filter(F.col("data_key") == key)
        .orderBy(F.col("run_at").desc(), F.col("model_version").desc())
        .first()
    )


def _test_metrics(model, test: DataFrame) -> tuple[DataFrame, dict]:
    scored = md.score(model, test, keep=("match_id", "label")).cache()
    metrics = md.classification_metrics(scored).first().asDict()
    return scored, metrics


def train_baseline(
    spark: SparkSession, data_dir: str, ctx: RunContext, params: md.BoostParams = md.BoostParams(), rows: DataFrame | None = None
):
    """Fit, evaluate, save and record the baseline model; returns (model, version, test predictions, data key).

    ``rows`` are the training rows where the caller has them already.
    """
    rows = training_rows(spark, data_dir).cache() if rows is None else rows
    train = rows.filter("split = 'train'")
    test = rows.filter("split = 'test'")
    key = fingerprint(rows)
    model = md.fit_outcome_model(train, params)
    version = md.save_model(model, _model_dir(ctx))
    scored, metrics = _test_metrics(model, test)
    record_run(spark, ctx, "baseline", key, version, params, train.count(), test.count(), metrics)
    return model, version, scored, key


def baseline_model(spark: SparkSession, data_dir: str, ctx: RunContext):
    """The recorded baseline model for these rows, fitting one when none exists."""
    key = fingerprint(training_rows(spark, data_dir))
    run = latest_run(spark, ctx, "baseline", key)
    if run is not None:
        return md.load_model(_model_dir(ctx), run["model_version"]), run["model_version"]
    model, version, _, _ = train_baseline(spark, data_dir, ctx)
    return model, version


def outcome_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the three-class boosted-tree model; its test-split predictions."""
    ctx = default_context(spark)
    _, _, scored, _ = train_baseline(spark, data_dir, ctx)
    return scored.select("match_id", "label", "prediction", *md.PROB_COLUMNS)


def scored_matches(spark: SparkSession, data_dir: str, ctx: RunContext) -> DataFrame:
    """Every complete feature row with its probabilities and the version of the saved model."""
    model, version = baseline_model(spark, data_dir, ctx)
    features = mq.point_in_time_features(spark, data_dir)
    complete = features.filter(" AND ".join(f"{c} IS NOT NULL" for c in md.FEATURES))
    return md.score(model, complete, keep=("match_id", *md.FEATURES)).withColumn("model_version", F.lit(version))


def score_and_log(spark: SparkSession, data_dir: str, ctx: RunContext) -> DataFrame:
    """Score every match and append features, probabilities, model version and time to the prediction log."""
    scored = scored_matches(spark, data_dir, ctx)
    append_table(scored.withColumn("scored_at", F.expr(timestamp_sql(ctx.now))), ctx.table(*PREDICTION_LOG))
    return scored.select("match_id", "prediction", *md.PROB_COLUMNS, "model_version")


def outcome_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete feature row with the saved model and append to the prediction log."""
    return score_and_log(spark, data_dir, default_context(spark))


def forecast_groups(spark: SparkSession, data_dir: str, ctx: RunContext) -> DataFrame:
    """Standings of every group beside what the saved model expected of its matches."""
    matches = conformed_matches(spark, dataset_path(data_dir, "matches"), ctx, ("tournament_id", "group_name", "group_stage"))
    played = matches.filter("group_stage = '1'")
    chances = scored_matches(spark, data_dir, ctx).selectExpr(
        "match_id", *[f"{column} AS {side}" for column, side in zip(md.PROB_COLUMNS, ("home", "draw", "away"))]
    )
    games = played.select(*GROUP, "match_id", "home_team", "away_team").join(chances, "match_id", "left")
    return group_forecast_of(group_standings(team_match_log(played, ["tournament_id", "group_name"])), games)


def group_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected points and chances to finish first or in the top two, for every team of every group."""
    return forecast_groups(spark, data_dir, default_context(spark))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance of each feature in the saved model."""
    ctx = default_context(spark)
    model, _ = baseline_model(spark, data_dir, ctx)
    return spark.createDataFrame(md.feature_importance(model), "feature string, importance double, rank int")


def run_tuning(
    spark: SparkSession, data_dir: str, ctx: RunContext, n_trials: int = TRIALS, rows: DataFrame | None = None
) -> DataFrame:
    """Seeded search on a chronological validation slice, refit of the best setting on all train rows.

    The refit model is saved and recorded with its test metrics, and the trials are appended to a table.
    ``rows`` are the training rows where the caller has stored them already.
    """
    with intermediates(spark):
        return _tuned_on(stored(training_rows(spark, data_dir), "training-rows") if rows is None else rows, ctx, n_trials)


def _tuned_on(rows: DataFrame, ctx: RunContext, n_trials: int) -> DataFrame:
    spark = rows.sparkSession
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    trials = md.sample_trials(n_trials)
    counts = boosting.search(train.selectExpr("*", "year(match_date) < 2010 AS learns"), trials)
    scores = {r["trial"]: r["macro_f1"] for r in md.macro_f1(counts).collect()}
    results = [(i, params, scores.get(i, 0.0)) for i, params in enumerate(trials, 1)]
    best = min(results, key=lambda r: (-r[2], r[0]))[1]

    version = uuid.uuid4().hex[:12]
    path = f"{_model_dir(ctx)}/{version}"
    boosting.fit_committee(train, best).write.parquet(path)
    scored = boosting.score_committee(boosting.load_committee(spark, path), test, keep=("match_id", "label"))
    metrics = md.classification_metrics(scored).first().asDict()
    history = md.trial_history(spark, results)
    append_table(history.withColumn("run_id", F.lit(ctx.run_id)), ctx.table(*TRIALS_TABLE))
    record_run(spark, ctx, _tuned(n_trials), fingerprint(rows), version, best, train.count(), test.count(), metrics)
    return history


def _tuned(n_trials: int) -> str:
    """Name under which the best of so many trials is recorded."""
    return f"tuned-{n_trials}"


def outcome_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial history of the 30-trial search; the best setting is refit and saved."""
    return run_tuning(spark, data_dir, default_context(spark))


def compared_models(spark: SparkSession, data_dir: str, ctx: RunContext, n_trials: int = TRIALS) -> DataFrame:
    """The baseline and the best of ``n_trials`` side by side, with the latter's macro-F1 gain.

    Runs recorded for the same training rows are read from the runs table, whichever session made
    them; one that is missing is made first. All steps share one stored copy of the rows.
    """
    with intermediates(spark):
        return _compared_on(stored(training_rows(spark, data_dir), "training-rows"), data_dir, ctx, n_trials)


def _compared_on(rows: DataFrame, data_dir: str, ctx: RunContext, n_trials: int) -> DataFrame:
    spark, key = rows.sparkSession, fingerprint(rows)
    make = {
        "baseline": ("baseline", lambda: train_baseline(spark, data_dir, ctx, rows=rows)),
        "tuned": (_tuned(n_trials), lambda: run_tuning(spark, data_dir, ctx, n_trials, rows)),
    }
    runs = {}
    for name, (recorded, fit) in make.items():
        run = latest_run(spark, ctx, recorded, key)
        if run is None:
            fit()
            run = latest_run(spark, ctx, recorded, key)
        runs[name] = (run["params"], run["train_rows"], run["test_rows"], run["accuracy"], run["macro_f1"])
    return md.compare_runs(spark, runs)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings, split sizes and test metrics of the baseline and the tuned model."""
    return compared_models(spark, data_dir, default_context(spark))
