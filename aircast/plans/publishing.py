"""Jobs that publish models to the registry, retrain them and run batch scoring."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from aircast.catalog import job
from aircast.columns import (
    CALENDAR_COLUMNS,
    OBSERVATION_KEY,
    PREDICTION_COL,
    TARGET_COL,
)
from aircast.ml.base import Learner
from aircast.ml.models import CANDIDATE_LEARNERS, build_candidates, fit_model
from aircast.ml.registry import ModelRegistry, get_registered_name
from aircast.ml.selection import Trial, compare_candidates, refit_best
from aircast.ml.trees import FOREST_BINS, FOREST_DEPTH
from aircast.operators.features import history_features
from aircast.operators.metrics import regression_metrics
from aircast.operators.prepare import Preparation, holdout_split
from aircast.operators.revisions import ACTION_COLUMN, keep_latest, union_by_name
from aircast.plans import features as feature_jobs
from aircast.plans.history import read_observations
from aircast.plans.hourly import upsert_feature_store
from aircast.sources.scratch import materialize, resolve_output_folder, staged
from aircast.sources.tables import read_flat_table, write_table

FOREST_CANDIDATE = "random_forest"
RIDGE_CANDIDATE = "ridge_regression"


@job
def publish_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
    forest_bins: int = FOREST_BINS,
) -> DataFrame:
    """Compare the five candidate models, refit the best on all labelled rows and publish it.

    Writes `comparison` and `registry`. Returns the labelled rows scored by the model loaded from the registry.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    features = feature_jobs.materialize_features(spark, data_dir)
    candidates = build_candidates(forest_depth, forest_bins)
    comparison = write_table(
        compare_candidates(features, candidates), f"{output_dir}/comparison"
    )
    best_candidate, model = refit_best(comparison, features, candidates=candidates)
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    name = get_registered_name(best_candidate)
    registry.publish_model(name, model, features)
    scored_df = registry.load_model(name).score(features.filter(isnotnull(TARGET_COL)))
    return scored_df.select(
        *OBSERVATION_KEY, TARGET_COL, lit(name).alias("model_name"), PREDICTION_COL
    )


def publish_candidate(
    registry: ModelRegistry,
    candidate: str,
    training_df: DataFrame,
    preparation: Preparation | None = None,
    candidates: Mapping[str, Learner] = CANDIDATE_LEARNERS,
) -> None:
    """Fit one candidate on all labelled rows of a stored table and publish it, reusing any registered hyperparameters."""
    name = get_registered_name(candidate)
    learner = registry.learner(name) if registry.has(name) else candidates[candidate]
    registry.publish_model(
        name, fit_model(learner, training_df, preparation), training_df
    )


@job
def retrain_model(
    spark: SparkSession, training_path: str, registry_path: str, name: str | None = None
) -> DataFrame:
    """Refit a registered model on a full stored training table, and publish it under the same name.

    The model type and hyperparameters come from the registry. `name` defaults to the most recently published model.
    Returns the table scored by the new version.
    """
    training_df, preparation = feature_jobs.read_training_table(spark, training_path)
    registry = ModelRegistry(spark, registry_path)
    name = name or registry.latest_name()
    version = registry.publish_model(
        name, fit_model(registry.learner(name), training_df, preparation), training_df
    )
    return (
        registry.load_model(name, version)
        .score(training_df)
        .withColumn("model_name", lit(name))
    )


@job
def retrain_registered_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the training table and retrain the registered ridge model on it.

    Writes `features`, `training` and `registry`. If the model is not registered, an initial version is published first.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    feature_jobs.training_table(spark, data_dir, output_dir, "parquet")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    if not registry.has(get_registered_name(RIDGE_CANDIDATE)):
        publish_candidate(
            registry,
            RIDGE_CANDIDATE,
            *feature_jobs.read_training_table(spark, f"{output_dir}/training"),
        )
    scored_df = retrain_model(
        spark,
        f"{output_dir}/training",
        registry.path,
        get_registered_name(RIDGE_CANDIDATE),
    )
    return scored_df.select(*OBSERVATION_KEY, "model_name", PREDICTION_COL)


@job
def retrain_served_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    forest_depth: int = FOREST_DEPTH,
    forest_bins: int = FOREST_BINS,
) -> DataFrame:
    """Retrain the serving random forest on the full training table, and return its predictions before and after.

    Writes `features`, `training` and `registry`. If the model is not registered, an initial version with the given depth
    and bin count is first fitted on the training split only.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    name = get_registered_name(FOREST_CANDIDATE)
    feature_jobs.training_table(spark, data_dir, output_dir, "parquet")
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    features = read_flat_table(spark, f"{output_dir}/features")
    if not registry.has(name):
        trial = Trial(features)
        registry.publish_model(
            name,
            trial.fit(build_candidates(forest_depth, forest_bins)[FOREST_CANDIDATE]),
            trial.train,
        )
    baseline_df = (
        registry.load_model(name)
        .score(holdout_split(features))
        .withColumnRenamed(PREDICTION_COL, "previous_aqi")
    )
    retrain_model(spark, f"{output_dir}/training", registry.path, name)
    rescored_df = registry.load_model(name).score(baseline_df)
    return rescored_df.select(
        *OBSERVATION_KEY,
        TARGET_COL,
        "split",
        lit(name).alias("model_name"),
        "previous_aqi",
        PREDICTION_COL,
    )


@job
def retrain_with_hourly_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine stored and landed hourly rows with the history, rebuild the features and retrain the ridge model.

    On duplicate keys the history takes precedence, as it has all eight pollutants. Writes the hourly store with
    its quarantine tables, `training` and `registry`. Returns every observation scored by the published model.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    history_df = (
        read_observations(spark, data_dir)
        .drop(*CALENDAR_COLUMNS)
        .withColumn("from_history", lit(1))
    )
    hourly_df = (
        upsert_feature_store(spark, data_dir, output_dir)
        .drop(ACTION_COLUMN)
        .withColumn("from_history", lit(0))
    )
    combined_df = keep_latest(
        union_by_name(history_df, hourly_df), OBSERVATION_KEY, ["from_history"]
    )
    with staged(history_features(combined_df)) as features:
        feature_jobs.write_training_table(
            features.drop("from_history"), f"{output_dir}/training", "parquet"
        )
        registry = ModelRegistry(spark, f"{output_dir}/registry")
        publish_candidate(
            registry,
            RIDGE_CANDIDATE,
            *feature_jobs.read_training_table(spark, f"{output_dir}/training"),
        )
        scored_df = registry.load_model(get_registered_name(RIDGE_CANDIDATE)).score(
            features
        )
        source_expr = "if(from_history = 1, 'history', 'hourly') AS source"
        return materialize(
            scored_df.selectExpr(
                *OBSERVATION_KEY, source_expr, TARGET_COL, PREDICTION_COL
            )
        )


@job
def model_registry_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, fits: int = 3
) -> DataFrame:
    """Publish ridge models fitted on expanding windows of the history with evenly spaced cutoffs, oldest first.

    Writes `registry`. Returns the new versions, each with its training RMSE computed from the reloaded model.
    """
    registry = ModelRegistry(spark, f"{resolve_output_folder(spark, out_dir)}/registry")
    with feature_jobs.staged_features(spark, data_dir) as features:
        return materialize(_publish_expanding_window_fits(registry, features, fits))


def _publish_expanding_window_fits(
    registry: ModelRegistry, features: DataFrame, fits: int
) -> DataFrame:
    name = get_registered_name(RIDGE_CANDIDATE)
    preparation = Preparation.fit(features)
    min_ts, max_ts = (
        features.filter(isnotnull(TARGET_COL))
        .agg(F.min("timestamp"), F.max("timestamp"))
        .first()
    )

    training_dfs_by_version = {}
    for step in range(1, fits + 1):
        training_df = features.filter(
            fits * (col("timestamp") - min_ts)
            <= step * (lit(max_ts).cast("bigint") - min_ts)
        )
        training_dfs_by_version[
            registry.publish_model(
                name,
                fit_model(
                    CANDIDATE_LEARNERS[RIDGE_CANDIDATE], training_df, preparation
                ),
                training_df,
            )
        ] = training_df
    scored_dfs = (
        registry.load_model(name, version)
        .score(training_df)
        .select(lit(version).alias("version"), TARGET_COL, PREDICTION_COL)
        for version, training_df in training_dfs_by_version.items()
    )
    versions = registry.list_versions(name)
    metrics = regression_metrics(union_by_name(*scored_dfs), ["version"])
    return versions.join(metrics, "version").select(*versions.columns, "rmse")


@job
def score_feed_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build features from the live feeds and score them with the registered ridge model.

    Writes `feed_features` and `feed_predictions`. If `registry` lacks the model, one is fitted on the history first.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    registry = ModelRegistry(spark, f"{output_dir}/registry")
    name = get_registered_name(RIDGE_CANDIDATE)
    if not registry.has(name):
        with feature_jobs.staged_features(spark, data_dir) as features:
            publish_candidate(registry, RIDGE_CANDIDATE, features)
    feature_jobs.feed_feature_table(spark, data_dir, output_dir)
    return score_table(
        spark,
        f"{output_dir}/feed_features",
        registry.path,
        f"{output_dir}/feed_predictions",
        name,
    )


@job
def score_table(
    spark: SparkSession,
    features_path: str,
    registry_path: str,
    predictions_path: str,
    name: str | None = None,
) -> DataFrame:
    """Score a stored feature table using a registered model and its saved imputation means and label encodings."""
    registry = ModelRegistry(spark, registry_path)
    scored_df = registry.load_model(name or registry.latest_name()).score(
        read_flat_table(spark, features_path)
    )
    passthrough_cols = [
        column
        for column in (*OBSERVATION_KEY, TARGET_COL)
        if column in scored_df.columns
    ]
    return write_table(
        scored_df.select(*passthrough_cols, PREDICTION_COL), predictions_path
    )
