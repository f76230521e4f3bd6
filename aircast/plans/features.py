"""Jobs that build the feature and training tables and incrementally refresh stored features."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from aircast.catalog import job
from aircast.columns import OBSERVATION_KEY, READING_KEY, STATION_COL, TARGET_COL
from aircast.functions.indicators import ALERT_THRESHOLD
from aircast.functions.randomness import SEED
from aircast.operators import incremental, prepare
from aircast.operators.features import (
    AIR_WINDOW_COLUMNS,
    HISTORY_WINDOW,
    history_features,
)
from aircast.operators.prepare import TEST_FRACTION, Preparation
from aircast.operators.quality import LATE_THRESHOLD_SECONDS
from aircast.operators.revisions import READING_ORDER
from aircast.plans.feeds import join_daily_weather
from aircast.plans.history import read_observations
from aircast.session import eager_shuffle_cleanup
from aircast.sources.inputs import read_input
from aircast.sources.scratch import materialize, resolve_output_folder, staged
from aircast.sources.stores import PERIOD_COLUMN, KeyedStore, epoch_to_period
from aircast.sources.tables import (
    read_current_manifest,
    read_flat_table,
    read_version,
    write_table,
)
from aircast.sources.versions import Versions


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the historical feature table in scratch storage, for jobs that read it more than once."""
    with eager_shuffle_cleanup(spark):
        return materialize(history_features(read_observations(spark, data_dir)))


@contextmanager
def staged_features(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    """Like `materialize_features`, but delete the scratch copy on exit. The job's result must not depend on that copy."""
    with ExitStack() as stack:
        with eager_shuffle_cleanup(spark):
            features = stack.enter_context(
                staged(history_features(read_observations(spark, data_dir)))
            )
        yield features


@job
def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = HISTORY_WINDOW,
    alert_threshold: float = ALERT_THRESHOLD,
    file_format: str = "csv",
) -> DataFrame:
    """Build the 56 calendar, lag, rolling, change, interaction and alert columns from the history. Writes `features`."""
    features = history_features(
        read_observations(spark, data_dir), window, alert_threshold
    )
    return write_table(
        features, f"{resolve_output_folder(spark, out_dir)}/features", file_format
    )


@job
def feed_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: int = HISTORY_WINDOW,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Build the 56 feature columns directly from the air and weather feeds. Writes `feed_features`."""
    features = history_features(
        join_daily_weather(spark, data_dir), window, alert_threshold
    )
    return write_table(
        features, f"{resolve_output_folder(spark, out_dir)}/feed_features"
    )


@job
def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    file_format: str = "csv.gz",
) -> DataFrame:
    """Build the feature table and convert it to the all-numeric training table.

    Writes `features` and `training`, by default as gzip-compressed CSV with a header.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    feature_table(spark, data_dir, output_dir, file_format=file_format)
    return prepare_training_table(
        spark, f"{output_dir}/features", f"{output_dir}/training", file_format
    )


@job
def prepare_training_table(
    spark: SparkSession,
    features_path: str,
    training_path: str,
    file_format: str = "csv",
    preparation_path: str | None = None,
) -> DataFrame:
    """Mean-impute and label-encode a stored feature table, then write it with the target as the last column.

    Means and encodings are fitted on the table, unless `preparation_path` points to those saved by `preparation_state`.
    """
    preparation = preparation_path and Preparation(
        **read_current_manifest(spark, preparation_path)["notes"]["preparation"]
    )
    return write_training_table(
        read_flat_table(spark, features_path), training_path, file_format, preparation
    )


def write_training_table(
    features: DataFrame,
    path: str,
    file_format: str = "csv",
    preparation: Preparation | None = None,
) -> DataFrame:
    """Write the training table with its imputation means and label encodings, so models can apply them to new rows."""
    preparation = preparation or Preparation.fit(features)
    training_df = prepare.build_training_table(features, preparation)
    return write_table(
        training_df, path, file_format, notes={"preparation": asdict(preparation)}
    )


def read_training_table(
    spark: SparkSession, path: str
) -> tuple[DataFrame, Preparation]:
    """Read a training table and its preprocessing state. Only the means can be recovered from an external table."""
    manifest = Versions(spark, path).manifest()
    if manifest and "preparation" in manifest.get("notes", {}):
        return read_version(spark, path, manifest), Preparation(
            **manifest["notes"]["preparation"]
        )
    training_df = read_flat_table(spark, path)
    return training_df, Preparation.fit(training_df)


@job
def preparation_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the imputation means and label encodings that training and scoring must share. Writes `preparation`."""
    preparation = Preparation.fit(history_features(read_observations(spark, data_dir)))
    path = f"{resolve_output_folder(spark, out_dir)}/preparation"
    return write_table(
        preparation.as_table(spark), path, notes={"preparation": asdict(preparation)}
    )


@job
def holdout_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Return the train/test assignment of each labelled observation."""
    labels = read_observations(spark, data_dir).select(*OBSERVATION_KEY, TARGET_COL)
    return prepare.holdout_split(labels, test_share=test_share, seed=seed)


@job
def refresh_features_incrementally(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    late_after: int = LATE_THRESHOLD_SECONDS,
) -> DataFrame:
    """Update stored lag and rolling features for late or revised readings, without a full rebuild.

    Writes `air_features`, initializing it from the on-time readings if it does not exist. Every run then upserts any
    readings missing from the table, late or not. `refreshed` flags rows whose window contains a late reading.
    """
    readings = incremental.select_window_inputs(
        read_input(spark, data_dir, "air_readings")
    )
    store = KeyedStore(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/air_features",
        "dt",
        READING_KEY,
    )
    if not store.periods():
        store.replace(
            incremental.air_features(
                readings.filter(~incremental.is_late(late_after)), None, late_after
            )
        )
    upsert_reading_features(store, readings, late_after)
    return store.read().select(*READING_KEY, *AIR_WINDOW_COLUMNS, "refreshed")


def upsert_reading_features(
    store: KeyedStore, readings: DataFrame, late_after: int = LATE_THRESHOLD_SECONDS
) -> None:
    """Recompute and upsert rows whose windows contain a new or revised reading, using the surrounding weekly partitions."""
    with staged(store.newer(readings, READING_ORDER)) as new_readings:
        key_cols = (STATION_COL, epoch_to_period("dt").alias(PERIOD_COLUMN))
        with staged(
            incremental.find_affected_periods(
                store.read().select(*key_cols), new_readings.select(*key_cols)
            )
        ) as affected_df:
            periods = set(affected_df.agg(collect_set(PERIOD_COLUMN)).first()[0])
            context_df = (
                store.read(periods)
                .withColumn(PERIOD_COLUMN, epoch_to_period("dt"))
                .join(affected_df, [STATION_COL, PERIOD_COLUMN], "left_semi")
            )
            store.put(
                incremental.air_features(
                    context_df.select(*new_readings.columns), new_readings, late_after
                )
            )
