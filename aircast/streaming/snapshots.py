"""Streaming jobs that append, upsert or score hourly snapshots. Invalid snapshots are written to `quarantine`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aircast.catalog import job
from aircast.columns import (
    HOURLY_COLUMNS,
    HOURLY_MEASUREMENTS,
    OBSERVATION_KEY,
    STATION_COL,
    TARGET_COL,
)
from aircast.functions.time import utc_date
from aircast.ml.models import fit_model
from aircast.ml.registry import ModelRegistry
from aircast.ml.ridge import Ridge
from aircast.operators import hourly
from aircast.plans.history import read_observations
from aircast.sources.inputs import stream_input
from aircast.sources.landing import read_landing_stream
from aircast.sources.schemas import HOURLY_ROW_SCHEMA
from aircast.sources.scratch import resolve_output_folder, staged
from aircast.sources.stores import AppendStore, KeyedStore
from aircast.streaming.runner import run_stream

HOURLY_MODEL = "hourly_ridge"

_STORE_SCHEMA = f"snapshot_id BIGINT, {HOURLY_ROW_SCHEMA}, store_date DATE"
_PREDICTIONS_SCHEMA = "snapshot_id BIGINT, station_id BIGINT, timestamp BIGINT, aqi INT, predicted_aqi DOUBLE"
_QUARANTINE_SCHEMA = "snapshot_id BIGINT, station_id BIGINT, landed_at TIMESTAMP, reason STRING, body STRING"


@job
def hourly_ingest_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate and flatten each incoming snapshot, and append it exactly once to `hourly_ingest/store`."""
    snapshots_stream = stream_input(
        spark, data_dir, "hourly_snapshots", files_per_batch
    )
    return _ingest(
        snapshots_stream,
        f"{resolve_output_folder(spark, out_dir)}/hourly_ingest",
        every,
    )


@job
def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest the JSON files that the hourly fetch writes to `landing_dir`, appending to `landing_ingest/store`."""
    return _ingest(
        read_landing_stream(spark, landing_dir, files_per_batch),
        f"{out_dir}/landing_ingest",
        every,
    )


@job
def stream_upsert_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert valid snapshots into `hourly_upsert/store`, keeping the latest to land for each station and timestamp."""
    folder = f"{resolve_output_folder(spark, out_dir)}/hourly_upsert"
    store = KeyedStore(spark, f"{folder}/store", "timestamp", OBSERVATION_KEY)
    store.create(f"snapshot_id BIGINT, landed_at TIMESTAMP, {HOURLY_ROW_SCHEMA}")
    snapshots_stream = stream_input(
        spark, data_dir, "hourly_snapshots", files_per_batch
    )
    _run_validated_stream(
        snapshots_stream,
        lambda valid_df: store.upsert(valid_df, hourly.SNAPSHOT_ORDER),
        folder,
        every,
    )
    return store.read().select(STATION_COL, *HOURLY_COLUMNS, "snapshot_id")


@job
def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each incoming snapshot and append the prediction to `hourly_scoring/predictions`.

    Uses a ridge regression on the nine hourly measurements, loaded from `registry` once at stream startup. If the
    model is not registered yet, it is first trained on the historical rows that have no missing values.
    """
    output_root = resolve_output_folder(spark, out_dir)
    folder = f"{output_root}/hourly_scoring"
    registry = ModelRegistry(spark, f"{output_root}/registry")
    if not registry.has(HOURLY_MODEL):
        history_df = read_observations(spark, data_dir).select(
            *OBSERVATION_KEY, TARGET_COL, *HOURLY_MEASUREMENTS
        )
        with staged(history_df.dropna()) as train_df:
            registry.publish_model(HOURLY_MODEL, fit_model(Ridge(), train_df), train_df)
    model = registry.load_model(HOURLY_MODEL)
    predictions_store = AppendStore(
        spark, f"{folder}/predictions", "timestamp", _PREDICTIONS_SCHEMA
    )
    snapshots_stream = stream_input(
        spark, data_dir, "hourly_snapshots", files_per_batch
    )
    _run_validated_stream(
        snapshots_stream,
        lambda valid_df: predictions_store.append_new(
            model.score(valid_df), "snapshot_id"
        ),
        folder,
        every,
    )
    return predictions_store.read()


def _ingest(snapshots_stream: DataFrame, folder: str, every: str | None) -> DataFrame:
    store = AppendStore(
        snapshots_stream.sparkSession, f"{folder}/store", "timestamp", _STORE_SCHEMA
    )

    def append_batch(valid_df: DataFrame) -> None:
        store.append_new(
            valid_df.withColumn("store_date", utc_date("timestamp")), "snapshot_id"
        )

    _run_validated_stream(snapshots_stream, append_batch, folder, every)
    return store.read()


def _run_validated_stream(
    snapshots_stream: DataFrame,
    write_valid: Callable[[DataFrame], object],
    folder: str,
    every: str | None,
) -> None:
    """Parse each micro-batch once, quarantine the invalid snapshots and pass the valid ones to `write_valid`."""
    quarantine_store = AppendStore(
        snapshots_stream.sparkSession,
        f"{folder}/quarantine",
        "unix_seconds(landed_at)",
        _QUARANTINE_SCHEMA,
    )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(hourly.parse_hourly_snapshots(batch_df)) as parsed_df:
            quarantine_store.append_new(
                hourly.filter_invalid_snapshots(parsed_df), "snapshot_id"
            )
            write_valid(hourly.filter_valid_snapshots(parsed_df))

    run_stream(snapshots_stream, process_batch, folder, every)
