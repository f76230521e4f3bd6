"""The hourly pipeline as batch jobs: fetch a snapshot per station, flatten it, and load it into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, lit

from aircast.catalog import job
from aircast.columns import OBSERVATION_KEY, STATION_COL
from aircast.functions.time import SECONDS_PER_HOUR, bucket, utc_date
from aircast.operators import hourly
from aircast.operators.fetches import fetch_current_hour
from aircast.operators.revisions import ACTION_COLUMN
from aircast.operators.snapshots import nest_payloads
from aircast.plans.stations import read_locations
from aircast.sources.compaction import (
    FILE_COLUMN,
    TARGET_ROWS_PER_FILE,
    compact,
    list_replaced_files,
    read_with_file_metadata,
)
from aircast.sources.inputs import read_input, warn_if_inputs_changed
from aircast.sources.landing import write_to_landing
from aircast.sources.schemas import HOURLY_ROW_SCHEMA
from aircast.sources.scratch import materialize, resolve_output_folder
from aircast.sources.stores import AppendStore, KeyedStore
from aircast.sources.tables import read_flat_table, write_feature_csv, write_table


@job
def current_hour_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    instant: int | None = None,
) -> DataFrame:
    """Build each station's air and weather snapshot for one hour, and write it as JSON to `landing`.

    `instant` is the fetch time in epoch seconds and defaults to each station's latest hour. A failed station produces
    no snapshot and does not block the others. Writes and returns `fetch_outcomes`.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    air = read_input(spark, data_dir, "air_readings")
    weather = read_input(spark, data_dir, "daily_weather")
    fetched_df = fetch_current_hour(
        read_locations(spark, data_dir), air, weather, instant
    )
    outcomes = write_table(fetched_df, f"{output_dir}/fetch_outcomes")
    write_to_landing(
        nest_payloads(outcomes.filter("outcome = 'saved'"), OBSERVATION_KEY),
        f"{output_dir}/landing",
    )
    return outcomes


@job
def hourly_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate the landed snapshots and flatten each to the eleven stored fields.

    Writes `hourly_features` as CSV, and `snapshot_quarantine`. In strict mode an invalid snapshot fails the job
    after being quarantined.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    valid_df = _validate_and_quarantine(spark, data_dir, output_dir, strict).drop(
        "landed_at"
    )
    return write_feature_csv(valid_df, f"{output_dir}/hourly_features")


@job
def quarantine_hourly_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect the snapshots that the hourly job rejects. Writes `snapshot_quarantine` with reasons and bodies."""
    invalid_df = hourly.filter_invalid_snapshots(
        hourly.parse_hourly_snapshots(read_input(spark, data_dir, "hourly_snapshots"))
    )
    quarantine_df = write_table(
        invalid_df, f"{resolve_output_folder(spark, out_dir)}/snapshot_quarantine"
    )
    return quarantine_df.select("snapshot_id", STATION_COL, "reason")


@job
def import_store_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the stations' CSV stores into typed rows, separating data from headers and malformed lines.

    Writes `imported_rows`, and `line_quarantine` with the text of malformed lines. Returns every line's status.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lines = materialize(
        hourly.parse_store_lines(read_input(spark, data_dir, "store_lines"))
    )
    write_table(
        lines.filter("status = 'malformed'").select("line_id", STATION_COL, "line"),
        f"{output_dir}/line_quarantine",
    )
    write_table(hourly.filter_valid_lines(lines), f"{output_dir}/imported_rows")
    return lines.drop("line")


@job
def append_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the hourly rows and append them to `feature_store`, initializing it from the CSV stores if it is empty."""
    output_dir = resolve_output_folder(spark, out_dir)
    if _open_feature_store(spark, f"{output_dir}/feature_store").read().isEmpty():
        import_store_csv(spark, data_dir, output_dir)
        append_features(
            spark, f"{output_dir}/imported_rows", f"{output_dir}/feature_store"
        )
    warn_if_inputs_changed(
        spark, data_dir, ["store_lines"], f"{output_dir}/feature_store"
    )
    hourly_features(spark, data_dir, output_dir)
    return append_features(
        spark, f"{output_dir}/hourly_features", f"{output_dir}/feature_store"
    )


@job
def append_features(spark: SparkSession, rows_path: str, store_path: str) -> DataFrame:
    """Append stored hourly rows to the feature store, creating it if needed. Returns the whole store.

    Duplicate values are kept, but the append is idempotent for rows with a `snapshot_id`.
    """
    store = _open_feature_store(spark, store_path)
    hourly_df = read_flat_table(spark, rows_path).withColumn(
        "store_date", utc_date("timestamp")
    )
    if "snapshot_id" in hourly_df.columns:
        store.append_new(hourly_df, "snapshot_id")
    else:
        store.append(hourly_df.withColumn("snapshot_id", lit(None).cast("bigint")))
    return store.read().drop("snapshot_id")


@job
def compact_features(
    spark: SparkSession, store_path: str, file_rows: int = TARGET_ROWS_PER_FILE
) -> DataFrame:
    """Compact the feature store's small files from hourly appends into files of about `file_rows` rows.

    Rows are unchanged, already compacted dates are skipped, and an interrupted run leaves the store unchanged. Returns
    per-date counts and means read from the compacted store, with file counts before and after.
    """
    store = _open_feature_store(spark, store_path)
    before_df = materialize(
        read_with_file_metadata(store)
        .groupBy("store_date")
        .agg(count_distinct(FILE_COLUMN).alias("files_before"))
    )
    compact(store, file_rows)
    after_df = (
        read_with_file_metadata(store)
        .groupBy("store_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct(STATION_COL).alias("stations"),
            count_distinct(bucket("timestamp", SECONDS_PER_HOUR))
            .cast("int")
            .alias("hours"),
            avg("aqi").alias("mean_aqi"),
            avg("pm2_5").alias("mean_pm2_5"),
            count_distinct(FILE_COLUMN).alias("files_after"),
        )
    )
    joined_df = after_df.join(
        before_df.withColumnRenamed("store_date", "date"),
        col("store_date").eqNullSafe(col("date")),
    )
    return joined_df.select(*after_df.columns[:-1], "files_before", "files_after")


@job
def replaced_feature_files(spark: SparkSession, store_path: str) -> DataFrame:
    """List the feature store files replaced by compaction. A retention job can delete them after a grace period."""
    return list_replaced_files(_open_feature_store(spark, store_path))


@job
def upsert_feature_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert landed snapshots into the hourly store, keeping one row per station and timestamp.

    Writes `hourly_store`, initializing it from the imported CSV stores if it does not exist. `action` records the last
    merge action for each row.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    store = KeyedStore(
        spark, f"{output_dir}/hourly_store", "timestamp", OBSERVATION_KEY
    )
    if not store.periods():
        imported_df = hourly.deduplicate_lines(
            hourly.filter_valid_lines(import_store_csv(spark, data_dir, output_dir))
        )
        store.replace(imported_df.withColumn(ACTION_COLUMN, lit("kept")))
    warn_if_inputs_changed(spark, data_dir, ["store_lines"], store.path)
    store.merge(
        hourly.deduplicate_snapshots(
            _validate_and_quarantine(spark, data_dir, output_dir)
        )
    )
    return store.read()


def _validate_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each payload once, quarantine the invalid snapshots and return the valid ones."""
    parsed_df = materialize(
        hourly.parse_hourly_snapshots(read_input(spark, data_dir, "hourly_snapshots"))
    )
    write_table(
        hourly.filter_invalid_snapshots(parsed_df), f"{output_dir}/snapshot_quarantine"
    )
    if strict:
        hourly.require_valid(parsed_df)
    return hourly.filter_valid_snapshots(parsed_df)


def _open_feature_store(spark: SparkSession, path: str) -> AppendStore:
    return AppendStore(
        spark,
        path,
        "timestamp",
        f"{HOURLY_ROW_SCHEMA}, store_date DATE, snapshot_id BIGINT",
    )
