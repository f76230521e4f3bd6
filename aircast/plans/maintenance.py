"""Maintenance jobs: migrate single-city installations and find reclaimable storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    from_json,
    inline,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    split,
    when,
)

from aircast.catalog import job
from aircast.columns import STATION_COL
from aircast.errors import MissingTableError
from aircast.functions.strict_json import is_single_json_value
from aircast.sources import files
from aircast.sources.inputs import input_path, read_input, create_small_dataframe
from aircast.sources.schemas import PAYLOADS_SCHEMA
from aircast.sources.stores import PERIOD_COLUMN
from aircast.sources.tables import read_current_manifest
from aircast.sources.versions import Versions


@job
def import_history_files(
    spark: SparkSession, files_dir: str, data_dir: str
) -> DataFrame:
    """Create the `history_snapshots` input table from saved JSON files of {aqi, weather} snapshots.

    Each station's file is in `<files_dir>/station_id=<id>/` and contains snapshots or arrays of snapshots, each starting
    on a new line. Any other content fails the job. A later snapshot in a file supersedes an earlier one.
    """
    separator_pattern = r"(?<=[}\]])[ \t\r]*\n\s*(?=[{\[])"
    documents = _read_station_files(spark, files_dir).withColumn(
        "value", explode(split("value", separator_pattern))
    )
    error_message = format_string(
        "The history of station %d is not well-formed JSON.", STATION_COL
    )
    validated_json = when(is_single_json_value(col("value")), col("value")).otherwise(
        raise_error(error_message)
    )
    parsed_json = from_json(
        validated_json, f"ARRAY<STRUCT<{PAYLOADS_SCHEMA}>>", {"mode": "FAILFAST"}
    )
    snapshots = documents.select(STATION_COL, inline(parsed_json))
    history_df = snapshots.select(
        monotonically_increasing_id().alias("snapshot_id"),
        STATION_COL,
        "aqi",
        "weather",
    )
    return _create_input_table(history_df, data_dir, "history_snapshots")


@job
def import_store_files(spark: SparkSession, files_dir: str, data_dir: str) -> DataFrame:
    """Create the `store_lines` input table from hourly CSV stores, including malformed lines.

    Each station's file is in `<files_dir>/station_id=<id>/`. Files are read whole to preserve line order,
    which is acceptable because they grow by only one line per hour.
    """
    files_df = _read_station_files(spark, files_dir)
    lines = files_df.select(
        STATION_COL,
        explode(split(regexp_replace("value", r"\n\z", ""), "\n")).alias("line"),
    )
    return _create_input_table(
        lines.select(monotonically_increasing_id().alias("line_id"), "*"),
        data_dir,
        "store_lines",
    )


@job
def superseded_folders(spark: SparkSession, table_path: str) -> DataFrame:
    """List the folders from earlier table versions that the current version no longer references.

    Jobs never delete them, since a reader may still be on an earlier version. A retention job can after a grace period.
    """
    manifest = read_current_manifest(spark, table_path)
    unreferenced_folders = []
    for folder in Versions(spark, table_path).folders_before(manifest["version"]):
        active_partitions = {
            partition
            for partition, base_folder in manifest.get("parts", {}).items()
            if base_folder == folder
        }
        active_partitions |= {
            partition
            for partition, change_folders in manifest.get("changes", {}).items()
            if folder in change_folders
        }
        if active_partitions:
            entries = files.list_names(spark, f"{table_path}/{folder}")
            unreferenced_folders += [
                f"{folder}/{entry}"
                for entry in entries
                if entry.startswith(PERIOD_COLUMN) and entry not in active_partitions
            ]
        else:
            unreferenced_folders.append(folder)
    return create_small_dataframe(
        spark,
        [(f"{table_path}/{folder}",) for folder in unreferenced_folders],
        "path STRING",
    )


def _read_station_files(spark: SparkSession, files_dir: str) -> DataFrame:
    if not files.exists(spark, files_dir):
        raise MissingTableError(f"There are no files at {files_dir}.")
    return spark.read.schema(f"value STRING, {STATION_COL} BIGINT").text(
        files_dir, wholetext=True
    )


def _create_input_table(df: DataFrame, data_dir: str, table_name: str) -> DataFrame:
    df.write.parquet(input_path(data_dir, table_name))
    return read_input(df.sparkSession, data_dir, table_name)
