"""Jobs that flatten, validate, export and update the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from aircast.catalog import job
from aircast.columns import CALENDAR_COLUMNS, OBSERVATION_KEY, STATION_COL
from aircast.operators import hourly, quality, snapshots
from aircast.operators.features import HISTORY_WINDOW
from aircast.operators.revisions import ACTION_COLUMN, union_by_name
from aircast.plans.feeds import join_daily_weather
from aircast.sources.inputs import read_input, warn_if_inputs_changed
from aircast.sources.scratch import resolve_output_folder
from aircast.sources.stores import KeyedStore
from aircast.sources.tables import read_snapshots, write_snapshots, write_table


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical observations without materializing them. Unused nested fields are pruned on read."""
    return snapshots.observations(read_input(spark, data_dir, "history_snapshots"))


@job
def history_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the nested history to one observation per station and measurement time. Writes `observations`."""
    return write_table(
        read_observations(spark, data_dir),
        f"{resolve_output_folder(spark, out_dir)}/observations",
    )


@job
def history_quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each station's invalid, superseded and incomplete snapshots.

    Writes `history_quality`, and `history_quarantine` with the snapshots that have no valid reading.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    history = read_input(spark, data_dir, "history_snapshots")
    invalid_df = history.withColumn("reason", quality.rejection_reason()).filter(
        isnotnull("reason")
    )
    write_table(invalid_df, f"{output_dir}/history_quarantine")
    return write_table(
        quality.history_quality(history), f"{output_dir}/history_quality"
    )


@job
def series_gaps(
    spark: SparkSession, data_dir: str, window: int = HISTORY_WINDOW
) -> DataFrame:
    """Find missing hours in each station's history. Lags and row-based windows silently span these gaps."""
    return quality.find_gaps(read_observations(spark, data_dir), window)


@job
def history_json_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full nested history as JSON to `history_json`, then read it back and summarize each snapshot."""
    path = f"{resolve_output_folder(spark, out_dir)}/history_json"
    write_snapshots(
        read_input(spark, data_dir, "history_snapshots"), path, compressed=True
    )
    return snapshots.summarize_payloads(
        read_snapshots(spark, path), ["snapshot_id", STATION_COL]
    )


@job
def merge_feed_into_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert feed observations into the stored history, updating revised hours and inserting new ones.

    Writes `merged_history`, initializing it from the history if it does not exist. `action` records the last merge
    action for each row. Only changed rows are written.
    """
    target = KeyedStore(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/merged_history",
        "timestamp",
        OBSERVATION_KEY,
    )
    if not target.periods():
        target.replace(
            read_observations(spark, data_dir)
            .drop(*CALENDAR_COLUMNS)
            .withColumn(ACTION_COLUMN, lit("kept"))
        )
    warn_if_inputs_changed(spark, data_dir, ["history_snapshots"], target.path)
    target.merge(join_daily_weather(spark, data_dir))
    return target.read()


@job
def combine_history_and_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical observations with the stored hourly rows, which lack three pollutants. Duplicates are kept."""
    history_df = read_observations(spark, data_dir).drop(*CALENDAR_COLUMNS)
    hourly_df = hourly.filter_valid_lines(
        hourly.parse_store_lines(read_input(spark, data_dir, "store_lines"))
    ).drop("line_id")
    return union_by_name(
        history_df.selectExpr("'history' AS source", "*"),
        hourly_df.selectExpr("'hourly' AS source", "*"),
    )
