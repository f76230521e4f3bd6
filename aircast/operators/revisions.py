"""Deduplication operators that select the latest record for each key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType

from aircast.columns import DAY_FIELDS, POLLUTANTS, READING_KEY, STATION_COL, TARGET_COL
from aircast.functions.missing import nans_to_nulls

ACTION_COLUMN = "action"
READING_ORDER = ("received_at", "reading_id")
REPORT_KEY = (STATION_COL, "weather_date")
REPORT_ORDER = ("received_at", "report_id")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the greatest `order_by` values.

    `order_by` is a list of SQL expressions that must never be null. This is an aggregation, so each task shuffles
    one row per key regardless of the number of duplicates.
    """
    value_cols = [f"`{name}`" for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1 and all(
        isinstance(field.dataType, NumericType) for field in df.schema
    ):
        # Numeric columns can be aggregated without sorting, and unused columns are pruned from the scan.
        latest = grouped.agg(
            *(expr(f"max_by({name}, {order_by[0]}) AS {name}") for name in value_cols)
        )
    else:
        latest_row = expr(
            f"max_by(struct({', '.join(value_cols)}), struct({', '.join(order_by)})) AS winner"
        )
        latest = grouped.agg(latest_row).select(*keys, "winner.*")
    return latest.select(*df.columns)


def current_readings(
    air_readings: DataFrame, value_cols: Sequence[str] = (TARGET_COL, *POLLUTANTS)
) -> DataFrame:
    """Return the last received reading per station and `dt`, breaking ties by highest id. NaNs become nulls."""
    latest = keep_latest(
        air_readings.select(*READING_KEY, *READING_ORDER, *value_cols),
        READING_KEY,
        READING_ORDER,
    )
    return nans_to_nulls(latest.drop(*READING_ORDER))


def get_latest_reports(daily_weather: DataFrame) -> DataFrame:
    """Return the last received weather report per station and date, breaking ties by highest id. NaNs become nulls."""
    latest = keep_latest(
        daily_weather.select(*REPORT_KEY, *REPORT_ORDER, *DAY_FIELDS),
        REPORT_KEY,
        REPORT_ORDER,
    )
    return nans_to_nulls(latest.drop(*REPORT_ORDER))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
