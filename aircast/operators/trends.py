"""Aggregations of station time series by day and by calendar segment."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff

from aircast.columns import STATION_COL, TARGET_COL
from aircast.functions.indicators import rain_alert
from aircast.operators.features import add_calendar_labels

TREND_DAYS = 30


def daily_mean(
    df: DataFrame,
    date: Column,
    column: str = TARGET_COL,
    keys: Sequence[str] = (STATION_COL,),
) -> DataFrame:
    """Return the row count (`readings`) and the mean of non-null `column` values for each key and `date` in `df`."""
    return df.groupBy(*keys, date.alias("date")).agg(
        count("*").alias("readings"), avg(column).alias(column)
    )


def latest_date(
    df: DataFrame,
    date: Column,
    output_col: str = "date",
    keys: Sequence[str] = (STATION_COL,),
) -> DataFrame:
    """Return the latest `date` for each key."""
    return df.groupBy(*keys).agg(F.max(date).alias(output_col))


def filter_trailing_days(
    daily: DataFrame,
    days: int = TREND_DAYS,
    date: str = "date",
    keys: Sequence[str] = (STATION_COL,),
) -> DataFrame:
    """Keep each key's latest date and the `days` days before it. `daily` must have one row per key and date."""
    max_date = F.max(date).over(Window.partitionBy(*keys))
    return (
        daily.withColumn("_age", datediff(max_date, date))
        .filter(col("_age") <= days)
        .drop("_age")
    )


def segment_profile(observations: DataFrame) -> DataFrame:
    """Compute mean AQI, PM2.5 and O3 and the share of rainy rows by station, season, time of day and weekend flag."""
    return (
        add_calendar_labels(observations)
        .groupBy(STATION_COL, "season", "time_of_day", "is_weekend")
        .agg(
            count("*").alias("observations"),
            *(avg(name).alias(f"mean_{name}") for name in (TARGET_COL, "pm2_5", "o3")),
            avg(rain_alert("precipitation")).alias("rain_share"),
        )
    )
