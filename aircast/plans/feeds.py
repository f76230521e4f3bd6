"""Jobs on the flat air and weather feeds. Readings are deduplicated to the most recently received revision."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from aircast.catalog import job
from aircast.columns import READING_KEY, STATION_COL, TARGET_COL
from aircast.functions.time import SECONDS_PER_HOUR, calendar_parts
from aircast.operators import align, quality
from aircast.operators.clock_windows import rolling_clock_statistics
from aircast.operators.revisions import current_readings, get_latest_reports
from aircast.operators.snapshots import explode_hourly_forecast
from aircast.operators.spells import sessionize
from aircast.operators.summaries import approx_quantiles
from aircast.sources.inputs import read_input


@job
def join_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build observations by joining each air reading to its daily weather. Unmatched readings are dropped."""
    readings = current_readings(read_input(spark, data_dir, "air_readings"))
    return align.join_daily_weather(
        readings, get_latest_reports(read_input(spark, data_dir, "daily_weather"))
    )


@job
def readings_with_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its hourly weather, using the latest forecast available as of the start of that hour."""
    readings = current_readings(
        read_input(spark, data_dir, "air_readings"), [TARGET_COL, "pm2_5"]
    )
    hourly_forecasts = explode_hourly_forecast(
        read_input(spark, data_dir, "weather_forecasts")
    )
    return align.join_hourly_weather(readings, hourly_forecasts)


@job
def align_readings_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's irregular readings to an hourly grid, with an empty row for each missing hour."""
    return align.hourly_grid(
        current_readings(read_input(spark, data_dir, "air_readings"))
    )


@job
def rolling_clock_hours(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Compute rolling AQI and PM2.5 statistics over a trailing time window, regardless of gaps or sampling rate."""
    readings = current_readings(
        read_input(spark, data_dir, "air_readings"), [TARGET_COL, "pm2_5"]
    )
    return rolling_clock_statistics(
        readings,
        extremes=[TARGET_COL],
        moments=["pm2_5"],
        span=hours * SECONDS_PER_HOUR,
    )


@job
def pollution_episodes(
    spark: SparkSession,
    data_dir: str,
    threshold: int = 3,
    max_gap: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Sessionize each station's readings into episodes of AQI above the threshold, with their lengths and peaks."""
    readings = current_readings(
        read_input(spark, data_dir, "air_readings"), [TARGET_COL, "pm2_5"]
    )
    episode_inputs = readings.selectExpr(
        *READING_KEY, "1L AS readings", "aqi AS peak_aqi", "pm2_5 AS peak_pm2_5"
    )
    aggregations = {"readings": "sum", "peak_aqi": "max", "peak_pm2_5": "max"}
    return sessionize(
        episode_inputs, col("peak_aqi") > threshold, max_gap, aggregations
    )


@job
def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, revisions, late arrivals and failed measurements in the air feed, per station and day."""
    return quality.delivery_report(read_input(spark, data_dir, "air_readings"))


@job
def feed_coverage_approx(
    spark: SparkSession, data_dir: str, days: int = 31
) -> DataFrame:
    """Estimate the air feed's distinct stations and station-hours over a trailing window of `days` days, per date."""
    return quality.rolling_coverage(read_input(spark, data_dir, "air_readings"), days)


@job
def monthly_quantiles_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.005
) -> DataFrame:
    """Estimate the median, 95th and 99th percentiles of PM2.5 per station and month."""
    return (
        current_readings(read_input(spark, data_dir, "air_readings"), ["pm2_5"])
        .filter(isnotnull("pm2_5"))
        .withColumns(calendar_parts("dt"))
        .groupBy(STATION_COL, "year", "month")
        .agg(
            count("*").alias("readings"),
            approx_quantiles("pm2_5", [0.5, 0.95, 0.99], rank_error).alias("q"),
        )
        .selectExpr(
            STATION_COL,
            "year",
            "month",
            "readings",
            "q[0] AS p50",
            "q[1] AS p95",
            "q[2] AS p99",
        )
    )
