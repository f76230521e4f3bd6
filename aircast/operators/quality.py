"""Data quality reports on invalid, duplicate, late and missing raw data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    unix_seconds,
    xxhash64,
)

from aircast.columns import POLLUTANTS, READING_KEY, STATION_COL, WEATHER_COLUMNS
from aircast.functions.missing import any_null
from aircast.functions.time import SECONDS_PER_HOUR, bucket, utc_date
from aircast.operators.features import HISTORY_WINDOW
from aircast.operators.snapshots import (
    FIRST_READING_EXPR,
    flatten_air,
    flatten_daily_weather,
)
from aircast.operators.windows import WindowColumn, add_chunked_window_columns

LATE_THRESHOLD_SECONDS = SECONDS_PER_HOUR

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def rejection_reason() -> Column:
    """Return the reason a nested snapshot is rejected ('empty_air' or 'no_time'), or null if it is valid."""
    return expr(f"""CASE WHEN coalesce(array_size(aqi.list.dt), 0) = 0 THEN 'empty_air'
                 WHEN {FIRST_READING_EXPR}.dt IS NULL THEN 'no_time' END""")


def history_quality(snapshots: DataFrame) -> DataFrame:
    """Count each station's snapshots by outcome and its observations by type of missing data."""
    flattened = snapshots.select(
        STATION_COL,
        "snapshot_id",
        rejection_reason().alias("reason"),
        *flatten_air(),
        *flatten_daily_weather(),
    )
    null_checks = {
        "no_index": ["aqi"],
        "incomplete_air": POLLUTANTS,
        "incomplete_weather": WEATHER_COLUMNS,
    }
    per_timestamp = flattened.groupBy(STATION_COL, "timestamp").agg(
        count("*").alias("snapshots"),
        expr("count_if(reason = 'empty_air') AS empty_air"),
        expr("count_if(reason = 'no_time') AS no_time"),
        *(
            expr(f"max_by({any_null(*columns)}, snapshot_id) AS {check}")
            for check, columns in null_checks.items()
        ),
    )
    return per_timestamp.groupBy(STATION_COL).agg(
        *(F.sum(name).alias(name) for name in ("snapshots", "empty_air", "no_time")),
        expr("sum(if(timestamp IS NULL, 0, snapshots - 1)) AS superseded"),
        count("timestamp").alias("observations"),
        *(
            expr(f"count_if(timestamp IS NOT NULL AND {check}) AS {check}")
            for check in null_checks
        ),
    )


def find_gaps(observations: DataFrame, window: int = HISTORY_WINDOW) -> DataFrame:
    """Find each run of clock hours without an observation, and count the full row-based windows that span it."""
    lookback = window - 1
    columns = [
        WindowColumn("gap_start", "lag(timestamp) OVER ({series})", before=1),
        WindowColumn(
            "earlier",
            f"count(*) OVER ({{series}} ROWS {lookback} PRECEDING) - 1",
            before=lookback,
        ),
        WindowColumn(
            "onward",
            f"count(*) OVER ({{series}} ROWS BETWEEN CURRENT ROW AND {lookback} FOLLOWING)",
            after=lookback,
        ),
    ]
    # The first `lookback` rows after a gap have windows that span it, but the earliest may not have a full window.
    return (
        add_chunked_window_columns(
            observations.select(STATION_COL, "timestamp"), columns
        )
        .selectExpr(
            STATION_COL,
            "gap_start",
            "timestamp AS gap_end",
            f"floor(timestamp / {SECONDS_PER_HOUR}) - floor(gap_start / {SECONDS_PER_HOUR}) - 1 AS missing_hours",
            f"greatest(least(onward, {lookback}) - ({lookback} - earlier), 0) AS affected_rows",
        )
        .filter("missing_hours >= 1")
    )


def delivery_report(
    air_readings: DataFrame, late_threshold: int = LATE_THRESHOLD_SECONDS
) -> DataFrame:
    """Report delivered rows, distinct messages and readings, revisions, delays and negative values per station and day."""
    messages = air_readings.groupBy(
        "reading_id",
        *READING_KEY,
        (unix_seconds("received_at") - col("dt")).alias("delay"),
        (least(*POLLUTANTS) < 0).alias("negative"),
    ).count()
    readings = messages.groupBy(*READING_KEY).agg(
        F.sum("count").alias("delivered"),
        count("*").alias("messages"),
        count_if(col("delay") > late_threshold).alias("late"),
        F.max("delay").alias("delay"),
        count_if("negative").alias("negative"),
    )
    return readings.groupBy(STATION_COL, utc_date("dt").alias("reading_date")).agg(
        F.sum("delivered").alias("delivered"),
        F.sum("messages").alias("messages"),
        count("*").alias("readings"),
        count_if(col("messages") > 1).alias("revised_readings"),
        F.sum("late").alias("late_messages"),
        F.max("delay").alias("max_delay_seconds"),
        F.sum("negative").alias("negative_messages"),
    )


def rolling_coverage(air_readings: DataFrame, days: int = 31) -> DataFrame:
    """Report delivered rows and approximate distinct stations and station-hours over a trailing window of `days` days.

    Returns one row per date with readings. The feed is scanned once to build two HyperLogLog sketches per day, and
    only these daily aggregates are exploded across the windows they belong to.
    """
    daily = air_readings.groupBy(utc_date("dt").alias("date")).agg(
        count("*").alias("delivered"),
        hll_sketch_agg(STATION_COL, _SKETCH_BITS).alias("stations"),
        hll_sketch_agg(
            xxhash64(STATION_COL, bucket("dt", SECONDS_PER_HOUR)), _SKETCH_BITS
        ).alias("station_hours"),
    )
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("date", "age").alias("reading_date"))
        .agg(
            F.min("age").alias("age"),
            F.sum("delivered").alias("delivered"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in ("stations", "station_hours")
            ),
        )
        .filter("age = 0")
        .drop("age")
    )
