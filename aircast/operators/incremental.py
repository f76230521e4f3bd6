"""Incremental lag and rolling features for late-arriving readings, each station's latest reading, and forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    least,
    lit,
    timestamp_seconds,
    when,
)

from aircast.columns import READING_KEY, REQUEST_KEY, STATION_COL
from aircast.functions.missing import nans_to_nulls
from aircast.functions.time import SECONDS_PER_DAY, floor_epoch
from aircast.operators.align import readings_before
from aircast.operators.features import (
    AIR_WINDOW_COLUMNS,
    AIR_WINDOW_INPUTS,
    HISTORY_WINDOW,
    air_window_features,
    request_features,
)
from aircast.operators.quality import LATE_THRESHOLD_SECONDS
from aircast.operators.revisions import READING_ORDER, keep_latest, union_by_name
from aircast.operators.windows import (
    WindowColumn,
    add_chunked_window_columns,
    add_window_columns,
    top_n_per_key,
)


def select_window_inputs(air_readings: DataFrame) -> DataFrame:
    """Select the key, revision-ordering and window input columns of the air feed, converting NaN to null."""
    return nans_to_nulls(
        air_readings.select(*READING_KEY, *READING_ORDER, *AIR_WINDOW_INPUTS)
    )


def is_late(late_threshold: int = LATE_THRESHOLD_SECONDS) -> Column:
    """Return whether a reading was received more than `late_threshold` seconds after it was measured."""
    return col("received_at") > timestamp_seconds(col("dt") + late_threshold)


def air_features(
    existing_readings: DataFrame,
    new_readings: DataFrame | None = None,
    late_threshold: int = LATE_THRESHOLD_SECONDS,
    window: int = HISTORY_WINDOW,
) -> DataFrame:
    """Compute features for the latest revision of each reading. Inputs come from `select_window_inputs`.

    If `new_readings` is given, only rows whose window contains a new reading are returned. `refreshed` flags rows
    whose window contains a late reading.
    """
    readings = existing_readings.withColumn("arrived", lit(new_readings is None))
    if new_readings is not None:
        readings = readings.unionByName(new_readings.withColumn("arrived", lit(True)))
    lookback = max(window - 1, 1)
    flags = [
        WindowColumn(
            name, f"max({flag}) OVER ({{series}} ROWS {lookback} PRECEDING)", lookback
        )
        for name, flag in (("refreshed", "late"), ("affected", "arrived"))
    ]
    deduplicated = keep_latest(
        readings, READING_KEY, [*READING_ORDER, "arrived"]
    ).withColumn("late", is_late(late_threshold))
    windowed = add_chunked_window_columns(
        deduplicated, [*air_window_features(window), *flags], order="dt"
    )
    return windowed.filter("affected").drop("arrived", "late", "affected")


def find_affected_periods(
    existing_rows: DataFrame, new_rows: DataFrame, window: int = HISTORY_WINDOW
) -> DataFrame:
    """Return the (station, period) pairs that contain a new row, or an existing row that may share a window with one.

    Both inputs need station and `period` columns. Distance is measured using row counts per period, so the result
    is correct across time gaps of any length.
    """
    counts = (
        union_by_name(existing_rows.withColumn("stored", lit(1)), new_rows)
        .groupBy(STATION_COL, "period")
        .agg(count("stored").alias("rows"), F.max(isnull("stored")).alias("touched"))
    )
    asc_window = Window.partitionBy(STATION_COL).orderBy("period")
    desc_window = Window.partitionBy(STATION_COL).orderBy(desc("period"))
    row_ranges = counts.withColumn("end", F.sum("rows").over(asc_window)).withColumn(
        "start", col("end") - col("rows")
    )
    row_distance = least(
        col("start") - F.max(when(col("touched"), col("end"))).over(asc_window),
        F.min(when(col("touched"), col("start"))).over(desc_window) - col("end"),
    )
    return (
        row_ranges.withColumn("near", row_distance < max(window - 1, 1))
        .filter("near")
        .select(STATION_COL, "period")
    )


def get_recent_readings(readings: DataFrame, window: int = HISTORY_WINDOW) -> DataFrame:
    """Return each station's last `window` deduplicated readings. Older ones can never affect its latest features."""
    deduplicated = keep_latest(readings, READING_KEY, READING_ORDER)
    return top_n_per_key(
        deduplicated, [STATION_COL], [desc("dt")], max(window, 2)
    ).drop("rank")


def compute_latest_features(
    recent_readings: DataFrame, window: int = HISTORY_WINDOW
) -> DataFrame:
    """Compute the features of each station's latest reading from the output of `get_recent_readings`."""
    is_latest = WindowColumn("newest", "(lead(dt) OVER ({series}) IS NULL)")
    windowed = add_window_columns(
        recent_readings, [*air_window_features(window), is_latest], [STATION_COL], "dt"
    )
    return windowed.filter("newest").select(*READING_KEY, *AIR_WINDOW_COLUMNS)


def warm_start_features(
    first_slots: DataFrame, readings: DataFrame, window: int = HISTORY_WINDOW
) -> DataFrame:
    """Compute features for each request's first slot, using the readings measured before the request as history."""
    history = readings_before(first_slots, "issued", readings, window - 1)
    series = history.unionByName(
        first_slots.select(*REQUEST_KEY, col("issued").alias("dt"), *AIR_WINDOW_INPUTS)
    )
    history_count = WindowColumn("past_readings", "row_number() OVER ({series}) - 1")
    windowed = add_window_columns(
        series, [history_count, *air_window_features(window)], REQUEST_KEY, "dt"
    )
    return windowed.filter("dt = issued").select(
        *REQUEST_KEY, "past_readings", *AIR_WINDOW_COLUMNS
    )


def hourly_request_features(
    forecast_hours: DataFrame, observations: DataFrame, window: int = HISTORY_WINDOW
) -> DataFrame:
    """Compute all features for each request's forecast hours, using `observations` before its first day as history.

    `past_rows` is the number of history rows that precede a request's forecast hours.
    """
    requests = forecast_hours.select(
        *REQUEST_KEY, floor_epoch("issued", SECONDS_PER_DAY).alias("midnight")
    ).distinct()
    prior_observations = readings_before(
        requests,
        "midnight",
        observations.withColumnRenamed("timestamp", "dt"),
        window - 1,
    )
    history = (
        requests.join(prior_observations, [STATION_COL, "midnight"])
        .drop("midnight")
        .withColumnRenamed("dt", "timestamp")
    )
    history_count = (
        count_if(isnull("hour_index"))
        .over(Window.partitionBy(*REQUEST_KEY))
        .cast("int")
    )
    series = union_by_name(forecast_hours, history).withColumn(
        "past_rows", history_count
    )
    return request_features(series, window, order="timestamp").filter(
        isnotnull("hour_index")
    )
