"""Streaming jobs on the live feeds: daily trend, latest features, air-weather join and latest forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, unix_date

from aircast.catalog import job
from aircast.columns import (
    DAY_FIELDS,
    MEASUREMENTS,
    OBSERVATION_KEY,
    READING_KEY,
    STATION_COL,
    TARGET_COL,
    WEATHER_COLUMNS,
)
from aircast.functions.missing import nans_to_nulls
from aircast.functions.time import SECONDS_PER_DAY, utc_date
from aircast.operators import incremental, trends
from aircast.operators.align import join_daily_weather
from aircast.operators.revisions import (
    READING_ORDER,
    REPORT_KEY,
    REPORT_ORDER,
    keep_latest,
    union_by_name,
)
from aircast.operators.snapshots import FORECAST_HOUR_ORDER, explode_hourly_forecast
from aircast.operators.trends import TREND_DAYS
from aircast.session import cached
from aircast.sources.inputs import create_small_dataframe, stream_input
from aircast.sources.scratch import resolve_output_folder, staged
from aircast.sources.stores import (
    CONSTANT_TIME_EXPR,
    KeyedStore,
    filter_by_stations,
    epoch_to_period,
)
from aircast.streaming.runner import run_stream


@job
def stream_daily_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    days: int = TREND_DAYS,
) -> DataFrame:
    """Keep each station's recent daily mean AQI current in `live_trend/trend`, through late and revised readings.

    A revision must replace a value, so the current readings are kept too. The stations and weeks that a batch touches
    are averaged again, and only the days that differ are written. A station's latest date only moves forward, so a day
    that left its trend is never needed again.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_trend"
    readings_stream = stream_input(
        spark, data_dir, "air_readings", files_per_batch
    ).select(*READING_KEY, *READING_ORDER, TARGET_COL)
    readings_store = KeyedStore(spark, f"{folder}/readings", "dt", READING_KEY)
    trend_store = KeyedStore(
        spark, f"{folder}/trend", CONSTANT_TIME_EXPR, [STATION_COL, "trend_date"]
    )
    readings_store.create(readings_stream.schema)
    trend_store.create(
        "station_id BIGINT, trend_date DATE, readings BIGINT, aqi DOUBLE"
    )

    def process_batch(batch_df: DataFrame) -> None:
        periods = readings_store.upsert(batch_df, READING_ORDER)
        trend_period = epoch_to_period(
            unix_date("trend_date").cast("bigint") * SECONDS_PER_DAY
        )
        with staged(batch_df.select(STATION_COL).distinct()) as stations_df:
            existing_df = filter_by_stations(stations_df, trend_store.read())
            recomputed_df = trends.daily_mean(
                filter_by_stations(stations_df, readings_store.read(periods)),
                utc_date("dt"),
            )
            updated_df = existing_df.filter(~trend_period.isin(periods)).unionByName(
                recomputed_df.withColumnRenamed("date", "trend_date")
            )
            trend_store.revise(
                existing_df, trends.filter_trailing_days(updated_df, days, "trend_date")
            )

    run_stream(readings_stream, process_batch, folder, every)
    return trend_store.read()


@job
def stream_rolling_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep every station's newest lag and rolling features ready for scoring in `live_features/features`.

    The only state is each station's last 24 readings, however long the stream has run. Only the stations in a batch
    are computed again, and only the rows that differ are written.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_features"
    readings_stream = incremental.select_window_inputs(
        stream_input(spark, data_dir, "air_readings", files_per_batch)
    )
    state_store = KeyedStore(spark, f"{folder}/tails", CONSTANT_TIME_EXPR, READING_KEY)
    feature_store = KeyedStore(
        spark, f"{folder}/features", CONSTANT_TIME_EXPR, [STATION_COL]
    )
    state_store.create(readings_stream.schema)
    feature_store.create(
        incremental.compute_latest_features(
            create_small_dataframe(spark, [], readings_stream.schema)
        ).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(batch_df.select(STATION_COL).distinct()) as stations_df:
            existing_df = filter_by_stations(stations_df, state_store.read())
            with staged(
                incremental.get_recent_readings(existing_df.unionByName(batch_df))
            ) as recent_df:
                state_store.revise(existing_df, recent_df)
                feature_store.merge(incremental.compute_latest_features(recent_df))

    run_stream(readings_stream, process_batch, folder, every)
    return feature_store.read()


@job
def stream_air_weather_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep each reading joined to its day's weather report in `live_join/observations`, whichever arrives first.

    A reading appears at once with empty weather. Its report usually follows a day later and fills in that day.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/live_join"
    air_stream = nans_to_nulls(
        stream_input(spark, data_dir, "air_readings", files_per_batch)
    )
    weather_stream = nans_to_nulls(
        stream_input(spark, data_dir, "daily_weather", files_per_batch)
    )
    reports_store = KeyedStore(
        spark,
        f"{folder}/reports",
        f"unix_date(weather_date) * {SECONDS_PER_DAY}L",
        REPORT_KEY,
    )
    observations_store = KeyedStore(
        spark, f"{folder}/observations", "timestamp", OBSERVATION_KEY
    )

    def join_reports(readings_df: DataFrame, periods: set[int]) -> DataFrame:
        reports_df = reports_store.read(periods).select(
            *REPORT_KEY, "report_id", *DAY_FIELDS
        )
        return join_daily_weather(
            keep_latest(readings_df, READING_KEY, READING_ORDER), reports_df, "left"
        )

    def process_batch(batch_df: DataFrame) -> None:
        with staged(batch_df) as staged_df:
            new_readings_df = staged_df.filter(isnotnull("reading_id")).select(
                *air_stream.columns
            )
            periods = observations_store.periods_of(
                new_readings_df.withColumnRenamed("dt", "timestamp")
            )
            periods |= reports_store.upsert(
                staged_df.filter(isnotnull("report_id")).select(
                    *weather_stream.columns
                ),
                REPORT_ORDER,
            )
            affected_days_df = staged_df.select(
                STATION_COL, coalesce("weather_date", utc_date("dt")).alias("date")
            ).distinct()
            observations_df = observations_store.read(periods).withColumn(
                "date", utc_date("timestamp")
            )
            with cached(
                observations_df.join(
                    affected_days_df, affected_days_df.columns, "left_semi"
                ).drop("date")
            ) as existing_df:
                existing_readings_df = existing_df.withColumnRenamed(
                    "timestamp", "dt"
                ).select(*air_stream.columns)
                observations_store.revise(
                    existing_df,
                    join_reports(
                        existing_readings_df.unionByName(new_readings_df), periods
                    ),
                )

    reports_store.create(weather_stream.schema)
    observations_store.create(
        join_reports(create_small_dataframe(spark, [], air_stream.schema), set()).schema
    )
    run_stream(union_by_name(air_stream, weather_stream), process_batch, folder, every)
    return observations_store.read().select(
        *OBSERVATION_KEY, "reading_id", "report_id", TARGET_COL, *MEASUREMENTS
    )


@job
def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Keep the newest forecast for every station and hour in `live_forecast/hours` as overlapping ones arrive."""
    folder = f"{resolve_output_folder(spark, out_dir)}/live_forecast"
    forecasts_stream = stream_input(
        spark, data_dir, "weather_forecasts", files_per_batch
    )
    hourly_stream = explode_hourly_forecast(forecasts_stream).filter(
        isnotnull("timestamp")
    )
    store = KeyedStore(spark, f"{folder}/hours", "timestamp", OBSERVATION_KEY)
    store.create(hourly_stream.schema)
    run_stream(
        hourly_stream,
        lambda batch_df: store.upsert(batch_df, FORECAST_HOUR_ORDER),
        folder,
        every,
    )
    return store.read().select(
        STATION_COL, "timestamp", "issued", "forecast_id", *WEATHER_COLUMNS
    )
