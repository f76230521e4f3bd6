"""Evaluation metrics: model predictions against the target, and provider forecasts against actuals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    nanvl,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from aircast.columns import (
    DAY_FIELDS,
    PREDICTION_COL,
    REQUEST_KEY,
    STATION_COL,
    TARGET_COL,
    WEATHER_COLUMNS,
)
from aircast.functions.missing import nans_to_nulls
from aircast.functions.time import SECONDS_PER_HOUR, bucket, horizon_dates
from aircast.operators.revisions import (
    READING_ORDER,
    REPORT_KEY,
    get_latest_reports,
    keep_latest,
)
from aircast.operators.summaries import summarize
from aircast.session import run_together
from aircast.sources.inputs import create_small_dataframe


def regression_metrics(
    predictions: DataFrame,
    group_by: Sequence[str] = (),
    target: str = TARGET_COL,
    prediction: str = PREDICTION_COL,
) -> DataFrame:
    """Compute `row_count`, `rmse`, `mae` and `r2` per group, skipping null values. `r2` is null for a constant target."""
    error = col(prediction) - col(target).cast("double")
    r2 = 1 - try_divide(avg(error * error), var_pop(target))
    return (
        predictions.filter(isnotnull(target) & isnotnull(prediction))
        .groupBy(*group_by)
        .agg(
            count("*").alias("row_count"),
            sqrt(avg(error * error)).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            when(F.min(target) < F.max(target), r2).alias("r2"),
        )
    )


def select_best_model(comparison: DataFrame) -> str:
    """Return the `model` with the highest `r2`. Null and NaN rank last, and ties go to the lowest `position`."""
    return comparison.orderBy(
        nanvl("r2", lit(None)).desc_nulls_last(), "position"
    ).first()["model"]


def air_forecast_errors(slots: DataFrame, air_readings: DataFrame) -> DataFrame:
    """Compare the air provider's forecast slots with actual readings, per station and horizon."""
    return (
        _join_actuals(slots, air_readings)
        .groupBy(STATION_COL, "horizon")
        .agg(
            expr("count(*) AS forecasts"),
            expr("count(measured.dt) AS matched"),
            expr("avg(abs(double(forecast.aqi) - measured.aqi)) AS aqi_mae"),
            expr("avg(int(forecast.aqi = measured.aqi)) AS aqi_hit_rate"),
            expr("sqrt(avg(pow(forecast.pm2_5 - measured.pm2_5, 2))) AS pm2_5_rmse"),
        )
    )


def model_forecast_errors(
    scored_slots: DataFrame, air_readings: DataFrame
) -> DataFrame:
    """Compute model and provider AQI errors per station and horizon, over slots with a provider and an actual AQI."""
    return (
        _join_actuals(scored_slots, air_readings)
        .filter("forecast.aqi IS NOT NULL AND measured.aqi IS NOT NULL")
        .groupBy(STATION_COL, "horizon")
        .agg(
            expr("count(*) AS pair_count"),
            expr(f"avg({PREDICTION_COL} - measured.aqi) AS model_bias"),
            expr(f"avg(abs({PREDICTION_COL} - measured.aqi)) AS model_mae"),
            expr("avg(abs(double(forecast.aqi) - measured.aqi)) AS provider_mae"),
        )
    )


def _join_actuals(slots: DataFrame, air_readings: DataFrame) -> DataFrame:
    """Left-join each slot (aliased `forecast`) to the first reading in its clock hour (aliased `measured`)."""
    bucketed_readings = air_readings.select(
        STATION_COL,
        bucket("dt", SECONDS_PER_HOUR).alias("clock_hour"),
        "dt",
        *READING_ORDER,
        TARGET_COL,
        "pm2_5",
    )
    actuals = nans_to_nulls(
        keep_latest(
            bucketed_readings, [STATION_COL, "clock_hour"], ["-dt", *READING_ORDER]
        )
    )
    forecast = slots.withColumn("clock_hour", bucket("timestamp", SECONDS_PER_HOUR))
    return forecast.alias("forecast").join(
        actuals.alias("measured"), [STATION_COL, "clock_hour"], "left"
    )


def weather_forecast_errors(
    weather_forecasts: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Compare daily weather forecasts with the reported weather, per station and number of days ahead."""
    summaries = weather_forecasts.selectExpr(
        *REQUEST_KEY, "forecast_id", "weather.forecast.forecastday.day AS days"
    )
    forecast_days = keep_latest(summaries, REQUEST_KEY, ["forecast_id"]).select(
        *REQUEST_KEY, posexplode("days").alias("days_ahead", "day")
    )
    actuals = get_latest_reports(daily_weather).withColumn("reported", lit(True))
    return (
        nans_to_nulls(forecast_days)
        .withColumn("weather_date", horizon_dates("issued", "days_ahead", offset=0))
        .join(actuals, list(REPORT_KEY), "left")
        .groupBy(STATION_COL, "days_ahead")
        .agg(
            count("*").alias("forecasts"),
            count("reported").alias("matched"),
            *(
                expr(f"avg(abs(day.{field} - {field})) AS {name}_mae")
                for field, name in zip(DAY_FIELDS, WEATHER_COLUMNS)
            ),
        )
    )


def feature_drift(
    train_df: DataFrame, forecast_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each numeric feature's training and forecast means, and their difference in training standard deviations."""
    spark = train_df.sparkSession
    train_summaries, forecast_summaries = run_together(
        spark,
        [
            lambda: summarize(train_df, features),
            lambda: summarize(forecast_df, features),
        ],
    )
    rows = []
    for name in features:
        train = train_summaries[name]
        forecast = forecast_summaries[name]
        shift = (
            (forecast.mean - train.mean) / train.std
            if train.std and forecast.non_null
            else None
        )
        rows.append(
            (
                name,
                train.non_null,
                forecast.non_null,
                train.mean,
                train.std,
                forecast.mean,
                shift,
            )
        )
    schema = (
        "feature STRING, train_count BIGINT, forecast_count BIGINT, "
        "train_mean DOUBLE, train_std DOUBLE, forecast_mean DOUBLE, shift DOUBLE"
    )
    return create_small_dataframe(spark, rows, schema)
