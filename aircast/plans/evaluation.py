"""Jobs that evaluate the models and the provider forecasts they depend on."""

from pyspark.sql import DataFrame, SparkSession

from aircast.catalog import job
from aircast.columns import (
    FORECAST_KEY,
    HOURLY_MEASUREMENTS,
    OBSERVATION_KEY,
    PREDICTION_COL,
    STATION_COL,
    TARGET_COL,
)
from aircast.ml.forecasting import backtest_by_month
from aircast.ml.registry import ModelRegistry, get_registered_name
from aircast.operators import metrics
from aircast.operators.features import history_features
from aircast.operators.prepare import select_by_type, select_feature_columns
from aircast.operators.rolling import lag_features
from aircast.operators.snapshots import forecast_slots
from aircast.operators.windows import add_chunked_window_columns
from aircast.plans.features import staged_features
from aircast.plans.forecasts import forecast_features, forecast_report
from aircast.plans.history import read_observations
from aircast.plans.publishing import RIDGE_CANDIDATE, publish_candidate
from aircast.sources.inputs import read_input
from aircast.sources.scratch import materialize, resolve_output_folder


@job
def model_error_by_segment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the registered ridge model's error on historical data by station and season.

    If the model is not in `registry`, it is first trained on the historical data and registered.
    """
    registry = ModelRegistry(spark, f"{resolve_output_folder(spark, out_dir)}/registry")
    model_name = get_registered_name(RIDGE_CANDIDATE)
    with staged_features(spark, data_dir) as features:
        if not registry.has(model_name):
            publish_candidate(registry, RIDGE_CANDIDATE, features)
        return materialize(
            metrics.regression_metrics(
                registry.load_model(model_name).score(features), [STATION_COL, "season"]
            )
        )


@job
def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on the nine hourly measurements, evaluating each month with a model trained on earlier months."""
    return backtest_by_month(read_observations(spark, data_dir), HOURLY_MEASUREMENTS)


@job
def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station error of the persistence baseline, which predicts the previously observed AQI."""
    lagged = add_chunked_window_columns(
        read_observations(spark, data_dir).select(*OBSERVATION_KEY, TARGET_COL),
        lag_features([TARGET_COL]),
    )
    errors = metrics.regression_metrics(lagged, [STATION_COL], prediction="aqi_lag_1")
    return errors.withColumnRenamed("row_count", "pair_count")


@job
def air_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the air quality provider's forecasts with actual readings, per station and horizon."""
    slots = forecast_slots(read_input(spark, data_dir, "forecast_snapshots"))
    return metrics.air_forecast_errors(
        slots, read_input(spark, data_dir, "air_readings")
    )


@job
def forecast_report_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the three-day forecast against actual readings, with the provider's AQI forecast as a baseline.

    Writes the same outputs as `forecast_report`.
    """
    predictions = forecast_report(spark, data_dir, out_dir).select(
        *FORECAST_KEY, PREDICTION_COL
    )
    slots = forecast_slots(read_input(spark, data_dir, "forecast_snapshots")).join(
        predictions, list(FORECAST_KEY)
    )
    return metrics.model_forecast_errors(
        slots, read_input(spark, data_dir, "air_readings")
    )


@job
def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily weather forecasts with the reported weather, per station and lead time in days."""
    forecasts = read_input(spark, data_dir, "weather_forecasts")
    return metrics.weather_forecast_errors(
        forecasts, read_input(spark, data_dir, "daily_weather")
    )


@job
def forecast_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each numeric feature between training and forecast time.

    Training windows span 24 hourly rows and forecast windows span 3 daily rows, so rolling sums drift the most.
    """
    training_features = history_features(read_observations(spark, data_dir))
    numeric_cols = select_by_type(
        training_features, select_feature_columns(training_features)
    )
    return metrics.feature_drift(
        training_features, forecast_features(spark, data_dir), numeric_cols
    )
