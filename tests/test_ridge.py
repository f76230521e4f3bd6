"""Tests that compare ridge regression jobs with an in-memory reference solution on the full feature matrix."""

import numpy as np
import pandas as pd
import pytest

from aircast.columns import HOURLY_MEASUREMENTS, OBSERVATION_COLUMNS
from aircast.errors import InvalidDataError
from aircast.ml.base import INPUTS_COL, LABEL_COL
from aircast.ml.forecasting import forecast_days_ahead
from aircast.ml.registry import ModelRegistry
from aircast.ml.ridge import Ridge
from aircast.operators.features import history_features
from aircast.plans import evaluation, publishing
from aircast.plans.history import read_observations
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.tables import read_table
from aircast.streaming.snapshots import stream_scoring
from tests.support import (
    KEY_COLUMNS,
    to_spark_df,
    sort_by_key,
    prepare_model_inputs,
    r2,
    ridge_predictions,
    run_specification,
)

FEATURE_COLUMNS = list(HOURLY_MEASUREMENTS)


def assert_matches_reference_ridge(
    result: pd.DataFrame, scoring_rows: pd.DataFrame, train: pd.DataFrame
) -> None:
    """Assert that `result` covers exactly `scoring_rows` and matches a reference ridge model.

    Both the preprocessing and the reference model are fitted on `train`.
    """
    np.testing.assert_array_equal(result[KEY_COLUMNS], scoring_rows[KEY_COLUMNS])
    expected = ridge_predictions(
        prepare_model_inputs(train, train),
        train.aqi,
        prepare_model_inputs(scoring_rows, train),
    )
    np.testing.assert_allclose(result.predicted_aqi, expected, rtol=1e-6, atol=1e-6)


def test_intercept_is_not_regularized(spark):
    examples_df = create_small_dataframe(
        spark,
        [([1.0], 2.0), ([2.0], 4.0), ([3.0], 6.0)],
        f"{INPUTS_COL} ARRAY<DOUBLE>, {LABEL_COL} DOUBLE",
    )
    model = Ridge(alpha=1).fit(examples_df.repartition(5))
    assert (model.intercept, *model.weights) == pytest.approx((4 / 3, 4 / 3))
    with pytest.raises(InvalidDataError, match="no labelled rows"):
        Ridge().fit(examples_df.limit(0))


def test_retraining_is_independent_of_previous_fit(spark, tiny, awkward, tmp_path):
    for data_dir in (tiny, awkward):
        result = sort_by_key(
            publishing.retrain_registered_model(spark, data_dir, str(tmp_path))
        )
        features = sort_by_key(run_specification(data_dir, "feature_table"))
        assert_matches_reference_ridge(result, features, features)
        assert set(result.model_name) == {"ridge_regression_retrained"}
    assert ModelRegistry(spark, f"{tmp_path}/registry").names() == [
        "ridge_regression_retrained"
    ]


def test_feed_rows_are_scored_with_training_means_and_label_codes(spark, small):
    result = sort_by_key(publishing.score_feed_observations(spark, small))
    assert_matches_reference_ridge(
        result,
        sort_by_key(run_specification(small, "feed_feature_table")),
        run_specification(small, "feature_table"),
    )


def test_hourly_rows_are_merged_into_history_before_retraining(
    spark, awkward, tmp_path
):
    history = run_specification(awkward, "history_observations").assign(
        source="history"
    )
    hourly = run_specification(awkward, "upsert_feature_store").assign(source="hourly")
    combined = sort_by_key(pd.concat([history, hourly]).drop_duplicates(KEY_COLUMNS))
    features = sort_by_key(
        history_features(
            to_spark_df(spark, combined[["station_id", *OBSERVATION_COLUMNS]])
        )
    )

    result = sort_by_key(
        publishing.retrain_with_hourly_rows(spark, awkward, str(tmp_path))
    )
    assert list(result.source) == list(combined.source) and set(result.source) == {
        "history",
        "hourly",
    }
    assert_matches_reference_ridge(result, features, features)
    assert read_table(spark, f"{tmp_path}/training").count() == len(combined)


def test_each_registry_version_reproduces_its_training_metrics(spark, tiny):
    features = run_specification(tiny, "feature_table")
    labelled = features.dropna(subset="aqi")
    elapsed_seconds = labelled.timestamp - labelled.timestamp.min()
    versions = (
        publishing.model_registry_versions(spark, tiny).orderBy("version").collect()
    )
    assert [(row.version, row.is_latest) for row in versions] == [
        (1, False),
        (2, False),
        (3, True),
    ]
    for row in versions:
        train = labelled[3 * elapsed_seconds <= row.version * elapsed_seconds.max()]
        x = prepare_model_inputs(train, features)
        assert (row.trained_rows, row.last_timestamp) == (
            len(train),
            train.timestamp.max(),
        )
        assert row.rmse == pytest.approx(
            np.mean((ridge_predictions(x, train.aqi, x) - train.aqi) ** 2) ** 0.5
        )


def test_error_metrics_by_station_and_season(spark, awkward):
    features = run_specification(awkward, "feature_table")
    x = prepare_model_inputs(features, features)
    scored = features.assign(guess=ridge_predictions(x, features.aqi, x)).dropna(
        subset="aqi"
    )
    expected = [
        _reference_metrics(rows.aqi, rows.guess)
        for _, rows in scored.groupby(["station_id", "season"])
    ]
    result = sort_by_key(
        evaluation.model_error_by_segment(spark, awkward), ["station_id", "season"]
    )
    np.testing.assert_allclose(
        result[["row_count", "rmse", "mae", "r2"]], expected, atol=1e-6
    )


@pytest.mark.parametrize("data_set", ["small", "awkward"])
def test_monthly_backtest_trains_on_preceding_months(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    observations = run_specification(data_dir, "history_observations").dropna(
        subset=["aqi", *FEATURE_COLUMNS]
    )
    expected = []
    for (year, month), test in list(observations.groupby(["year", "month"]))[1:]:
        train = observations[observations.timestamp < test.timestamp.min()]
        predictions = ridge_predictions(
            train[FEATURE_COLUMNS].to_numpy(),
            train.aqi,
            test[FEATURE_COLUMNS].to_numpy(),
        )
        expected.append(
            (year, month, len(train), *_reference_metrics(test.aqi, predictions))
        )
    result = sort_by_key(
        evaluation.monthly_backtest(spark, data_dir), ["year", "month"]
    )
    np.testing.assert_allclose(result, expected, rtol=1e-6, atol=1e-6)


def test_streamed_snapshots_are_scored_exactly_once(spark, awkward, tmp_path):
    train = run_specification(awkward, "history_observations").dropna(
        subset=["aqi", *FEATURE_COLUMNS]
    )
    snapshots = sort_by_key(
        run_specification(awkward, "hourly_features"), ["snapshot_id"]
    )
    expected = ridge_predictions(
        train[FEATURE_COLUMNS].to_numpy(),
        train.aqi,
        snapshots[FEATURE_COLUMNS].to_numpy(),
    )
    for _ in range(2):
        result = sort_by_key(
            stream_scoring(spark, awkward, str(tmp_path)), ["snapshot_id"]
        )
        np.testing.assert_array_equal(
            result.drop(columns="predicted_aqi"),
            snapshots[["snapshot_id", *KEY_COLUMNS, "aqi"]],
        )
        np.testing.assert_allclose(result.predicted_aqi, expected, atol=1e-8)


def test_days_ahead_forecast_does_not_leak_future_data(spark, small):
    observations_df = read_observations(spark, small)
    sort_columns = ["origin_date", "station_id", "days_ahead"]
    baseline_forecast = sort_by_key(forecast_days_ahead(observations_df), sort_columns)
    origin = baseline_forecast.origin_date[0]
    perturbed_df = observations_df.selectExpr(
        *KEY_COLUMNS,
        f"if(make_date(year, month, day) > '{origin}', aqi * 3, aqi) AS aqi",
    )
    perturbed_forecast = sort_by_key(forecast_days_ahead(perturbed_df), sort_columns)
    np.testing.assert_allclose(
        *(
            forecast.predicted_aqi[forecast.origin_date == origin]
            for forecast in (perturbed_forecast, baseline_forecast)
        )
    )
    assert not np.allclose(
        perturbed_forecast.predicted_aqi, baseline_forecast.predicted_aqi
    )


@pytest.mark.parametrize("job", [evaluation.monthly_backtest])
def test_empty_history_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


def _reference_metrics(actual: pd.Series, predicted) -> tuple:
    abs_errors = np.abs(predicted - actual)
    return (
        len(actual),
        np.mean(abs_errors**2) ** 0.5,
        abs_errors.mean(),
        r2(actual, predicted) if actual.nunique() > 1 else np.nan,
    )
