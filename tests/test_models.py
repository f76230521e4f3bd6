"""Tests for tree and neural network models, model selection, and the publishing and forecasting jobs."""

from dataclasses import replace

import numpy as np
import pytest

from aircast.errors import MissingModelError, MissingTableError
from aircast.ml import dense, neural
from aircast.ml.models import fit_model
from aircast.ml.neural import Network
from aircast.ml.registry import ModelRegistry
from aircast.ml.ridge import LinearRegressor, Ridge
from aircast.ml.trees import Boosting
from aircast.plans import evaluation, publishing
from aircast.plans.features import materialize_features, write_training_table
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.tables import read_table
from tests.awkward_data import epoch_to_datetime
from tests.support import sort_by_key, r2, run_specification


@pytest.fixture(scope="module")
def features(spark, tiny):
    return materialize_features(spark, tiny)


def stop(*_):
    raise RuntimeError("stopped")


def test_each_boosting_round_shrinks_residual_by_learning_rate(spark):
    rows = [
        ([float(a), float(b)], 10.0 * a + b, 2 * a + b) for a in (0, 1) for b in (0, 1)
    ]
    examples_df = create_small_dataframe(
        spark, rows, "_inputs ARRAY<DOUBLE>, _label DOUBLE, _row_key BIGINT"
    )
    errors = (
        Boosting(depth=1, rate=0.3, rounds=3)
        .fit(examples_df)
        .errors_by_round(examples_df)
    )
    assert errors == pytest.approx([0.5, 0.5 * 0.7, 0.5 * 0.7**2])


def test_network_gradients_match_finite_differences():
    layer_sizes = (3, 5, 4, 1)
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=dense.init_training_state(layer_sizes, 0).shape[1])
    x = rng.normal(size=(8, 3))
    y = rng.normal(size=8)
    gradient = np.zeros_like(parameters)
    dense.backward(
        dense.get_layer_views(parameters, layer_sizes),
        dense.get_layer_views(gradient, layer_sizes),
        x,
        y,
    )

    def compute_loss(weights):
        return np.mean(
            (
                dense.forward(dense.get_layer_views(weights, layer_sizes), x)[-1][:, 0]
                - y
            )
            ** 2
        )

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


def test_training_history_reports_end_of_epoch_losses(spark, monkeypatch):
    monkeypatch.setattr(neural, "MAX_COLLECTED", 1)
    columns = [
        "array(sin(id), 5D) AS _inputs",
        "abs(sin(id)) AS _label",
        "id AS _row_key",
    ]
    examples_df = spark.range(12_000).selectExpr(*columns)
    network, history = Network(epochs=3).fit_with_history(examples_df)
    _, train_count, val_count, loss, _, val_loss, _ = history[-1]
    total_squared_error = (
        network.predict(examples_df)
        .selectExpr("sum(pow(predicted_aqi - _label, 2))")
        .first()[0]
    )
    assert (
        train_count + val_count == 12_000 and abs(val_count - 2_400) <= 2 * 12_000**0.5
    )
    assert train_count * loss + val_count * val_loss == pytest.approx(
        total_squared_error, rel=1e-3
    )
    assert loss < history[0][3] and val_loss < 0.01


def test_registry_raises_clear_errors_and_survives_interrupted_save(
    spark, features, tmp_path, monkeypatch
):
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    table_path = f"{tmp_path}/training"
    with pytest.raises(MissingTableError, match="training"):
        publishing.retrain_model(spark, table_path, registry.path)
    write_training_table(features, table_path)
    with pytest.raises(MissingModelError, match="no model registry"):
        publishing.retrain_model(spark, table_path, registry.path)
    (tmp_path / "registry").mkdir()
    with pytest.raises(MissingModelError, match="is empty"):
        publishing.retrain_model(spark, table_path, registry.path)

    model = fit_model(Ridge(alpha=7.0), features)
    for name in ("older", "newer"):
        registry.publish_model(name, model, features)
    for name, version in [("other", None), ("newer", 2)]:
        with pytest.raises(MissingModelError, match="It holds newer, older"):
            registry.load_model(name, version)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(LinearRegressor, "save", stop)
        registry.publish_model("newer", model, features)
    np.testing.assert_array_equal(
        registry.load_model("newer").regressor.weights, model.regressor.weights
    )

    assert (
        publishing.retrain_model(spark, table_path, registry.path).first().model_name
        == "newer"
    )
    assert registry.load_model("newer", 2).learner == Ridge(alpha=7.0)


@pytest.mark.usefixtures("brief_training")
def test_best_model_is_published_after_refit_on_all_labelled_rows(
    spark, small, tmp_path
):
    result = sort_by_key(publishing.publish_best_model(spark, small, str(tmp_path)))
    model_name = (
        read_table(spark, f"{tmp_path}/comparison").filter("is_best").first().model
        + "_retrained"
    )
    (version,) = (
        ModelRegistry(spark, f"{tmp_path}/registry").list_versions(model_name).collect()
    )
    assert (
        set(result.model_name) == {model_name}
        and r2(result.aqi, result.predicted_aqi) >= 0.85
    )
    assert (
        version.trained_rows
        == len(result)
        == run_specification(small, "history_observations").aqi.count()
    )


@pytest.mark.usefixtures("brief_training")
def test_forecast_is_evaluated_against_first_reading_of_its_hour(
    spark, awkward, tmp_path
):
    result = sort_by_key(
        evaluation.forecast_report_accuracy(spark, awkward, str(tmp_path)),
        ["station_id", "horizon"],
    )
    forecast_key = ["station_id", "issued", "horizon"]
    report = sort_by_key(read_table(spark, f"{tmp_path}/forecast_report"), forecast_key)
    slots = (
        run_specification(awkward, "forecast_slots")
        .merge(report, on=forecast_key)
        .eval("clock = timestamp // 3600")
    )
    readings = (
        run_specification(awkward, "current_readings")
        .sort_values("dt")
        .eval("clock = dt // 3600")
    )
    hour_key = ["station_id", "clock"]
    joined = slots.merge(readings.drop_duplicates(hour_key), on=hour_key).dropna(
        subset=["aqi_x", "aqi_y"]
    )
    expected = []
    for group_key, rows in joined.groupby(["station_id", "horizon"]):
        model_errors = rows.predicted_aqi - rows.aqi_y
        provider_errors = rows.aqi_x - rows.aqi_y
        expected.append(
            (
                *group_key,
                len(rows),
                model_errors.mean(),
                model_errors.abs().mean(),
                provider_errors.abs().mean(),
            )
        )
    np.testing.assert_allclose(result, expected, atol=1e-9)
