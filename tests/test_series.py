"""Tests that chunked windows, lookups and sessionization match a sequential scan of each full series."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from aircast.columns import MEASUREMENTS
from aircast.operators import rolling, windows
from aircast.operators.clock_windows import rolling_clock_statistics
from aircast.operators.features import history_features
from aircast.operators.spells import sessionize
from aircast.sources.inputs import create_small_dataframe
from tests.support import sort_by_key, collect_sorted_tuples

SERIES_SCHEMA = "station_id BIGINT, dt BIGINT, x DOUBLE"
READING_KEY = ["station_id", "dt"]

# Each Hypothesis example runs a Spark job, so use few examples with many series in each.
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)
seeds = st.integers(0, 2**32 - 1)


def random_series(seed: int) -> list[tuple]:
    """Generate 40 series of 1 to 60 rows, spaced 1 to 59 seconds apart, with nulls and repeated values."""
    rng = np.random.default_rng(seed)
    return [
        (
            station_id,
            int(timestamp),
            None if rng.random() < 0.05 else float(rng.choice([0.1, 0.1, 4, 5, -9999])),
        )
        for station_id in range(40)
        for timestamp in np.cumsum(
            rng.integers(1, rng.choice([2, 5, 60]), rng.integers(1, 61))
        )
        - 30
    ]


def all_window_columns(window_size: int) -> list[windows.WindowColumn]:
    rolling_funcs = (
        rolling.rolling_mean,
        rolling.rolling_std,
        rolling.rolling_min,
        rolling.rolling_max,
        rolling.rolling_sum,
    )
    return [
        *rolling.lag_features(["x"]),
        *rolling.change_rates(["x"]),
        *(f(["x"], window_size)[0] for f in rolling_funcs),
    ]


def test_incomplete_windows_return_null(spark):
    df = create_small_dataframe(
        spark,
        [(1, 5 * t, x) for t, x in enumerate([1, 2, 3, None, 5, 6, 7])],
        SERIES_SCHEMA,
    )
    result = (
        windows.add_chunked_window_columns(
            df, all_window_columns(3), order="dt", chunk_seconds=8
        )
        .orderBy("dt")
        .toArrow()
    )
    assert result.drop_columns(df.columns).to_pydict() == {
        "x_lag_1": [None, 1, 2, 3, None, 5, 6],
        "x_change_rate": [None, 1, 1, None, None, 1, 1],
        "x_rolling_avg": [None, None, 2, None, None, None, 6],
        "x_rolling_std": [None, None, 1, None, None, None, 1],
        "x_rolling_min": [None, None, 1, None, None, None, 5],
        "x_rolling_max": [None, None, 3, None, None, None, 7],
        "cumulative_x": [None, None, 6, None, None, None, 18],
    }


@pytest.mark.parametrize(
    ("rows", "chunk_seconds"),
    [(24, 50), (24, 10), (1, 10), (7, 50), (10, 7), (23, 1000)],
)
def test_row_windows_match_pandas(spark, rows, chunk_seconds):
    df = create_small_dataframe(
        spark, random_series(rows + chunk_seconds), SERIES_SCHEMA
    )
    result = sort_by_key(
        windows.add_chunked_window_columns(
            df, all_window_columns(rows), order="dt", chunk_seconds=chunk_seconds
        ),
        READING_KEY,
    )
    series = sort_by_key(df, READING_KEY).groupby("station_id")["x"]
    window = series.rolling(rows)
    rolling_std = window.apply(lambda values: values.std())
    expected = [
        series.shift(),
        series.diff(),
        window.mean(),
        rolling_std,
        window.min(),
        window.max(),
        window.sum(),
    ]
    for column, values in zip(all_window_columns(rows), expected, strict=True):
        np.testing.assert_allclose(
            result[column.name], values, atol=1e-9, err_msg=column.name
        )


@few_examples
@given(seeds, st.sampled_from([20, 7, 1]))
def test_time_windows_match_brute_force_scan(spark, seed, span):
    df = create_small_dataframe(spark, random_series(seed), SERIES_SCHEMA)
    result = sort_by_key(
        rolling_clock_statistics(df, ["x"], ["x"], span=span), READING_KEY
    )
    expected = []
    for _, series in sort_by_key(df, READING_KEY).groupby("station_id"):
        for timestamp in series.dt:
            values = series.x[(series.dt > timestamp - span) & (series.dt <= timestamp)]
            expected.append(
                (len(values), values.min(), values.max(), values.mean(), values.std())
            )
    np.testing.assert_allclose(
        result[["readings", "x_min", "x_max", "x_avg", "x_std"]], expected, atol=1e-9
    )


@few_examples
@given(seeds, st.sampled_from([3, 40, 1]), st.sampled_from([4, 25]))
def test_sessionize_matches_sequential_scan(spark, seed, max_gap, chunk_seconds):
    rows = random_series(seed)
    expected = []
    open_session = None
    for station_id, timestamp, value in rows:
        if value is None or value < 0:
            open_session = None
        elif (
            open_session
            and open_session[0] == station_id
            and timestamp - open_session[2] <= max_gap
        ):
            open_session[2:] = (
                timestamp,
                max(open_session[3], value),
                open_session[4] + 1,
            )
        else:
            expected.append(
                open_session := [station_id, timestamp, timestamp, value, 1]
            )
    df = create_small_dataframe(spark, rows, SERIES_SCHEMA).withColumn("n", lit(1))
    sessions_df = sessionize(
        df, col("x") > 0, max_gap, {"x": "max", "n": "sum"}, chunk_seconds
    )
    assert collect_sorted_tuples(sessions_df) == [
        tuple(session) for session in expected
    ]


def test_history_features_with_custom_window_and_alert_threshold(spark):
    values = (900, 1.5, 30, 45, 8, 60, 120, None, 20, 50, 12.5, 0)
    schema = "station_id BIGINT, timestamp BIGINT, aqi INT, " + ", ".join(
        f"{name} DOUBLE" for name in MEASUREMENTS
    )
    df = create_small_dataframe(
        spark, [(1, 1_704_520_800, 4, *values), (1, 1_804_520_800, 2, *values)], schema
    )
    first, second = (
        history_features(df, window=2, alert_threshold=3).orderBy("timestamp").collect()
    )
    assert len(first) == 57
    assert (first.weekday, first.is_weekend, first.season, first.time_of_day) == (
        5,
        1,
        "winter",
        "morning",
    )
    assert (first.temp_humidity_interaction, first.wind_pm2_5_interaction) == (
        1000,
        750,
    )
    assert (first.temperature_squared, first.humidity_squared) == (400, 2500)
    assert (
        first.high_pollution_alert,
        first.rain_alert,
        first.aqi_lag_1,
        first.cumulative_co,
    ) == (1, 0, None, None)
    assert (second.high_pollution_alert, second.aqi_lag_1, second.cumulative_co) == (
        0,
        4,
        1800,
    )
    assert (second.aqi_rolling_std, second.co_rolling_std) == (math.sqrt(2), 0)
