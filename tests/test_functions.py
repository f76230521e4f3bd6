"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date

import pytest

from aircast.functions import indicators, time
from aircast.functions.missing import nans_to_nulls
from aircast.sources.inputs import create_small_dataframe


@pytest.mark.parametrize(
    ("function", "values", "expected"),
    [
        (
            indicators.season,
            [2, 3, 6, 9, 12, None],
            ["winter", "spring", "summer", "fall", "winter", "fall"],
        ),
        (
            indicators.time_of_day,
            [5, 6, 12, 18, None],
            ["night", "morning", "afternoon", "evening", "night"],
        ),
        (indicators.is_weekend, [4, 5, 6, None], [0, 1, 1, 0]),
        (indicators.high_pollution_alert, [150, 151, None], [0, 1, 0]),
        (lambda aqi: indicators.high_pollution_alert(aqi, 3), [3, 4], [0, 1]),
        (indicators.rain_alert, [0, 0.01, None, math.nan], [0, 1, 0, 0]),
    ],
)
def test_indicator_labels_and_flags(spark, function, values, expected):
    df = create_small_dataframe(spark, [(value,) for value in values], "x DOUBLE")
    assert [row[0] for row in df.select(function("x")).collect()] == expected


def _parts(spark, rows, schema, columns):
    return [
        tuple(row)
        for row in create_small_dataframe(spark, rows, schema)
        .select(*columns)
        .collect()
    ]


def test_calendar_parts_use_utc_and_weeks_start_on_monday(spark):
    timestamps = [
        (1_704_520_800,),
        (-1,),
        (1_709_251_199,),
        (time.MAX_EPOCH_SECONDS - 1,),
        (None,),
    ]
    assert _parts(spark, timestamps, "t BIGINT", time.calendar_parts("t").values()) == [
        (2024, 1, 6, 6, 5),
        (1969, 12, 31, 23, 2),
        (2024, 2, 29, 23, 3),
        (2099, 12, 31, 23, 3),
        (None,) * 5,
    ]


def test_local_time_follows_daylight_saving(spark):
    dst_start = (
        1_710_054_000  # 2024-03-10 07:00 UTC, when New York skips from 02:00 to 03:00.
    )
    rows = [
        (dst_start - 1, "America/New_York"),
        (dst_start, "America/New_York"),
        (dst_start, None),
        (None, "Asia/Tokyo"),
    ]
    columns = time.local_time_parts("t", "zone").values()
    assert _parts(spark, rows, "t BIGINT, zone STRING", columns) == [
        (1, 10, 3),
        (3, 10, 3),
        (7, 10, 3),
        (None,) * 3,
    ]
    assert _parts(
        spark,
        [(time.MAX_EPOCH_SECONDS - 1, "Asia/Tokyo")],
        "t BIGINT, zone STRING",
        columns,
    ) == [(8, 1, 1)]


def test_slot_bounds_and_horizon_dates(spark):
    late_evening = 1_709_249_400  # 2024-02-29 23:30 UTC.
    columns = [
        *time.slot_bounds("t").values(),
        time.horizon_dates("t", "h"),
        time.horizon_dates("t", "h", offset=0),
    ]
    assert _parts(spark, [(late_evening, 1)], "t BIGINT, h INT", columns) == [
        (late_evening + 3600, "2024-02-29", date(2024, 3, 2), date(2024, 3, 1))
    ]


def test_nans_to_nulls_handles_nested_fields_and_preserves_null_parents(spark):
    rows = [([{"x": math.nan, "n": 1}, None, {"x": 2.0, "n": None}],), (None,)]
    cleaned_df = nans_to_nulls(
        create_small_dataframe(spark, rows, "items ARRAY<STRUCT<x DOUBLE, n INT>>")
    )
    assert cleaned_df.toArrow()["items"].to_pylist() == [
        [{"x": None, "n": 1}, None, {"x": 2.0, "n": None}],
        None,
    ]
