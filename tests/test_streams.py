"""Arrival order, batch boundaries, stops and restarts never show in a stream's table."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial

import pytest
from aircast.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, SECONDS_PER_WEEK
from aircast.session import run_together
from aircast.sources.versions import Versions
from aircast.streaming import monitoring, readings, runner
from tests import awkward_data
from tests.support import (
    assert_matches_specification,
    append_input_file,
    read_last_written_rows,
    collect_sorted_tuples,
    write_inputs,
)

STREAM_INPUTS = {
    "hourly_ingest_stream": ["hourly_snapshots"],
    "stream_upsert_store": ["hourly_snapshots"],
    "stream_daily_trend": ["air_readings"],
    "stream_rolling_features": ["air_readings"],
    "stream_air_weather_join": ["air_readings", "daily_weather"],
    "stream_alert_sessions": ["air_readings"],
    "stream_fetch_health": ["fetch_log"],
    "stream_latest_forecast": ["weather_forecasts"],
}


def run_stream_crashing_before_commit(rows, apply_batch, folder, every):
    def apply_and_crash(batch):
        apply_batch(batch)
        raise RuntimeError("stopped")

    runner.run_stream(rows, apply_and_crash, folder, every)


def test_a_late_alert_joins_two_incidents_across_weeks(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    out = str(tmp_path / "out")

    def incidents_after(times) -> list[tuple]:
        alert = {
            "station_id": 1,
            "received_at": awkward_data.epoch_to_datetime(0),
            "aqi": 4,
        }
        append_input_file(
            data_dir,
            "air_readings",
            [alert | {"reading_id": dt, "dt": dt} for dt in times],
        )
        return collect_sorted_tuples(
            monitoring.stream_alert_sessions(spark, data_dir, out).select(
                "first_dt", "last_dt", "alerts"
            )
        )

    step = 3 * SECONDS_PER_HOUR
    border = 3 * SECONDS_PER_WEEK
    assert incidents_after([*range(0, border, step), border + step]) == [
        (0, border - step, 168),
        (border + step, border + step, 1),
    ]
    assert incidents_after([border]) == [(0, border + step, 170)]


def test_a_late_alert_leaves_other_stations_alone_and_a_repeat_writes_nothing(
    spark, tmp_path
):
    def alert(station: int, dt: int) -> dict:
        return {"reading_id": dt + station, "station_id": station, "dt": dt, "aqi": 4}

    earlier = [
        alert(station, dt)
        for station in (1, 2)
        for dt in (0, SECONDS_PER_WEEK, 2 * SECONDS_PER_WEEK)
    ]
    data_dir = write_inputs(tmp_path / "in")
    out = str(tmp_path / "out")
    for delivery in (earlier, [alert(1, SECONDS_PER_HOUR)], [alert(2, 0)]):
        append_input_file(
            data_dir,
            "air_readings",
            [
                row | {"received_at": awkward_data.epoch_to_datetime(0)}
                for row in delivery
            ],
        )
        jobs = (monitoring.stream_alert_sessions, readings.stream_air_weather_join)
        run_together(spark, [partial(job, spark, data_dir, out) for job in jobs])
    # An incident is stored under its end, so extending one deletes a row and adds another.
    for table, rows in {
        "live_alerts/pieces": 1,
        "live_alerts/incidents": 2,
        "live_join/observations": 1,
    }.items():
        assert (
            collect_sorted_tuples(
                read_last_written_rows(spark, f"{out}/{table}").select(
                    "station_id", "period"
                )
            )
            == [(1, 0)] * rows
        )


def test_a_reading_writes_only_its_stations_trend_and_features_and_a_repeat_nothing(
    spark, tmp_path
):
    def reading(station: int, dt: int) -> dict:
        return {"reading_id": dt + station, "station_id": station, "dt": dt, "aqi": 2}

    earlier = [
        reading(station, day * SECONDS_PER_DAY)
        for station in (1, 2)
        for day in range(31)
    ]
    data_dir = write_inputs(tmp_path / "in")
    out = str(tmp_path / "out")
    jobs = (readings.stream_daily_trend, readings.stream_rolling_features)
    for delivery in (
        earlier,
        [reading(1, 31 * SECONDS_PER_DAY)],
        [reading(2, 30 * SECONDS_PER_DAY), reading(1, 0)],
    ):
        append_input_file(
            data_dir,
            "air_readings",
            [
                row | {"received_at": awkward_data.epoch_to_datetime(0)}
                for row in delivery
            ],
        )
        results = run_together(
            spark, [partial(job, spark, data_dir, out) for job in jobs]
        )
    for job, result in zip(jobs, results, strict=True):
        assert_matches_specification(result, data_dir, job.__name__)
    # The new day pushes the oldest one out of both the trend and the last 24 readings.
    for table, rows in {
        "live_trend/trend": 2,
        "live_features/tails": 2,
        "live_features/features": 1,
    }.items():
        assert (
            collect_sorted_tuples(
                read_last_written_rows(spark, f"{out}/{table}").select("station_id")
            )
            == [(1,)] * rows
        )


def test_an_attempt_writes_only_its_four_windows_even_across_weeks(spark, tmp_path):
    def attempt(second: int) -> dict:
        requested_at = datetime.fromtimestamp(second, timezone.utc)
        return {
            "attempt_id": second,
            "run_id": 1,
            "station_id": 1,
            "slot": 0,
            "requested_at": requested_at,
        }

    data_dir = write_inputs(tmp_path / "in")
    out = str(tmp_path / "out")
    for delivery in (
        [
            SECONDS_PER_HOUR,
            SECONDS_PER_WEEK - 1,
            SECONDS_PER_WEEK + SECONDS_PER_DAY,
            2 * SECONDS_PER_WEEK - 1,
            2 * SECONDS_PER_WEEK,
        ],
        [SECONDS_PER_WEEK],
        [SECONDS_PER_HOUR],
    ):
        append_input_file(data_dir, "fetch_log", list(map(attempt, delivery)))
        result = monitoring.stream_fetch_health(spark, data_dir, out)
    assert_matches_specification(result, data_dir, "stream_fetch_health")
    written = read_last_written_rows(spark, f"{out}/live_health/windows").select(
        "window_start"
    )
    assert collect_sorted_tuples(written) == [
        (SECONDS_PER_WEEK - quarters * monitoring.HEALTH_SLIDE,)
        for quarters in (3, 2, 1, 0)
    ]


def test_a_stream_with_an_interval_keeps_running(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    out = str(tmp_path / "out")
    versions = Versions(spark, f"{out}/live_forecast/hours")

    def wait_for(version: int) -> None:
        deadline = time.monotonic() + 180
        while versions.latest_number() < version:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            readings.stream_latest_forecast, spark, data_dir, out, every="1 second"
        )
        try:
            wait_for(1)
            append_input_file(
                data_dir,
                "weather_forecasts",
                awkward_data.generate_tables(seed=3)["weather_forecasts"],
            )
            wait_for(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_matches_specification(running.result(), data_dir, "stream_latest_forecast")
