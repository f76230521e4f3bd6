"""Tests for the side outputs and rerun behavior of batch jobs."""

import gzip
import logging
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, timestamp_seconds

from aircast.columns import READING_KEY
from aircast.errors import MissingTableError
from aircast.functions.missing import nans_to_nulls
from aircast.functions.time import SECONDS_PER_HOUR, SECONDS_PER_WEEK
from aircast.operators import incremental
from aircast.plans import exploration, features, history, hourly
from aircast.sources.inputs import read_input
from aircast.sources.stores import KeyedStore
from aircast.sources.tables import read_snapshots, read_table
from tests import awkward_data
from tests.support import (
    assert_matches_specification,
    assert_same_rows,
    append_input_file,
    read_last_written_rows,
    run_specification,
    collect_sorted_tuples,
    write_inputs,
)


def test_json_export_is_lossless(spark, awkward, tmp_path):
    history.history_json_round_trip(spark, awkward, str(tmp_path))
    exported_rows = (
        read_snapshots(spark, f"{tmp_path}/history_json")
        .orderBy("snapshot_id")
        .collect()
    )
    assert (
        exported_rows
        == nans_to_nulls(read_input(spark, awkward, "history_snapshots"))
        .orderBy("snapshot_id")
        .collect()
    )


def test_invalid_history_is_quarantined_with_reason(spark, awkward, tmp_path):
    report_df = history.history_quality_report(spark, awkward, str(tmp_path))
    empty_air_count, no_time_count = report_df.agg(
        F.sum("empty_air"), F.sum("no_time")
    ).first()
    reason_counts_df = (
        read_table(spark, f"{tmp_path}/history_quarantine").groupBy("reason").count()
    )
    assert collect_sorted_tuples(reason_counts_df) == [
        ("empty_air", empty_air_count),
        ("no_time", no_time_count),
    ]


def test_exploration_writes_data_for_each_chart(spark, tiny, tmp_path):
    exploration.explore_features(spark, tiny, str(tmp_path))

    def read_report(name):
        return read_table(spark, f"{tmp_path}/exploration/{name}")

    assert_matches_specification(
        read_report("correlations"), tiny, "correlation_matrix"
    )
    assert_matches_specification(
        read_report("temperature_aqi_pairs"), tiny, "temperature_aqi_pairs"
    )
    assert_matches_specification(
        read_report("aqi_density").drop("column_name"), tiny, "aqi_density_curve"
    )
    expected_bins = run_specification(tiny, "value_histograms").query(
        "column_name == 'aqi'"
    )
    assert collect_sorted_tuples(
        read_report("aqi_histogram").select("bin", "row_count")
    ) == sorted(zip(expected_bins.bin, expected_bins.row_count))


def test_saved_preparation_transforms_feature_table_into_training_table(
    spark, tiny, tmp_path
):
    output_dir = str(tmp_path)
    features.preparation_state(spark, tiny, output_dir)
    features.feature_table(spark, tiny, output_dir)
    training_df = features.prepare_training_table(
        spark,
        f"{output_dir}/features",
        f"{output_dir}/training",
        "csv",
        f"{output_dir}/preparation",
    )
    assert_matches_specification(training_df, tiny, "training_table")


@pytest.mark.parametrize(
    "stage", [exploration.explore_feature_table, features.prepare_training_table]
)
def test_missing_feature_table_raises(spark, tmp_path, stage):
    with pytest.raises(MissingTableError, match="nowhere"):
        stage(spark, f"{tmp_path}/nowhere", f"{tmp_path}/out")


@pytest.mark.parametrize(
    "job",
    [
        history.merge_feed_into_history,
        hourly.upsert_feature_store,
        features.refresh_features_incrementally,
    ],
)
def test_upsert_jobs_are_idempotent(spark, tiny, tmp_path, job):
    first_run, second_run = (
        job(spark, tiny, str(tmp_path)).drop("action").toArrow() for _ in range(2)
    )
    assert_same_rows(second_run, first_run)


def test_late_reading_rewrites_only_rows_within_its_window(spark, tmp_path):
    pollutant_exprs = [
        f"double(id % 7) AS {name}" for name in ("co", "no2", "pm2_5", "pm10")
    ]
    readings_df = spark.range(10 * SECONDS_PER_WEEK // SECONDS_PER_HOUR).selectExpr(
        "1L AS station_id",
        f"id * {SECONDS_PER_HOUR} AS dt",
        "timestamp(0) AS received_at",
        "id AS reading_id",
        "1 AS aqi",
        *pollutant_exprs,
    )
    is_late = col("dt") == 5 * SECONDS_PER_WEEK - SECONDS_PER_HOUR
    store = KeyedStore(spark, str(tmp_path), "dt", READING_KEY)
    store.replace(incremental.air_features(readings_df.filter(~is_late)))
    late_df = readings_df.filter(is_late).withColumn(
        "received_at", timestamp_seconds(lit(11 * SECONDS_PER_WEEK))
    )
    features.upsert_reading_features(store, readings_df.filter(~is_late).union(late_df))

    assert (
        read_last_written_rows(spark, store.path).count()
        == store.read().filter("refreshed").count()
        == 24
    )
    rebuilt_df = incremental.air_features(readings_df.filter(~is_late).union(late_df))
    assert_same_rows(store.read().toArrow(), rebuilt_df.toArrow())


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    feed = sorted(
        awkward_data.generate_tables(seed=5)["air_readings"],
        key=lambda row: row["received_at"],
    )
    data_dir = write_inputs(tmp_path / "in", air_readings=feed[: len(feed) // 2 : 2])
    features.refresh_features_incrementally(spark, data_dir, f"{tmp_path}/out")
    append_input_file(data_dir, "air_readings", feed)
    refreshed_df = features.refresh_features_incrementally(
        spark, data_dir, f"{tmp_path}/out"
    )
    assert_matches_specification(
        refreshed_df, data_dir, "refresh_features_incrementally"
    )


def test_training_and_feature_tables_are_gzipped_csv_with_header(
    spark, awkward, tmp_path
):
    features.training_table(spark, awkward, str(tmp_path))
    for name in ("features", "training"):
        headers = {
            gzip.decompress(file.read_bytes()).split(b"\n")[0]
            for file in tmp_path.glob(f"{name}/v*/part-*")
        }
        assert headers == {
            ",".join(read_table(spark, f"{tmp_path}/{name}").columns).encode()
        }


def test_refresh_does_not_read_stored_feature_columns(spark, tmp_path, monkeypatch):
    pollutant_exprs = [
        f"double(id % 7) AS {name}" for name in ("co", "no2", "pm2_5", "pm10")
    ]
    readings_df = spark.range(100).selectExpr(
        "1L AS station_id",
        f"id * {SECONDS_PER_HOUR} AS dt",
        "timestamp(0) AS received_at",
        "id AS reading_id",
        "1 AS aqi",
        *pollutant_exprs,
    )
    store = KeyedStore(spark, str(tmp_path), "dt", READING_KEY)
    original_read = KeyedStore.read
    store.replace(incremental.air_features(readings_df.filter("reading_id != 50")))
    with monkeypatch.context() as patch:
        failing_columns = dict.fromkeys(
            incremental.AIR_WINDOW_COLUMNS,
            raise_error("a feature was read").cast("double"),
        )
        patch.setattr(
            KeyedStore,
            "read",
            lambda *args: original_read(*args).withColumns(failing_columns),
        )
        features.upsert_reading_features(store, readings_df)
    assert_same_rows(
        store.read().toArrow(), incremental.air_features(readings_df).toArrow()
    )
