"""Tests that physical plans and operators scale to large and skewed datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count_if, spark_partition_id

from aircast.functions.time import SECONDS_PER_DAY
from aircast.operators import hourly, rolling, summaries, windows
from aircast.operators.clock_windows import rolling_clock_statistics
from aircast.operators.features import history_features
from aircast.operators.revisions import current_readings
from aircast.plans import exploration, feeds
from aircast.plans.history import read_observations
from aircast.sources.inputs import read_input
from aircast.sources.scratch import materialize
from tests.support import physical_plan, run_specification


@pytest.fixture
def full_plan_text(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.usefixtures("full_plan_text")
def test_features_scan_once_prune_hourly_arrays_and_share_window_shuffle(spark, tiny):
    plan = physical_plan(history_features(read_observations(spark, tiny)))
    assert (
        plan.count("FileScan") == 1
        and "time_epoch" not in plan
        and "Python" not in plan
    )
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(station_id\S+ _chunk", plan)) == 1
    )
    assert "partial_max_by" in plan and "SinglePartition" not in plan


@pytest.mark.usefixtures("full_plan_text")
def test_report_prunes_unused_nested_fields(spark, tiny):
    plan = physical_plan(exploration.temperature_aqi_pairs(spark, tiny))
    assert (
        "avgtemp_c" in plan and "components" not in plan and "avghumidity" not in plan
    )


def test_filter_on_all_feature_columns_can_be_planned(spark, tiny):
    non_null_df = history_features(read_observations(spark, tiny)).dropna()
    assert non_null_df.count() == len(run_specification(tiny, "feature_table").dropna())


def test_jobs_preserve_session_config_and_filter_pushdown(spark, tiny):
    session = spark.newSession()
    for name in (
        "codegen.maxFields",
        "codegen.hugeMethodLimit",
        "files.openCostInBytes",
    ):
        session.conf.unset(f"spark.sql.{name}")
    original_conf = session.conf.getAll
    assert (
        feeds.join_daily_weather(session, tiny).count() > 0
        and session.conf.getAll == original_conf
    )
    air_df, weather_df = (
        read_input(session, tiny, name).select("station_id")
        for name in ("air_readings", "daily_weather")
    )
    plan = (
        air_df.filter("station_id = 3")
        .join(weather_df, "station_id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("EqualTo(station_id,3)") == 2


def test_quantile_passes_scan_only_unresolved_columns(spark, monkeypatch):
    df = materialize(
        spark.range(500).selectExpr(
            "1D AS constant", "double(id % 2) AS flag", "sin(id) AS wave"
        )
    )
    original_column_values = summaries.column_values
    read_schemas = []
    column_stats = summaries.summarize(df, df.columns)

    def spy_column_values(*args):
        read_schemas.append(
            re.search(
                "ReadSchema: struct<(.*)>", physical_plan(original_column_values(*args))
            )[1]
        )
        return original_column_values(*args)

    monkeypatch.setattr(summaries, "column_values", spy_column_values)
    summaries.exact_quantiles(df, column_stats, [0.5], cells=4, sortable=200)
    assert read_schemas == ["flag:double,wave:double", "wave:double"]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, tiny):
    plan = physical_plan(current_readings(read_input(spark, tiny, "air_readings")))
    assert plan.index("Exchange") < plan.index("partial_max_by")


def test_filtering_validated_snapshots_does_not_reparse_them(spark, tiny):
    valid_df = hourly.filter_valid_snapshots(
        hourly.parse_hourly_snapshots(read_input(spark, tiny, "hourly_snapshots"))
    )
    assert (
        physical_plan(valid_df.filter("co > 0 AND aqi > 1")).count("sha2")
        == physical_plan(valid_df).count("sha2")
        == 2
    )


def test_single_long_series_is_split_across_partitions(spark):
    series_df = spark.range(600_000).selectExpr(
        "1L AS station_id", "id * 120 AS timestamp", "double(id) AS x"
    )
    changes_df = windows.add_chunked_window_columns(
        series_df, rolling.change_rates(["x"])
    )
    partition_counts = (
        changes_df.groupBy(spark_partition_id())
        .agg(count_if(col("x_change_rate") == 1))
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 599_999
        and max(count for _, count in partition_counts) < 400_000
    )


def test_time_windows_scale_to_86400_rows_per_day(spark):
    series_df = spark.range(3 * SECONDS_PER_DAY).selectExpr(
        "1L AS station_id", "id AS dt", "double(id) AS x"
    )
    count_expr = f"least(dt + 1, {SECONDS_PER_DAY})"
    mismatch_expr = f"readings != {count_expr} OR x_min != dt + 1 - {count_expr} OR abs(x_std - sqrt({count_expr} * ({count_expr} + 1) / 12)) > 1e-6"
    result = rolling_clock_statistics(series_df, ["x"], ["x"])
    assert result.selectExpr("count(*)", f"count_if({mismatch_expr})").first() == (
        3 * SECONDS_PER_DAY,
        0,
    )


def test_materialize_defaults_huge_method_limit_to_jit_limit(spark, monkeypatch):
    session = spark.newSession()
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_write = DataFrameWriter.parquet
    observed_limits = []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: observed_limits.append(session.conf.get(conf_key))
        or original_write(*args),
    )
    session.conf.unset(conf_key)
    materialize(session.range(1))
    assert session.conf.get(conf_key, None) is None
    session.conf.set(conf_key, 20_000)
    materialize(session.range(1))
    assert [*observed_limits, session.conf.get(conf_key)] == ["8000", "20000", "20000"]
