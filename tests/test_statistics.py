"""Tests for exact statistics on edge-case columns and for the error bounds of approximate statistics."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, unix_date

from aircast.operators import distributions, summaries
from aircast.operators.correlation import correlation_matrix
from aircast.operators.metrics import select_best_model, regression_metrics
from aircast.plans import exploration, feeds
from aircast.sources.inputs import create_small_dataframe
from tests.support import (
    KEY_COLUMNS,
    to_spark_df,
    sort_by_key,
    run_sql,
    run_specification,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def hard_columns(spark):
    rng, num_rows = np.random.default_rng(1), 40_000
    pdf = pd.DataFrame(
        {
            "smooth": rng.normal(size=num_rows),
            "heavy_tail": rng.lognormal(0, 6, num_rows),
            "mostly_one_value": np.where(
                rng.random(num_rows) < 0.6, 0.1, rng.random(num_rows)
            ),
            "large_and_close": 1.7e9 + rng.integers(0, 50, num_rows),
            "last_digit": 0.3 + rng.integers(0, 3, num_rows) * 2.0**-54,
            "constant": 0.1,
            "rare": np.where(
                np.arange(num_rows) > num_rows - 5, rng.random(num_rows), np.nan
            ),
            "absent": np.nan,
        }
    )
    pdf["constant_where_rare"] = np.where(pdf.rare.notna(), 0.7, pdf.smooth)
    return pdf, to_spark_df(spark, pdf).coalesce(3).cache()


def assert_within_rank_error(values, estimates, probabilities, rank_error):
    values = np.asarray(values)
    assert (
        list(estimates) == sorted(estimates)
        and values.min() <= estimates[0]
        and estimates[-1] <= values.max()
    )
    for probability, estimate in zip(probabilities, estimates, strict=True):
        assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
        assert (values <= estimate).sum() >= (probability - rank_error) * len(
            values
        ) - 1


def reference_kde(values, x):
    values = values.dropna().to_numpy()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((x.to_numpy()[:, None] - values) / bandwidth) ** 2) / 2)
    return kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))


def test_exact_quantiles_converge_over_multiple_passes(hard_columns):
    pdf, df = hard_columns
    probabilities = [0, 0.25, 0.5, 0.75, 1]
    result = summaries.exact_quantiles(
        df, summaries.summarize(df, df.columns), probabilities, cells=64, sortable=20
    )
    assert set(result) == set(pdf) - {"absent"}
    for name, quantiles in result.items():
        np.testing.assert_allclose(
            quantiles, pdf[name].quantile(probabilities), rtol=1e-14, err_msg=name
        )


def test_quartiles_interpolate(spark):
    df = create_small_dataframe(
        spark,
        [(1, "a"), (2, None), (3, "a"), (10, "b"), (None, "b")],
        "x INT, label STRING",
    )
    assert collect_sorted_tuples(
        summaries.describe_numeric(df, df.columns).drop("std")
    ) == [
        ("label", "text", 5, 4, *[None] * 6),
        ("x", "numeric", 5, 4, 4.0, 1.0, 1.75, 2.5, 4.75, 10.0),
    ]


def test_correlations_drop_nulls_pairwise_and_handle_constant_columns(hard_columns):
    pdf, df = hard_columns
    columns = list(pdf.columns.drop("last_digit"))
    result = sort_by_key(correlation_matrix(df, columns), ["column_a", "column_b"])
    for row in result.itertuples():
        x, y = pdf[[row.column_a, row.column_b]].dropna().to_numpy().T
        assert row.pair_count == len(x)
        if len(set(x)) > 1 and len(set(y)) > 1:
            assert row.correlation == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
        else:
            assert np.isnan(row.correlation)


def test_histogram_includes_max_in_last_bin_and_pads_range_of_constant_column(spark):
    df = create_small_dataframe(
        spark, [(1, 3, None), (5, 3, None)], "x INT, same INT, absent INT"
    )
    result = distributions.histogram(df, df.columns)
    assert result.count() == 40
    non_empty_bins = collect_sorted_tuples(result.where("row_count > 0"))
    assert non_empty_bins == [
        ("same", 11, 3, 3.05, 2),
        ("x", 1, 1, 1.2, 1),
        ("x", 20, 4.8, 5, 1),
    ]


def test_pair_counts_support_binning(spark):
    df = create_small_dataframe(
        spark, [(-0.5, 1), (0.0, 1), (1.9, 1), (1.9, None)], "x DOUBLE, y INT"
    )
    assert collect_sorted_tuples(
        distributions.pair_counts(df, "x", "y", bin_width=2)
    ) == [(-2, 1, 1), (0, 1, 2)]


def test_approximate_quartiles_are_within_rank_error(spark, small, hard_columns):
    pdf, df = hard_columns
    features = run_specification(small, "feature_table").drop(
        columns=["station_id", "season", "time_of_day"]
    )
    for values, result in [
        (pdf, summaries.describe_approx(df, df.columns).collect()),
        (features, exploration.describe_features_approx(spark, small).collect()),
    ]:
        assert sorted(row.column_name for row in result) == sorted(values)
        for name, count, min_value, *quartiles, max_value in result:
            non_null = values[name].dropna()
            assert count == len(non_null)
            if count:
                assert (min_value, max_value) == pytest.approx(
                    (non_null.min(), non_null.max())
                )
                assert_within_rank_error(
                    non_null.round(7),
                    np.round(quartiles, 7),
                    summaries.QUARTILES,
                    0.001,
                )
            else:
                assert {min_value, *quartiles, max_value} == {None}


@pytest.mark.parametrize("data_set", ["small", "awkward"])
def test_monthly_quantiles_are_within_rank_error(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    readings = run_specification(data_dir, "current_readings").dropna(subset="pm2_5")
    dates = pd.to_datetime(readings.dt, unit="s").dt
    groups = dict(list(readings.groupby(["station_id", dates.year, dates.month]).pm2_5))
    result = feeds.monthly_quantiles_approx(spark, data_dir).collect()
    assert {row[:3]: row.readings for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        assert_within_rank_error(groups[row[:3]], row[4:], [0.5, 0.95, 0.99], 0.005)


@pytest.mark.parametrize("data_set", ["small", "awkward"])
def test_coverage_estimates_are_within_tolerance(spark, request, data_set):
    data_dir = request.getfixturevalue(data_set)
    query = (
        "SELECT station_id, dt // 3600 AS hours, dt // 86400 AS days FROM air_readings"
    )
    readings = run_sql(data_dir, query).to_pandas()
    coverage_df = feeds.feed_coverage_approx(spark, data_dir)
    result = coverage_df.withColumn("reading_date", unix_date("reading_date")).collect()
    assert sorted(row.reading_date for row in result) == sorted(set(readings.days))
    for day, reading_count, station_count, station_hours in result:
        window_readings = readings[readings.days.between(day - 30, day)]
        assert reading_count == len(window_readings)
        assert station_count == pytest.approx(
            window_readings.station_id.nunique(), rel=0.05, abs=2
        )
        assert station_hours == pytest.approx(
            len(window_readings.drop_duplicates()), rel=0.05, abs=2
        )


def test_approximate_density_error_is_within_one_percent_of_peak(
    spark, small, awkward, hard_columns
):
    pdf, df = hard_columns
    columns = ["smooth", "heavy_tail", "mostly_one_value", "rare", "constant", "absent"]
    cases = [(pdf[columns], distributions.density_curve(df, columns, exact=False))]
    for data_dir in (small, awkward):
        pollutants = run_specification(data_dir, "history_observations").loc[
            :, "co":"nh3"
        ]
        cases.append((pollutants, exploration.density_curves_approx(spark, data_dir)))
    for values, result in cases:
        curves = dict(list(sort_by_key(result, ["point"]).groupby("column_name")))
        assert set(curves) == {name for name in values if values[name].nunique() > 1}
        for name, curve in curves.items():
            np.testing.assert_allclose(
                curve.x,
                np.linspace(values[name].min(), values[name].max(), 200),
                atol=1e-9,
            )
            expected = reference_kde(values[name], curve.x)
            np.testing.assert_allclose(
                curve.density, expected, atol=0.01 * expected.max(), err_msg=name
            )


def test_scatter_sample_is_stratified_weighted_and_unbiased(spark, small):
    points = run_specification(small, "history_observations").dropna(
        subset=["aqi", "temperature"]
    )
    sample = sort_by_key(exploration.scatter_sample(spark, small), ["aqi", "draw"])
    assert len(
        sample.merge(points, on=[*KEY_COLUMNS, "aqi", "temperature"]).drop_duplicates(
            KEY_COLUMNS
        )
    ) == len(sample)
    for aqi, stratum in points.groupby("aqi"):
        stratum_sample = sample[sample.aqi == aqi]
        assert list(stratum_sample.draw) == list(range(1, min(len(stratum), 1000) + 1))
        assert set(stratum_sample.weight) == {len(stratum) / len(stratum_sample)}
        for name in (*KEY_COLUMNS, "temperature"):
            sample_cdf = np.searchsorted(
                np.sort(stratum_sample[name]), stratum[name], "right"
            ) / len(stratum_sample)
            assert (
                np.abs(sample_cdf - stratum[name].rank(method="max", pct=True)).max()
                <= 0.08
            )


def test_stratified_sample_depends_on_seed_but_not_row_order(spark):
    input_df = spark.range(5000).selectExpr("id % 2 AS level", "id")

    def collect_sample(df, seed):
        return collect_sorted_tuples(
            distributions.stratified_sample(df, "level", 10, ["id"], seed)
        )

    assert (
        collect_sample(input_df, 1)
        == collect_sample(input_df.repartition(5).sortWithinPartitions(desc("id")), 1)
        != collect_sample(input_df, 2)
    )


def test_regression_metrics(spark):
    rows = [
        ("varied", 1, 1),
        ("varied", 2, 2),
        ("varied", 3, 4),
        ("varied", None, 9),
        ("flat", 2, 1),
        ("flat", 2, 3),
    ]
    predictions_df = create_small_dataframe(
        spark, rows, "kind STRING, aqi INT, predicted_aqi DOUBLE"
    )
    flat, varied = collect_sorted_tuples(regression_metrics(predictions_df, ["kind"]))
    assert flat == ("flat", 2, 1, 1, None)
    assert varied[1:] == pytest.approx((3, (1 / 3) ** 0.5, 1 / 3, 0.5))


def test_select_best_model_breaks_ties_by_position_and_ignores_missing_scores(spark):
    rows = [
        ("none", 1, None),
        ("nan", 2, float("nan")),
        ("later", 4, -3.0),
        ("earlier", 3, -3.0),
    ]
    assert (
        select_best_model(
            create_small_dataframe(spark, rows, "model STRING, position INT, r2 DOUBLE")
        )
        == "earlier"
    )
