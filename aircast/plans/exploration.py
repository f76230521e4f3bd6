"""Exploratory analysis jobs for historical data: summary statistics, distributions, correlations and rankings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, isnotnull

from aircast.catalog import job
from aircast.columns import (
    MEASUREMENTS,
    OBSERVATION_KEY,
    POLLUTANTS,
    STATION_COL,
    TARGET_COL,
)
from aircast.functions.randomness import SEED
from aircast.functions.time import utc_date
from aircast.operators import correlation, distributions, summaries, trends
from aircast.operators.distributions import CURVE_POINTS, HISTOGRAM_BINS
from aircast.operators.features import history_features
from aircast.operators.prepare import select_by_type
from aircast.operators.windows import top_n_per_key
from aircast.plans.features import feature_table
from aircast.plans.history import read_observations
from aircast.session import run_together
from aircast.sources.scratch import materialize, resolve_output_folder, staged
from aircast.sources.tables import read_flat_table, write_table


@job
def explore_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table as CSV, profile it and return the column overview."""
    output_root = resolve_output_folder(spark, out_dir)
    feature_table(spark, data_dir, output_root)
    return explore_feature_table(
        spark, f"{output_root}/features", f"{output_root}/exploration"
    )


@job
def explore_feature_table(
    spark: SparkSession, features_path: str, out_dir: str
) -> DataFrame:
    """Profile every column of a stored feature table and compute the data for its charts.

    Writes `overview`, `aqi_histogram`, `aqi_density`, `temperature_aqi_pairs` and `correlations`, and returns the
    overview. The table is parsed once into a columnar copy shared by all five reports, and profiled once.
    """
    with staged(read_flat_table(spark, features_path).drop(STATION_COL)) as features:
        profiles, column_summaries = summaries.profile_columns(
            features, features.columns
        )
        report_builders = {
            "overview": partial(
                summaries.describe_profiled, features, profiles, column_summaries
            ),
            "aqi_histogram": partial(
                distributions.histogram,
                features,
                [TARGET_COL],
                summaries=column_summaries,
            ),
            "aqi_density": partial(
                distributions.density_curve,
                features,
                [TARGET_COL],
                summaries=column_summaries,
            ),
            "temperature_aqi_pairs": partial(
                distributions.pair_counts, features, "temperature", TARGET_COL
            ),
            "correlations": partial(
                correlation.correlation_matrix, features, _numeric_columns(features)
            ),
        }

        def write_report(name: str) -> DataFrame:
            return write_table(report_builders[name](), f"{out_dir}/{name}")

        return run_together(
            spark, [partial(write_report, name) for name in report_builders]
        )[0]


@job
def describe_features_approx(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of all numeric features in one pass, for when exact quartiles are too expensive."""
    features = history_features(read_observations(spark, data_dir))
    return summaries.describe_approx(features, _numeric_columns(features), rank_error)


@job
def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric feature columns, before missing values are imputed."""
    features = history_features(read_observations(spark, data_dir))
    return correlation.correlation_matrix(features, _numeric_columns(features))


@job
def value_histograms(
    spark: SparkSession, data_dir: str, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms of AQI and every raw measurement."""
    values = materialize(
        read_observations(spark, data_dir).select(TARGET_COL, *MEASUREMENTS)
    )
    return distributions.histogram(values, values.columns, bins)


@job
def aqi_density_curve(
    spark: SparkSession, data_dir: str, points: int = CURVE_POINTS
) -> DataFrame:
    """Compute the exact density curve that overlays the AQI histogram."""
    values = materialize(read_observations(spark, data_dir).select(TARGET_COL))
    return distributions.density_curve(values, [TARGET_COL], points).drop("column_name")


@job
def density_curves_approx(
    spark: SparkSession, data_dir: str, points: int = CURVE_POINTS
) -> DataFrame:
    """Approximate the density curves of all pollutants, to within 1% of each curve's peak."""
    values = materialize(read_observations(spark, data_dir).select(*POLLUTANTS))
    return distributions.density_curve(values, POLLUTANTS, points, exact=False).drop(
        "scaled_count"
    )


@job
def temperature_aqi_pairs(
    spark: SparkSession, data_dir: str, bin_width: float | None = None
) -> DataFrame:
    """Aggregate temperature and AQI pairs into weighted points for a scatter plot."""
    return distributions.pair_counts(
        read_observations(spark, data_dir), "temperature", TARGET_COL, bin_width
    )


@job
def scatter_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = SEED
) -> DataFrame:
    """Draw a stratified sample of equal size per AQI level, with weights, so that rare levels stay visible in plots."""
    points = materialize(
        read_observations(spark, data_dir)
        .select(*OBSERVATION_KEY, TARGET_COL, "temperature")
        .dropna()
    )
    sample = distributions.stratified_sample(points, TARGET_COL, size, seed=seed)
    return sample.select(TARGET_COL, "draw", *OBSERVATION_KEY, "temperature", "weight")


@job
def station_top_correlates(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the measurements most strongly correlated with AQI at each station."""
    return correlation.top_correlated_columns(
        read_observations(spark, data_dir), TARGET_COL, MEASUREMENTS, count
    )


@job
def season_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each station's air quality by season, time of day and weekend flag."""
    return trends.segment_profile(read_observations(spark, data_dir))


@job
def worst_stations_daily(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the stations with the highest mean AQI for each day, breaking ties by lowest station id."""
    daily = trends.daily_mean(
        read_observations(spark, data_dir).filter(isnotnull(TARGET_COL)),
        utc_date("timestamp"),
    )
    return top_n_per_key(
        daily, ["date"], [desc(TARGET_COL), STATION_COL], count
    ).selectExpr(
        "date AS obs_date",
        "rank",
        STATION_COL,
        "readings AS observations",
        "aqi AS mean_aqi",
    )


def _numeric_columns(features: DataFrame) -> list[str]:
    return select_by_type(
        features, [name for name in features.columns if name != STATION_COL]
    )
