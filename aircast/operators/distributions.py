"""Chart data: histograms, density curves, weighted scatter points and samples.

These operators scan their input twice, first to compute statistics, so it should be materialized. Callers can pass
precomputed `summaries` to skip the first scan. Broadcast tables hold only one row per requested column.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    sequence,
)

from aircast.columns import OBSERVATION_KEY
from aircast.functions.randomness import SEED, hash_uniform
from aircast.operators.summaries import ColumnSummary, column_values, summarize
from aircast.operators.windows import top_n_per_key
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize

HISTOGRAM_BINS = 20
CURVE_POINTS = 200

# Binning at this resolution changes a kernel's height by under 0.1% within three bandwidths, and 1% within nine.
BINS_PER_BANDWIDTH = 32


def histogram(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = HISTOGRAM_BINS,
    summaries: Mapping[str, ColumnSummary] | None = None,
) -> DataFrame:
    """Count values in equal-width bins between each column's minimum and maximum, including empty bins.

    The last bin includes its upper edge. A constant column's range is padded by 0.5 on each side, and an all-null
    column produces no rows.
    """
    bound_rows = []
    summaries = summaries or summarize(df, columns)
    for position, name in enumerate(columns):
        summary = summaries.get(name, ColumnSummary())
        if summary.non_null:
            margin = 0.5 if summary.min == summary.max else 0.0
            bound_rows.append(
                (position, name, summary.min - margin, summary.max + margin)
            )
    bounds = create_small_dataframe(
        df.sparkSession,
        bound_rows,
        "position INT, column_name STRING, low DOUBLE, high DOUBLE",
    )
    counts = (
        column_values(df, columns)
        .join(broadcast(bounds), "position")
        .groupBy(
            "position",
            expr(
                f"int(least(1 + floor({bins} * (value - low) / (high - low)), {bins})) AS bin"
            ),
        )
        .count()
    )
    return (
        bounds.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        .join(counts, ["position", "bin"], "left")
        .selectExpr(
            "column_name",
            "bin",
            f"low + (bin - 1) * (high - low) / {bins} AS bin_start",
            f"low + bin * (high - low) / {bins} AS bin_end",
            "coalesce(count, 0) AS row_count",
        )
    )


def density_curve(
    df: DataFrame,
    columns: Sequence[str],
    points: int = CURVE_POINTS,
    exact: bool = True,
    bins: int = HISTOGRAM_BINS,
    summaries: Mapping[str, ColumnSummary] | None = None,
) -> DataFrame:
    """Evaluate a Gaussian KDE (Scott's bandwidth) at evenly spaced points from each column's minimum to maximum.

    `scaled_count` is the density scaled to a histogram with `bins` bins. With `exact`, one kernel is summed per
    distinct value. Otherwise values are binned first and each bin is represented by its mean, so the cost does not
    grow with cardinality. A column with fewer than two distinct values produces no rows.
    """
    summaries = summaries or summarize(df, columns)
    kde_params = create_small_dataframe(
        df.sparkSession,
        [
            (position, name, s.non_null, s.min, s.max, s.std * s.non_null**-0.2)
            for position, name in enumerate(columns)
            if (s := summaries.get(name, ColumnSummary())).std
        ],
        "position INT, column_name STRING, n BIGINT, low DOUBLE, high DOUBLE, bandwidth DOUBLE",
    )
    bin_expr = (
        "value" if exact else f"floor((value - low) / bandwidth * {BINS_PER_BANDWIDTH})"
    )
    kernels = (
        column_values(df, columns)
        .join(broadcast(kde_params), "position")
        .groupBy("position", expr(bin_expr))
        .agg(
            (F.min("value") if exact else avg("value")).alias("centre"),
            count("*").alias("weight"),
        )
    )
    x_expr = f"low + point * (high - low) / {points - 1}"
    return (
        kernels.join(broadcast(kde_params), "position")
        .withColumn("point", explode(sequence(lit(0), lit(points - 1))))
        .groupBy("position", "point")
        .agg(
            expr(
                f"sum(weight * exp(-pow(({x_expr} - centre) / bandwidth, 2) / 2)) AS mass"
            )
        )
        .join(broadcast(kde_params), "position")
        .selectExpr(
            "column_name",
            "point",
            f"{x_expr} AS x",
            "mass / (n * bandwidth * sqrt(2 * pi())) AS density",
            f"density * n * (high - low) / {bins} AS scaled_count",
        )
    )


def pair_counts(
    df: DataFrame, x: str, y: str, bin_width: float | None = None
) -> DataFrame:
    """Count rows per non-null (`x`, `y`) pair for a weighted scatter plot, binning `x` if `bin_width` is given."""
    x_col = (
        col(x) if bin_width is None else floor(col(x) / bin_width) * float(bin_width)
    )
    return (
        df.dropna(subset=[x, y])
        .groupBy(x_col.alias(x), y)
        .agg(count("*").alias("row_count"))
    )


def stratified_sample(
    df: DataFrame,
    stratum: str,
    size: int,
    keys: Sequence[str] = OBSERVATION_KEY,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to `size` rows from each stratum, adding a 1-based `draw` rank and a sampling `weight`.

    The rows with the lowest random numbers are selected. Rows with a negligible chance of selection (probability
    below 1e-20; Meng, ICML 2013) are filtered out before the shuffle, so each stratum's task sorts little more than
    `size` rows.
    """
    oversample_size = size + 100 + 10 * math.sqrt(size)
    stratum_sizes = materialize(df.groupBy(stratum).agg(count("*").alias("_rows")))
    candidates = (
        df.withColumn("_number", hash_uniform(keys, "sample", seed))
        .join(stratum_sizes, stratum)
        .filter(col("_number") * col("_rows") < oversample_size)
    )
    sampled = top_n_per_key(candidates, [stratum], ["_number", *keys], size, "draw")
    return sampled.withColumn("weight", col("_rows") / least("_rows", lit(size))).drop(
        "_number", "_rows"
    )
