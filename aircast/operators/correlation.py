"""Pearson correlations with pairwise deletion of nulls. The result is null if either column is constant."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    expr,
    spark_partition_id,
    stddev_pop,
    try_divide,
)

from aircast.columns import STATION_COL
from aircast.operators.summaries import MERGE_BUCKETS
from aircast.operators.windows import top_n_per_key
from aircast.sources.inputs import create_small_dataframe

_MOMENTS_SCHEMA = "a INT, b INT, n BIGINT, product DOUBLE, " + ", ".join(
    f"{name}_{side} DOUBLE"
    for name in ("mean", "squares", "low", "high")
    for side in "ab"
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `pair_count` and `correlation` for every ordered pair of the numeric `columns` in a single pass.

    Each task reduces its partition to one set of central moments per pair using a few matrix products. Only the
    moments are shuffled and merged, in a two-level aggregation, so input rows are never exploded per column pair.
    """
    moments = df.selectExpr(*(f"double(`{name}`)" for name in columns)).mapInArrow(
        _compute_pairwise_moments, _MOMENTS_SCHEMA
    )
    bucket_moments = _merge_moments(
        moments.withColumn("lane", spark_partition_id() % MERGE_BUCKETS),
        "a",
        "b",
        "lane",
    )
    merged_moments = _merge_moments(bucket_moments, "a", "b").selectExpr(
        "*",
        *(f"sqrt(squares_{s}) AS spread_{s}" for s in "ab"),
        "low_a < high_a AND low_b < high_b AS varies",
    )
    column_pairs = create_small_dataframe(
        df.sparkSession,
        [
            (a, b, name_a, name_b)
            for a, name_a in enumerate(columns)
            for b, name_b in enumerate(columns)
        ],
        "a INT, b INT, column_a STRING, column_b STRING",
    )
    correlation_expr = "if(a = b, 1D, greatest(-1D, least(1D, try_divide(product, spread_a * spread_b))))"
    return column_pairs.join(merged_moments, ["a", "b"], "left").selectExpr(
        "column_a",
        "column_b",
        "coalesce(n, 0) AS pair_count",
        f"if(varies, {correlation_expr}, NULL) AS correlation",
    )


def _merge_moments(moments: DataFrame, *keys: str) -> DataFrame:
    """Merge partial moments per key, re-centring them on the combined means."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)})"
    offset_exprs = (
        f"mean_{s} - sum(n * mean_{s}) {over_clause} / sum(n) {over_clause} AS off_{s}"
        for s in "ab"
    )
    agg_templates = (
        "sum(n * mean_{s}) / sum(n) AS mean_{s}",
        "sum(squares_{s} + n * off_{s} * off_{s}) AS squares_{s}",
        "min(low_{s}) AS low_{s}",
        "max(high_{s}) AS high_{s}",
    )
    agg_exprs = ["sum(n) AS n", "sum(product + n * off_a * off_b) AS product"]
    agg_exprs += [template.format(s=s) for template in agg_templates for s in "ab"]
    return (
        moments.selectExpr("*", *offset_exprs).groupBy(*keys).agg(*map(expr, agg_exprs))
    )


def _compute_pairwise_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of moments per column pair.

    In each matrix, entry (a, b) describes column a over the rows where column b is also non-null.
    """
    totals = 0.0
    mins = np.nan
    maxs = np.nan
    shift = np.nan
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(values)
        # Shift each column by its first value to avoid catastrophic cancellation on large values such as timestamps.
        shift = np.where(
            np.isnan(shift),
            values[np.arange(len(values)), not_null.argmax(axis=1)],
            shift,
        )
        shifted = np.where(not_null, values - shift[:, None], 0.0)
        mask = not_null.astype(float)
        totals = totals + np.array(
            [mask @ mask.T, shifted @ mask.T, shifted**2 @ mask.T, shifted @ shifted.T]
        )

        min_max_by_mask = {}
        for row_mask in not_null:
            if row_mask.tobytes() not in min_max_by_mask:
                selected = values.compress(row_mask, axis=1)
                min_max_by_mask[row_mask.tobytes()] = [
                    f.reduce(selected, axis=1, initial=np.nan)
                    for f in (np.fmin, np.fmax)
                ]
        batch_mins, batch_maxs = np.stack(
            [min_max_by_mask[row_mask.tobytes()] for row_mask in not_null], axis=2
        )
        mins = np.fmin(mins, batch_mins)
        maxs = np.fmax(maxs, batch_maxs)
    if np.isscalar(totals):
        return

    counts, sums, squares, products = totals
    a, b = np.nonzero(counts)
    n = counts[a, b]
    result = {"a": a.astype(np.int32), "b": b.astype(np.int32), "n": n.astype(np.int64)}
    result["product"] = products[a, b] - sums[a, b] * sums[b, a] / n
    offsets = sums / np.maximum(counts, 1)
    centred_squares = np.maximum(squares - sums * offsets, 0.0)
    for name, matrix in {
        "mean": shift[:, None] + offsets,
        "squares": centred_squares,
        "low": mins,
        "high": maxs,
    }.items():
        result |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
    yield pa.RecordBatch.from_pydict(result)


def top_correlated_columns(
    df: DataFrame,
    target: str,
    columns: Sequence[str],
    n: int,
    keys: Sequence[str] = (STATION_COL,),
) -> DataFrame:
    """Return the `n` columns with the highest absolute correlation with `target` for each key.

    Correlations are compared at six decimals so that floating-point noise cannot break ties; the column name does.
    """
    pairs = df.unpivot([*keys, target], list(columns), "feature", "value").dropna(
        subset=[target, "value"]
    )
    pearson = try_divide(
        covar_pop("value", target), stddev_pop("value") * stddev_pop(target)
    )
    correlations = (
        pairs.groupBy(*keys, "feature")
        .agg(
            count("*").alias("pair_count"),
            pearson.alias("correlation"),
            ((F.min("value") < F.max("value")) & (F.min(target) < F.max(target))).alias(
                "varies"
            ),
        )
        .filter("varies")
    )
    ranked = top_n_per_key(
        correlations, keys, [F.round(F.abs("correlation"), 6).desc(), "feature"], n
    )
    return ranked.select(*keys, "rank", "feature", "pair_count", "correlation")
