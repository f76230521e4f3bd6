"""Column summary statistics: counts, moments, and exact or approximate quantiles.

Wide tables are unpivoted into (position, value) pairs and pre-aggregated within each task. This keeps query plans
small and shuffles only the partial aggregates.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode_outer,
    spark_partition_id,
)

from aircast.operators.prepare import select_by_type
from aircast.sources.inputs import create_small_dataframe

QUARTILES = (0.25, 0.5, 0.75)

# Each column's partial aggregates are merged in this many buckets before the final merge.
MERGE_BUCKETS = 64

# Each pass of the exact quantile search splits a range into this many buckets, until it is small enough to sort.
SEARCH_BUCKETS = 4_096
MAX_SORT_VALUES = 100_000


class ColumnSummary(NamedTuple):
    """Summary statistics of a numeric column's non-null values. `std` is the sample standard deviation."""

    non_null: int = 0
    mean: float | None = None
    std: float | None = None
    min: float | None = None
    max: float | None = None


def column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot numeric `columns` into one row per non-null value, with its column's index as `position`."""
    casts_sql = ", ".join(f"double(`{name}`)" for name in columns)
    array_df = df.selectExpr(f"array({casts_sql}) AS row")
    # An inner explode makes Spark infer a filter on all columns at once, which takes exponential time to plan.
    return array_df.select(posexplode_outer("row").alias("position", "value")).filter(
        "value IS NOT NULL"
    )


def summarize(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnSummary]:
    """Compute summary statistics for each numeric column in a single pass."""
    rows = (
        column_values(df, columns)
        .groupBy("position")
        .agg(
            count("*"),
            avg("value"),
            expr(
                "if(count(*) > 1 AND min(value) = max(value), 0D, stddev_samp(value))"
            ),
            F.min("value"),
            F.max("value"),
        )
        .collect()
    )
    return dict.fromkeys(columns, ColumnSummary()) | {
        columns[row[0]]: ColumnSummary(*row[1:]) for row in rows
    }


def profile_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[tuple], dict[str, ColumnSummary]]:
    """Return a (name, kind, row count, non-null count) profile per column, and summaries of the numeric columns.

    The kind is 'numeric' or 'text'. To compute both results in one pass, non-null text values are replaced with zero
    and rows are counted through a constant column.
    """
    numeric_cols = select_by_type(df, columns)
    placeholders = {
        name: expr(f"if(`{name}` IS NULL, NULL, 0)")
        for name in columns
        if name not in numeric_cols
    }
    summaries = summarize(
        df.withColumns(placeholders | {"_rows": lit(0)}), [*columns, "_rows"]
    )
    kinds = {name: "numeric" if name in numeric_cols else "text" for name in columns}
    profiles = [
        (name, kind, summaries["_rows"].non_null, summaries[name].non_null)
        for name, kind in kinds.items()
    ]
    return profiles, {name: summaries[name] for name in numeric_cols}


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its counts and, if numeric, its moments, min, max and exact quartiles.

    `df` is scanned several times and should be materialized.
    """
    return describe_profiled(df, *profile_columns(df, columns))


def describe_profiled(
    df: DataFrame, profiles: list[tuple], summaries: dict[str, ColumnSummary]
) -> DataFrame:
    """Return the same result as `describe_numeric`, reusing the output of `profile_columns`."""
    quartiles = exact_quantiles(df, summaries, QUARTILES)
    rows = []
    for name, *profile in profiles:
        summary = summaries.get(name, ColumnSummary())
        column_quartiles = quartiles.get(name, [None] * len(QUARTILES))
        rows.append(
            (
                name,
                *profile,
                summary.mean,
                summary.std,
                summary.min,
                *column_quartiles,
                summary.max,
            )
        )
    stats_ddl = ", ".join(
        f"{name} DOUBLE" for name in ("mean", "std", "min", "q25", "q50", "q75", "max")
    )
    schema = f"column_name STRING, kind STRING, row_count BIGINT, non_null BIGINT, {stats_ddl}"
    return create_small_dataframe(df.sparkSession, rows, schema)


def describe_approx(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute exact counts, min and max, and sketch-based quartiles of numeric columns in a single pass."""
    values = column_values(df, columns).withColumn(
        "lane", spark_partition_id() % MERGE_BUCKETS
    )
    partial_stats = values.groupBy("position", "lane").agg(
        count("*").alias("non_null"),
        F.min("value").alias("min"),
        _kll_sketch("value", rank_error).alias("sketch"),
        F.max("value").alias("max"),
    )
    merged_stats = partial_stats.groupBy("position").agg(
        F.sum("non_null").alias("non_null"),
        F.min("min").alias("min"),
        kll_sketch_get_quantile_double(
            kll_merge_agg_double("sketch"), lit(list(QUARTILES))
        ).alias("q"),
        F.max("max").alias("max"),
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(columns), "position INT, column_name STRING"
    )
    return names_df.join(merged_stats, "position", "left").selectExpr(
        "column_name",
        "coalesce(non_null, 0) AS non_null",
        "min",
        "q[0] AS q25",
        "q[1] AS q50",
        "q[2] AS q75",
        "max",
    )


def approx_quantiles(
    column: str, probabilities: Sequence[float], rank_error: float
) -> Column:
    """Build an aggregate for approximate quantiles of a double column. Each group must have a non-null value."""
    return kll_sketch_get_quantile_double(
        _kll_sketch(column, rank_error), lit(list(probabilities))
    )


def _kll_sketch(column: str, rank_error: float) -> Column:
    """Build a KLL sketch (Karnin, Lang and Liberty, 2016), sized so that `rank_error` is seven standard errors."""
    return kll_sketch_agg_double(column, math.ceil(8 / rank_error))


def exact_quantiles(
    df: DataFrame,
    summaries: dict[str, ColumnSummary],
    probabilities: Sequence[float],
    cells: int = SEARCH_BUCKETS,
    sortable: int = MAX_SORT_VALUES,
) -> dict[str, list[float]]:
    """Compute exact, linearly interpolated quantiles of each summarized column that has non-null values.

    Spark's `percentile` gathers all of a column's values in one task. This function refines a histogram instead: each
    pass finds the bucket that contains each target rank, and the next pass searches only that bucket. Two or three
    passes suffice for billions of rows, and each collects at most one row per target rank.
    """
    columns = list(summaries)
    target_ranks = {
        name: [p * (s.non_null - 1) for p in probabilities]
        for name, s in summaries.items()
        if s.non_null
    }
    ranges = [
        _QuantileRange(
            columns.index(name),
            summaries[name].min,
            summaries[name].max,
            0,
            summaries[name].non_null,
            sorted(
                {
                    round_fn(rank)
                    for rank in target_ranks[name]
                    for round_fn in (math.floor, math.ceil)
                }
            ),
        )
        for name in target_ranks
    ]
    values_by_rank = defaultdict(dict)
    while ranges:
        for converged in (r for r in ranges if r.low == r.high):
            values_by_rank[columns[converged.position]].update(
                dict.fromkeys(converged.ranks, converged.low)
            )
        ranges = _refine_ranges(
            df, columns, [r for r in ranges if r.low != r.high], cells, sortable
        )

    def interpolate(name: str, rank: float) -> float:
        lower = values_by_rank[name][math.floor(rank)]
        upper = values_by_rank[name][math.ceil(rank)]
        return lower + (upper - lower) * (rank - math.floor(rank))

    return {
        name: [interpolate(name, rank) for rank in target_ranks[name]]
        for name in target_ranks
    }


class _QuantileRange(NamedTuple):
    """A search range covering the `size` values of one column from `low` to `high`, inclusive.

    `smaller` is the number of values below `low`, and `ranks` lists the target ranks within the range.
    """

    position: int
    low: float
    high: float
    smaller: int
    size: int
    ranks: list[int]


def _refine_ranges(
    df: DataFrame,
    columns: Sequence[str],
    ranges: list[_QuantileRange],
    cells: int,
    sortable: int,
) -> list[_QuantileRange]:
    if not ranges:
        return []
    pending_positions = sorted({r.position for r in ranges})
    bounds_df = create_small_dataframe(
        df.sparkSession,
        [
            (
                range_id,
                pending_positions.index(r.position),
                r.low,
                r.high,
                r.size <= sortable,
            )
            for range_id, r in enumerate(ranges)
        ],
        "number INT, position INT, low DOUBLE, high DOUBLE, sortable BOOLEAN",
    )
    ranks_df = create_small_dataframe(
        df.sparkSession,
        [
            (range_id, r.position, r.smaller, r.ranks)
            for range_id, r in enumerate(ranges)
        ],
        "number INT, position INT, skipped BIGINT, ranks ARRAY<BIGINT>",
    )
    bucket_expr = f"if(sortable, value, floor((value - low) / (high - low) * {cells}))"
    histogram = (
        column_values(df, [columns[position] for position in pending_positions])
        .join(broadcast(bounds_df), "position")
        .filter("value BETWEEN low AND high")
        .groupBy("number", expr(bucket_expr))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
    )
    refined = (
        histogram.join(broadcast(ranks_df), "number")
        .withColumn(
            "smaller",
            expr("skipped + sum(size) OVER (PARTITION BY number ORDER BY low) - size"),
        )
        .withColumn(
            "ranks",
            expr("filter(ranks, rank -> rank >= smaller AND rank < smaller + size)"),
        )
        .filter("array_size(ranks) > 0")
    )
    return [
        _QuantileRange(*row)
        for row in refined.select(*_QuantileRange._fields).collect()
    ]
