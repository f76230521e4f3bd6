"""Rolling statistics over time-based windows, with a per-row cost that is independent of the window size.

Spark recomputes a sliding frame for every row, which takes 86,400 steps per row for a station that reports every
second. Instead, time is split into blocks of one window length, so every window is a suffix of the previous block plus
a prefix of the current one. Both are running aggregates, one backward and one forward, which are then merged.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from aircast.columns import STATION_COL
from aircast.functions.time import SECONDS_PER_DAY


def rolling_clock_statistics(
    df: DataFrame,
    extremes: Sequence[str],
    moments: Sequence[str],
    keys: Sequence[str] = (STATION_COL,),
    time_col: str = "dt",
    span: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Compute rolling statistics per series over (time - span, time]. `time_col` must be unique within a series.

    Returns the row count as `readings`, `<column>_min` and `_max` for the columns in `extremes`, and `<column>_avg`
    and `_std` (sample) for those in `moments`. Nulls are ignored.
    """
    aggregations = [
        (time_col, "count"),
        *product(extremes, ("min", "max")),
        *product(moments, ("count", "avg", "var_pop")),
    ]
    value_cols = list(dict.fromkeys([*extremes, *moments]))

    # Emit each row twice: once in its own block, and once in the next block at the time it leaves the window.
    events_df = df.selectExpr(
        *keys, time_col, *value_cols, "explode(array(false, true)) AS leaving"
    ).selectExpr(
        "*",
        f"floor({time_col} / {span}) + int(leaving) AS block",
        f"pmod({time_col}, {span}) AS second",
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}, block"
    window_specs = {
        "new": (
            "NOT leaving",
            f"{partition_clause} ORDER BY second, leaving DESC ROWS UNBOUNDED PRECEDING",
        ),
        "old": (
            "leaving",
            f"{partition_clause} ORDER BY second DESC, leaving ROWS UNBOUNDED PRECEDING",
        ),
    }
    running_exprs = [
        f"{function}(if({condition}, {column}, NULL)) OVER ({window}) AS {prefix}_{column}_{function}"
        for prefix, (condition, window) in window_specs.items()
        for column, function in aggregations
    ]
    partial_aggs_df = events_df.selectExpr(
        *keys, time_col, "leaving", *running_exprs
    ).filter("NOT leaving")
    return partial_aggs_df.selectExpr(
        *keys,
        time_col,
        f"new_{time_col}_count + old_{time_col}_count AS readings",
        *(expr for column in extremes for expr in _merge_min_max_exprs(column)),
        *(expr for column in moments for expr in _merge_moments_exprs(column)),
    )


def _merge_min_max_exprs(column: str) -> list[str]:
    return [
        f"least(new_{column}_min, old_{column}_min) AS {column}_min",
        f"greatest(new_{column}_max, old_{column}_max) AS {column}_max",
    ]


def _merge_moments_exprs(column: str) -> list[str]:
    """Merge two partial means and variances, avoiding catastrophic cancellation (Chan, Golub and LeVeque, 1979)."""
    new, old = f"new_{column}", f"old_{column}"
    count = f"({new}_count + {old}_count)"
    delta = f"({old}_avg - {new}_avg)"
    old_weight = f"try_divide({old}_count, {count})"
    sum_of_squares = (
        f"coalesce({new}_var_pop * {new}_count, 0) + coalesce({old}_var_pop * {old}_count, 0)"
        f" + coalesce({delta} * {delta} * {new}_count * {old_weight}, 0)"
    )
    return [
        f"coalesce({new}_avg + {delta} * {old_weight}, {new}_avg, {old}_avg) AS {column}_avg",
        f"if({count} > 1, sqrt(({sum_of_squares}) / ({count} - 1)), NULL) AS {column}_std",
    ]
