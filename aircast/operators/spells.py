"""Sessionization of station time series, computed per time chunk and then merged across chunk boundaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, when

from aircast.columns import STATION_COL
from aircast.functions.time import bucket
from aircast.operators.windows import CHUNK_COLUMN, CHUNK_SECONDS


def sessionize(
    df: DataFrame,
    condition: Column,
    max_gap: int,
    aggregations: Mapping[str, str],
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Return one row per session: a maximal run of rows that match `condition`, at most `max_gap` seconds apart.

    `df` must be unique on station and `dt`. Each session has `first_dt`, `last_dt` and the columns in `aggregations`,
    which maps column names to 'sum', 'min' or 'max'.
    """
    # A gap must not span a whole chunk, or a row in that chunk that ends the session would be missed.
    partial_sessions = sessionize_chunks(
        df, condition, max_gap, aggregations, max(chunk_seconds, max_gap)
    )
    return merge_partial_sessions(partial_sessions, max_gap, aggregations)


def sessionize_chunks(
    df: DataFrame,
    condition: Column,
    max_gap: int,
    aggregations: Mapping[str, str],
    chunk_seconds: int,
) -> DataFrame:
    """Sessionize each chunk. `opens_chunk` and `closes_chunk` flag sessions that may extend into an adjacent chunk."""
    chunked = df.withColumns(
        {CHUNK_COLUMN: bucket("dt", chunk_seconds), "member": condition}
    )
    chunk_window = Window.partitionBy(STATION_COL, CHUNK_COLUMN).orderBy("dt")
    previous_dt = lag("dt").over(chunk_window)
    flagged = chunked.withColumns(
        {
            "first_dt": col("dt"),
            "last_dt": col("dt"),
            "opens_chunk": previous_dt.isNull(),
            "closes_chunk": lead("dt").over(chunk_window).isNull(),
            "continues": lag("member").over(chunk_window)
            & (col("dt") - previous_dt <= max_gap),
        }
    )
    boundary_aggs = {"opens_chunk": "max", "closes_chunk": "max"}
    return _aggregate_sessions(
        flagged.filter("member"),
        [STATION_COL, CHUNK_COLUMN],
        "dt",
        {**aggregations, **boundary_aggs},
    )


def merge_partial_sessions(
    partial_sessions: DataFrame, max_gap: int, aggregations: Mapping[str, str]
) -> DataFrame:
    """Merge partial sessions across chunks. Only those at a chunk boundary share their station's window partition."""
    interior_key = when(~col("opens_chunk") & ~col("closes_chunk"), col("first_dt"))
    merge_window = Window.partitionBy(STATION_COL, "lane").orderBy("first_dt")
    within_max_gap = col("first_dt") - lag("last_dt").over(merge_window) <= max_gap
    flagged = partial_sessions.withColumn("lane", interior_key).withColumn(
        "continues",
        col("opens_chunk") & lag("closes_chunk").over(merge_window) & within_max_gap,
    )
    return _aggregate_sessions(flagged, [STATION_COL, "lane"], "first_dt", aggregations)


def _aggregate_sessions(
    flagged: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregations: Mapping[str, str],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_session_id = flagged.withColumn(
        "spell", F.sum(when(col("continues"), 0).otherwise(1)).over(running_window)
    )
    agg_functions = {"first_dt": "min", "last_dt": "max", **aggregations}
    return (
        with_session_id.groupBy(*keys, "spell")
        .agg(
            *(
                expr(f"{function}({name}) AS {name}")
                for name, function in agg_functions.items()
            )
        )
        .select(STATION_COL, *agg_functions)
    )
