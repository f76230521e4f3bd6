"""Row-based window functions over station time series of any length.

Partitioning a window by station alone would put a high-volume station's entire history in one task. To avoid this
skew, series are split into time chunks. A series has at most one row per second, so a chunk's length in seconds
bounds its row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aircast.columns import STATION_COL
from aircast.functions.time import SECONDS_PER_DAY, bucket

CHUNK_COLUMN = "_chunk"
CHUNK_SECONDS = 14 * SECONDS_PER_DAY


@dataclass(frozen=True)
class WindowColumn:
    """A column computed from up to `before` preceding and `after` following rows.

    In `sql`, `{series}` is a placeholder for the window's PARTITION BY and ORDER BY clauses. The expression may
    reference the intermediate columns in `uses`, which are computed first and excluded from the result.
    """

    name: str
    sql: str
    before: int = 0
    after: int = 0
    uses: tuple["WindowColumn", ...] = ()

    @cached_property
    def stage(self) -> int:
        """The column's depth in the dependency graph, or 0 if it has no dependencies."""
        return max((dep.stage + 1 for dep in self.uses), default=0)


def add_window_columns(
    df: DataFrame, columns: Sequence[WindowColumn], keys: Sequence[str], order: str
) -> DataFrame:
    """Add window columns with one partition per key. Use only for series of bounded length."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {order}"
    required, pending = {}, list(columns)
    while pending:
        column = pending.pop()
        if column.name not in required:
            required[column.name] = column
            pending += column.uses
    result = df
    for stage in range(max(column.stage for column in columns) + 1):
        stage_exprs = (
            f"{c.sql.format(series=window_spec)} AS {c.name}"
            for c in required.values()
            if c.stage == stage
        )
        result = result.selectExpr("*", *stage_exprs)
    return result.select(*df.columns, *(column.name for column in columns))


def add_chunked_window_columns(
    df: DataFrame,
    columns: Sequence[WindowColumn],
    keys: Sequence[str] = (STATION_COL,),
    order: str = "timestamp",
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add window columns to series of any length. `order` must hold epoch seconds, unique within a series.

    Rows whose frame fits inside their chunk are computed per chunk. The remaining rows, and every row in their frames,
    lie near a chunk boundary regardless of time gaps. Only these boundary rows, a few dozen per chunk, go through a
    second window partitioned by series. Both passes reuse the same shuffle.
    """
    before = max(column.before for column in columns)
    after = max(column.after for column in columns)
    chunked = df.withColumn(CHUNK_COLUMN, bucket(order, chunk_seconds)).repartition(
        *keys, CHUNK_COLUMN
    )
    is_incomplete = _near_chunk_boundary("_unfinished", order, before, after)
    is_boundary = _near_chunk_boundary("_on_rim", order, before + after, before + after)

    interior_result = add_window_columns(
        chunked, [is_incomplete, *columns], [*keys, CHUNK_COLUMN], order
    ).filter("NOT _unfinished")
    boundary_rows = (
        add_window_columns(
            chunked, [is_incomplete, is_boundary], [*keys, CHUNK_COLUMN], order
        )
        .filter("_on_rim")
        .drop("_on_rim")
    )
    boundary_result = add_window_columns(boundary_rows, columns, keys, order).filter(
        "_unfinished"
    )
    return interior_result.unionByName(boundary_result).drop(
        CHUNK_COLUMN, "_unfinished"
    )


def _near_chunk_boundary(
    name: str, order: str, first_rows: int, last_rows: int
) -> WindowColumn:
    near_start = f"lag({order}, {first_rows}) OVER ({{series}}) IS NULL"
    near_end = f"lead({order}, {last_rows}) OVER ({{series}}) IS NULL"
    return WindowColumn(name, f"({near_start} OR {near_end})")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence,
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `limit` rows per key, ranked from 1. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
