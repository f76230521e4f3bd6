"""Skew-resistant aggregation and row numbering that stay distributed when one key holds a large share of the rows."""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)

from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_salt(df: DataFrame, salt_by: str, output_col: str = "salt") -> DataFrame:
    """Add a salt column by hashing `salt_by` into as many buckets as there are shuffle partitions."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        output_col, pmod(xxhash64(salt_by), lit(num_buckets)).cast("int")
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window over `key`, without moving a whole group to one partition.

    Each aggregate is `(F.min, value)`, `(F.max, value)` or `(F.sum, value)`. Rows are pre-aggregated by key and salt,
    and only the partial results are merged by key. `salt_by` should vary within a group, and `key` must not be null.
    """
    salted = with_salt(df, salt_by)
    key_window = Window.partitionBy(key)
    partial_aggs = salted.groupBy(key, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(name).over(key_window)
            for name, (agg_fn, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "salt"]).drop("salt")


def with_row_ids(df: DataFrame, output_col: str = "row_id") -> DataFrame:
    """Add a unique row id and materialise the result. Ids increase in row order, with gaps between partitions."""
    return materialize(df.withColumn(output_col, monotonically_increasing_id()))


def with_global_row_numbers(
    df: DataFrame, output_col: str, *order_by: str
) -> DataFrame:
    """Number the rows from 0 in the total ordering `order_by`. The driver collects only one row per partition."""
    materialized = with_row_ids(
        range_partition_and_sort(df, *order_by).withColumn("part", spark_partition_id())
    )
    partition_stats = sorted(
        materialized.groupBy("part")
        .agg(F.min("row_id").alias("first"), count("*").alias("size"))
        .collect()
    )
    starts = accumulate((stats.size for stats in partition_stats), initial=0)
    offsets = [
        (stats.part, start - stats.first)
        for stats, start in zip(partition_stats, starts, strict=False)
    ]
    with_offsets = materialized.join(
        broadcast(
            create_small_dataframe(df.sparkSession, offsets, "part int, shift long")
        ),
        "part",
    )
    return with_offsets.select(
        *df.columns, (col("row_id") + col("shift")).alias(output_col)
    )


def range_partition_and_sort(
    df: DataFrame, *order_by: str, then: tuple[str, ...] = ()
) -> DataFrame:
    """Sort globally using range partitioning. Rows that tie on `order_by` share a partition and are sorted by `then`."""
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by, *then)
