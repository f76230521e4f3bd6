"""Compact the small files of an append-only store by day, without modifying any rows.

The compacted files are written first, then a single manifest commit atomically swaps them in, so readers see each row
exactly once even if the job fails partway. Old files are not deleted, since readers may still be using them: each
compaction records the files it replaced for a retention job. Like any writer, it must not run concurrently with an
append.
"""

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    replace,
    url_decode,
    xxhash64,
)

from aircast.functions.time import SECONDS_PER_DAY, MAX_EPOCH_SECONDS, bucket
from aircast.sources import files
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.schemas import to_struct_type
from aircast.sources.scratch import staged
from aircast.sources.stores import PERIOD_COLUMN, PERIOD_SECONDS, AppendStore
from aircast.sources.versions import Draft, Versions

FILE_COLUMN = "_file"
TARGET_ROWS_PER_FILE = 5_000_000

_DAY_COLUMN = "_day"
_OUTPUT_BUCKET_COLUMN = "day_lane"


def compact(store: AppendStore, file_rows: int = TARGET_ROWS_PER_FILE) -> None:
    """Rewrite the days that span more files than needed at about `file_rows` rows per file.

    Other days are rewritten only if they share a file with such a day. This is a no-op for a missing or already
    compacted store. Only the names of the remaining files are collected to the driver, regardless of how many small
    files there were.
    """
    if file_rows < 1:
        raise ValueError("A file must hold at least one row.")
    with staged(
        read_with_file_metadata(store).groupBy(_day_expr(store), FILE_COLUMN).count()
    ) as file_stats:
        day_stats = file_stats.groupBy(_DAY_COLUMN).agg(
            count(FILE_COLUMN).alias("present"),
            _target_file_count(file_rows).alias("needed"),
        )
        fragmented_days = day_stats.filter(col("present") > col("needed"))
        periods = fragmented_days.agg(collect_set(_period_expr())).first()[0]
        if not periods:
            return
        draft = Versions(store.spark, store.path).draft()
        replaced_files = (
            file_stats.join(fragmented_days, _DAY_COLUMN, "left_semi")
            .select(FILE_COLUMN)
            .distinct()
        )
        replaced_files.write.parquet(f"{draft.path}/replaced")
        replaced_by_day = file_stats.join(
            replaced_files, FILE_COLUMN, "left_semi"
        ).groupBy(_DAY_COLUMN)
        bucket_counts = replaced_by_day.agg(
            least(count(FILE_COLUMN), _target_file_count(file_rows)).alias("_lanes")
        )
        new_files = _rewrite_files(
            store,
            read_with_file_metadata(store, periods).join(
                replaced_files, FILE_COLUMN, "left_semi"
            ),
            bucket_counts,
            draft,
        )
        retained_files = (
            file_stats.join(replaced_files, FILE_COLUMN, "left_anti")
            .select(_period_expr(), FILE_COLUMN)
            .distinct()
            .collect()
        )

    active_files = defaultdict(list)
    for period, name in sorted([*map(tuple, retained_files), *new_files]):
        active_files[f"{PERIOD_COLUMN}={period}"].append(name)
    draft.publish(files=active_files)


def read_with_file_metadata(
    store: AppendStore, periods: list[int] | None = None
) -> DataFrame:
    """Read the stored rows, adding `_file` (path relative to the store) and `_row` (row index within that file)."""
    if not store.locations(periods):
        return create_small_dataframe(
            store.spark, [], f"{store.schema}, {FILE_COLUMN} STRING, _row BIGINT"
        )
    depth = len(re.split("/+", files.qualify_path(store.spark, store.path)))
    relative_path = regexp_replace("_metadata.file_path", f"^([^/]*/+){{{depth}}}", "")
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    return store.read(periods).select(
        "*", decoded_path.alias(FILE_COLUMN), col("_metadata.row_index").alias("_row")
    )


def list_replaced_files(store: AppendStore) -> DataFrame:
    """Return the `path` of every file replaced by a completed compaction."""
    version_log = Versions(store.spark, store.path)
    folders = [
        version_log.manifest(version + 1)["folder"]
        for version in range(version_log.latest_number())
    ]
    if not folders:
        return create_small_dataframe(store.spark, [], "path STRING")
    replaced_files = store.spark.read.parquet(
        *(f"{store.path}/{folder}/replaced" for folder in folders)
    )
    return replaced_files.select(
        concat(lit(f"{store.path}/"), FILE_COLUMN).alias("path")
    )


def _rewrite_files(
    store: AppendStore, df: DataFrame, bucket_counts: DataFrame, draft: Draft
) -> list[tuple[int, str]]:
    """Hash each day's rows, even duplicates, evenly across `_lanes` files. Return each file's period and name."""
    output_bucket = concat_ws(
        "-", _DAY_COLUMN, pmod(xxhash64(FILE_COLUMN, "_row"), "_lanes")
    ).alias(_OUTPUT_BUCKET_COLUMN)
    # Safe to broadcast: there is one bucket count per day, and days are capped at the year 2100.
    joined_df = df.select("*", _day_expr(store)).join(
        broadcast(bucket_counts), _DAY_COLUMN
    )
    merged_dir = f"{draft.folder}/merged"
    repartitioned_df = joined_df.select(
        *to_struct_type(store.schema).names, output_bucket
    ).repartition(_OUTPUT_BUCKET_COLUMN)
    repartitioned_df.write.parquet(
        f"{store.path}/{merged_dir}", partitionBy=_OUTPUT_BUCKET_COLUMN
    )
    return [
        (
            int(day_match[1]) * SECONDS_PER_DAY // PERIOD_SECONDS,
            f"{merged_dir}/{folder}/{name}",
        )
        for folder in files.list_names(store.spark, f"{store.path}/{merged_dir}")
        if (day_match := re.match(rf"{_OUTPUT_BUCKET_COLUMN}=(\d+)", folder))
        for name in files.list_names(store.spark, f"{store.path}/{merged_dir}/{folder}")
        if name.endswith(".parquet")
    ]


def _day_expr(store: AppendStore) -> Column:
    return least(
        greatest(bucket(expr(store.time), SECONDS_PER_DAY), lit(0)),
        lit(MAX_EPOCH_SECONDS // SECONDS_PER_DAY),
    ).alias(_DAY_COLUMN)


def _period_expr() -> Column:
    return bucket(col(_DAY_COLUMN) * SECONDS_PER_DAY, PERIOD_SECONDS)


def _target_file_count(file_rows: int) -> Column:
    return ceil(F.sum("count") / file_rows)
