"""Tests that compaction merges an append-only store's files without changing its rows."""

from datetime import date
from pathlib import Path

import pytest

from aircast.functions.time import SECONDS_PER_DAY, SECONDS_PER_HOUR, SECONDS_PER_WEEK
from aircast.plans.hourly import compact_features, replaced_feature_files
from aircast.sources.compaction import (
    FILE_COLUMN,
    compact,
    list_replaced_files,
    read_with_file_metadata,
)
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.stores import AppendStore
from aircast.sources.versions import Draft, Versions
from tests.support import collect_sorted_tuples

ROWS = "id BIGINT, time BIGINT, value DOUBLE"
APPEND_BATCHES = [
    [(1, 0, 1.0), (1, 0, 1.0)],
    [(2, SECONDS_PER_HOUR, None), (3, None, 3.0)],
    [(4, SECONDS_PER_DAY, 4.0)],
    [(5, SECONDS_PER_WEEK, 5.0)],
]
ALL_ROWS = [row for rows in APPEND_BATCHES for row in rows]


def filled(spark, path, batches, time_column="time", schema=ROWS):
    store = AppendStore(spark, f"{path}/a store", time_column, schema)
    for rows in batches:
        store.append(create_small_dataframe(spark, rows, schema))
    return store


def files_by_id(store):
    return dict(read_with_file_metadata(store).select("id", FILE_COLUMN).collect())


def test_rewrites_only_fragmented_days_and_allows_further_appends(spark, tmp_path):
    store = filled(spark, tmp_path, APPEND_BATCHES)
    before = files_by_id(store)
    for _ in range(2):
        compact(store)
    after = files_by_id(store)
    assert after[1] == after[2] == after[3] and (after[4], after[5]) == (
        before[4],
        before[5],
    )
    assert Versions(spark, store.path).latest_number() == 1

    replaced_paths = [row.path for row in list_replaced_files(store).collect()]
    assert sorted(replaced_paths) == sorted(
        f"{store.path}/{before[key]}" for key in (1, 2)
    )
    for path in replaced_paths:
        Path(path).unlink()
    store.append_new(
        create_small_dataframe(
            spark, [(2, SECONDS_PER_HOUR, None), (6, SECONDS_PER_DAY + 1, 6.0)], ROWS
        ),
        "id",
    )
    compact(store)
    latest = files_by_id(store)
    assert latest[1] == after[1] and latest[4] == latest[6]
    assert collect_sorted_tuples(store.read()) == [
        *ALL_ROWS,
        (6, SECONDS_PER_DAY + 1, 6.0),
    ] and collect_sorted_tuples(store.read([1])) == [(5, SECONDS_PER_WEEK, 5.0)]


def test_failure_before_commit_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    store = filled(spark, tmp_path, APPEND_BATCHES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Draft, "publish", raise_interrupted)
        compact(store)
    assert (
        collect_sorted_tuples(store.read()) == ALL_ROWS
        and list_replaced_files(store).isEmpty()
    )
    compact(store)
    assert (
        collect_sorted_tuples(store.read()) == ALL_ROWS
        and len(store.read().inputFiles()) == 3
    )


def test_target_file_size_determines_whether_files_are_compacted(spark, tmp_path):
    store = filled(spark, tmp_path, [[(1, 0, 1.0)] * 50] * 3)
    compact(store, file_rows=50)
    assert not Versions(spark, store.path).started()
    compact(store, file_rows=100)
    row_counts = [
        row["count"]
        for row in read_with_file_metadata(store).groupBy(FILE_COLUMN).count().collect()
    ]
    assert len(row_counts) == 2 and sum(row_counts) == 150 and max(row_counts) <= 100


def test_compaction_job_reports_per_date_statistics(spark, tmp_path):
    schema = (
        "station_id BIGINT, timestamp BIGINT, aqi INT, pm2_5 DOUBLE, store_date DATE"
    )
    day = date(1970, 1, 1)
    batches = [
        [(1, 0, 2, None, day), (2, 60, None, None, day)],
        [(1, SECONDS_PER_HOUR, 5, None, day)],
    ]
    store = filled(spark, tmp_path, batches, "timestamp", schema)
    assert collect_sorted_tuples(compact_features(spark, store.path)) == [
        (day, 3, 2, 2, 3.5, None, 2, 1)
    ]
    assert replaced_feature_files(spark, store.path).count() == 2
    assert compact_features(spark, f"{tmp_path}/absent").isEmpty()
