"""Tests for cleanup of shuffle files and of staged feature tables that a job's result does not depend on."""

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from aircast.ml.neural import Network
from aircast.ml.trees import Boosting, Forest
from aircast.plans.evaluation import model_error_by_segment
from aircast.plans.features import staged_features
from aircast.plans.publishing import retrain_with_hourly_rows
from aircast.sources.scratch import get_scratch_folder


@pytest.mark.usefixtures("brief_training")
@pytest.mark.parametrize("job", [model_error_by_segment, retrain_with_hourly_rows])
def test_initial_fit_cleans_up_staged_history_features(spark, tiny, tmp_path, job):
    scratch_dir = Path(get_scratch_folder(spark).removeprefix("file:"))
    existing_files = set(scratch_dir.rglob("*.parquet"))
    assert not job(spark, tiny, str(tmp_path)).isEmpty()
    for file in set(scratch_dir.rglob("*.parquet")) - existing_files:
        assert not {"timestamp", "aqi_lag_1"} <= set(pq.read_schema(file).names)


def list_shuffle_files() -> set[Path]:
    """Return the shuffle data files in the block manager directories next to the application's directory."""
    return set(
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    )


def remaining_shuffle_files(existing_files: set[Path]) -> set[Path]:
    """Return the new shuffle files that remain after waiting up to 3 seconds for Spark's asynchronous cleanup."""
    deadline = time.monotonic() + 3
    while (
        remaining := list_shuffle_files() - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.05)
    return remaining


def test_staged_features_release_shuffle_files_and_preserve_session_config(spark, tiny):
    existing_files = list_shuffle_files()
    original_conf = spark.conf.getAll
    with staged_features(spark, tiny):
        assert not remaining_shuffle_files(existing_files)
        assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "learner", [Forest(trees=5, depth=3), Boosting(2, 0.3, rounds=2), Network(epochs=1)]
)
def test_fit_cleans_up_row_and_histogram_shuffle_files(spark, learner):
    feature_exprs = ", ".join(
        f"double(pmod(hash(id, {index}), 30))" for index in range(20)
    )
    columns = [
        f"array({feature_exprs}) AS _inputs",
        "double(id % 5) AS _label",
        "xxhash64(id) AS _row_key",
    ]
    existing_files = list_shuffle_files()
    learner.fit(spark.range(20_000, numPartitions=2).selectExpr(*columns))
    assert (
        sum(file.stat().st_size for file in list_shuffle_files() - existing_files)
        < 50_000
    )
