"""SparkSession setup and helpers for jobs that run multiple actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column triples the time it takes to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen fuses a stage of up to 100 columns into one Java method. For the 56-column tables that method is
    # too large to JIT-compile and runs several times slower. These limits make such stages fall back to smaller methods.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One megabyte of compressed snapshots expands to dozens of megabytes of JSON, which is enough for one task.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The default settings do not affect results, so any other session also works."""
    builder = SparkSession.builder.appName("aircast").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, fall back from whole-stage codegen when a generated method is too large to JIT-compile.

    The session config is restored on exit, and an explicitly configured limit is not overridden.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    return _with_default_conf(spark, name, DEFAULT_SETTINGS[name])


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within the block, delete shuffle files as each write finishes instead of waiting for driver garbage collection.

    The session config is restored on exit, and an explicitly configured value is not overridden.
    """
    return _with_default_conf(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


@contextmanager
def _with_default_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the block. If it was already cached, it is not unpersisted on exit."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_together(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently to make use of idle cores. Results are returned in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
