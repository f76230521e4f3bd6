"""Scratch space in the cluster's shared checkpoint folder, where data survives executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from aircast.errors import AircastError
from aircast.session import limit_codegen_method_size
from aircast.sources.files import TemporaryFolder


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`. The setting is optional only in local mode.

    A local session without it falls back to a local temporary folder that is deleted on application exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise AircastError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(
            configured_dir or TemporaryFolder(spark, tempfile.gettempdir()).path
        )
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a new temporary folder that is deleted on application exit."""
    return out_dir or TemporaryFolder(spark, get_scratch_folder(spark)).path


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, truncating its lineage and enabling column pruning in later passes."""
    return _write_and_read(df, resolve_output_folder(df.sparkSession))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the copy when the `with` block exits."""
    temp_folder = TemporaryFolder(df.sparkSession, get_scratch_folder(df.sparkSession))
    try:
        yield _write_and_read(df, temp_folder.path)
    finally:
        temp_folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df`, preserving its partitions and their row order."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    with limit_codegen_method_size(df.sparkSession):
        # Measurements have high cardinality, so dictionary encoding costs more than it saves for a short-lived copy.
        df.write.option("parquet.enable.dictionary", False).parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
