"""Batch and streaming readers for the raw input tables. `<data_dir>/<name>.parquet` may be a file or a folder."""

import json
import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aircast.errors import MissingTableError
from aircast.sources import files
from aircast.sources.schemas import INPUT_SCHEMAS, to_struct_type

log = logging.getLogger(__name__)


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table `name`."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_input_at(spark, input_path(data_dir, name), name)


def read_input_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at `path` with the declared schema of the input table `name`."""
    _require_input_exists(spark, path, name)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing each file once."""
    _require_input_exists(spark, input_path(data_dir, name), name)
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(input_path(data_dir, "{" + name + "}"))


def warn_if_inputs_changed(
    spark: SparkSession, data_dir: str, names: Sequence[str], folder: str
) -> None:
    """Warn if the input tables have changed since `folder`, which is built only once, was populated from them.

    The first call records each table's file count and size in `folder`. Later calls log a warning for each table that
    differs, since its new rows are not ingested. A table that no longer exists does not count as changed.
    """
    paths = {name: input_path(data_dir, name) for name in names}
    baseline_path = f"{folder}/_first_inputs.json"
    summaries = {
        name: files.get_content_summary(spark, path)
        for name, path in paths.items()
        if files.exists(spark, path)
    }
    if not files.exists(spark, baseline_path):
        files.create_file(spark, baseline_path, json.dumps(summaries).encode())
    baseline = json.loads(files.read_bytes(spark, baseline_path))
    for name in (name for name in summaries if summaries[name] != baseline.get(name)):
        log.warning(
            "%s has changed since %s was filled from it. Use a new folder to take the change in.",
            name,
            folder,
        )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of known size from a few local rows, such as model weights, preserving their order."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(1)


def _require_input_exists(spark: SparkSession, path: str, name: str) -> None:
    if not files.exists(spark, path):
        raise MissingTableError(f"The input table {name} was not found at {path}.")
