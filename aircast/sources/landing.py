"""The landing folder between the hourly fetch and the hourly stream. Files are JSON Lines, one snapshot per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, xxhash64


def write_to_landing(snapshots: DataFrame, folder: str) -> None:
    """Append nested snapshots to a landing folder as new files. Each line starts with `station_id`."""
    snapshots.select("station_id", "timestamp", "aqi", "weather").write.json(
        folder, "append", ignoreNullFields=False
    )


def read_landing_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a landing folder as a stream with the columns of the `hourly_snapshots` input table.

    `snapshot_id` is a hash of the file name and the line. `station_id` is extracted from the start of the line, so
    that a truncated snapshot can still be traced to its station.
    """
    reader = spark.readStream.schema("body STRING")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(folder).select(
        xxhash64("_metadata.file_name", "body").alias("snapshot_id"),
        regexp_extract("body", r'"station_id"\s*:\s*(-?\d+)\s*[,}]', 1)
        .try_cast("bigint")
        .alias("station_id"),
        col("_metadata.file_modification_time").alias("landed_at"),
        "body",
    )
