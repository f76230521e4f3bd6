"""Read and write job outputs that are fully overwritten on each run, in Parquet, CSV or JSON Lines."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from aircast.errors import MissingTableError
from aircast.functions.missing import nans_to_nulls
from aircast.operators.revisions import keep_latest
from aircast.session import limit_codegen_method_size
from aircast.sources import files
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.schemas import HISTORY_SNAPSHOT_SCHEMA, to_struct_type
from aircast.sources.versions import Versions

# Change file metadata columns: the version that wrote the row, and whether the row is a tombstone for its key.
CHANGE_VERSION = "_version"
CHANGE_DELETES = "_deletes"

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": False},
}
# Gzip files are not splittable, so cap the number of rows per file.
GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 50_000,
}
# Fail on malformed rows or a header that does not match the schema, rather than returning rows of nulls.
READ_OPTIONS = {
    "parquet": {},
    "csv": {"header": True, "enforceSchema": False, "mode": "FAILFAST"},
    "json": {"mode": "FAILFAST"},
}


def write_table(
    df: DataFrame, path: str, file_format: str = "parquet", notes: dict | None = None
) -> DataFrame:
    """Publish `df` as the table at `path` and return a DataFrame that reads the written data.

    The previous version stays readable until the new one is complete. `notes` are stored in the manifest.
    The 'csv.gz' and 'json.gz' formats are gzip-compressed, which is transparent to readers.
    """
    compression_options = GZIP_OPTIONS if file_format.endswith(".gz") else {}
    file_format = file_format.removesuffix(".gz")
    draft = Versions(df.sparkSession, path).draft()
    with limit_codegen_method_size(df.sparkSession):
        df.write.save(
            draft.path, file_format, **WRITE_OPTIONS[file_format], **compression_options
        )
    manifest = draft.publish(
        format=file_format, schema=df.schema.jsonValue(), notes=notes or {}
    )
    return read_version(df.sparkSession, path, manifest)


def create_table(spark: SparkSession, path: str, schema: StructType | str) -> None:
    """Publish an empty table if none exists at `path`."""
    if not table_exists(spark, path):
        Versions(spark, path).draft(after=0).publish(
            format="parquet", schema=to_struct_type(schema).jsonValue(), parts={}
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a published table."""
    return read_version(spark, path, read_current_manifest(spark, path))


def read_version(
    spark: SparkSession, path: str, manifest: dict, parts: Collection[str] | None = None
) -> DataFrame:
    """Read the table version described by `manifest`, using the schema it declares.

    The manifest of a partitioned table lists each partition's base folder and any change folders, which are merged on
    read. Pass `parts` to read only those partitions; by default all are read.
    """
    file_format = manifest["format"]
    schema = StructType.fromJson(manifest["schema"])

    def load_partitions(
        part_folders: list[tuple[str, str]], read_schema: StructType = schema
    ) -> DataFrame:
        if not part_folders:
            return create_small_dataframe(spark, [], read_schema)
        paths = [f"{path}/{folder}/{part}" for part, folder in part_folders]
        return spark.read.load(
            paths, file_format, read_schema, **READ_OPTIONS[file_format]
        )

    base_folders = manifest.get("parts", {"": manifest["folder"]})
    changes = manifest.get("changes", {})
    selected_parts = [part for part in base_folders if parts is None or part in parts]
    unchanged_parts_df = load_partitions(
        [(part, base_folders[part]) for part in selected_parts if part not in changes]
    )
    changed_parts = [part for part in selected_parts if part in changes]
    if not changed_parts:
        return unchanged_parts_df
    change_schema = (
        StructType(list(schema))
        .add(CHANGE_VERSION, "integer")
        .add(CHANGE_DELETES, "boolean")
    )
    change_log = load_partitions(
        [(part, folder) for part in changed_parts for folder in changes[part]],
        change_schema,
    )
    upserts_df = keep_latest(change_log, manifest["keys"], [CHANGE_VERSION]).filter(
        ~col(CHANGE_DELETES)
    )
    unchanged_rows_df = load_partitions(
        [(part, base_folders[part]) for part in changed_parts]
    ).join(change_log, manifest["keys"], "left_anti")
    return unchanged_parts_df.unionByName(unchanged_rows_df).unionByName(
        upserts_df.drop(CHANGE_VERSION, CHANGE_DELETES)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a table has been published at `path`."""
    return Versions(spark, path).latest_number() > 0


def read_current_manifest(spark: SparkSession, path: str) -> dict:
    """Read the manifest of a table's current version."""
    manifest = Versions(spark, path).manifest()
    if manifest is None:
        raise MissingTableError(
            f"No finished table was found at {path}. Run the job that writes it first."
        )
    return manifest


def write_feature_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish a flat table as CSV with a header."""
    return write_table(df, path, "csv")


def read_feature_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a published or external CSV with a header. Without a schema, types are inferred in an extra pass."""
    data_path = _current_data_path(spark, path)
    return nans_to_nulls(
        spark.read.csv(
            data_path, schema, inferSchema=schema is None, **READ_OPTIONS["csv"]
        )
    )


def read_flat_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a published table with its declared schema, or an external CSV with an inferred schema."""
    return (
        read_table(spark, path)
        if Versions(spark, path).started()
        else read_feature_csv(spark, path)
    )


def write_snapshots(snapshots: DataFrame, path: str, compressed: bool = False) -> None:
    """Publish nested snapshots as JSON Lines, which is splittable. JSON has no NaN, so NaNs are written as null.

    If `compressed` is set, the output is gzip files with a capped row count.
    """
    write_table(nans_to_nulls(snapshots), path, "json.gz" if compressed else "json")


def read_snapshots(
    spark: SparkSession,
    path: str,
    schema: str = HISTORY_SNAPSHOT_SCHEMA,
    indented: bool = False,
) -> DataFrame:
    """Read nested JSON snapshots with a declared schema.

    Each line may contain one snapshot or an array of them. Set `indented` if each file is one multiline JSON document.
    """
    return spark.read.json(
        _current_data_path(spark, path),
        schema,
        multiLine=indented,
        **READ_OPTIONS["json"],
    )


def _current_data_path(spark: SparkSession, path: str) -> str:
    if files.exists(spark, path) and not Versions(spark, path).started():
        return path
    return f"{path}/{read_current_manifest(spark, path)['folder']}"
