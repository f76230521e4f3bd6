"""Append-only and keyed tables. Both are partitioned by period, and an update writes only the changed rows.

Periods are numbered from 1970 and capped at the year 2100, so any list of them is small: at most 6,784 weeks.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, greatest, isnull, least, lit
from pyspark.sql.types import StructType

from aircast.columns import STATION_COL
from aircast.functions.time import MAX_EPOCH_SECONDS, SECONDS_PER_WEEK, bucket
from aircast.operators.revisions import ACTION_COLUMN, keep_latest
from aircast.session import cached, limit_codegen_method_size
from aircast.sources import files
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.schemas import to_struct_type
from aircast.sources.scratch import staged
from aircast.sources.tables import (
    CHANGE_DELETES,
    CHANGE_VERSION,
    create_table,
    read_current_manifest,
    read_version,
)
from aircast.sources.versions import Draft, Versions

PERIOD_COLUMN = "period"
PERIOD_SECONDS = SECONDS_PER_WEEK

# A partition is compacted once it accumulates this many changes, which is daily with an hourly trigger.
CHANGES_PER_COMPACTION = 24

# The `time` expression for a table with no time dimension, such as one row per station. It yields a single partition.
CONSTANT_TIME_EXPR = "0L"

_EMPTY_MANIFEST = {"version": 0, "parts": {}}


def epoch_to_period(epoch: Column | str) -> Column:
    """Convert epoch seconds to a period number. Out-of-range values are clamped to the first or last period."""
    return least(
        greatest(bucket(epoch, PERIOD_SECONDS), lit(0)),
        lit(MAX_EPOCH_SECONDS // PERIOD_SECONDS),
    )


def filter_by_stations(stations: DataFrame, rows: DataFrame) -> DataFrame:
    """Filter `rows` to the given stations, so that an update is computed only for those stations."""
    return rows.join(stations, STATION_COL, "left_semi")


def _partition_names(periods: Collection[int]) -> set[str]:
    return {f"{PERIOD_COLUMN}={period}" for period in periods}


def _parse_partition_period(part: str) -> int:
    return int(part.removeprefix(f"{PERIOD_COLUMN}="))


@dataclass(frozen=True)
class _PartitionedStore:
    """A table at `path` partitioned by the period of `time`, a SQL expression for epoch seconds."""

    spark: SparkSession
    path: str
    time: str

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct periods of `rows`."""
        return set(rows.agg(collect_set(epoch_to_period(expr(self.time)))).first()[0])

    def _write(self, rows: DataFrame, folder: str) -> None:
        # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
        rebalanced_df = rows.withColumn(
            PERIOD_COLUMN, epoch_to_period(expr(self.time))
        ).hint("rebalance", PERIOD_COLUMN)
        with limit_codegen_method_size(rows.sparkSession):
            rebalanced_df.write.parquet(
                folder, mode="append", partitionBy=PERIOD_COLUMN
            )

    def _parts_in(self, folder: str) -> set[str]:
        return {
            name
            for name in files.list_names(self.spark, folder)
            if name.startswith(f"{PERIOD_COLUMN}=")
        }


@dataclass(frozen=True)
class AppendStore(_PartitionedStore):
    """An append-only Parquet table, created by the first append.

    It starts as a plain partitioned folder. Each compaction publishes a version whose manifest lists the active files
    by period, and whose folder receives subsequent appends.
    """

    schema: str

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the stored rows, optionally limited to `periods`. A missing store reads as empty."""
        paths = self.locations(periods)
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def locations(self, periods: Collection[int] | None = None) -> list[str]:
        """Return the paths of the store's data files and folders, optionally limited to `periods`."""
        append_dir, manifest_files = self._layout()
        partition_paths = [
            (part, f"{append_dir}/{part}") for part in self._parts_in(append_dir)
        ]
        partition_paths += [
            (part, f"{self.path}/{name}")
            for part, names in manifest_files.items()
            for name in names
        ]
        selected_parts = None if periods is None else _partition_names(periods)
        return sorted(
            path
            for part, path in partition_paths
            if selected_parts is None or part in selected_parts
        )

    def append(self, rows: DataFrame) -> None:
        """Append all `rows`, matching columns by name."""
        struct_type, (append_dir, _) = to_struct_type(self.schema), self._layout()
        self._write(rows.select(*struct_type.names).to(struct_type), append_dir)

    def append_new(self, rows: DataFrame, key: str) -> set[int]:
        """Append the rows whose `key` is not stored yet, and return the periods of all `rows`.

        `rows` must be unique by `key`. A stored duplicate has the same time, so only these periods are scanned.
        The call is idempotent, even when retried after a partial failure.
        """
        with cached(rows):
            periods = self.periods_of(rows)
            self.append(rows.join(self.read(periods).select(key), key, "left_anti"))
        return periods

    def _layout(self) -> tuple[str, dict[str, list[str]]]:
        manifest = Versions(self.spark, self.path).manifest()
        return (
            (f"{self.path}/{manifest['folder']}", manifest["files"])
            if manifest
            else (self.path, {})
        )


@dataclass(frozen=True)
class KeyedStore(_PartitionedStore):
    """A merge-on-read table with one row per key, where the key determines the period.

    Each update publishes a version that adds small change files containing only the changed rows, which readers merge
    with the earlier data. An update that changes no rows writes nothing.
    """

    keys: Sequence[str]

    def create(self, schema: StructType | str) -> None:
        """Publish an empty first version if the store does not exist."""
        create_table(self.spark, self.path, schema)

    def periods(self) -> set[int]:
        """Return the periods that contain data, or an empty set if the store does not exist."""
        manifest = Versions(self.spark, self.path).manifest() or _EMPTY_MANIFEST
        return set(map(_parse_partition_period, manifest["parts"]))

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to `periods`."""
        parts = None if periods is None else _partition_names(periods)
        return read_version(
            self.spark, self.path, read_current_manifest(self.spark, self.path), parts
        )

    def replace(self, rows: DataFrame, periods: Collection[int] | None = None) -> None:
        """Overwrite the given periods with `rows`, or the whole table by default."""
        version_log = Versions(self.spark, self.path)
        base_manifest = version_log.manifest() or _EMPTY_MANIFEST
        replaced_parts = (
            base_manifest["parts"] if periods is None else _partition_names(periods)
        )
        retained_parts = {
            part: folder
            for part, folder in base_manifest["parts"].items()
            if part not in replaced_parts
        }
        changes = {
            part: folders
            for part, folders in base_manifest.get("changes", {}).items()
            if part in retained_parts
        }
        draft = version_log.draft(after=base_manifest["version"])
        self._write(rows, draft.path)
        written_parts = dict.fromkeys(sorted(self._parts_in(draft.path)), draft.folder)
        if retained_parts.keys() & written_parts.keys():
            raise ValueError(
                "Some rows lie outside the periods that they are meant to replace."
            )
        self._publish(
            draft, rows.schema.jsonValue(), retained_parts | written_parts, changes
        )

    def newer(
        self,
        rows: DataFrame,
        order: Sequence[str],
        periods: Collection[int] | None = None,
    ) -> DataFrame:
        """Return the latest of `rows` per key by `order`, if the key is new or the stored row is strictly older."""
        sort_key = expr(f"struct({', '.join(order)})")
        stored_df = self.read(periods).select(*self.keys, sort_key.alias("_stored"))
        joined_df = keep_latest(rows, self.keys, order).join(
            stored_df, list(self.keys), "left"
        )
        return joined_df.filter(isnull("_stored") | (sort_key > col("_stored"))).select(
            *rows.columns
        )

    def upsert(self, rows: DataFrame, order: Sequence[str]) -> set[int]:
        """Upsert `rows`, keeping the latest stored or incoming row per key by `order`. Return the periods of `rows`.

        Upserts are idempotent, and the result does not depend on the order of the calls.
        """
        with cached(rows):
            periods = self.periods_of(rows)
            self._apply(self.newer(rows, order, periods))
        return periods

    def merge(self, rows: DataFrame) -> None:
        """Merge `rows`, which must be unique by key, overwriting matched rows in full and inserting the rest.

        If the table has an `action` column, it is set to 'updated' or 'inserted' on these rows, except on those
        already applied by an earlier merge.
        """
        with cached(rows):
            stored_df = self.read(self.periods_of(rows))
            incoming_df = rows.select(*stored_df.drop(ACTION_COLUMN).columns)
            if ACTION_COLUMN in stored_df.columns:
                unapplied_df = incoming_df.subtract(
                    stored_df.filter(col(ACTION_COLUMN) != "kept").drop(ACTION_COLUMN)
                )
                existing_keys = stored_df.select(
                    *self.keys, lit("updated").alias(ACTION_COLUMN)
                )
                self._apply(
                    unapplied_df.join(existing_keys, list(self.keys), "left").fillna(
                        {ACTION_COLUMN: "inserted"}
                    )
                )
            else:
                self._apply(incoming_df.subtract(stored_df))

    def put(self, rows: DataFrame) -> None:
        """Like `merge`, but skip the comparison with stored rows. Use for rows known to be new or changed."""
        self._apply(rows)

    def revise(self, stored_df: DataFrame, rows: DataFrame) -> None:
        """Replace `stored_df`, a subset of the current rows, with `rows`. Only the difference is written."""
        with cached(rows):
            self._apply(
                rows.subtract(stored_df.select(*rows.columns)),
                stored_df.join(rows, list(self.keys), "left_anti"),
            )

    def _apply(
        self, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        base_manifest = read_current_manifest(self.spark, self.path)
        typed_columns = [
            col(field.name).cast(field.dataType)
            for field in StructType.fromJson(base_manifest["schema"])
        ]
        change_log = upserts_df.select(*typed_columns, lit(False).alias(CHANGE_DELETES))
        if deletes_df is not None:
            change_log = change_log.union(deletes_df.select(*typed_columns, lit(True)))
        with staged(change_log) as staged_df:
            if staged_df.isEmpty():
                return
            draft = Versions(self.spark, self.path).draft(
                after=base_manifest["version"]
            )
            self._write(
                staged_df.withColumn(CHANGE_VERSION, lit(draft.number)), draft.path
            )

        parts = base_manifest["parts"]
        changes = base_manifest.get("changes", {})
        for part in sorted(self._parts_in(draft.path)):
            if parts.setdefault(part, draft.folder) != draft.folder:
                changes.setdefault(part, []).append(draft.folder)
        self._publish(draft, base_manifest["schema"], parts, changes)
        periods_to_compact = {
            _parse_partition_period(part)
            for part, folders in changes.items()
            if len(folders) >= CHANGES_PER_COMPACTION
        }
        if periods_to_compact:
            self.replace(self.read(periods_to_compact), periods_to_compact)

    def _publish(
        self,
        draft: Draft,
        schema: dict,
        parts: dict[str, str],
        changes: dict[str, list[str]],
    ) -> None:
        draft.publish(
            format="parquet",
            schema=schema,
            keys=list(self.keys),
            parts=parts,
            changes=changes,
        )
