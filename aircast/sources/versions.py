"""Atomic, versioned commits that keep tables, models and training progress consistent after a failure.

Data is written to a new folder, then a small numbered manifest is created to publish it as the current version.
Readers use the highest-numbered manifest, so they see either the previous version or the new one, never a partial
write.

    features/_versions/000002.json
    features/v000001-5d0c9a1e/part-*.csv
    features/v000002-b41f77c3/part-*.csv

A single writer is assumed; a commit fails if its version number is already taken.
"""

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from aircast.sources import files


@dataclass(frozen=True)
class Versions:
    """The log of published versions at `path`, numbered consecutively from 1."""

    spark: SparkSession
    path: str

    def started(self) -> bool:
        """Return whether a write was ever started at this path, even if nothing was published."""
        return files.exists(self.spark, f"{self.path}/_versions")

    def latest_number(self) -> int:
        """Return the current version, or 0 if none. Binary search keeps this fast after years of hourly versions."""
        low, high = 0, 1
        while self._has(high):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._has(mid) else (low, mid)
        return low

    def manifest(self, version: int | None = None) -> dict | None:
        """Return the manifest of `version` (the current one by default), or None if that version does not exist."""
        version = self.latest_number() if version is None else version
        return (
            json.loads(files.read_bytes(self.spark, self.manifest_path(version)))
            if self._has(version)
            else None
        )

    def draft(self, after: int | None = None) -> "Draft":
        """Start a draft of the version following `after`, which defaults to the current version."""
        files.make_folder(self.spark, f"{self.path}/_versions")
        version = (self.latest_number() if after is None else after) + 1
        return Draft(self, version, f"v{version:06d}-{uuid.uuid4().hex[:8]}")

    def folders_before(self, version: int) -> list[str]:
        """Return the data folders of all versions before `version`, including their unpublished drafts."""
        matches = (
            re.fullmatch(r"v(\d+)-\w+", name)
            for name in files.list_names(self.spark, self.path)
        )
        return [match[0] for match in matches if match and int(match[1]) < version]

    def manifest_path(self, version: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.path}/_versions/{version:06d}.json"

    def _has(self, version: int) -> bool:
        return files.exists(self.spark, self.manifest_path(version))


@dataclass(frozen=True)
class Draft:
    """An uncommitted version, invisible to readers until it is published."""

    versions: Versions
    number: int
    folder: str

    @property
    def path(self) -> str:
        """The path of this version's data folder."""
        return f"{self.versions.path}/{self.folder}"

    def publish(self, **metadata) -> dict:
        """Commit this draft as the current version and return its manifest."""
        manifest = {"version": self.number, "folder": self.folder, **metadata}
        files.create_file(
            self.versions.spark,
            self.versions.manifest_path(self.number),
            json.dumps(manifest).encode(),
        )
        return manifest
