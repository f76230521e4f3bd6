"""Model registry with one folder per model name. Each publish creates a new, immutable version."""

import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from aircast.columns import TARGET_COL
from aircast.errors import MissingModelError
from aircast.ml.base import Learner
from aircast.ml.models import Model, serialize_learner, deserialize_learner
from aircast.operators.prepare import Preparation
from aircast.sources import files
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.versions import Versions


def get_registered_name(candidate: str) -> str:
    """Return the registry name of a candidate model that has been retrained on the full dataset."""
    return f"{candidate}_retrained"


@dataclass(frozen=True)
class ModelRegistry:
    """A model registry stored at `path`, which is created on the first publish."""

    spark: SparkSession
    path: str

    def publish_model(self, name: str, model: Model, training_df: DataFrame) -> int:
        """Save `model` as the next version of `name` and return the version number.

        The version becomes visible only once fully written, so an interrupted save leaves the previous one current.
        """
        max_timestamp = F.max(
            "timestamp" if "timestamp" in training_df.columns else lit(None)
        )
        trained_rows, last_timestamp = (
            training_df.filter(isnotnull(TARGET_COL))
            .agg(count("*"), max_timestamp)
            .first()
        )
        draft = self._versions(name).draft()
        model.regressor.save(self.spark, draft.path)
        draft.publish(
            learner=serialize_learner(model.learner),
            preparation=asdict(model.preparation),
            trained_rows=trained_rows,
            last_timestamp=last_timestamp,
            published_at=time.time(),
        )
        return draft.number

    def load_model(self, name: str, version: int | None = None) -> Model:
        """Load a published model with the means and encodings it was trained with. Defaults to the latest version."""
        manifest = self._manifest(name, version)
        learner = deserialize_learner(manifest["learner"])
        regressor = learner.load(self.spark, f"{self.path}/{name}/{manifest['folder']}")
        return Model(learner, Preparation(**manifest["preparation"]), regressor)

    def learner(self, name: str) -> Learner:
        """Return the learner (algorithm and hyperparameters) of the latest version of `name`."""
        return deserialize_learner(self._manifest(name)["learner"])

    def has(self, name: str) -> bool:
        """Return whether any version of `name` has been published."""
        return self._versions(name).latest_number() > 0

    def names(self) -> list[str]:
        """List the published model names. Raises `MissingModelError` if the registry is missing or empty."""
        if not files.exists(self.spark, self.path):
            raise MissingModelError(f"There is no model registry at {self.path}.")
        names = [
            name for name in files.list_names(self.spark, self.path) if self.has(name)
        ]
        if not names:
            raise MissingModelError(f"The model registry at {self.path} is empty.")
        return names

    def latest_name(self) -> str:
        """Return the name of the most recently published model."""
        return max(self.names(), key=lambda name: self._manifest(name)["published_at"])

    def list_versions(self, name: str) -> DataFrame:
        """Return one row per version of `name`, with the row count and latest timestamp of its training data."""
        latest = self._manifest(name)["version"]
        manifests = (self._manifest(name, version) for version in range(1, latest + 1))
        return create_small_dataframe(
            self.spark,
            [
                (
                    name,
                    m["version"],
                    m["trained_rows"],
                    m["last_timestamp"],
                    m["version"] == latest,
                )
                for m in manifests
            ],
            "model_name STRING, version INT, trained_rows BIGINT, last_timestamp BIGINT, is_latest BOOLEAN",
        )

    def _versions(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.path}/{name}")

    def _manifest(self, name: str, version: int | None = None) -> dict:
        manifest = self._versions(name).manifest(version)
        if manifest is None:
            requested = name if version is None else f"version {version} of {name}"
            raise MissingModelError(
                f"The registry at {self.path} has no {requested}. It holds {', '.join(self.names())}."
            )
        return manifest
