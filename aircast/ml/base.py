"""Training example schema, interfaces and helpers shared by all learners."""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, SparkContext
from pyspark.sql import DataFrame, SparkSession

# A training example consists of a feature array (non-null doubles), a label and a hash that identifies its row.
INPUTS_COL = "_inputs"
LABEL_COL = "_label"
ROW_KEY_COL = "_row_key"

FIRST_SHARD_ROWS = 2_000
MAX_SHARD_ROWS = 1_000_000


class Examples(NamedTuple):
    """Features, labels and row keys for one shard of a station's data."""

    x: np.ndarray
    y: np.ndarray
    keys: np.ndarray


class GroupedExamples(Protocol):
    """A partitioned collection of (group ID, `Examples` chunk) pairs. An RDD of such pairs satisfies this protocol."""

    context: SparkContext

    def mapPartitions(
        self, func: Callable[[Iterator[tuple[int, Examples]]], Iterable], /
    ) -> RDD:
        """Apply `func` to the chunks in each partition and return the results as an RDD."""


class ShardAggregator(Protocol):
    """Aggregates statistics across all shards of a station on behalf of one shard."""

    def __call__(
        self,
        compute_stats: Callable[[], np.ndarray],
        finalize: Callable = ...,
        merge: str = "sum",
    ) -> np.ndarray:
        """Merge the per-shard statistics by 'sum', 'max' or QR 'factor', and apply `finalize` to the result."""


class Regressor(Protocol):
    """A fitted model that maps features to a numeric prediction."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a prediction column computed from each row's features."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder in the format that the learner's `load` reads."""


class Learner(Protocol):
    """A learning algorithm and its hyperparameters."""

    def fit(self, examples: DataFrame) -> Regressor:
        """Fit a model on all examples using distributed training."""

    def fit_station(self, aggregator: ShardAggregator, examples: Examples):
        """Fit a model across all shards of one station. Returns a dataclass of arrays with a `predict_array` method."""

    def from_bytes(self, content: bytes):
        """Deserialize a model produced by `fit_station`."""

    def load(self, spark: SparkSession, folder: str) -> Regressor:
        """Load a saved regressor of this learner's type."""


def shard(examples: DataFrame, row_count: int) -> tuple[DataFrame, int]:
    """Repartition examples evenly for an iterative learner, and return them with the partition count.

    Each pass has a fixed overhead per shard, so shard count and size both grow with the square root of `row_count`,
    until memory caps the size. Partition count, assignment and sort order depend only on the row keys. This makes
    models reproducible on any cluster, and a lost partition is recomputed identically.
    """
    num_shards = math.ceil(
        max(1, math.sqrt(row_count / FIRST_SHARD_ROWS), row_count / MAX_SHARD_ROWS)
    )
    return (
        examples.repartition(num_shards, ROW_KEY_COL).sortWithinPartitions(ROW_KEY_COL),
        num_shards,
    )


def as_matrix(inputs: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return pc.list_flatten(inputs).to_numpy().reshape(len(inputs), -1)


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to bytes. Unlike a pickle, the result can be loaded without executing code."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(content: bytes) -> dict[str, np.ndarray]:
    """Load named arrays from the output of `serialize_arrays`."""
    with np.load(io.BytesIO(content)) as arrays:
        return dict(arrays)
