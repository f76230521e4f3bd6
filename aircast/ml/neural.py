"""Data-parallel neural network trained on all rows by parameter averaging, since MLlib has no neural regressor.

Each epoch is one Spark job. Every shard starts from the global parameters and runs Adam on its local rows, and the
results are averaged, weighted by row count (McMahan et al., AISTATS 2017). Only the parameters (about 5,600) are
sent over the network.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_append, arrow_udf, col

from aircast.columns import PREDICTION_COL
from aircast.errors import InvalidDataError
from aircast.functions.randomness import SEED, hash_uniform
from aircast.ml import dense
from aircast.ml.base import (
    INPUTS_COL,
    LABEL_COL,
    ROW_KEY_COL,
    Examples,
    ShardAggregator,
    as_matrix,
    serialize_arrays,
    shard,
    deserialize_arrays,
)
from aircast.sources import files
from aircast.sources.versions import Versions

# Maximum number of partition results collected to the driver per epoch. Above this, they are summed with treeReduce.
MAX_COLLECTED = 64

HISTORY_SCHEMA = "epoch INT, fit_rows BIGINT, val_rows BIGINT, loss DOUBLE, mae DOUBLE, val_loss DOUBLE, val_mae DOUBLE"


@dataclass(frozen=True)
class NetworkRegressor:
    """A trained network. `centre` and `spread` hold the mean and standard deviation of each feature, then the label."""

    sizes: np.ndarray
    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            return pa.array(self.predict_array(as_matrix(features)))

        return df.withColumn(PREDICTION_COL, predict_udf(INPUTS_COL))

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        layers = dense.get_layer_views(self.parameters, self.sizes)
        output = dense.forward(layers, (x - self.centre[:-1]) / self.spread[:-1])[-1]
        return output[:, 0] * self.spread[-1] + self.centre[-1]

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create_file(
            spark, f"{folder}/network.npz", serialize_arrays(**vars(self))
        )


class _TrainingState(NamedTuple):
    """Training state after `len(errors)` epochs. `errors[e]` evaluates the parameters as they were after `e` epochs.

    Each entry holds the row count, sum of squared errors and sum of absolute errors for the training and
    validation sets.
    """

    state: np.ndarray
    steps: int
    errors: np.ndarray


@dataclass(frozen=True)
class Network:
    """A multilayer perceptron with ReLU hidden layers and one linear output, trained on squared error with Adam."""

    hidden: Sequence[int] = (64, 32)
    epochs: int = 50
    batch_size: int = 32
    validation_share: float = 0.2
    seed: int = SEED

    def fit(self, examples: DataFrame) -> NetworkRegressor:
        return self.fit_with_history(examples)[0]

    def fit_with_history(
        self, examples: DataFrame, checkpoint_path: str | None = None
    ) -> tuple[NetworkRegressor, list[tuple]]:
        """Train the network and return it with its end-of-epoch metrics as rows of `HISTORY_SCHEMA`.

        If `checkpoint_path` is set, each completed epoch is saved there and a later call resumes from the last one.
        """
        split_df = examples.select(
            array_append(INPUTS_COL, col(LABEL_COL)).alias("row"),
            (
                hash_uniform([ROW_KEY_COL], "validation", self.seed)
                < self.validation_share
            ).alias("held_out"),
            ROW_KEY_COL,
        )
        count, mean, std = _compute_scaling_stats(split_df.filter("NOT held_out"))
        layer_sizes = (len(mean) - 1, *self.hidden, 1)
        checkpoints = (
            _CheckpointStore(examples.sparkSession, checkpoint_path, self, count, mean)
            if checkpoint_path
            else None
        )
        training_state = (
            checkpoints and checkpoints.resume(self.epochs)
        ) or _TrainingState(
            dense.init_training_state(layer_sizes, self.seed), 0, np.empty((0, 2, 3))
        )

        blocks = _to_standardized_blocks(shard(split_df, count)[0], mean, std).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        try:
            blocks.count()
            blocks.cleanShuffleDependencies(blocking=True)
            while len(training_state.errors) < self.epochs:
                training_state = self._pass(
                    blocks, layer_sizes, training_state, learn=True
                )
                if checkpoints:
                    checkpoints.record(training_state)
            errors = self._pass(blocks, layer_sizes, training_state, learn=False).errors
        finally:
            blocks.unpersist()
        history = [
            _build_history_row(epoch, errors[epoch], std[-1])
            for epoch in range(1, len(errors))
        ]
        return (
            NetworkRegressor(np.array(layer_sizes), training_state.state[0], mean, std),
            history,
        )

    def fit_station(
        self, aggregator: ShardAggregator, rows: Examples
    ) -> NetworkRegressor:
        matrix = np.column_stack([rows.x, rows.y])

        def weighted_mean(compute_local_sum: Callable[[], np.ndarray]) -> np.ndarray:
            return aggregator(
                lambda: np.append(compute_local_sum(), len(matrix)),
                lambda totals: totals[:-1] / totals[-1],
            )

        mean = weighted_mean(lambda: matrix.sum(axis=0))
        std = _safe_std(
            np.sqrt(weighted_mean(lambda: np.square(matrix - mean).sum(axis=0)))
        )
        standardized = ((matrix - mean) / std).astype(np.float32)
        layer_sizes = (rows.x.shape[1], *self.hidden, 1)

        def run_epoch(epoch: int, state: np.ndarray, steps: int) -> np.ndarray:
            shuffled = np.random.default_rng([self.seed, epoch]).permutation(
                standardized
            )
            steps = dense.train(state, steps, layer_sizes, shuffled, self.batch_size)
            return len(matrix) * np.append(state, steps)

        state, steps = dense.init_training_state(layer_sizes, self.seed), 0
        for epoch in range(self.epochs):
            averaged = weighted_mean(partial(run_epoch, epoch, state, steps))
            state, steps = averaged[:-1].reshape(state.shape).astype(np.float32), round(
                averaged[-1]
            )
        return NetworkRegressor(np.array(layer_sizes), state[0], mean, std)

    def load(self, spark: SparkSession, folder: str) -> NetworkRegressor:
        return self.from_bytes(files.read_bytes(spark, f"{folder}/network.npz"))

    def from_bytes(self, content: bytes) -> NetworkRegressor:
        return NetworkRegressor(**deserialize_arrays(content))

    def _pass(
        self,
        blocks: RDD,
        layer_sizes: Sequence[int],
        start: _TrainingState,
        learn: bool,
    ) -> _TrainingState:
        """Evaluate the parameters in `start` and, if `learn` is set, train one epoch, in a single pass over the data."""
        global_state = start.state
        global_steps = int(start.steps)
        epoch = len(start.errors)
        seed, batch_size = self.seed, self.batch_size

        def process_partition(
            partition_id: int, partition: Iterator[tuple[bool, np.ndarray]]
        ) -> Iterator[np.ndarray]:
            rng = np.random.default_rng([seed, epoch, partition_id])
            state = global_state.copy()
            steps = global_steps
            errors = np.zeros((2, 3))
            for is_validation, rows in partition:
                output = dense.forward(
                    dense.get_layer_views(global_state[0], layer_sizes), rows[:, :-1]
                )[-1]
                residuals = output[:, 0].astype(float) - rows[:, -1]
                errors[int(is_validation)] += (
                    len(rows),
                    residuals @ residuals,
                    np.abs(residuals).sum(),
                )
                if learn and not is_validation:
                    steps = dense.train(
                        state, steps, layer_sizes, rng.permutation(rows), batch_size
                    )
            yield np.concatenate(
                [errors.ravel(), errors[0, 0] * np.append(state, steps)]
            )

        totals = _sum_vectors(blocks.mapPartitionsWithIndex(process_partition))
        errors = totals[:6].reshape(1, 2, 3)
        averaged = totals[6:] / totals[0]
        state = averaged[:-1].reshape(global_state.shape).astype(np.float32)
        return _TrainingState(
            state, round(averaged[-1]), np.concatenate([start.errors, errors])
        )


class _CheckpointStore:
    """Durable checkpoints, one version per epoch. Resuming with different data or hyperparameters raises an error."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        network: Network,
        rows: int,
        centre: np.ndarray,
    ):
        self._spark = spark
        self._versions = Versions(spark, path)
        self._centre = centre
        # Exclude the epoch count from the compatibility check so that a completed run can be extended.
        hyperparameters = asdict(network) | {
            "hidden": list(network.hidden),
            "epochs": None,
        }
        self._training = hyperparameters | {"rows": rows, "columns": len(centre)}

    def record(self, training_state: _TrainingState) -> None:
        draft = self._versions.draft(after=len(training_state.errors) - 1)
        files.create_file(
            self._spark,
            f"{draft.path}/progress.npz",
            serialize_arrays(**training_state._asdict()),
        )
        draft.publish(training=self._training, centre=self._centre.tolist())

    def resume(self, epochs: int) -> _TrainingState | None:
        manifest = self._versions.manifest(min(epochs, self._versions.latest_number()))
        if manifest is None:
            return None
        if manifest["training"] != self._training or not np.allclose(
            manifest["centre"], self._centre
        ):
            raise InvalidDataError(
                f"{self._versions.path} holds the progress of a training on other rows or settings."
            )
        path = f"{self._versions.path}/{manifest['folder']}/progress.npz"
        return _TrainingState(**deserialize_arrays(files.read_bytes(self._spark, path)))


def _compute_scaling_stats(rows: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    count = rows.count()
    if not count:
        raise InvalidDataError("There are no labelled rows to learn from.")
    summary = rows.select(
        Summarizer.metrics("mean", "std").summary(array_to_vector("row"))
    ).first()[0]
    # Round to float32: the low-order digits depend on summation order, and training would amplify the differences.
    mean, std = (
        vector.toArray().astype(np.float32).astype(float)
        for vector in (summary.mean, summary.std)
    )
    return count, mean, _safe_std(std)


def _safe_std(std: np.ndarray) -> np.ndarray:
    """Use a scale of 1 for constant columns, since dividing by their rounding noise would inflate any unseen value."""
    return np.where(std > 1e-6, std, 1.0)


def _to_standardized_blocks(
    rows: DataFrame, centre: np.ndarray, std: np.ndarray
) -> RDD:
    """Standardize the rows once and pack them into matrices that every epoch can reuse without conversion."""

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = ((as_matrix(batch["row"]) - centre) / std).astype(np.float32)
            is_validation = batch["held_out"].to_numpy(zero_copy_only=False)
            buffers = [
                matrix[~is_validation].tobytes(),
                matrix[is_validation].tobytes(),
            ]
            yield pa.RecordBatch.from_pydict(
                {"held_out": [False, True], "rows": buffers}
            )

    def to_matrix(block: Row) -> tuple[bool, np.ndarray]:
        return block.held_out, np.frombuffer(block.rows, np.float32).reshape(
            -1, len(centre)
        )

    return rows.mapInArrow(to_blocks, "held_out BOOLEAN, rows BINARY").rdd.map(
        to_matrix
    )


def _sum_vectors(vectors: RDD) -> np.ndarray:
    return (
        vectors.treeReduce(np.add)
        if vectors.getNumPartitions() > MAX_COLLECTED
        else sum(vectors.collect())
    )


def _build_history_row(epoch: int, errors: np.ndarray, label_std: float) -> tuple:
    counts, metrics = [], []
    for num_rows, squared_error, absolute_error in errors:
        counts.append(int(num_rows))
        unscaled_errors = (squared_error * label_std**2, absolute_error * label_std)
        metrics += [
            float(total / num_rows) if num_rows else None for total in unscaled_errors
        ]
    return epoch, *counts, *metrics
