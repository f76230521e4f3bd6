"""Exact single-pass ridge regression, fitted on a whole DataFrame or per group.

The features are unscaled and some are collinear, so the normal equations would lose half the significant digits.
Instead, each task reduces its rows [1, features, label] to the R factor of their QR decomposition. Factors are merged
by stacking them and decomposing again (TSQR; Demmel, Grigori, Hoemmen and Langou, 2012), so only factors are shuffled,
and a factor never has more rows than columns.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from aircast.columns import PREDICTION_COL
from aircast.errors import InvalidDataError
from aircast.ml.base import (
    INPUTS_COL,
    LABEL_COL,
    Examples,
    ShardAggregator,
    as_matrix,
    serialize_arrays,
    deserialize_arrays,
)
from aircast.sources import files

# Number of buckets in which each group's factors are pre-aggregated before the final merge.
MERGE_BUCKETS = 64

_GroupMatrices = Iterator[tuple[int, np.ndarray]]


@dataclass(frozen=True)
class LinearRegressor:
    """A fitted linear model with an intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray

    def predict(self, df: DataFrame) -> DataFrame:
        terms = (
            f"{INPUTS_COL}[{index}] * {weight!r}D"
            for index, weight in enumerate(self.weights.tolist())
        )
        return df.withColumn(
            PREDICTION_COL, expr(" + ".join([f"{float(self.intercept)!r}D", *terms]))
        )

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.weights

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create_file(
            spark, f"{folder}/weights.npz", serialize_arrays(**vars(self))
        )


@dataclass(frozen=True)
class Ridge:
    """Least-squares regression with an L2 penalty of strength `alpha`. The intercept is not penalized."""

    alpha: float = 1.0

    def fit(self, examples: DataFrame) -> LinearRegressor:
        buckets = _compute_bucket_factors(
            examples.select(lit(0).cast("bigint").alias("group"), INPUTS_COL, LABEL_COL)
        ).collect()
        if not buckets:
            raise InvalidDataError("There are no labelled rows to learn from.")
        return self.solve(
            merge_factors(deserialize_factor(bucket.factor) for bucket in buckets)
        )

    def fit_groups(self, examples: DataFrame, group_col: str) -> DataFrame:
        """Fit one model per value of the integer column `group_col`, returning its `intercept` and `weights`."""

        def solve_group(factor: np.ndarray) -> dict:
            model = self.solve(factor)
            return {"intercept": model.intercept, "weights": model.weights}

        return _aggregate_by_group(
            examples, group_col, solve_group, "intercept DOUBLE, weights ARRAY<DOUBLE>"
        )

    def fit_station(
        self, aggregator: ShardAggregator, rows: Examples
    ) -> LinearRegressor:
        return self.solve(
            aggregator(
                lambda: merge_factors([_build_augmented_matrix(rows.x, rows.y)]),
                merge="factor",
            )
        )

    def solve(self, factor: np.ndarray) -> LinearRegressor:
        """Solve for the model from an R factor, whose first row encodes the column means and the rest the scatter."""
        means = factor[0, 1:] / factor[0, 0]
        centered = factor[1:, 1:]
        penalty = np.sqrt(self.alpha) * np.eye(len(means) - 1, len(means))
        system = np.vstack([centered, penalty])
        weights = np.linalg.lstsq(system[:, :-1], system[:, -1])[0]
        return LinearRegressor(float(means[-1] - means[:-1] @ weights), weights)

    def load(self, spark: SparkSession, folder: str) -> LinearRegressor:
        return self.from_bytes(files.read_bytes(spark, f"{folder}/weights.npz"))

    def from_bytes(self, content: bytes) -> LinearRegressor:
        return LinearRegressor(**deserialize_arrays(content))


def linear_prediction_expr(num_features: int) -> Column:
    """Build the prediction expression for rows that are already joined to their group's `intercept` and `weights`."""
    return expr(
        " + ".join(
            [
                "intercept",
                *(
                    f"{INPUTS_COL}[{index}] * weights[{index}]"
                    for index in range(num_features)
                ),
            ]
        )
    )


def compute_group_factors(examples: DataFrame, group_col: str) -> DataFrame:
    """Compute one R `factor` per value of the integer column `group_col`, for fitting on any union of groups."""
    return _aggregate_by_group(examples, group_col, _serialize_factor, "factor BINARY")


def deserialize_factor(content: bytes) -> np.ndarray:
    """Deserialize a value of the `factor` column into a matrix."""
    return deserialize_arrays(content)["factor"]


def merge_factors(matrices: Iterable[np.ndarray]) -> np.ndarray:
    """Merge R factors or raw row matrices into a single R factor, consuming one matrix at a time."""
    return reduce(
        lambda acc, matrix: [np.linalg.qr(np.vstack([*acc, matrix]), mode="r")],
        matrices,
        [],
    )[0]


def _aggregate_by_group(
    examples: DataFrame,
    group_col: str,
    finalize: Callable[[np.ndarray], dict],
    schema: str,
) -> DataFrame:
    sorted_df = examples.select(
        col(group_col).cast("bigint").alias("group"), INPUTS_COL, LABEL_COL
    ).sortWithinPartitions("group")
    factors_df = (
        _compute_bucket_factors(sorted_df)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    return _merge_partition_groups(
        factors_df, _iter_stored_factors, finalize, schema
    ).withColumnRenamed("group", group_col)


def _compute_bucket_factors(df: DataFrame) -> DataFrame:
    factors_df = _merge_partition_groups(
        df, _iter_raw_matrices, _serialize_factor, "factor BINARY"
    )
    bucketed_df = factors_df.withColumn(
        "lane", spark_partition_id() % MERGE_BUCKETS
    ).repartition("group", "lane")
    return _merge_partition_groups(
        bucketed_df.sortWithinPartitions("group"),
        _iter_stored_factors,
        _serialize_factor,
        "factor BINARY",
    )


def _merge_partition_groups(
    df: DataFrame,
    iter_matrices: Callable[[pa.RecordBatch], _GroupMatrices],
    finalize: Callable[[np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Merge each group's consecutive rows within a partition. A task keeps only one batch and one factor in memory."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, pairs in groupby(
            (pair for batch in batches for pair in iter_matrices(batch)),
            key=itemgetter(0),
        ):
            yield pa.RecordBatch.from_pylist(
                [{"group": group, **finalize(merge_factors(map(itemgetter(1), pairs)))}]
            )

    return df.mapInArrow(merge_partition, f"group BIGINT, {schema}")


def _iter_raw_matrices(batch: pa.RecordBatch) -> _GroupMatrices:
    groups = batch["group"].to_numpy()
    matrix = _build_augmented_matrix(
        as_matrix(batch[INPUTS_COL]), batch[LABEL_COL].to_numpy()
    )
    for start, end in pairwise(
        [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
    ):
        yield int(groups[start]), matrix[start:end]


def _iter_stored_factors(batch: pa.RecordBatch) -> _GroupMatrices:
    return zip(
        batch["group"].to_pylist(),
        (deserialize_factor(factor.as_py()) for factor in batch["factor"]),
    )


def _serialize_factor(factor: np.ndarray) -> dict:
    return {"factor": serialize_arrays(factor=factor)}


def _build_augmented_matrix(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(y)), x, y])
