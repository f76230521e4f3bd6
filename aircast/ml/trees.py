"""Random forest and gradient boosting candidates, trained on all rows from histograms aggregated by Spark."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, sqrt

from aircast.columns import PREDICTION_COL
from aircast.functions.randomness import SEED
from aircast.ml import growing, station_trees
from aircast.ml.base import (
    INPUTS_COL,
    LABEL_COL,
    ROW_KEY_COL,
    Examples,
    ShardAggregator,
    Regressor,
    as_matrix,
    serialize_arrays,
    deserialize_arrays,
)
from aircast.ml.binning import fit_station_bins, fit_global_bins
from aircast.ml.station_trees import ArrayTrees
from aircast.sources import files
from aircast.sources.scratch import get_scratch_folder

FOREST_DEPTH = 12
FOREST_BINS = 128

_GLOBAL_GROUP_ID = 0


@dataclass(frozen=True)
class TreeRegressor:
    """Predicts the sum of its trees divided by `voters`. `gains` holds each feature's reduction in squared error."""

    trees: ArrayTrees
    gains: np.ndarray
    voters: int = 1

    def predict(self, df: DataFrame) -> DataFrame:
        @arrow_udf("double")
        def predict_udf(features: pa.Array) -> pa.Array:
            return pa.array(self.trees.predict_array(as_matrix(features)) / self.voters)

        return df.withColumn(PREDICTION_COL, predict_udf(INPUTS_COL))

    def importances(self) -> list[float]:
        """Return each feature's importance as its share of the total reduction in squared error."""
        return (self.gains / (self.gains.sum() or 1)).tolist()

    def errors_by_round(self, examples: DataFrame) -> list[float]:
        """Compute the RMSE of a boosted model after each round, in a single pass over the data."""
        num_rounds = len(self.trees.roots)

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(num_rounds)
            squared_errors = np.zeros(num_rounds)
            for batch in batches:
                residuals = batch[LABEL_COL].to_numpy()
                counts += len(residuals)
                for index, output in enumerate(
                    self.trees.outputs(as_matrix(batch[INPUTS_COL]))
                ):
                    residuals = residuals - output
                    squared_errors[index] += np.square(residuals).sum()
            yield pa.RecordBatch.from_pydict(
                {
                    "round": np.arange(num_rounds),
                    "rows": counts,
                    "squares": squared_errors,
                }
            )

        totals_df = examples.mapInArrow(
            sum_squared_errors, "round BIGINT, rows DOUBLE, squares DOUBLE"
        ).filter("rows > 0")
        rmse_by_round = dict(
            totals_df.groupBy("round")
            .agg(sqrt(F.sum("squares") / F.sum("rows")))
            .collect()
        )
        return [rmse_by_round.get(index, np.nan) for index in range(num_rounds)]

    def save(self, spark: SparkSession, folder: str) -> None:
        files.create_file(
            spark,
            f"{folder}/trees.npz",
            serialize_arrays(gains=self.gains, voters=self.voters, **vars(self.trees)),
        )


@dataclass(frozen=True)
class MLlibRegressor:
    """Wraps an MLlib tree ensemble, for backward compatibility with models registered by earlier releases."""

    ensemble: RandomForestRegressionModel | GBTRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        features_col = self.ensemble.getFeaturesCol()
        return self.ensemble.transform(
            df.withColumn(features_col, array_to_vector(INPUTS_COL))
        ).drop(features_col)

    def importances(self) -> list[float]:
        """Return each feature's importance as its share of the total reduction in squared error."""
        return self.ensemble.featureImportances.toArray().tolist()

    def save(self, spark: SparkSession, folder: str) -> None:
        self.ensemble.write().session(spark).save(f"{folder}/trees")


@dataclass(frozen=True)
class Forest:
    """A random forest trained on bootstrap samples, with all features considered at each split."""

    trees: int = 100
    depth: int = FOREST_DEPTH
    bins: int = FOREST_BINS
    seed: int = SEED

    def fit(self, examples: DataFrame) -> TreeRegressor:
        shards = _TableShards(examples)
        forests = growing.bag(
            shards,
            {_GLOBAL_GROUP_ID: fit_global_bins(shards, self.bins)},
            self.trees,
            self.depth,
            self.seed,
        )
        return TreeRegressor(*forests[_GLOBAL_GROUP_ID], voters=self.trees)

    def fit_spread_stations(
        self, spark: SparkSession, shards: RDD
    ) -> dict[int, ArrayTrees]:
        """Fit the same per-station models as `fit_station`, from an RDD of (station, examples shard) pairs."""
        forests = growing.bag(
            shards,
            fit_station_bins(shards, self.bins),
            self.trees,
            self.depth,
            self.seed,
        )
        return {
            station: replace(trees, values=trees.values / self.trees)
            for station, (trees, _) in forests.items()
        }

    def fit_station(self, aggregator: ShardAggregator, rows: Examples) -> ArrayTrees:
        return station_trees.bag(
            aggregator, rows, self.trees, self.depth, self.bins, self.seed
        )

    def load(self, spark: SparkSession, folder: str) -> Regressor:
        return _load_regressor(spark, folder, RandomForestRegressionModel)

    def from_bytes(self, content: bytes) -> ArrayTrees:
        return ArrayTrees(**deserialize_arrays(content))


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with squared error loss. The learning rate `rate` applies to each round after the first."""

    depth: int
    rate: float
    rounds: int = 100
    min_leaf_rows: int = 1
    bins: int = 32
    seed: int = SEED

    def fit(self, examples: DataFrame) -> TreeRegressor:
        get_scratch_folder(examples.sparkSession)
        shards = _TableShards(examples)
        learning_rates = [1.0] + [self.rate] * (self.rounds - 1)
        binnings = {_GLOBAL_GROUP_ID: fit_global_bins(shards, self.bins)}
        return TreeRegressor(
            *growing.fit_boosted_trees(
                shards, binnings, learning_rates, self.depth, self.min_leaf_rows
            )[_GLOBAL_GROUP_ID]
        )

    def fit_spread_stations(
        self, spark: SparkSession, shards: RDD
    ) -> dict[int, ArrayTrees]:
        """Fit the same per-station models as `fit_station`, from an RDD of (station, examples shard) pairs."""
        get_scratch_folder(spark)
        binnings = fit_station_bins(shards, self.bins)
        learning_rates = [self.rate] * self.rounds
        models = growing.fit_boosted_trees(
            shards, binnings, learning_rates, self.depth, self.min_leaf_rows
        )
        return {station: model.trees for station, model in models.items()}

    def fit_station(self, aggregator: ShardAggregator, rows: Examples) -> ArrayTrees:
        return station_trees.boost(
            aggregator,
            rows,
            self.rounds,
            self.depth,
            self.bins,
            self.rate,
            self.min_leaf_rows,
        )

    def load(self, spark: SparkSession, folder: str) -> Regressor:
        return _load_regressor(spark, folder, GBTRegressionModel)

    def from_bytes(self, content: bytes) -> ArrayTrees:
        return ArrayTrees(**deserialize_arrays(content))


def _load_regressor(
    spark: SparkSession, folder: str, mllib_model_cls: type
) -> Regressor:
    if not files.exists(spark, f"{folder}/trees.npz"):
        return MLlibRegressor(
            mllib_model_cls.read().session(spark).load(f"{folder}/trees")
        )
    arrays = deserialize_arrays(files.read_bytes(spark, f"{folder}/trees.npz"))
    gains = arrays.pop("gains")
    voters = int(arrays.pop("voters"))
    return TreeRegressor(ArrayTrees(**arrays), gains, voters)


class _TableShards:
    """Exposes a DataFrame's examples as a single group through an RDD-like interface.

    Partitions are reduced directly from Arrow batches, so only counts and bins are passed downstream.
    """

    def __init__(self, examples: DataFrame):
        self.context = examples.sparkSession.sparkContext
        self._examples = examples

    def mapPartitions(
        self, func: Callable[[Iterator[tuple[int, Examples]]], Iterable], /
    ) -> RDD:
        def to_shard(batch: pa.RecordBatch) -> tuple[int, Examples]:
            return _GLOBAL_GROUP_ID, Examples(
                as_matrix(batch[INPUTS_COL]),
                batch[LABEL_COL].to_numpy(),
                batch[ROW_KEY_COL].to_numpy(),
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for item in func(map(to_shard, batches)):
                yield pa.RecordBatch.from_pydict({"item": [cloudpickle.dumps(item)]})

        return self._examples.mapInArrow(process_partition, "item BINARY").rdd.map(
            lambda row: cloudpickle.loads(row.item)
        )
