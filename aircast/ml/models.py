"""The model interface used by jobs, combining a learner's hyperparameters, feature preprocessing and fitted regressor."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, xxhash64

from aircast.columns import OBSERVATION_KEY, TARGET_COL
from aircast.ml.base import INPUTS_COL, LABEL_COL, ROW_KEY_COL, Learner, Regressor
from aircast.ml.neural import Network
from aircast.ml.ridge import Ridge
from aircast.ml.trees import Boosting, Forest
from aircast.operators.prepare import Preparation
from aircast.session import limit_codegen_method_size

# The five candidate learners, in tie-breaking order.
CANDIDATE_LEARNERS: dict[str, Learner] = {
    "random_forest": Forest(trees=100),
    "ridge_regression": Ridge(alpha=1.0),
    "boosted_deep": Boosting(rounds=100, depth=6, rate=0.3),
    "boosted_light": Boosting(
        rounds=100, depth=5, rate=0.1, min_leaf_rows=20, bins=255
    ),
    "neural_network": Network(hidden=(64, 32), epochs=50, batch_size=32),
}

_LEARNER_TYPES = {
    learner_type.__name__: learner_type
    for learner_type in (Forest, Ridge, Boosting, Network)
}


@dataclass(frozen=True)
class Model:
    """The fitted state required for scoring. It is never refitted on the rows being scored."""

    learner: Learner
    preparation: Preparation
    regressor: Regressor

    def score(self, df: DataFrame) -> DataFrame:
        """Add `predicted_aqi` without rounding or clipping. Features are matched by name; other columns are unchanged."""
        return self.regressor.predict(
            df.withColumn(INPUTS_COL, self.preparation.input_array(df))
        ).drop(INPUTS_COL)


def build_candidates(forest_depth: int, forest_bins: int) -> dict[str, Learner]:
    """Return the five candidate learners, using the given depth and bin count for the random forest."""
    return CANDIDATE_LEARNERS | {
        "random_forest": replace(
            CANDIDATE_LEARNERS["random_forest"], depth=forest_depth, bins=forest_bins
        )
    }


def fit_model(
    learner: Learner, train_df: DataFrame, preparation: Preparation | None = None
) -> Model:
    """Fit on the labelled rows of `train_df`, which should be materialized. By default, also fit preprocessing on it."""
    preparation = preparation or Preparation.fit(train_df)
    with limit_codegen_method_size(train_df.sparkSession):
        return Model(
            learner,
            preparation,
            learner.fit(to_training_examples(train_df, preparation)),
        )


def to_training_examples(df: DataFrame, preparation: Preparation) -> DataFrame:
    """Convert the labelled rows to the schema that learners expect: features, label and row key."""
    key_cols = (
        OBSERVATION_KEY if set(OBSERVATION_KEY) <= set(df.columns) else df.columns
    )
    return df.filter(isnotnull(TARGET_COL)).select(
        preparation.input_array(df).alias(INPUTS_COL),
        col(TARGET_COL).cast("double").alias(LABEL_COL),
        xxhash64(*key_cols).alias(ROW_KEY_COL),
    )


def serialize_learner(learner: Learner) -> dict:
    """Serialize a learner's type and hyperparameters to a dict of plain values."""
    return {"kind": type(learner).__name__, "settings": asdict(learner)}


def deserialize_learner(config: dict) -> Learner:
    """Reconstruct a learner from the output of `serialize_learner`."""
    return _LEARNER_TYPES[config["kind"]](**config["settings"])
