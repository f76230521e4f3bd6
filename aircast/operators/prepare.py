"""Model input preprocessing: feature selection, imputation, label encoding and train/test splitting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    posexplode_outer,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)
from pyspark.sql.types import NumericType

from aircast.columns import OBSERVATION_KEY, TARGET_COL
from aircast.errors import InvalidDataError
from aircast.functions.randomness import SEED, hash_uniform
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize

UNKNOWN_LABEL = "Unknown"
TEST_FRACTION = 0.2

# Significant digits kept in a mean. The rest depend on summation order and would make models differ across clusters.
_MEAN_DIGITS = 12


def select_feature_columns(
    df: DataFrame, target: str = TARGET_COL, exclude: Sequence[str] = OBSERVATION_KEY
) -> list[str]:
    """Return all column names except the target and `exclude`, which defaults to the key columns."""
    return [name for name in df.columns if name != target and name not in exclude]


def select_by_type(
    df: DataFrame, columns: Sequence[str], numeric: bool = True
) -> list[str]:
    """Return the names of the numeric `columns`, or of the non-numeric ones if `numeric` is False."""
    return [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, NumericType) == numeric
    ]


def impute_unknown(column: str) -> Column:
    """Cast a column to string and replace nulls with 'Unknown'."""
    return coalesce(col(column).cast("string"), lit(UNKNOWN_LABEL))


def label_index(column: str, labels: Column) -> Column:
    """Return a label's 0-based index in the `labels` array. Unseen labels get the next unused index."""
    return pmod(
        array_position(labels, impute_unknown(column)) - 1, array_size(labels) + 1
    ).cast("int")


@dataclass(frozen=True)
class Preparation:
    """Imputation and encoding state fitted on the training data, so that scoring applies the same preprocessing.

    `means` and `gaps` hold each numeric feature's mean and null count. `labels` maps each categorical feature to
    its labels and their row counts, ordered by label code.
    """

    features: list[str]
    means: dict[str, float | None]
    gaps: dict[str, int]
    labels: dict[str, dict[str, int]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] | None = None) -> "Preparation":
        """Compute means, null counts and label counts in a single pass over `df`."""
        features = list(features or select_feature_columns(df))
        numeric_columns = select_by_type(df, features)
        categorical_columns = select_by_type(df, features, numeric=False)
        agg_exprs = [
            "count(*)",
            *(
                f"{func}(double(`{name}`))"
                for name in numeric_columns
                for func in ("count", "sum")
            ),
        ]
        label_array = array(
            lit(None).cast("string"), *map(impute_unknown, categorical_columns)
        )
        combinations = df.groupBy(label_array.alias("labels")).agg(
            *(
                expr(agg_expr).alias(f"tally_{index}")
                for index, agg_expr in enumerate(agg_exprs)
            )
        )
        # Position 0 holds the grand totals; every other position holds the labels of one categorical column.
        totals = expr(
            f"array({', '.join(f'double(sum(tally_{index}))' for index in range(len(agg_exprs)))})"
        )
        by_label = combinations.select(
            "*", posexplode_outer("labels").alias("position", "label")
        )
        groups = (
            by_label.groupBy("position", "label").agg(totals.alias("totals")).collect()
        )
        total_row, *label_rows = sorted(groups, key=lambda group: group[:2]) or [
            (0, None, [0] * len(agg_exprs))
        ]

        row_count = total_row[2][0]
        counts = total_row[2][1::2]
        sums = total_row[2][2::2]
        means = {}
        null_counts = {}
        labels = {name: {} for name in categorical_columns}
        for name, non_null_count, total in zip(numeric_columns, counts, sums):
            means[name] = (
                float(f"{total / non_null_count:.{_MEAN_DIGITS}g}")
                if non_null_count
                else None
            )
            null_counts[name] = int(row_count - non_null_count)
        for position, label, (count, *_) in label_rows:
            labels[categorical_columns[position - 1]][label] = int(count)
        return cls(features, means, null_counts, labels)

    @property
    def inputs(self) -> list[str]:
        """The model's input features, excluding numeric features that were entirely null in training."""
        return [
            name
            for name in self.features
            if name in self.labels or self.means[name] is not None
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute and encode the feature columns. Integer columns that had no nulls in training keep their type."""
        dtypes = dict(df.dtypes)
        to_transform = [
            name
            for name in self.inputs
            if self.gaps.get(name, 1) or dtypes.get(name) not in ("int", "bigint")
        ]
        return df.withColumns(dict(zip(to_transform, self._prepared(df, to_transform))))

    def input_array(self, df: DataFrame) -> Column:
        """Assemble the imputed and encoded `inputs` of `df` into a single array of doubles."""
        return array(*self._prepared(df, self.inputs)).cast("array<double>")

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per mean, with its null count, and one row per label, with its code and row count."""
        rows = [
            (name, "mean", mean, self.gaps[name]) for name, mean in self.means.items()
        ]
        for name, labels in self.labels.items():
            rows += [
                (name, label, float(code), count)
                for code, (label, count) in enumerate(labels.items())
            ]
        return create_small_dataframe(
            spark, rows, "feature STRING, entry STRING, value DOUBLE, row_count BIGINT"
        )

    def _prepared(self, df: DataFrame, columns: Sequence[str]) -> list[Column]:
        missing_columns = [name for name in columns if name not in df.columns]
        if missing_columns:
            raise InvalidDataError(
                f"The table lacks the feature columns {', '.join(missing_columns)}."
            )
        unencoded_columns = select_by_type(
            df, [name for name in columns if name in self.labels], numeric=False
        )

        def prepare_column(name: str) -> Column:
            if name in unencoded_columns:
                return label_index(
                    name, lit(list(self.labels[name])).cast("array<string>")
                )
            if name in self.labels:
                return col(name)
            return expr(f"coalesce(double(`{name}`), double('{self.means[name]!r}'))")

        return [prepare_column(name) for name in columns]


def build_training_table(
    features: DataFrame, preparation: Preparation, target: str = TARGET_COL
) -> DataFrame:
    """Build the all-numeric training table: identifiers, prepared features, then the target, which is never imputed."""
    return preparation.apply(features).select(
        *(name for name in features.columns if name != target), target
    )


def impute_mean(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Impute nulls with the column's group mean. Use only when groups are guaranteed to be small."""
    over_clause = f"OVER (PARTITION BY {', '.join(partition_by)})"
    return df.withColumns(
        {name: expr(f"coalesce({name}, avg({name}) {over_clause})") for name in columns}
    )


def label_encode_by_group(
    df: DataFrame, columns: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Replace labels with their sorted index within each group. Use only when groups are guaranteed to be small."""
    window_spec = Window.partitionBy(*partition_by)
    return df.withColumns(
        {
            name: label_index(
                name, sort_array(collect_set(impute_unknown(name)).over(window_spec))
            )
            for name in columns
        }
    )


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with 'Unknown' and add `<column>_code`, the label's 0-based index in code point order.

    Cardinality may be as high as the row count, so labels are range-partitioned and each partition numbers its own
    labels from a cumulative offset. The partitions are materialized so that task retries cannot change their bounds.
    """
    imputed = df.withColumns({name: impute_unknown(name) for name in columns})
    distinct_labels = imputed.select(
        posexplode(array(*columns)).alias("position", "label")
    ).distinct()
    partitioned = materialize(
        distinct_labels.repartitionByRange("position", "label").withColumn(
            "block", spark_partition_id()
        )
    )
    offsets = (
        partitioned.groupBy("position", "block")
        .count()
        .withColumn(
            "offset",
            F.sum("count").over(Window.partitionBy("position").orderBy("block"))
            - col("count"),
        )
    )
    local_index = (
        row_number().over(Window.partitionBy("position", "block").orderBy("label")) - 1
    )
    codes = partitioned.join(offsets, ["position", "block"]).withColumn(
        "code", (col("offset") + local_index).cast("int")
    )
    encoded = imputed
    for position, name in enumerate(columns):
        column_codes = codes.filter(col("position") == position).selectExpr(
            f"label AS {name}", f"code AS {name}_code"
        )
        encoded = encoded.join(column_codes, name)
    return encoded.select(*df.columns, *(f"{name}_code" for name in columns))


def holdout_split(
    df: DataFrame,
    keys: Sequence[str] = OBSERVATION_KEY,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Drop rows with a null target and add `split` ('train' or 'test'), determined only by the row's key and the seed."""
    split = when(hash_uniform(keys, "holdout", seed) < test_share, "test").otherwise(
        "train"
    )
    return df.filter(isnotnull(TARGET_COL)).withColumn("split", split)
