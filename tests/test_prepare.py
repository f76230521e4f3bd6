"""Tests for imputation, label encoding and the train/test split."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from aircast.errors import InvalidDataError
from aircast.operators import prepare
from aircast.operators.prepare import Preparation
from aircast.plans.features import holdout_split
from aircast.sources.inputs import create_small_dataframe
from tests.support import (
    KEY_COLUMNS,
    sort_by_key,
    run_specification,
    collect_sorted_tuples,
)

SCHEMA = "timestamp BIGINT, aqi INT, whole INT, gappy INT, absent DOUBLE, season STRING"


@pytest.fixture(scope="module")
def rows(spark):
    training_rows = [
        (1, None, 7, 1, None, "winter"),
        (2, 2, 8, 2, None, None),
        (3, 3, 9, None, None, "fall"),
    ]
    return create_small_dataframe(spark, training_rows, SCHEMA)


def test_training_table_is_imputed_and_encoded_with_target_last(rows):
    training_df = prepare.build_training_table(rows, Preparation.fit(rows))
    assert training_df.schema.simpleString() == (
        "struct<timestamp:bigint,whole:int,gappy:double,absent:double,season:int,aqi:int>"
    )
    assert collect_sorted_tuples(training_df) == [
        (1, 7, 1.0, None, 2, None),
        (2, 8, 2.0, None, 0, 2),
        (3, 9, 1.5, None, 1, 3),
    ]


def test_new_rows_use_training_means_and_unseen_labels_get_next_code(spark, rows):
    preparation = Preparation.fit(rows)
    new_df = create_small_dataframe(
        spark, [(4, 1, None, None, 5.0, "spring")], SCHEMA
    ).select(*reversed(rows.columns))
    assert preparation.inputs == ["whole", "gappy", "season"]
    assert new_df.select(preparation.input_array(new_df)).first()[0] == [8.0, 1.5, 3.0]
    with pytest.raises(InvalidDataError, match="lacks the feature columns gappy"):
        preparation.input_array(new_df.drop("gappy"))


def test_distributed_label_encoding_matches_preparation_at_high_cardinality(spark):
    labels_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, NULL, hex(xxhash64(id % 20000))) AS city"
    )
    encoded = sort_by_key(prepare.label_encode(labels_df, ["city"]), ["city"])
    assert len(encoded) == 30_000
    np.testing.assert_array_equal(
        encoded.city_code, np.unique(encoded.city, return_inverse=True)[1]
    )
    assert list(Preparation.fit(labels_df).labels["city"].items()) == sorted(
        encoded.city.value_counts().items()
    )


def test_labels_are_counted_per_column_regardless_of_combined_cardinality(spark):
    grid_df = spark.range(40_000).selectExpr(
        "string(id % 200) AS a", "string(id DIV 200) AS b", "double(id) AS x"
    )
    preparation = Preparation.fit(grid_df)
    assert (
        preparation.labels["a"]
        == preparation.labels["b"]
        == dict.fromkeys(map(str, range(200)), 200)
    )
    assert preparation.means == {"x": 19_999.5}


def test_split_holds_out_about_20_percent_per_station_and_month(spark, small):
    labelled = sort_by_key(
        run_specification(small, "history_observations").dropna(subset="aqi")
    )
    result = sort_by_key(holdout_split(spark, small))
    np.testing.assert_array_equal(
        result[[*KEY_COLUMNS, "aqi"]], labelled[[*KEY_COLUMNS, "aqi"]]
    )
    is_test = result.split == "test"
    assert abs(is_test.sum() - 0.2 * len(result)) <= 2 * len(result) ** 0.5
    for group_keys in (labelled.station_id, labelled.year * 12 + labelled.month):
        for _, group in is_test.groupby(group_keys):
            assert abs(group.sum() - 0.2 * len(group)) <= 3 * len(group) ** 0.5


def test_split_depends_on_seed_not_partitioning_or_row_order(spark):
    df = spark.range(500).selectExpr(
        "id % 3 AS station_id", "id AS timestamp", "1 AS aqi"
    )
    shuffled_df = df.repartition(7).sortWithinPartitions(desc("timestamp"))
    assert collect_sorted_tuples(prepare.holdout_split(df)) == collect_sorted_tuples(
        prepare.holdout_split(shuffled_df)
    )
    assert collect_sorted_tuples(prepare.holdout_split(df)) != collect_sorted_tuples(
        prepare.holdout_split(df, seed=43)
    )
