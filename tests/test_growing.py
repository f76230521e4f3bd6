"""Tests for distributed tree training on partitioned data."""

import pickle
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor

from aircast.errors import InvalidDataError
from aircast.ml import growing, station_trees
from aircast.ml.base import Examples
from aircast.ml.binning import fit_global_bins
from aircast.ml.trees import Forest


def random_examples_df(spark, num_rows: int, num_features: int):
    features_sql = ", ".join(
        f"sin(id * {index + 1}.5)" for index in range(num_features)
    )
    columns = [
        f"array({features_sql}) AS _inputs",
        "double(1 + pmod(hash(id), 5)) AS _label",
        "xxhash64(id) AS _row_key",
    ]
    return spark.range(num_rows, numPartitions=2).selectExpr(*columns)


def station(seed: int, num_rows: int) -> Examples:
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=(num_rows, 3)), np.full(num_rows, 2024.0)])
    return Examples(
        x,
        np.rint(3 + x[:, 0] + rng.normal(size=num_rows)),
        rng.integers(-(2**63), 2**63, num_rows),
    )


def test_forest_runs_one_job_per_level_regardless_of_node_count(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "forest")
    try:
        Forest(trees=100, depth=5).fit(random_examples_df(spark, 400, 54))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) == 1 + 5


def test_binning_is_robust_to_outliers_and_separates_rare_values(spark):
    x = np.column_stack([np.append(np.arange(999.0), 1e12), np.arange(1000) == 5])
    examples = Examples(x, np.ones(1000), np.arange(1000))
    binning = fit_global_bins(spark.sparkContext.parallelize([(0, examples)] * 2, 2), 4)
    assert binning[:2] == (2000, 1)
    np.testing.assert_array_equal(
        binning.edges, [[249.5, 499.5, 749.5, np.inf], [0.5, np.inf, np.inf, np.inf]]
    )


def test_forest_fit_raises_without_labelled_rows(spark):
    with pytest.raises(InvalidDataError, match="no labelled rows"):
        Forest().fit(random_examples_df(spark, 0, 2))


def test_forest_loads_model_saved_in_mllib_format(spark, tmp_path):
    examples_df = random_examples_df(spark, 20, 2)
    vectors_df = examples_df.withColumn("_vector", array_to_vector("_inputs"))
    column_params = {
        "featuresCol": "_vector",
        "labelCol": "_label",
        "predictionCol": "predicted_aqi",
    }
    mllib_model = RandomForestRegressor(numTrees=2, maxDepth=1, **column_params).fit(
        vectors_df
    )
    mllib_model.save(f"{tmp_path}/trees")
    loaded_model = Forest().load(spark, str(tmp_path))
    assert (
        loaded_model.predict(examples_df).collect()
        == mllib_model.transform(vectors_df).drop("_vector").collect()
    )


def random_binned_block(
    num_rows: int, num_features: int = 6, num_bins: int = 16
) -> growing._Block:
    rng = np.random.default_rng(5)
    binned_features = rng.integers(
        num_bins, size=(num_features, num_rows), dtype=np.uint8
    )
    labels = np.rint(
        binned_features[0] / 2
        + 3 * (binned_features[1] == 0)
        + rng.normal(size=num_rows)
    )
    return growing._Block(
        0, binned_features, labels, rng.integers(-(2**63), 2**63, num_rows)
    )


def reference_histograms(
    block: growing._Block, weights: np.ndarray, num_bins: int = 16
) -> list[np.ndarray]:
    weighted_targets = weights * block.targets
    return [
        np.bincount(feature, weights, num_bins)
        + 1j * np.bincount(feature, weighted_targets, num_bins)
        for feature in block.bins
    ]


def two_splits(second: int) -> growing._Tree:
    """Build a tree whose root splits feature 0 after bin 7 and whose right child splits feature 1 after bin `second`."""
    splits = np.array([7, 15, 16 + second, 15, 15])
    left_children = np.array([1, 1, 3, 3, 4])
    return growing._Tree(
        splits, left_children, np.arange(5.0), np.zeros(5), np.array([3])
    )


def test_trees_with_common_splits_share_row_routing_but_not_bootstrap_samples():
    block = random_binned_block(50_000)
    split_bins = [6, 6, 7, 0]
    multipliers = station_trees.bootstrap_multipliers(4, 1)
    trees = dict(enumerate(map(two_splits, split_bins)))
    routing_tables = {
        index: growing._build_routing_table(tree, tree.measured)
        for index, tree in trees.items()
    }
    node_groups = [
        nodes
        for _, nodes in growing._iter_node_rows(routing_tables, (6, 16), block.bins)
    ]
    assert node_groups == [[(0, 0), (1, 0)], [(2, 0)], [(3, 0)]]

    fake_broadcast = SimpleNamespace(
        value={index: (0, multipliers[index], tree) for index, tree in trees.items()}
    )
    histograms_by_tree = dict(
        growing._compute_forest_histograms(fake_broadcast, (6, 16), block)
    )
    for index, split_bin in enumerate(split_bins):
        histograms, (_, [batch]) = (
            np.zeros((1, 6, 16), complex),
            histograms_by_tree[index],
        )
        growing._add_sparse_histograms(histograms, *batch)
        sample_weights = station_trees.bootstrap_counts(block.keys, multipliers[index])
        node_mask = (block.bins[0] > 7) & (block.bins[1] <= split_bin)
        np.testing.assert_array_equal(
            histograms[0], reference_histograms(block, sample_weights * node_mask)
        )


def test_forest_does_not_require_package_on_executors(spark, broadcasts):
    Forest(trees=2, depth=2).fit(random_examples_df(spark, 50, 2))
    assert broadcasts and not any(b"aircast" in value for value in broadcasts)


def test_only_counts_and_bins_are_converted_to_rdd(spark, monkeypatch):
    columns = [
        "array_repeat(double(id % 9), 54) AS _inputs",
        "double(id % 5) AS _label",
        "xxhash64(id) AS _row_key",
    ]
    examples_df = spark.range(5000, numPartitions=1).selectExpr(*columns)
    converted_sizes = []
    original_rdd = type(examples_df).rdd.func

    def spy_rdd(df) -> RDD:
        converted_sizes.append(df.toArrow().nbytes)
        return original_rdd(df)

    monkeypatch.setattr(type(examples_df), "rdd", property(spy_rdd))
    Forest(trees=1, depth=1).fit(examples_df)
    assert 0 < sum(converted_sizes) < 5000 * 54 * 2


def measure_peak_memory(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_splitting_wide_level_does_not_copy_histograms():
    histograms = np.zeros((512, 4, 128), complex)
    num_nodes = 2047
    histograms[:, :, :2] = [1 + 1j, 1 + 5j]
    parent_histograms = 2 * histograms
    zeros = np.zeros(num_nodes)
    result = []
    tree = growing._Tree(
        np.full(num_nodes, 127),
        np.arange(num_nodes),
        zeros,
        zeros,
        np.arange(1023, num_nodes, 2),
    )
    assert (
        measure_peak_memory(
            lambda: result.extend(
                growing._grow_level(tree, histograms, parent_histograms, 1)
            )
        )
        < histograms.nbytes
    )
    np.testing.assert_array_equal(result[0].values[num_nodes:], [1, 5] * 1024)


def test_ensemble_predicts_with_trees_of_different_depths():
    unbalanced_tree = two_splits(3)[:3]
    single_leaf_tree = (np.array([15]), np.array([0]), np.array([10.0]))
    ensemble = station_trees.ensemble(
        np.tile(np.append(np.arange(15.0), np.inf), (2, 1)),
        [unbalanced_tree, single_leaf_tree, unbalanced_tree],
    )
    x = np.array([[7, 9], [8, 3], [8, 4], [np.inf, np.inf], [np.nan, 9]])
    assert ensemble.depths().tolist() == [2, 0, 2]
    assert ensemble.predict_array(x).tolist() == [12, 16, 18, 18, 12]
    assert ensemble.predict_array(x[:0]).tolist() == []


def test_boosting_task_returns_sparse_histograms():
    block, shape = random_binned_block(1000), (6, 255)
    block = block._replace(targets=block.targets - 4.25)
    task_output = growing._compute_partition_histograms(
        {0: growing._root(shape)}, shape, [block, block._replace(group=1), block]
    )
    [histograms] = growing._sum_histograms(shape, task_output * 2).values()
    np.testing.assert_array_equal(
        histograms[0], reference_histograms(block, np.full(1000, 4), 255)
    )
    assert len(pickle.dumps(task_output)) < histograms.nbytes / 10


def test_bootstrap_counts_use_lookup_table_and_are_exact_at_cdf_boundaries(monkeypatch):
    cdf = station_trees._POISSON_CDF
    original_counts = station_trees._poisson_counts
    fallback_sizes = []
    boundary_draws = np.array(
        [
            (int(threshold * 2**53) + offset) << 11
            for threshold in cdf
            for offset in (-1, 0, 1)
        ],
        np.uint64,
    )
    draws = np.append(
        boundary_draws,
        np.random.default_rng(2).integers(2**64, size=100_000, dtype=np.uint64),
    )
    expected = sum((draws >> 11) / 2**53 > threshold for threshold in cdf)
    np.testing.assert_array_equal(
        station_trees.bootstrap_counts(draws.view(np.int64), np.uint64(1)), expected
    )
    monkeypatch.setattr(
        station_trees,
        "_poisson_counts",
        lambda values: fallback_sizes.append(len(values)) or original_counts(values),
    )
    station_trees.bootstrap_counts(draws.view(np.int64), np.uint64(1))
    assert sum(fallback_sizes) < len(draws) / 100


def test_boosting_materializes_only_row_indices_needed_for_histograms():
    block = random_binned_block(200_000)
    histograms = {}
    assert (
        measure_peak_memory(
            lambda: histograms.update(
                growing._compute_residual_histograms({0: two_splits(0)}, (6, 16), block)
            )
        )
        < 2_000_000
    )
    np.testing.assert_array_equal(
        histograms[0][0],
        reference_histograms(block, (block.bins[0] > 7) & (block.bins[1] == 0)),
    )


def test_boosting_uses_joint_histogram_for_large_nodes(monkeypatch):
    block = random_binned_block(20_000)
    features_per_pass = []
    original_histogram = growing._joint_histogram
    monkeypatch.setattr(
        growing,
        "_joint_histogram",
        lambda *args: features_per_pass.append(len(args[1]))
        or original_histogram(*args),
    )
    histograms = growing._compute_residual_histograms(
        {0: growing._root((6, 16))}, (6, 16), block
    )
    assert features_per_pass == [2]
    np.testing.assert_array_equal(
        histograms[0][0], reference_histograms(block, np.ones(20_000))
    )
