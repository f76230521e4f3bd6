"""Tests for cover trees and exact top-k search."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from aircast.errors import InvalidDataError
from aircast.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from aircast.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from aircast.llm.search import quantize, search_top_k
from tests.llm.support import bag, run_corpus_sql, table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), i)
            for i, vector in candidates
            if i != query_id
        ]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(sorted(scored)[:k], 1)
        )


def test_cover_tree_satisfies_covering_and_separation_invariants():
    points = np.random.default_rng(0).integers(-500, 500, (2000, 3))
    tree = CoverTree(points, leaf_size=1)
    queue = [tree.root]
    assert sorted(tree.order) == list(range(2000))
    for node in queue:
        assert (
            np.linalg.norm(
                points[tree.order[node.start : node.stop]] - node.centre, axis=1
            ).max()
            <= node.radius
        )
        for child, sibling in combinations(node.children, 2):
            assert np.linalg.norm(child.centre - sibling.centre) > max(
                node.radius / BASE, child.radius, sibling.radius
            )
        queue += node.children


@pytest.mark.parametrize(
    "dimensions, spread", [(2, 1000), (3, 3), (40, 1000), (4, 2**29)]
)
def test_dual_tree_search_is_exact_with_ties_and_large_scores(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-spread, spread, (1500, dimensions))
    ids = rng.permutation(1500)
    result = DualTreeSearch(vectors[:200], ids[:200], vectors, ids, k=5)
    scores = np.where(
        np.eye(200, 1500, dtype=bool), -(2**62), vectors[:200] @ vectors.T
    )
    top_indices = np.lexsort((np.broadcast_to(ids, scores.shape), -scores))[:, :5]
    assert (result.ids == ids[top_indices]).all() and (
        result.scores == np.take_along_axis(scores, top_indices, 1)
    ).all()


def test_prunes_most_pairs_on_clustered_data():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-999, 999, (20, 64))[
        rng.integers(20, size=4000)
    ] + rng.integers(-30, 30, (4000, 64))
    assert (
        DualTreeSearch(
            vectors[:400], np.arange(400), vectors, np.arange(4000), k=10
        ).scored_pairs
        < 0.15 * 400 * 4000
    )


def test_raises_on_score_overflow():
    with pytest.raises(InvalidDataError):
        DualTreeSearch(
            np.array([[2**40]]), np.array([0]), np.array([[2**40]]), np.array([1]), k=1
        )


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_handles_edge_case_vectors_at_any_block_size(spark, block_rows):
    valid_rows = list(
        enumerate(
            np.random.default_rng(2).normal(size=(150, 5)).astype(np.float32).tolist()
        )
    )
    valid_rows += [(vec_id, [0.5] * 5) for vec_id in range(150, 250)]
    valid_rows += [
        valid_rows[5],
        (255, []),
        (260, [0.0] * 5),
        (265, [2.0]),
        (270, [0.25] * 900),
    ]
    invalid_rows = [
        (300, None),
        (305, [9.0, None]),
        (310, [math.nan]),
        (315, [9.0, -math.inf]),
        (None, [9.0] * 5),
    ]
    vectors_df = table(spark, valid_rows + invalid_rows, SCHEMA).withColumn(
        "vector", quantize(col("embedding"))
    )
    quantized_rows = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in valid_rows
    ]
    expected = brute_force_top_k(
        [row for row in quantized_rows if row[0] % 5 == 0], quantized_rows, 10
    )
    assert bag(
        search_top_k(vectors_df.filter("vec_id % 5 = 0"), vectors_df, 10, block_rows)
    ) == Counter(expected)


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    vectors_df = table(spark, [(1, [-1]), (2, [3])], "vec_id long, vector array<long>")
    assert bag(search_top_k(vectors_df, vectors_df)) == Counter(
        [(1, 1, 2, -3), (2, 1, 1, -3)]
    )
    assert (
        search_top_k(vectors_df, vectors_df.limit(0)).isEmpty()
        and search_top_k(vectors_df.limit(0), vectors_df).isEmpty()
    )


def test_nearest_embeddings_matches_reference_sql(spark, small):
    assert_same_rows(
        nearest_embeddings(spark, small).toArrow(),
        run_corpus_sql(small, NEAREST_EMBEDDINGS_SQL),
    )
