"""Tests for best-fit packing of documents into variable-length sequences."""

from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aircast.llm.packing import pack_best_fit, pack_documents, compute_training_costs
from aircast.llm.queries import packed_documents
from tests.llm.support import bag, documents, edge_case_documents, generate_text, table

COSTS = {8: 12.0, 16: 19.0, 32: 45.0}


def reference_best_fit(sizes):
    """Run best-fit bin packing by brute force, scanning every bin for each item."""
    capacities, loads, bins = [], [], []
    for index, size in enumerate(sizes):
        if all(
            load + size > capacity
            for load, capacity in zip(loads, capacities, strict=True)
        ):
            usable = {c: max(min(c, sum(sizes[index:])), 1) for c in COSTS if c >= size}
            capacities.append(
                min(usable, key=lambda c, usable=usable: COSTS[c] / usable[c])
            )
            loads.append(0)
        bins.append(
            min(
                (capacities[b] - load, b)
                for b, load in enumerate(loads)
                if load + size <= capacities[b]
            )[1]
        )
        loads[bins[-1]] += size
    return bins, loads, [min(c for c in COSTS if c >= load) for load in loads]


@given(st.lists(st.integers(0, 32), max_size=60))
def test_best_fit_matches_brute_force(sizes):
    bins, _, loads, capacities = pack_best_fit(sizes, COSTS)
    assert (bins, loads, capacities) == reference_best_fit(sizes)


def test_opens_bin_with_lowest_cost_per_token_and_shrinks_it_to_fit():
    assert pack_best_fit([7] * 5, COSTS) == (
        [0, 0, 1, 1, 2],
        [0, 7, 0, 7, 0],
        [14, 14, 7],
        [16, 16, 8],
    )
    assert pack_best_fit([9] * 4, {10: 15.0, 16: 17.0})[3] == [10, 10, 10, 10]


def test_packs_each_token_exactly_once_regardless_of_partitioning(spark):
    rows = (
        edge_case_documents()
        + [(doc_id, generate_text(doc_id, doc_id)) for doc_id in range(300)]
        + [(1, "hot row")] * 5000
    )
    docs_df = documents(spark, rows)
    costs = compute_training_costs([32, 64, 128, 256], overhead=8)
    packed_df = pack_documents(docs_df, costs=costs, shard_pieces=500)
    expected = [
        (doc_id, start, min(256, length - start))
        for doc_id, length in (
            (doc_id, len((text or "").split())) for doc_id, text in rows
        )
        for start in range(0, max(length, 1), 256)
    ]
    assert bag(packed_df, "doc_id", "doc_offset", "n_tokens") == Counter(expected)
    assert bag(packed_df) == bag(
        pack_documents(docs_df.repartition(7), costs=costs, shard_pieces=500)
    )

    chunks_by_sequence = defaultdict(list)
    for chunk in packed_df.orderBy("sequence_offset", "n_tokens").collect():
        assert chunk.sequence_offset == sum(
            previous.n_tokens for previous in chunks_by_sequence[chunk.sequence_id]
        )
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for chunks in chunks_by_sequence.values():
        total_tokens = sum(chunk.n_tokens for chunk in chunks)
        assert {(chunk.sequence_tokens, chunk.sequence_length) for chunk in chunks} == {
            (total_tokens, min(c for c in costs if c >= total_tokens))
        }


def test_handles_precomputed_token_counts_and_empty_input(spark):
    token_counts_df = table(
        spark, [(1, 9000), (2, None), (3, 100)], "doc_id long, n_tokens int"
    )
    packed_df = pack_documents(token_counts_df, col("n_tokens"))
    assert bag(packed_df, "doc_id", "n_tokens") == Counter(
        [(1, 8192), (1, 808), (2, 0), (3, 100)]
    )
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sample_corpus_padding_is_below_one_percent(spark, small):
    sequences_df = (
        packed_documents(spark, small)
        .select("sequence_id", "sequence_tokens", "sequence_length")
        .distinct()
    )
    assert (
        sequences_df.agg(F.sum("sequence_tokens") / F.sum("sequence_length")).first()[0]
        > 0.99
    )
