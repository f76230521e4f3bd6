"""Tests for SimHash fingerprints, bit-sliced comparison and connected components."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from aircast.llm.bit_slices import find_hamming_pairs
from aircast.llm.components import connected_components
from aircast.llm.queries import read_corpus_table
from aircast.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from aircast.sources.inputs import create_small_dataframe
from tests.llm.support import (
    bag,
    documents,
    nulls_last,
    edge_case_documents,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(fingerprints, radius):
    """Map each fingerprint to the smallest one in its connected component, using all-pairs comparison."""
    roots = {}
    for start in sorted(fingerprints):
        frontier = [] if start in roots else [start]
        while frontier:
            roots |= dict.fromkeys(frontier, start)
            unvisited = set(fingerprints) - roots.keys()
            frontier = [
                a
                for a in unvisited
                if any(((a ^ b) % 2**64).bit_count() <= radius for b in frontier)
            ]
    return roots


def generate_near_duplicate_fingerprints(seed, count):
    """Generate distinct fingerprints, each after the first three within Hamming distance 4 of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return np.array(list(dict.fromkeys(fingerprints)), np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = np.concatenate(
        [
            generate_near_duplicate_fingerprints(radius, 300),
            generate_near_duplicate_fingerprints(radius, 30),
        ]
    )
    stops = np.where(np.arange(len(fingerprints)) < 20, 64, len(fingerprints))
    pairs = {
        pair
        for batch in find_hamming_pairs(fingerprints, stops, range(1, 64), radius)
        for pair in zip(*batch, strict=True)
    }
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints) >> 1)
    assert pairs == {
        (i, j) for i, j in np.argwhere(distances <= radius) if i < j < stops[i]
    }


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_near_duplicate_fingerprints(9, 400).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    roots = dict(
        connected_components(
            link_fingerprints(fingerprints_df, SimHashConfig(bucket_size=4))
        ).collect()
    )
    assert {value: roots.get(value, value) for value in fingerprints} == components(
        fingerprints, 2
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path_nodes = random.Random(1).sample(range(40), 40)
    edges = [
        sorted(pair, reverse=True)
        for pair in zip(path_nodes, path_nodes[1:], strict=False)
    ]
    edges += [(999, leaf) for leaf in range(100, 300)]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "high long, low long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 300), 999], 100
    )


def test_document_fingerprints_and_components_match_brute_force(spark, tiny):
    rows = [
        *edge_case_documents(),
        (8000, "One"),
        (8001, "one\tTWO"),
        (8002, "Äb c d"),
        (8003, "äb c d"),
    ]
    rows += [
        (
            7000 + variant,
            f"{generate_text(7, 3000)} {generate_text(variant, variant % 9)}",
        )
        for variant in range(30)
    ]
    rows += map(
        tuple,
        read_corpus_table(spark, tiny, "documents").select("doc_id", "text").collect(),
    )
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    roots = components({value for _, value in doc_fingerprints}, 2)
    clusters = defaultdict(list)
    for doc_id, value in sorted(doc_fingerprints, key=lambda row: nulls_last(row[0])):
        clusters[roots[value]].append(doc_id)
    assert len(clusters) < len(roots)

    docs_df = documents(spark, rows)
    expected = [
        (i, f"{value:016x}", clusters[roots[value]][0], len(clusters[roots[value]]))
        for i, value in doc_fingerprints
    ]
    assert bag(find_near_duplicates(docs_df).drop("kept")) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes and bag(
        deduplicated_df, "doc_id"
    ) == Counter((ids[0],) for ids in clusters.values())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
