"""Tests of exact deduplication and its Bloom filter pre-pass."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import xxhash64

from aircast.llm.bloom import MAX_WORDS, BloomFilter
from aircast.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from aircast.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicate_documents
from tests.llm.support import (
    bag,
    documents,
    nulls_last,
    edge_case_documents,
    generate_text,
    run_corpus_sql,
    sha256,
)
from tests.support import assert_same_rows, physical_plan

ROWS = [
    *edge_case_documents(),
    *((doc_id, generate_text(100 + doc_id)) for doc_id in range(100)),
    *((doc_id, "one hot text") for doc_id in range(100, 200)),
    (200, "a b"),
    (201, "a\tb"),
    (202, "a \r\n\v\f b"),
    (203, "a b "),
    (204, "a\N{NO-BREAK SPACE}b"),
    (205, "A b"),
]


def reference_exact_dedup(rows):
    ids_by_digest = defaultdict(list)
    for doc_id, text in rows:
        ids_by_digest[sha256(re.sub(r"[ \t-\r]+", " ", text or ""))].append(doc_id)
    for digest, ids in ids_by_digest.items():
        ids.sort(key=nulls_last)
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("max_filter_words", [1, MAX_WORDS])
def test_duplicate_groups_are_exact_regardless_of_bloom_filter_size(
    spark, max_filter_words
):
    assert bag(
        find_exact_duplicates(documents(spark, ROWS), max_filter_words)
    ) == Counter(reference_exact_dedup(ROWS))


def test_drop_exact_duplicates_keeps_one_unmodified_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and bag(deduped_df) <= bag(docs)
    assert bag(deduped_df, "doc_id") == Counter(
        (row[0],) for row in reference_exact_dedup(ROWS) if row[3]
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(deduped_df))


def test_bloom_filter_flags_all_duplicates_and_skips_shuffle_for_most_unique_rows(
    spark,
):
    ids_df = spark.range(20_000).union(spark.range(500))
    candidates_df, unique_df = BloomFilter.of(ids_df, xxhash64("id"), times=2).split(
        ids_df, xxhash64("id")
    )
    assert (
        candidates_df.where("id < 500").count() == 1000
        and unique_df.count() > 0.98 * 19_500
    )
    assert "Exchange hashpartitioning" not in physical_plan(unique_df)


def test_empty_input_has_no_duplicates(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_query_matches_reference_sql(spark, small):
    assert_same_rows(
        exact_duplicate_documents(spark, small).toArrow(),
        run_corpus_sql(small, EXACT_DUPLICATES_SQL),
    )
