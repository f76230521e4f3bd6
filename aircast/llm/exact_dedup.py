"""Exact deduplication with a two-pass Bloom filter, using only DataFrame operations.

Each text is hashed once. The first pass over the hashes builds a filter of the cells that were hit at least twice. The
second pass probes it: rows that miss are unique and skip the shuffle, so only candidate duplicates are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, sha2, struct, xxhash64

from aircast.llm.bloom import MAX_WORDS, BloomFilter
from aircast.llm.copies import drop_duplicate_rows
from aircast.llm.documents import WHITE_SPACE, document_key, text_or_empty
from aircast.llm.groups import with_group_aggregates, with_row_ids


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return one row per input row with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts of any length are duplicates if they match after collapsing each run of whitespace to one space; null is
    treated as empty. Each duplicate group keeps exactly one row: the one with the smallest id, with nulls last.
    Identical rows all count towards `group_size`, and at most one of them is kept. Empty input returns no rows, and
    other columns are ignored.

    `max_filter_words` caps the size of the broadcast filter. It affects how many rows are shuffled, never the result.
    """
    return _mark_duplicates(docs, max_filter_words).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, with all their columns."""
    return drop_duplicate_rows(docs, _mark_duplicates(docs, max_filter_words))


def _mark_duplicates(docs: DataFrame, max_filter_words: int) -> DataFrame:
    hashes = with_row_ids(
        docs.select(
            document_key().alias("key"),
            sha2(_normalise_whitespace(), 256).alias("text_sha256"),
        )
    )
    short_hash = xxhash64("text_sha256")
    duplicate_filter = BloomFilter.of(
        hashes, short_hash, times=2, max_words=max_filter_words
    )
    candidates, unique_rows = duplicate_filter.split(hashes, short_hash)

    grouped = with_group_aggregates(
        candidates,
        "text_sha256",
        "row_id",
        first=(F.min, struct("key", "row_id")),
        group_size=(F.sum, lit(1)),
    )
    marked_candidates = grouped.withColumns(
        {
            "keep_id": col("first.key.doc_id"),
            "kept": col("row_id") == col("first.row_id"),
        }
    )
    marked_unique = unique_rows.withColumns(
        {
            "keep_id": col("key.doc_id"),
            "kept": lit(True),
            "group_size": lit(1).cast("long"),
        }
    )
    return marked_unique.unionByName(marked_candidates.drop("first"))


def _normalise_whitespace() -> Column:
    # A single space is already normalised. Skipping it avoids one replacement per word.
    return regexp_replace(
        text_or_empty(), rf"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))", " "
    )
