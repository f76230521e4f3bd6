"""Apply deduplication decisions to the source documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from aircast.llm.bloom import BloomFilter
from aircast.llm.documents import document_key
from aircast.sources.scratch import materialize


def drop_duplicate_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep one row per duplicate group, given each row's `key`, `group_size` and `kept` flag in `decisions`.

    A Bloom filter lets documents without duplicates skip the shuffle. Of rows with the same id and text, at most one
    is kept.
    """
    duplicate_keys = materialize(
        decisions.filter(col("group_size") > 1)
        .groupBy("key")
        .agg(F.max("kept").alias("kept"))
    )
    candidates, unique_docs = BloomFilter.of(duplicate_keys, xxhash64("key")).split(
        docs, xxhash64(document_key())
    )
    distinct_candidates = candidates.select(
        document_key().alias("key"), struct("*").alias("row")
    ).dropDuplicates(["key"])
    return unique_docs.union(
        distinct_candidates.join(
            duplicate_keys.filter(~col("kept")), "key", "left_anti"
        ).select("row.*")
    )
