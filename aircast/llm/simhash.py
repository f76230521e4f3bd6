"""Near-duplicate detection with 64-bit SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated, then bucketed by bit masks chosen so that any two within the Hamming radius share a
bucket. Oversized buckets are split recursively on their unmasked bits, which bounds the bucket size each task compares
without losing any edges. Tasks emit star edges that span each component instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    lpad,
    struct,
)

from aircast.llm.bit_slices import find_hamming_pairs
from aircast.llm.components import connected_components, reduce_to_star_edges
from aircast.llm.copies import drop_duplicate_rows
from aircast.llm.documents import document_key, text_or_empty
from aircast.llm.groups import with_group_aggregates, with_row_ids, with_salt
from aircast.sources.inputs import create_small_dataframe
from aircast.sources.scratch import materialize

SEED = 42

_HASH_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class SimHashConfig:
    """Shingle size in words, maximum Hamming distance between near-duplicates, and maximum bucket size.

    `bucket_size` controls how the work is partitioned and does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 2
    bucket_size: int = 2048

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.bucket_size < 2**self.radius
        ):
            raise ValueError(
                "A shingle needs a word, and a bucket needs room for 2 ** radius fingerprints."
            )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id`, `group_size` and `kept` for each input row.

    `component_id` is the smallest id in the connected component. Exactly one row with that id is kept, even if the
    input has duplicate rows. Null ids sort last, so `component_id` is null only if every id in the component is null.
    Texts are never truncated. Null and blank texts have fingerprint zero and are matched like any other. Empty input
    gives empty output, and other columns are ignored.
    """
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return _mark_duplicates(docs, config).select(
        "key.doc_id", hex_fingerprint, "component_id", "group_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    return drop_duplicate_rows(docs, _mark_duplicates(docs, config))


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash as a long: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    The text is split on ASCII whitespace and only A-Z are lowercased. A text with too few words forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            ],
            pa.int64(),
        )

    return simhash(text.cast("binary"))


def link_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return edges (`high`, `low`) that give the same components as all `fingerprint` pairs within the radius."""
    buckets = _build_bounded_buckets(
        materialize(fingerprints.select("fingerprint").distinct()), config
    )
    sorted_buckets = buckets.repartition("mask", "bucket").sortWithinPartitions(
        "mask", "bucket", "fingerprint"
    )
    return sorted_buckets.mapInArrow(
        partial(_link_buckets, radius=config.radius), "high long, low long"
    )


def _mark_duplicates(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprint_col = fingerprint(text_or_empty(), config.shingle_words).alias(
        "fingerprint"
    )
    rows = with_salt(
        with_row_ids(docs.select(document_key().alias("key"), fingerprint_col)),
        "row_id",
        "part",
    )
    roots = connected_components(link_fingerprints(rows, config)).withColumnRenamed(
        "node", "fingerprint"
    )

    partial_aggs = rows.groupBy("fingerprint", "part").agg(
        F.min(struct("key", "row_id")).alias("part_first"),
        count("*").alias("part_size"),
    )
    with_roots = partial_aggs.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = with_group_aggregates(
        materialize(with_roots),
        "root",
        "part_first",
        first=(F.min, "part_first"),
        group_size=(F.sum, "part_size"),
    )
    return rows.join(groups, ["fingerprint", "part"]).withColumns(
        {
            "component_id": col("first.key.doc_id"),
            "kept": col("row_id") == col("first.row_id"),
        }
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _get_unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _refine_mask(mask: int, radius: int, matching: int) -> list[int]:
    """Split the unmasked bits into `radius + matching` bands and extend `mask` by each combination of `matching` bands.

    By the pigeonhole principle, fingerprints within the radius agree on at least `matching` bands.
    """
    n_bands = radius + matching
    bands = [
        sum(1 << bit for bit in _get_unmasked_bits(mask)[band::n_bands])
        for band in range(n_bands)
    ]
    return [
        (mask + sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(bands, matching)
    ]


def _build_bounded_buckets(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return rows of `mask`, `bucket` and `fingerprint`, with at most `bucket_size` rows per mask and bucket.

    The loop terminates because a bucket with f unmasked bits holds at most 2 ** f distinct fingerprints. For the same
    reason, the number of masks collected and broadcast is bounded by the radius alone: at most 54 by default.
    """

    def assign_buckets(df: DataFrame, masks: Column) -> DataFrame:
        masked = df.select("fingerprint", explode(masks).alias("mask"))
        return masked.select(
            "mask",
            col("fingerprint").bitwiseAND(col("mask")).alias("bucket"),
            "fingerprint",
        )

    initial_masks = array(
        *(lit(mask).cast("long") for mask in _refine_mask(0, config.radius, matching=2))
    )
    pending = assign_buckets(fingerprints, initial_masks)
    bounded = []
    while True:
        oversized = materialize(
            pending.groupBy("mask", "bucket")
            .count()
            .filter(col("count") > config.bucket_size)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return reduce(lambda left, right: left.union(right), bounded, pending)
        bounded.append(pending.join(oversized, ["mask", "bucket"], "left_anti"))
        splits = [
            (mask, _refine_mask(mask, config.radius, matching=1)) for mask in masks
        ]
        mask_lookup = broadcast(
            create_small_dataframe(
                fingerprints.sparkSession, splits, "mask long, narrower array<long>"
            )
        )
        to_split = pending.join(oversized, ["mask", "bucket"], "left_semi").join(
            mask_lookup, "mask"
        )
        pending = materialize(assign_buckets(to_split, col("narrower")).distinct())


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for masks, buckets, fingerprints in _rebatch_by_bucket(batches):
        for mask in np.unique(masks).tolist():
            bucket_keys = buckets[masks == mask]
            members = fingerprints[masks == mask]
            bucket_ends = np.searchsorted(bucket_keys, bucket_keys, side="right")
            for left, right in find_hamming_pairs(
                members.view(np.uint64), bucket_ends, _get_unmasked_bits(mask), radius
            ):
                yield pa.record_batch(
                    list(reduce_to_star_edges(members[left], members[right])),
                    ["high", "low"],
                )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no bucket spans two batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [
                carryover,
                [batch[name].to_numpy() for name in ("mask", "bucket", "fingerprint")],
            ]
        )
        in_last_bucket = (columns[:2] == columns[:2, -1:]).all(axis=0)
        yield columns[:, ~in_last_bucket]
        carryover = columns[:, in_last_bucket]
    yield carryover
