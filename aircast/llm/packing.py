"""Best-fit bin packing of documents into training sequences of several allowed lengths."""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from aircast.llm.documents import word_count
from aircast.sources.scratch import materialize

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
PIECES_PER_SHARD = 20_000

_EXPLODE_BATCH_SIZE = 4096
_PLACEMENT_SCHEMA = (
    "doc_id long, piece long, doc_offset long, n_tokens long, "
    "sequence_id long, sequence_offset long, sequence_tokens long, sequence_length long"
)


def compute_training_costs(
    lengths: Iterable[int], overhead: int = 128, model_width: int = 4096
) -> dict[int, float]:
    """Return the cost of each sequence length in tokens: fixed overhead, token count and a quadratic attention term."""
    return {
        length: overhead + length + length**2 / (6 * model_width) for length in lengths
    }


def pack_documents(
    docs: DataFrame,
    token_count: Column | None = None,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into training sequences. `costs` maps each allowed length to the cost of one such sequence.

    `token_count` is the document length, such as `n_tokens` after encoding, and defaults to the word count. Only
    documents that exceed the maximum sequence length are split, into full-length pieces and a remainder, and no tokens
    are dropped. Pieces are hash-partitioned into shards of about `shard_pieces`, each packed with `pack_best_fit`.

    Returns one row per piece with `doc_id`, `piece`, `doc_offset`, `n_tokens`, `sequence_id`, `sequence_offset`, and
    the sequence's `sequence_tokens` and final `sequence_length`. The result does not depend on partitioning.

    A null or empty document produces one piece with zero tokens. Every row is packed, even if its id is null or
    duplicated, and pieces of equal length are ordered by id. Empty input returns no rows, and other columns are ignored.
    """
    costs = dict(compute_training_costs(SEQUENCE_LENGTHS) if costs is None else costs)
    if not costs or min(costs) < 1 or shard_pieces < 1:
        raise ValueError(
            "Packing needs positive sequence lengths and a positive shard size."
        )
    doc_length = greatest(
        (word_count() if token_count is None else token_count).cast("long"), lit(0)
    )
    length_counts = materialize(
        docs.groupBy(
            col("doc_id").cast("long").alias("doc_id"), doc_length.alias("length")
        ).count()
    )
    piece_count = greatest(ceil(col("length") / max(costs)), lit(1))
    num_shards = math.ceil(
        (length_counts.agg(F.sum(piece_count * col("count"))).first()[0] or 1)
        / shard_pieces
    )

    pieces = (
        _explode_counts(length_counts)
        .withColumn("piece", explode(sequence(lit(0), piece_count - 1)))
        .withColumn("doc_offset", col("piece") * max(costs))
        .select(
            pmod(xxhash64("doc_id", "length", "copy", "piece"), lit(num_shards)).alias(
                "shard"
            ),
            "doc_id",
            "piece",
            "doc_offset",
            least(col("length") - col("doc_offset"), lit(max(costs))).alias("n_tokens"),
        )
    )
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, costs, num_shards), _PLACEMENT_SCHEMA
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int], list[int]]:
    """Pack items in the given order. Return each item's bin and offset, then each bin's load and capacity.

    Each item goes into the open bin with the least free space that fits it, regardless of capacity. If none fits, a
    new bin is opened at the capacity with the lowest cost per token, counting only tokens that remain to be packed.
    Finally, each bin is resized to the cheapest capacity that holds its contents.
    """
    capacities, remaining_tokens = sorted(costs), sum(sizes)
    bin_ids = []
    offsets = []
    loads = []
    bins_by_free_space = []
    for size in sizes:
        best_fit_index = bisect_left(bins_by_free_space, (size, 0))
        if best_fit_index < len(bins_by_free_space):
            free_space, bin_id = bins_by_free_space.pop(best_fit_index)
        else:
            eligible_capacities = capacities[bisect_left(capacities, size) :]
            _, free_space = min(
                (costs[capacity] / max(min(capacity, remaining_tokens), 1), capacity)
                for capacity in eligible_capacities
            )
            bin_id = len(loads)
            loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        insort(bins_by_free_space, (free_space - size, bin_id))
    return (
        bin_ids,
        offsets,
        loads,
        [
            min(capacities[bisect_left(capacities, load) :], key=costs.get)
            for load in loads
        ],
    )


def _explode_counts(df: DataFrame) -> DataFrame:
    """Repeat each row `count` times, adding a `copy` index that spreads identical rows across shards."""
    last_index = col("count") - 1
    batches = df.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_EXPLODE_BATCH_SIZE)))
    )
    copy_indices = sequence(
        "first", least(col("first") + _EXPLODE_BATCH_SIZE - 1, last_index)
    )
    return batches.withColumn("copy", explode(copy_indices))


def _pack_shard(
    shard: pa.Table, costs: Mapping[int, float], num_shards: int
) -> pa.Table:
    pieces = shard.sort_by(
        [("n_tokens", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
    )
    bin_ids, offsets, loads, capacities = map(
        np.array, pack_best_fit(pieces["n_tokens"].to_pylist(), costs)
    )
    return pa.table(
        {
            **{
                name: pieces[name]
                for name in ("doc_id", "piece", "doc_offset", "n_tokens")
            },
            "sequence_id": bin_ids * num_shards + pieces["shard"].to_numpy(),
            "sequence_offset": offsets,
            "sequence_tokens": loads[bin_ids],
            "sequence_length": capacities[bin_ids],
        }
    )
