"""A Bloom filter built with DataFrame operations, used to prefilter rows so that most avoid a shuffle."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)

from aircast.sources.scratch import materialize

BITS_PER_HASH = 3
HASHES_PER_WORD = 2
MAX_WORDS = 2**22


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: a 64-bit hash selects one of `size` words and three of that word's 64 bits.

    `words` has one row per nonzero word, so at most `size` rows.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_col: Column, times: int = 1, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every value of `hash_col` that occurs at least `times` times.

        Hits are counted per bit in a distributed counting Bloom filter sized to the row count. Bits that reach the
        threshold are then folded into at most `max_words` words to bound the broadcast size. Folding can add false
        positives, but never false negatives.
        """
        counting_size = _next_power_of_two(df.count() // HASHES_PER_WORD)
        size = min(counting_size, _next_power_of_two(max_words) // 2)
        hits_df = df.select(hash_col.alias("hash")).select(
            _word_index(counting_size).alias("word"),
            explode(array_distinct(array(*_cells()))).alias("cell"),
        )
        set_bits_df = (
            hits_df.groupBy("word", "cell").count().filter(col("count") >= times)
        )
        words_df = set_bits_df.groupBy((col("word") % size).alias("word")).agg(
            bit_or("cell").alias("cells")
        )
        return cls(materialize(words_df), size)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, using a broadcast join to avoid a shuffle."""
        packed_df = df.select(struct("*").alias("row"), hash_col.alias("hash"))
        joined_df = packed_df.join(
            broadcast(self.words), _word_index(self.size) == col("word"), "left"
        )
        bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), _cells())
        might_contain = coalesce("cells", lit(0)).bitwiseAND(bitmask) == bitmask
        return joined_df.filter(might_contain).select("row.*"), joined_df.filter(
            ~might_contain
        ).select("row.*")


def _next_power_of_two(number: int) -> int:
    return 1 << number.bit_length()


def _word_index(size: int) -> Column:
    return shiftrightunsigned("hash", 6 * BITS_PER_HASH) % size


def _cells() -> list[Column]:
    bit_positions = [
        shiftrightunsigned("hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_HASH)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
