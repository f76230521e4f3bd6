"""A word-level character n-gram language model, built from counts over the whole corpus.

A word is a run of lowercase letters, padded with a space at each end. N-grams are hashed into a fixed number of
buckets, which bounds the data that is collected and broadcast regardless of corpus size.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircast.llm.batches import to_code_points, slice_texts
from aircast.llm.documents import valid_utf8_text

ORDER = 5
NUM_BUCKETS = 4_194_301

_HASH_BASE = 1_000_003
_PRIOR_WEIGHT = 4.0
_ALPHABET_SIZE = 1000
_HASH_SLICE_BYTES = 2**16


def count_ngrams(docs: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Count hashed n-grams of up to `ORDER` characters across all texts. `num_buckets` should be prime."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for row_slice in slice_texts(batch["text"]):
                _accumulate_text_ngrams(batch["text"][row_slice], counts)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_buckets.astype(np.int32), "count": counts[nonzero_buckets]}
        )

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_partition, "cell int, count long"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    bucket_counts = np.zeros(num_buckets, np.float32)
    bucket_counts[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return bucket_counts


def surprise(counts: np.ndarray, context: str, character: str) -> float:
    """Return the negative log probability of `character` given `context`.

    The estimate for each context length is smoothed using the next shorter context as its prior.
    """
    probability = 1 / _ALPHABET_SIZE
    num_buckets = len(counts)
    code_point = ord(character)
    bucket, place_value = 0, 1
    for context_char in reversed(f" {context}"):
        context_count = counts.item(bucket)
        ngram_count = min(
            counts.item((bucket * _HASH_BASE + code_point) % num_buckets), context_count
        )
        probability = (ngram_count + _PRIOR_WEIGHT * probability) / (
            context_count + _PRIOR_WEIGHT
        )
        bucket = (bucket + ord(context_char) * place_value) % num_buckets
        place_value = place_value * _HASH_BASE % num_buckets
    return -math.log(probability)


def surprises(counts: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Vectorized `surprise`: score the last code point of each row given the preceding ones.

    Short contexts are left-padded with zeros.
    """
    probability = np.full(len(grams), 1 / _ALPHABET_SIZE)
    num_buckets = len(counts)
    buckets = np.zeros(len(grams), np.int64)
    place_value = 1
    for context_length, code_points in enumerate(grams.T[::-1]):
        if context_length:
            buckets = (
                buckets + code_points.astype(np.int64) * place_value
            ) % num_buckets
            place_value = place_value * _HASH_BASE % num_buckets
        context_counts = counts[buckets].astype(float)
        ngram_counts = np.minimum(
            counts[(buckets * _HASH_BASE + grams[:, -1]) % num_buckets], context_counts
        )
        np.divide(
            ngram_counts + _PRIOR_WEIGHT * probability,
            context_counts + _PRIOR_WEIGHT,
            out=probability,
            where=code_points > 0,
        )
    return -np.log(probability)


def replace_non_letters(lowercase_texts: pa.Array) -> pa.Array:
    """Replace non-letters with spaces and pad each text with a space at both ends."""
    letters_only = pc.replace_substring_regex(lowercase_texts, r"[^\pL ]+", " ").cast(
        pa.string()
    )
    return pc.binary_join_element_wise("", letters_only, "", " ")


def _accumulate_text_ngrams(texts: pa.Array, counts: np.ndarray) -> None:
    """Add the n-grams of `texts` to `counts` in place.

    Each distinct token is processed once and weighted by its frequency. Bucket 0 holds the empty n-gram.
    """
    tokens, frequencies = (
        pc.ascii_split_whitespace(texts).flatten().value_counts().flatten()
    )
    words = pc.binary_join_element_wise(
        "", pc.utf8_lower(tokens).cast(pa.string()), "", " "
    )
    for row_slice in slice_texts(words, _HASH_SLICE_BYTES):
        _accumulate_word_ngrams(words[row_slice], frequencies[row_slice], counts)


def _accumulate_word_ngrams(
    words: pa.Array, frequencies: pa.Array, counts: np.ndarray
) -> None:
    code_points = to_code_points(words)
    is_letter = np.char.isalpha(code_points.view("<U1"))
    characters = np.where(is_letter, code_points, ord(" "))
    end_positions = np.flatnonzero(is_letter | np.roll(is_letter, -1))
    weights = np.repeat(frequencies.to_numpy(), pc.utf8_length(words).to_numpy())[
        end_positions
    ]
    buckets = np.zeros(len(end_positions), np.int64)
    counts[0] += weights.sum()
    for context_length in range(ORDER):
        buckets = (buckets * _HASH_BASE + characters[end_positions]) % len(counts)
        np.add.at(counts, buckets, weights)
        if context_length:
            can_extend = is_letter[end_positions]
            buckets = buckets[can_extend]
            end_positions = end_positions[can_extend]
            weights = weights[can_extend]
        end_positions += 1
