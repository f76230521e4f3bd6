"""Split texts into passages and extract language-agnostic character and word features from each."""

import string

import numpy as np
import pyarrow as pa

from aircast.llm.batches import to_byte_buffer

# Byte classes. Two additional classes cover the remaining ASCII symbols and all non-ASCII bytes.
_CHARACTER_CLASSES = (
    " \t\v\f\r",
    "\n",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
)
_NUM_CLASSES = len(_CHARACTER_CLASSES) + 2
_LAST_WHITESPACE_CLASS = 1
_NUM_WORD_LENGTH_BINS = 16

NUM_FEATURES = _NUM_CLASSES**2 + _NUM_WORD_LENGTH_BINS + 3


def extract_passage_features(
    texts: pa.Array, passage_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the number of passages in each text.

    Each text is split evenly into passages of at most `passage_bytes`, and an empty text has one empty passage. The
    features are the square roots of the relative frequencies of byte-class bigrams, word lengths, consecutive repeated
    words and all repeated words, and of the passage size as a fraction of `passage_bytes`.
    """
    data, offsets = to_byte_buffer(texts)
    lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-lengths // passage_bytes), 1)
    text_ids = np.repeat(np.arange(len(lengths)), passage_counts)
    index_in_text = (
        np.arange(len(text_ids))
        - (np.cumsum(passage_counts) - passage_counts)[text_ids]
    )
    passage_sizes = (index_in_text + 1) * lengths[text_ids] // passage_counts[
        text_ids
    ] - index_in_text * lengths[text_ids] // passage_counts[text_ids]
    passage_ids = np.repeat(np.arange(len(passage_sizes)), passage_sizes)

    prev_bytes = np.roll(data, 1)
    next_bytes = np.roll(data, -1)
    prev_bytes[offsets[:-1][lengths > 0]] = next_bytes[offsets[1:][lengths > 0] - 1] = (
        ord("\n")
    )
    prev_class, current_class, next_class = (
        _build_byte_class_table()[byte_values]
        for byte_values in (prev_bytes, data, next_bytes)
    )
    bigram_counts = _count_per_passage(
        passage_ids,
        prev_class * _NUM_CLASSES + current_class,
        len(passage_sizes),
        _NUM_CLASSES**2,
    )

    word_starts = np.flatnonzero(
        (current_class > _LAST_WHITESPACE_CLASS)
        & (prev_class <= _LAST_WHITESPACE_CLASS)
    )
    word_ends = (
        np.flatnonzero(
            (current_class > _LAST_WHITESPACE_CLASS)
            & (next_class <= _LAST_WHITESPACE_CLASS)
        )
        + 1
    )
    word_length_counts = _count_per_passage(
        passage_ids[word_starts],
        np.minimum(word_ends - word_starts, _NUM_WORD_LENGTH_BINS) - 1,
        len(passage_sizes),
        _NUM_WORD_LENGTH_BINS,
    )
    prev_bytes[word_starts] = 0
    word_keys = passage_ids[word_starts] << 32 | _hash_words(
        prev_bytes, data, word_starts, word_ends
    )
    repeat_counts = [
        np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(passage_sizes))
        for keys in (word_keys, np.sort(word_keys))
    ]

    word_features = np.column_stack([word_length_counts, *repeat_counts]) / np.maximum(
        word_length_counts.sum(axis=1, keepdims=True), 1
    )
    features = np.column_stack(
        [
            bigram_counts / np.maximum(passage_sizes, 1)[:, None],
            word_features,
            passage_sizes / passage_bytes,
        ]
    )
    return np.sqrt(features).astype(np.float32), passage_counts


def _build_byte_class_table() -> np.ndarray:
    class_table = np.repeat(
        np.array([_NUM_CLASSES - 2, _NUM_CLASSES - 1], np.uint8), 128
    )
    for class_id, characters in enumerate(_CHARACTER_CLASSES):
        class_table[list(characters.encode())] = class_id
    return class_table


def _count_per_passage(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    return np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)


def _hash_words(
    prev_bytes: np.ndarray,
    data: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> np.ndarray:
    """Return a 32-bit hash of each word, computed as the sum of its byte bigram hashes."""
    bigram_hashes = (prev_bytes.astype(np.uint32) << 8 | data) * np.uint32(0x9E3779B1)
    prefix_sums = np.cumsum(
        np.concatenate([np.zeros(1, np.uint32), bigram_hashes ^ bigram_hashes >> 15]),
        dtype=np.uint32,
    )
    return prefix_sums[word_ends] - prefix_sums[word_starts]
