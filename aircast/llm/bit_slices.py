"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine word."""

from collections.abc import Iterator, Sequence

import numpy as np

LANES = 64

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PROBE_BATCH_SIZE = 2048
_PRUNE_INTERVAL = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: lane j of `planes[b, block]` is bit b of fingerprint `64 * block + j`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, bits: Sequence[int], radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs (i, j), `i < j < stops[i]`, whose fingerprints differ in at most `radius` of `bits`."""
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    for start in range(0, len(probe_indices), _PROBE_BATCH_SIZE):
        probes, blocks, lane_masks = _get_candidate_blocks(
            probe_indices[start : start + _PROBE_BATCH_SIZE], stops
        )
        pair_indices, lane_masks = _filter_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, bits, radius
        )
        matches, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield probes[pair_indices[matches]], blocks[
            pair_indices[matches]
        ] * LANES + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _get_candidate_blocks(
    probes: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (probe, block) pairs to compare, each with a bitmask of the lanes holding the probe's candidates."""
    first_blocks = (probes + 1) // LANES
    block_counts = (stops[probes] - 1) // LANES - first_blocks + 1
    blocks = np.arange(block_counts.sum()) + np.repeat(
        first_blocks - (block_counts.cumsum() - block_counts), block_counts
    )
    probes = np.repeat(probes, block_counts)
    unused_low_lanes = np.maximum(probes + 1 - blocks * LANES, 0).astype(np.uint64)
    unused_high_lanes = np.maximum((blocks + 1) * LANES - stops[probes], 0).astype(
        np.uint64
    )
    return (
        probes,
        blocks,
        (_ALL_LANES_MASK << unused_low_lanes) & (_ALL_LANES_MASK >> unused_high_lanes),
    )


def _filter_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    bits: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the (probe, block) pairs with at least one lane within `radius`.

    Each lane has a bit-sliced counter, stored as one word per binary digit. The counter is initialized to overflow
    exactly when the distance exceeds the radius, which clears the lane in `lane_masks`. Pairs with no active lanes
    are pruned early.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = 2**num_digits - 1 - radius
    counters = np.array(
        [
            np.full(len(probes), (bias >> digit & 1) * _ALL_LANES_MASK)
            for digit in range(num_digits)
        ]
    )
    pair_indices = np.arange(len(probes))
    for start in range(0, len(bits), _PRUNE_INTERVAL):
        probe, block = probes[pair_indices], blocks[pair_indices]
        diffs = [
            planes[bit, block] ^ (probe >> bit & 1) * _ALL_LANES_MASK
            for bit in bits[start:][:_PRUNE_INTERVAL]
        ]
        for first, second in zip(
            diffs[::2], [*diffs[1::2], np.uint64(0)], strict=False
        ):
            counters[0], carry = _carry_save_add(counters[0], first, second)
            for digit in range(1, num_digits):
                counters[digit], carry = (
                    counters[digit] ^ carry,
                    counters[digit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        pair_indices = pair_indices[active]
        lane_masks = lane_masks[active]
        counters = counters[:, active]
        if not len(pair_indices):
            break
    return pair_indices, lane_masks


def _carry_save_add(
    first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = first ^ second
    return partial_sum ^ third, (first & second) | (partial_sum & third)
