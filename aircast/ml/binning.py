"""Compute tree split candidates from value counts over all rows. Input is (group ID, `Examples` chunk) pairs."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from aircast.errors import InvalidDataError
from aircast.ml import station_trees
from aircast.ml.base import Examples, GroupedExamples

# Round values to 14 significant bits before counting. This bounds cardinality without losing precision to outliers.
_DROPPED_BITS = 39
_CHUNK_BATCH_SIZE = 16
_LABEL_TOTALS_KEY = -1


class Binning(NamedTuple):
    """A group's row count, mean label, and upper bin edges for each feature."""

    rows: int
    mean: float
    edges: np.ndarray


def fit_global_bins(pieces: GroupedExamples, num_bins: int) -> Binning:
    """Compute quantile bins over all rows. A low-cardinality feature gets one bin per distinct value."""
    value_counts = pieces.mapPartitions(_count_values).reduceByKey(
        _merge_counts, pieces.context.defaultParallelism
    )
    edges_rdd = value_counts.map(
        lambda item: (
            item[0],
            (
                item[1][1]
                if item[0] == _LABEL_TOTALS_KEY
                else _compute_bin_edges(*item[1], num_bins)
            ),
        )
    )
    edges = edges_rdd.collectAsMap()
    if not edges:
        raise InvalidDataError("There are no labelled rows to learn from.")
    return _build_binning(
        edges.pop(_LABEL_TOTALS_KEY),
        np.array([edges[index] for index in sorted(edges)]),
    )


def fit_station_bins(pieces: RDD, num_bins: int) -> dict[int, Binning]:
    """Compute each station's bins, identical to those a single task would compute from all of its rows."""
    totals = (
        pieces.mapValues(station_trees.label_totals).reduceByKey(np.add).collectAsMap()
    )
    extents = (
        pieces.mapValues(lambda chunk: station_trees.extent_of(chunk.x))
        .reduceByKey(np.maximum)
        .collectAsMap()
    )
    counts = pieces.map(
        lambda item: (item[0], station_trees.count_on_grid(extents[item[0]], item[1].x))
    )
    return {
        station: _build_binning(
            totals[station],
            station_trees.quantile_edges(extents[station], num_bins, grid_counts),
        )
        for station, grid_counts in counts.reduceByKey(np.add).collect()
    }


def _build_binning(label_totals: np.ndarray, edges: np.ndarray) -> Binning:
    row_count, label_sum = label_totals
    return Binning(
        int(row_count), station_trees.quantize_targets(label_sum / row_count), edges
    )


def _count_values(pieces: Iterator[tuple[int, Examples]]) -> Iterator[tuple]:
    while batch := [chunk for _, chunk in islice(pieces, _CHUNK_BATCH_SIZE)]:
        yield _LABEL_TOTALS_KEY, (
            np.arange(2),
            sum(map(station_trees.label_totals, batch)),
        )
        for index in range(batch[0].x.shape[1]):
            bits = np.concatenate([chunk.x[:, index] for chunk in batch]).view(np.int64)
            rounded_bits = (bits + 2 ** (_DROPPED_BITS - 1)) & -(2**_DROPPED_BITS)
            yield index, np.unique(rounded_bits.view(float), return_counts=True)


def _merge_counts(one: tuple, other: tuple) -> tuple[np.ndarray, np.ndarray]:
    values, inverse_indices = np.unique(
        np.concatenate([one[0], other[0]]), return_inverse=True
    )
    return values, np.bincount(inverse_indices, np.concatenate([one[1], other[1]]))


def _compute_bin_edges(
    values: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    bin_ends = bin_indices = np.arange(num_bins - 1)
    if len(values) > num_bins:
        cumulative_counts = counts.cumsum()
        # When one value spans several quantiles, reassign the surplus bins to the values that follow it.
        bin_ends = (
            np.maximum.accumulate(
                np.searchsorted(
                    cumulative_counts,
                    cumulative_counts[-1] * (bin_indices + 1) / num_bins,
                )
                - bin_indices
            )
            + bin_indices
        )
        bin_ends = np.minimum(bin_ends, len(values) - num_bins + bin_indices)
    bin_ends = bin_ends[bin_ends < len(values) - 1]
    return np.append(
        values[bin_ends] / 2 + values[bin_ends + 1] / 2,
        np.full(num_bins - len(bin_ends), np.inf),
    )
