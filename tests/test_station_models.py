"""Tests for per-station training and selection of candidate models."""

from dataclasses import replace
from functools import reduce

import numpy as np
import pytest

from aircast.ml import station_trees
from aircast.ml.base import Examples
from aircast.plans import features


def make_examples(x: np.ndarray, y: np.ndarray) -> Examples:
    return Examples(x, y, np.random.default_rng(0).integers(-(2**63), 2**63, len(y)))


def make_noisy_step_data() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    x = np.column_stack([rng.normal(size=(1000, 4)), np.full(1000, 2024.0)])
    return x, 3 + x[:, 0] + 0.5 * (x[:, 1] > 0) + rng.normal(0, 0.1, 1000)


@pytest.mark.parametrize("nodes", [[1, 2], [2]])
def test_histogram_subtraction_avoids_rescanning_larger_child(nodes):
    bin_indices = np.array([[0], [1], [1], [2]])
    row_stats = 1 + 1j * np.arange(4.0)
    builder = station_trees._HistogramBuilder((1, 3), bin_indices, row_stats)
    builder.measure(np.zeros(4, int), 1, np.array([0]))
    builder.hand_down(np.array([0]), np.array([2]))
    row_stats[1:] = np.nan
    histograms = builder.measure(np.array([1, 2, 2, 2]), 3, np.array(nodes))
    np.testing.assert_array_equal(
        histograms[:, 0], [[1, 0, 0], [0, 2 + 3j, 1 + 3j]][-len(nodes) :]
    )
