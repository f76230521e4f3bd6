"""Per-station tree ensembles, trained from split histograms aggregated across the station's shards.

MLlib runs a separate sequence of jobs for each model, so it does not scale to one model for each of thousands of
stations. Here all sums are exact and sampling is derived from the row key, so the trees do not depend on how a
station's rows are partitioned.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np

from aircast.ml.base import Examples, ShardAggregator

# Targets are rounded to multiples of this value so that their sums do not depend on summation order.
_TARGET_RESOLUTION = 2.0**-20
_GRID_CELLS = 8192
_NODE_BATCH_SIZE = 256
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_AMBIGUOUS_PREFIX = 255


@dataclass(frozen=True)
class ArrayTrees:
    """A tree ensemble as flat node arrays. A right child is stored after its sibling; a leaf is its own left child."""

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    def predict_array(self, x: np.ndarray) -> np.ndarray:
        return sum(self.outputs(x), np.zeros(len(x)))

    def outputs(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each tree's predictions. `x` is read in column-major order, since most rows test the same feature."""
        flat_x = x.T.ravel()
        row_indices = np.arange(len(x))
        left_children = self.lefts.astype(np.intp)
        feature_offsets = self.features.astype(np.intp) * len(x)
        for root, depth in zip(self.roots, self.depths()):
            node = left_children[root] + (
                flat_x[feature_offsets[root] :][: len(x)] > self.thresholds[root]
            )
            for _ in range(1, depth):
                flat_indices = feature_offsets.take(node)
                flat_indices += row_indices
                goes_right = flat_x.take(flat_indices) > self.thresholds.take(node)
                node = left_children.take(node)
                node += goes_right
            yield self.values.take(node)

    def depths(self) -> np.ndarray:
        """Return each tree's depth, measured as the number of splits on its longest path."""
        depths = np.zeros(len(self.roots), int)
        nodes = self.roots
        tree_ids = np.arange(len(self.roots))
        while (is_internal := self.lefts[nodes] != nodes).any():
            nodes = (self.lefts[nodes[is_internal], None] + [0, 1]).ravel()
            tree_ids = tree_ids[is_internal].repeat(2)
            depths[tree_ids] += 1
        return depths


def bag(
    aggregator: ShardAggregator,
    shard: Examples,
    trees: int,
    depth: int,
    bins: int,
    seed: int,
) -> ArrayTrees:
    """Fit a bagged ensemble that averages trees grown on Poisson bootstrap samples."""
    edges, cells = _bin_features(aggregator, shard.x, bins)
    mean = _compute_mean_label(aggregator, shard)
    fitted_trees = []
    for multiplier in bootstrap_multipliers(trees, seed):
        counts = bootstrap_counts(shard.keys, multiplier)
        sampled = np.flatnonzero(counts)
        y = shard.y[sampled] - mean
        splits, left_children, values, _ = _grow_tree(
            aggregator, edges.shape, cells[sampled], y, depth, 1, counts[sampled]
        )
        fitted_trees.append((splits, left_children, (mean + values) / trees))
    return ensemble(edges, fitted_trees)


def boost(
    aggregator: ShardAggregator,
    shard: Examples,
    rounds: int,
    depth: int,
    bins: int,
    rate: float,
    min_rows: int,
) -> ArrayTrees:
    """Fit gradient-boosted trees on the residuals, starting from the mean label, with learning rate `rate`."""
    edges, cells = _bin_features(aggregator, shard.x, bins)
    mean = _compute_mean_label(aggregator, shard)
    fitted_trees = []
    residuals = shard.y - mean
    for _ in range(rounds):
        splits, left_children, values, leaf_ids = _grow_tree(
            aggregator, edges.shape, cells, residuals, depth, min_rows
        )
        residuals = residuals - rate * values[leaf_ids]
        fitted_trees.append(
            (splits, left_children, rate * values + (0 if fitted_trees else mean))
        )
    return ensemble(edges, fitted_trees)


def bootstrap_multipliers(trees: int, seed: int) -> np.ndarray:
    """Generate one odd multiplier per tree, used to hash row keys into that tree's random draws."""
    return np.random.default_rng(seed).integers(2**64, size=trees, dtype=np.uint64) | 1


def bootstrap_counts(keys: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Return how many times each row appears in the bootstrap sample of the tree with the given `multiplier`."""
    draws = keys.view(np.uint64) * multiplier
    counts = _COUNTS_BY_PREFIX.take((draws >> 52).view(np.int64))
    ambiguous = np.flatnonzero(counts == _AMBIGUOUS_PREFIX)
    counts[ambiguous] = _poisson_counts(draws[ambiguous])
    return counts


def _poisson_counts(draws: np.ndarray) -> np.ndarray:
    return np.searchsorted(_POISSON_CDF, (draws >> 11) / 2**53)


def _build_prefix_counts() -> np.ndarray:
    """Build a lookup table from a draw's top 12 bits to its Poisson count, marking prefixes that are ambiguous."""
    lower_bounds = np.arange(2**12, dtype=np.uint64) << 52
    counts = _poisson_counts(lower_bounds)
    return np.where(
        counts == _poisson_counts(lower_bounds | (2**52 - 1)), counts, _AMBIGUOUS_PREFIX
    ).astype(np.uint8)


_COUNTS_BY_PREFIX = _build_prefix_counts()


def quantize_targets(values: np.ndarray) -> np.ndarray:
    """Round targets to a fixed resolution so that their sums are exact."""
    return np.rint(values / _TARGET_RESOLUTION) * _TARGET_RESOLUTION


def label_totals(shard: Examples) -> np.ndarray:
    """Return the shard's row count and the sum of its quantized labels."""
    return np.array([len(shard.y), quantize_targets(shard.y).sum()])


def extent_of(x: np.ndarray) -> np.ndarray:
    """Return each feature's negated minimum and its maximum, so that shards can be merged with an element-wise max."""
    return np.array([signed_x.max(axis=0, initial=-np.inf) for signed_x in (-x, x)])


def count_on_grid(extent: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Compute each feature's histogram on a uniform grid spanning its range."""
    grid_indices = np.rint((x + extent[0]) / _grid_step(extent)).astype(np.intp)
    return np.array(
        [np.bincount(column, minlength=_GRID_CELLS) for column in grid_indices.T]
    )


def quantile_edges(extent: np.ndarray, bins: int, counts: np.ndarray) -> np.ndarray:
    """Compute the upper edges of each feature's quantile bins from its grid histogram."""
    edges = np.full((len(counts), bins), np.inf)
    for feature_edges, cum_counts in zip(edges, counts.cumsum(axis=1)):
        quantile_indices = np.searchsorted(
            cum_counts, cum_counts[-1] * np.arange(1, bins) / bins
        )
        feature_edges[:-1] = (
            quantile_indices
            + np.searchsorted(cum_counts, cum_counts[quantile_indices], side="right")
        ) / 2
    return edges * _grid_step(extent)[:, None] - extent[0][:, None]


def _grid_step(extent: np.ndarray) -> np.ndarray:
    negated_low, high = extent
    return np.where(high > -negated_low, (high + negated_low) / (_GRID_CELLS - 1), 1.0)


def _compute_mean_label(aggregator: ShardAggregator, shard: Examples) -> float:
    num_rows, label_sum = aggregator(partial(label_totals, shard))
    return quantize_targets(label_sum / num_rows)


def _bin_features(
    aggregator: ShardAggregator, x: np.ndarray, bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper edges of each feature's quantile bins, and each value's cell (index into the flattened edges)."""
    extent = aggregator(partial(extent_of, x), merge="max")
    edges = aggregator(
        partial(count_on_grid, extent, x), partial(quantile_edges, extent, bins)
    )
    cells = [
        index * bins + np.searchsorted(edges[index], column)
        for index, column in enumerate(x.T)
    ]
    return edges, np.column_stack(cells)


def _grow_tree(
    aggregator: ShardAggregator,
    shape: tuple,
    cells: np.ndarray,
    y: np.ndarray,
    depth: int,
    min_rows: int,
    draws: np.ndarray | None = None,
) -> tuple:
    """Grow one tree level by level. Returns each node's split cell, left child and mean, and each row's leaf.

    `draws` holds the rows' bootstrap weights. Bootstrap samples often produce pure nodes (a single distinct label),
    so no histograms are built for those nodes.
    """
    left_children = np.arange(2 ** (depth + 1))
    splits = np.full(len(left_children), shape[1] - 1)
    values = np.zeros(len(left_children))
    y, row_offsets, node = (
        quantize_targets(y),
        np.arange(len(y)) * shape[0],
        np.zeros(len(y), dtype=np.intp),
    )
    num_nodes, frontier = 1, np.zeros(1, dtype=np.intp)
    builder = _HistogramBuilder(
        shape, cells, (1 + 1j * y) * (1 if draws is None else draws)
    )

    def select_splits(histograms: np.ndarray) -> np.ndarray:
        return find_best_splits((histograms.real, histograms.imag), min_rows)

    for _ in range(depth):
        batches = (
            frontier[start : start + _NODE_BATCH_SIZE]
            for start in range(0, len(frontier), _NODE_BATCH_SIZE)
        )
        best = np.concatenate(
            [
                aggregator(
                    partial(builder.measure, node, num_nodes, batch), select_splits
                )
                for batch in batches
            ]
        )
        parents = frontier[best[:, 0] >= 0]
        best = best[best[:, 0] >= 0]
        children = num_nodes + np.arange(2 * len(parents))
        counts = best[:, 1:3].ravel()
        splits[parents], left_children[parents], values[children] = (
            best[:, 0],
            children[::2],
            best[:, 3:].ravel() / counts,
        )
        split = splits.take(node)
        node = left_children.take(node) + (
            cells.take(row_offsets + split // shape[1]) > split
        )
        num_nodes, frontier = (
            num_nodes + len(children),
            children[counts >= 2 * min_rows],
        )
        if draws is not None and len(frontier):
            frontier = frontier[
                aggregator(
                    partial(_compute_target_bounds, y, node, num_nodes), merge="max"
                ).sum(axis=0)[frontier]
                > 0
            ]
        if not len(frontier):
            break
        builder.hand_down(parents, children[::2] + (counts[1::2] > counts[::2]))
    return splits[:num_nodes], left_children[:num_nodes], values[:num_nodes], node


def _compute_target_bounds(y: np.ndarray, node: np.ndarray, size: int) -> np.ndarray:
    """Return the negated minimum and the maximum of the targets in each node."""
    bounds = np.full((2, size), -np.inf)
    for bound, signed_y in zip(bounds, (-y, y)):
        np.maximum.at(bound, node, signed_y)
    return bounds


class _HistogramBuilder:
    """Builds one tree's split histograms for a shard, with row counts as the real part and target sums as imaginary.

    Uses histogram subtraction: if the parent's histogram is cached, the larger child's is computed as the parent's
    minus the sibling's, without scanning its rows.
    """

    def __init__(self, shape: tuple, cells: np.ndarray, row_stats: np.ndarray):
        self._shape = shape
        self._cells = cells
        self._tallies = row_stats
        self._latest, self._inherited = {}, {}

    def hand_down(self, parents: np.ndarray, larger_children: np.ndarray) -> None:
        pairs = zip(parents.tolist(), larger_children.tolist())
        self._inherited = {
            child: self._latest[parent]
            for parent, child in pairs
            if parent in self._latest
        }

    def measure(
        self, node: np.ndarray, size: int, batch_nodes: np.ndarray
    ) -> np.ndarray:
        """Compute the histograms of `batch_nodes`, given each row's current `node` in a tree with `size` nodes."""
        histograms = np.zeros((len(batch_nodes), *self._shape), complex)
        node_slots = np.full(size, -1)
        node_slots[batch_nodes] = np.arange(len(batch_nodes))
        self._latest = dict(zip(batch_nodes.tolist(), histograms))
        siblings = {
            child: child + 1 if child % 2 else child - 1
            for child in self._latest
            if child in self._inherited
        }
        for child, sibling in siblings.items():
            if sibling not in self._latest:
                node_slots[sibling] = node_slots[child]
            node_slots[child] = -1
        row_slots = node_slots.take(node)
        active_rows = np.flatnonzero(row_slots >= 0)
        flat_indices = self._cells.take(active_rows, axis=0)
        flat_indices += histograms[0].size * row_slots.take(active_rows)[:, None]
        np.add.at(
            histograms.reshape(-1),
            flat_indices.ravel(),
            self._tallies.take(active_rows).repeat(self._shape[0]),
        )
        for child, sibling in siblings.items():
            np.subtract(
                self._inherited[child],
                histograms[node_slots[sibling]],
                out=self._latest[child],
            )
        return histograms


def find_best_splits(histograms: Sequence[np.ndarray], min_rows: int) -> np.ndarray:
    """Return each node's best split cell (-1 if none has a gain), then its left and right row counts and target sums.

    Empty bins are skipped because they produce the same split as the preceding bin. Ties go to the first candidate.
    """
    counts, target_sums = histograms
    num_nodes, num_features, num_bins = counts.shape
    best = np.full((num_nodes, 5), -1.0)
    candidates = np.flatnonzero(counts > 0)
    if not len(candidates):
        return best
    feature_offsets = np.searchsorted(
        candidates, np.arange(num_nodes * num_features + 1) * num_bins
    )
    node_offsets = feature_offsets[:-1:num_features]
    num_candidates = np.diff(feature_offsets[::num_features])
    nonempty_nodes = np.flatnonzero(num_candidates)
    node_counts = counts[:, 0].sum(axis=1)
    node_sums = target_sums[:, 0].sum(axis=1)
    reset_offsets = (
        feature_offsets[:-1]
        .reshape(num_nodes, num_features)[nonempty_nodes]
        .ravel()[1:]
    )

    def segmented_cumsum(histogram: np.ndarray, totals: np.ndarray) -> np.ndarray:
        values = histogram.reshape(-1)[candidates]
        values[reset_offsets] -= totals[nonempty_nodes].repeat(num_features)[:-1]
        return values.cumsum()

    left_counts = segmented_cumsum(counts, node_counts)
    left_sums = segmented_cumsum(target_sums, node_sums)
    right_counts = node_counts.repeat(num_candidates) - left_counts
    means = (node_sums / np.maximum(node_counts, 1)).repeat(num_candidates)
    is_valid = (left_counts >= min_rows) & (right_counts >= min_rows)
    gains = (
        np.square(left_sums - left_counts * means)
        * is_valid
        / np.maximum(left_counts * right_counts, 1)
    )
    max_gains = np.maximum.reduceat(gains, node_offsets[nonempty_nodes])
    max_indices = np.flatnonzero(
        gains == max_gains.repeat(num_candidates[nonempty_nodes])
    )
    split_nodes = nonempty_nodes[max_gains > 0]
    selected = max_indices[np.searchsorted(max_indices, node_offsets[split_nodes])]
    child_stats = (
        left_counts[selected],
        right_counts[selected],
        left_sums[selected],
        node_sums[split_nodes] - left_sums[selected],
    )
    best[split_nodes] = np.column_stack(
        [candidates[selected] % (num_features * num_bins), *child_stats]
    )
    return best


def ensemble(edges: np.ndarray, trees: list[tuple]) -> ArrayTrees:
    """Concatenate trees, each given as (split cells, left children, node values), into a single `ArrayTrees`."""
    sizes = np.array([len(splits) for splits, _, _ in trees])
    roots = sizes.cumsum() - sizes
    splits, left_children, values = map(np.concatenate, zip(*trees))
    features = (splits // edges.shape[1]).astype(np.int16)
    left_children = (left_children + roots.repeat(sizes)).astype(np.int32)
    return ArrayTrees(roots, features, edges.ravel()[splits], left_children, values)
