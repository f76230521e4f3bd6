"""Distributed training of random forests and gradient-boosted trees, with one Spark job per tree level.

Rows are binned once, to one byte per feature, and cached on the executors. Each job aggregates histograms for the
smaller child of every split; the larger child's come from histogram subtraction (Ke et al., NeurIPS 2017). Sums are
exact and bootstrap sampling is derived from the row keys, so the trees do not depend on row order or partitioning.

Input is (group ID, `Examples` chunk) pairs. Each group gets its own model, and all groups train in the same jobs.
Shuffle files are deleted once their rows are cached. If a cached partition is lost, Spark recomputes it from the input.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel

from aircast.ml import station_trees
from aircast.ml.base import MAX_SHARD_ROWS, Examples, GroupedExamples
from aircast.ml.binning import Binning
from aircast.ml.station_trees import ArrayTrees

_MIN_TASK_ROWS = 25_000
# Boosting scans all rows hundreds of times. Blocks of a few megabytes transfer to Python several times faster than
# large ones. A task also holds only one block at a time, so it can process more rows and avoid a histogram shuffle.
_BOOSTING_BLOCK_ROWS = 2**16
_BOOSTING_TASK_ROWS = 4 * MAX_SHARD_ROWS
_NODE_BATCH_SIZE = 32
# A node with over 1/16 of a block's rows is tracked as a boolean mask, which is cheaper than an array of row indices.
_MASK_SHARE = 16
# Nodes with at least this many rows count several features at once, in joint histograms that fit in the CPU cache.
_LARGE_NODE_ROWS = 8192
_MAX_JOINT_CELLS = 2**15
_CHECKPOINT_INTERVAL = 50
# Above this many partitions, histograms are pre-aggregated on the executors before they are collected.
_MAX_COLLECTED = 32
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class TreeEnsemble(NamedTuple):
    """A group's trees and the total split gain (reduction in squared error) of each feature."""

    trees: ArrayTrees
    gains: np.ndarray


class _Block(NamedTuple):
    """A batch of a partition's rows, all from one group. `bins` has shape (features, rows)."""

    group: int
    bins: np.ndarray
    targets: np.ndarray
    keys: np.ndarray | None


class _Tree(NamedTuple):
    """Per-node split cell, left child, mean and gain. `measured` holds the smaller child of each last-level split."""

    splits: np.ndarray
    lefts: np.ndarray
    values: np.ndarray
    gains: np.ndarray
    measured: np.ndarray


def bag(
    chunks: GroupedExamples,
    binnings: Mapping[int, Binning],
    trees: int,
    depth: int,
    seed: int,
) -> dict[int, TreeEnsemble]:
    """Fit each group's trees on bootstrap samples; their outputs are to be averaged. All trees grow one level per job.

    Each tree's histograms are shuffled to a single task, which chooses the splits and caches the histograms for the
    next level.
    """
    if not binnings:
        return {}
    context, shape = chunks.context, _shape(binnings)
    samples = [
        (group, multiplier)
        for group in binnings
        for multiplier in station_trees.bootstrap_multipliers(trees, seed)
    ]
    means = [binnings[group].mean for group, _ in samples]
    trees_by_index = dict.fromkeys(range(len(samples)), _root(shape))
    blocks = _build_blocks(chunks, binnings).persist(_STORAGE_LEVEL)
    num_partitions = min(
        len(samples), max(context.defaultParallelism, blocks.getNumPartitions())
    )
    cached_rdds = []
    try:
        for level in range(depth):
            # Broadcast only plain values, because this package and its classes may not be installed on the executors.
            growing = {
                index: (*samples[index], tuple(tree))
                for index, tree in trees_by_index.items()
                if len(tree.measured)
            }
            if not growing:
                break
            broadcast_trees = context.broadcast(growing)
            child_histograms = blocks.flatMap(
                partial(_compute_forest_histograms, broadcast_trees, shape)
            ).partitionBy(num_partitions)
            histograms = (
                child_histograms.union(cached_rdds[-1].mapValues(itemgetter(1)))
                if cached_rdds
                else child_histograms
            )
            choose_splits = partial(
                _choose_forest_splits, broadcast_trees, shape, means, level + 1 < depth
            )
            cached_rdds.append(
                histograms.groupByKey(num_partitions)
                .mapPartitions(choose_splits, preservesPartitioning=True)
                .persist(_STORAGE_LEVEL)
            )
            trees_by_index.update(cached_rdds[-1].mapValues(itemgetter(0)).collect())
            broadcast_trees.unpersist()
            for rdd in (blocks, cached_rdds[-1]):
                rdd.cleanShuffleDependencies(blocking=True)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in (blocks, *cached_rdds):
            rdd.unpersist()
    forests = defaultdict(list)
    for (group, _), mean, tree in zip(samples, means, trees_by_index.values()):
        forests[group].append(tree._replace(values=mean + tree.values))
    return {
        group: _build_ensemble(binnings[group], forest)
        for group, forest in forests.items()
    }


def fit_boosted_trees(
    chunks: GroupedExamples,
    binnings: Mapping[int, Binning],
    learning_rates: Sequence[float],
    depth: int,
    min_rows: int,
) -> dict[int, TreeEnsemble]:
    """Fit each group's boosted trees, starting from its mean label and adding one residual tree per learning rate.

    The SparkContext must have a checkpoint directory, which is used to periodically truncate the residuals' lineage.
    """
    if not binnings:
        return {}
    shape = _shape(binnings)
    trees_by_group = defaultdict(list)
    means = {group: binning.mean for group, binning in binnings.items()}
    blocks = _build_blocks(chunks, binnings, _BOOSTING_TASK_ROWS, _BOOSTING_BLOCK_ROWS)
    blocks = blocks.map(
        lambda block: block._replace(
            targets=block.targets - means[block.group], keys=None
        )
    )
    cached_rdds = []
    try:
        for iteration, rate in enumerate(learning_rates):
            cached_rdds.append(blocks.persist(_STORAGE_LEVEL))
            if iteration and not iteration % _CHECKPOINT_INTERVAL:
                blocks.checkpoint()
            trees = _fit_residual_trees(blocks, list(binnings), shape, depth, min_rows)
            blocks.cleanShuffleDependencies(blocking=True)
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            for group, tree in trees.items():
                trees_by_group[group].append(
                    tree._replace(
                        values=rate * tree.values + (0 if iteration else means[group])
                    )
                )
            blocks = blocks.map(partial(_update_residuals, trees, shape, rate))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return {
        group: _build_ensemble(binnings[group], trees)
        for group, trees in trees_by_group.items()
    }


def _shape(binnings: Mapping[int, Binning]) -> tuple[int, int]:
    return next(iter(binnings.values())).edges.shape


def _build_blocks(
    chunks: GroupedExamples,
    binnings: Mapping[int, Binning],
    task_rows: int = MAX_SHARD_ROWS,
    block_rows: float = math.inf,
) -> RDD:
    """Bin the rows and partition them by key into full waves of bounded-size tasks. Blocks are flushed at `block_rows`."""
    total_rows = sum(binning.rows for binning in binnings.values())
    cores = chunks.context.defaultParallelism
    num_partitions = min(
        math.ceil(total_rows / _MIN_TASK_ROWS),
        cores * math.ceil(total_rows / cores / task_rows),
    )
    partition_ranges, offset = {}, 0
    for group, binning in binnings.items():
        partition_ranges[group] = offset, math.ceil(
            binning.rows * num_partitions / total_rows
        )
        offset += partition_ranges[group][1]

    def bin_and_partition(chunk: tuple[int, Examples]) -> Iterator[tuple[int, _Block]]:
        group, (x, y, keys) = chunk
        edges, (first_partition, partition_count) = (
            binnings[group].edges,
            partition_ranges[group],
        )
        bins = np.empty(x.T.shape, np.min_scalar_type(edges.shape[1] - 1))
        for index, column in enumerate(x.T):
            bins[index] = np.searchsorted(edges[index, :-1], column)
        partition_ids = (first_partition + keys % partition_count) % num_partitions
        for partition_id in np.unique(partition_ids).tolist():
            row_indices = np.flatnonzero(partition_ids == partition_id)
            yield partition_id, _Block(
                group, bins.take(row_indices, axis=1), y[row_indices], keys[row_indices]
            )

    def concat_parts(group: int, parts: list) -> _Block:
        return _Block(
            group, *(np.concatenate(arrays, axis=-1) for arrays in zip(*parts))
        )

    def merge_blocks(partition: Iterable[tuple[int, _Block]]) -> Iterator[_Block]:
        buffers = defaultdict(list)
        row_counts = defaultdict(int)
        for _, part in partition:
            buffers[part.group].append(part[1:])
            row_counts[part.group] += len(part.targets)
            if row_counts[part.group] >= block_rows:
                del row_counts[part.group]
                yield concat_parts(part.group, buffers.pop(part.group))
        for group, parts in buffers.items():
            yield concat_parts(group, parts)

    return (
        chunks.mapPartitions(
            lambda partition: chain.from_iterable(map(bin_and_partition, partition))
        )
        .partitionBy(num_partitions)
        .mapPartitions(merge_blocks)
    )


def _compute_forest_histograms(
    growing: Broadcast, shape: tuple, block: _Block
) -> Iterator[tuple]:
    """Yield each tree's sparse histograms. Large nodes are processed during traversal, small ones in batches after it."""
    samples = {
        index: (multiplier, _Tree(*tree))
        for index, (group, multiplier, tree) in growing.value.items()
        if group == block.group
    }
    routes = {
        index: _build_routing_table(tree, tree.measured)
        for index, (_, tree) in samples.items()
    }
    sparse_histograms = defaultdict(list)
    small_nodes = defaultdict(list)
    for rows, nodes in _iter_node_rows(routes, shape, block.bins):
        if len(rows) < _LARGE_NODE_ROWS:
            rows = rows.astype(np.int32)
            for index, position in nodes:
                small_nodes[index].append((position, rows))
            continue
        histograms = _compute_node_histograms(
            shape, block, rows, [samples[index][0] for index, _ in nodes]
        )
        for (index, position), histogram in zip(nodes, histograms):
            sparse_histograms[index].append(
                _to_sparse_histograms([position], histogram)
            )
    for index, (multiplier, _) in samples.items():
        for batch in _batch_nodes(small_nodes.pop(index, [])):
            positions, node_rows = zip(*batch)
            sparse_histograms[index].append(
                _to_sparse_histograms(
                    positions, _build_histograms(shape, block, node_rows, multiplier)
                )
            )
        yield index, ("children", sparse_histograms.pop(index, []))


def _compute_node_histograms(
    shape: tuple, block: _Block, rows: np.ndarray, multipliers: list
) -> Iterator[np.ndarray]:
    """Compute a large node's histogram for the bootstrap sample of each tree that shares the node."""
    if len(multipliers) == 1:
        rows = rows.compress(
            station_trees.bootstrap_counts(block.keys.take(rows), multipliers[0]) > 0
        )
    bundles = _bundle_features(block.bins, rows)
    tallies = _tallies(block, rows)
    keys = block.keys.take(rows)
    return (
        _joint_histogram(
            shape, bundles, tallies * station_trees.bootstrap_counts(keys, multiplier)
        )
        for multiplier in multipliers
    )


def _choose_forest_splits(
    growing: Broadcast, shape: tuple, means: list, keep: bool, arrived: Iterable
) -> Iterator[tuple]:
    for index, parts in arrived:
        if index not in growing.value:
            continue
        tree = _Tree(*growing.value[index][-1])
        histograms = defaultdict(
            partial(np.zeros, (len(tree.measured), *shape), complex)
        )
        for kind, batches in parts:
            for batch in batches:
                _add_sparse_histograms(histograms[kind], *batch)
        tree, parents = _grow_level(
            tree, histograms["children"], histograms.get("parents"), 1, means[index]
        )
        position_batches = _batch_nodes(np.arange(len(parents) if keep else 0))
        yield index, (
            tree,
            (
                "parents",
                list(
                    map(
                        _to_sparse_histograms,
                        position_batches,
                        map(np.array, _batch_nodes(parents)),
                    )
                ),
            ),
        )


def _fit_residual_trees(
    blocks: RDD, groups: list[int], shape: tuple, depth: int, min_rows: int
) -> dict[int, _Tree]:
    """Fit one tree per group. Histograms are few, so splits are chosen on the driver to avoid a shuffle per level."""
    trees = dict.fromkeys(groups, _root(shape))
    parents = {}
    num_partitions = blocks.getNumPartitions()
    for _ in range(depth):
        growing = {group: tree for group, tree in trees.items() if len(tree.measured)}
        if not growing:
            break
        histograms_rdd = blocks.mapPartitions(
            partial(_compute_partition_histograms, growing, shape)
        )
        if num_partitions > _MAX_COLLECTED:
            repartitioned_rdd = histograms_rdd.repartition(math.isqrt(num_partitions))
            histograms_rdd = repartitioned_rdd.mapPartitions(
                lambda parts: _pack_histograms_by_group(_sum_histograms(shape, parts))
            )
        for group, histograms in _sum_histograms(
            shape, histograms_rdd.collect()
        ).items():
            trees[group], parents[group] = _grow_level(
                trees[group], histograms, parents.get(group), min_rows
            )
    return trees


def _compute_partition_histograms(
    growing: dict[int, _Tree], shape: tuple, blocks: Iterable[_Block]
) -> list[tuple]:
    return _pack_histograms_by_group(
        reduce(
            _merge_by_group,
            map(partial(_compute_residual_histograms, growing, shape), blocks),
            {},
        )
    )


def _pack_histograms_by_group(
    histograms_by_group: dict[int, np.ndarray],
) -> list[tuple]:
    return [
        (group, _to_sparse_histograms(range(len(histograms)), histograms))
        for group, histograms in histograms_by_group.items()
    ]


def _sum_histograms(shape: tuple, parts: Iterable[tuple]) -> dict[int, np.ndarray]:
    histograms_by_group = {}
    for group, (positions, *cells) in parts:
        if group not in histograms_by_group:
            histograms_by_group[group] = np.zeros((len(positions), *shape), complex)
        _add_sparse_histograms(histograms_by_group[group], positions, *cells)
    return histograms_by_group


def _compute_residual_histograms(
    growing: dict[int, _Tree], shape: tuple, block: _Block
) -> dict[int, np.ndarray]:
    if block.group not in growing:
        return {}
    tree, small_nodes = growing[block.group], {}
    histograms = np.zeros((len(tree.measured), *shape), complex)
    for rows, [(_, position)] in _iter_node_rows(
        {0: _build_routing_table(tree, tree.measured)}, shape, block.bins
    ):
        if len(rows) < _LARGE_NODE_ROWS:
            small_nodes[position] = rows
        else:
            histograms[position] = _joint_histogram(
                shape, _bundle_features(block.bins, rows), _tallies(block, rows)
            )
    if small_nodes:
        histograms[list(small_nodes)] = _build_histograms(
            shape, block, list(small_nodes.values())
        )
    return {block.group: histograms}


def _merge_by_group(one: dict, other: dict) -> dict:
    return (
        one
        | other
        | {group: one[group] + other[group] for group in one.keys() & other.keys()}
    )


def _update_residuals(
    trees: dict[int, _Tree], shape: tuple, rate: float, block: _Block
) -> _Block:
    tree = trees[block.group]
    residuals = block.targets.copy()
    leaves = np.flatnonzero(tree.lefts == np.arange(len(tree.lefts)))
    for rows, [(_, position)] in _iter_node_rows(
        {0: _build_routing_table(tree, leaves)}, shape, block.bins
    ):
        np.subtract.at(residuals, rows, rate * tree.values[leaves[position]])
    return block._replace(targets=residuals)


def _root(shape: tuple) -> _Tree:
    return _Tree(
        np.array([shape[1] - 1]), np.array([0]), np.zeros(1), np.zeros(1), np.array([0])
    )


def _build_routing_table(
    tree: _Tree, target_nodes: np.ndarray
) -> tuple[list, list, dict[int, int | None]]:
    """Return a tree's splits, its left children, and each node's position in `target_nodes` (None for ancestors)."""
    parents = (
        np.flatnonzero(tree.lefts != np.arange(len(tree.lefts))).repeat(2).tolist()
    )
    positions = {node: position for position, node in enumerate(target_nodes.tolist())}
    for node in target_nodes.tolist():
        while node and (node := parents[node - 1]) not in positions:
            positions[node] = None
    return tree.splits.tolist(), tree.lefts.tolist(), positions


def _iter_node_rows(
    routes: Mapping[int, tuple], shape: tuple, bins: np.ndarray
) -> Iterator[tuple[np.ndarray, list]]:
    """Yield the row indices of each non-empty target node, with the (tree index, position) pairs that share the node.

    Trees that start with the same splits, as is typical for large samples, share one traversal until they diverge.
    """

    def traverse(
        rows: np.ndarray, nodes: list[tuple[int, int]]
    ) -> Iterator[tuple[np.ndarray, list]]:
        reached_targets = []
        children_by_split = defaultdict(lambda: ([], []))
        for index, node in nodes:
            splits, lefts, positions = routes[index]
            if positions[node] is not None:
                reached_targets.append((index, positions[node]))
                continue
            for side in (0, 1):
                if lefts[node] + side in positions:
                    children_by_split[splits[node]][side].append(
                        (index, lefts[node] + side)
                    )
        if rows.dtype == bool and np.count_nonzero(rows) * _MASK_SHARE < len(rows):
            rows = np.flatnonzero(rows)
        if not len(rows):
            return
        is_mask = rows.dtype == bool
        if reached_targets:
            yield np.flatnonzero(rows) if is_mask else rows, reached_targets
        for split, sides in children_by_split.items():
            feature_bins = (
                bins[split // shape[1]]
                if is_mask
                else bins[split // shape[1]].take(rows)
            )
            for compare, children in zip((np.less_equal, np.greater), sides):
                if children:
                    child_mask = compare(feature_bins, split % shape[1])
                    yield from traverse(
                        child_mask & rows if is_mask else rows.compress(child_mask),
                        children,
                    )

    return traverse(np.ones(bins.shape[1], bool), [(index, 0) for index in routes])


def _tallies(block: _Block, rows: np.ndarray) -> np.ndarray:
    """Encode each row as a complex number (real: 1, imaginary: target), so one pass accumulates counts and sums."""
    return 1 + 1j * station_trees.quantize_targets(block.targets.take(rows))


def _build_histograms(
    shape: tuple,
    block: _Block,
    node_rows: Sequence[np.ndarray],
    multiplier: np.uint64 | None = None,
) -> np.ndarray:
    """Build histograms indexed by node, feature and bin. If `multiplier` is given, use that tree's bootstrap sample."""
    rows = np.concatenate(node_rows, dtype=np.intp)
    histograms = np.zeros((len(node_rows), *shape), complex)
    offsets = np.repeat(
        np.arange(len(node_rows)) * math.prod(shape), list(map(len, node_rows))
    )
    sample_weights = 1
    if multiplier is not None:
        sample_weights = station_trees.bootstrap_counts(
            block.keys.take(rows), multiplier
        )
        in_bag = np.flatnonzero(sample_weights > 0)
        rows = rows.take(in_bag)
        offsets = offsets.take(in_bag)
        sample_weights = sample_weights.take(in_bag)
    tallies = _tallies(block, rows) * sample_weights
    for index, feature_bins in enumerate(block.bins):
        np.add.at(
            histograms.reshape(-1)[index * shape[1] :],
            offsets + feature_bins.take(rows),
            tallies,
        )
    return histograms


def _bundle_features(
    bins: np.ndarray, rows: np.ndarray
) -> list[tuple[dict[int, int], np.ndarray]]:
    """Group features into bundles, each with its features' bin counts and every row's cell in their joint histogram."""
    node_bins = bins if len(rows) == bins.shape[1] else bins.take(rows, axis=1)
    bin_counts = [int(max_bin) + 1 for max_bin in node_bins.max(axis=1, initial=0)]
    pending = deque(np.argsort(bin_counts).tolist())
    max_cells = min(len(rows) // 4, _MAX_JOINT_CELLS)
    bundles = []
    while pending:
        index = pending.pop()
        features = {index: bin_counts[index]}
        cells = node_bins[index]
        while (
            pending
            and math.prod(features.values()) * bin_counts[pending[0]] <= max_cells
        ):
            index = pending.popleft()
            features[index], cells = (
                bin_counts[index],
                cells * np.uint16(bin_counts[index]) + node_bins[index],
            )
        bundles.append((features, cells))
    return bundles


def _joint_histogram(
    shape: tuple, bundles: list[tuple], tallies: np.ndarray
) -> np.ndarray:
    """Compute one node's histogram by feature and bin, as the marginals of its bundles' joint histograms."""
    histogram = np.zeros(shape, complex)
    for features, cells in bundles:
        joint = np.zeros(math.prod(features.values()), complex)
        np.add.at(joint, cells.astype(np.intp), tallies)
        for index, num_bins in features.items():
            by_bin = joint.reshape(num_bins, -1)
            histogram[index, :num_bins], joint = by_bin.sum(axis=1), by_bin.sum(axis=0)
    return histogram


def _batch_nodes(nodes: Sequence) -> Iterator[Sequence]:
    return (
        nodes[start : start + _NODE_BATCH_SIZE]
        for start in range(0, len(nodes), _NODE_BATCH_SIZE)
    )


def _to_sparse_histograms(
    places: Sequence[int], table: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode histograms as node positions, a non-empty cell bitmask, counts and sums. Deep nodes are mostly empty."""
    non_empty = table.reshape(-1).real > 0
    cells = table.reshape(-1).compress(non_empty)
    return (
        np.array(places),
        np.packbits(non_empty),
        _downcast_lossless(cells.real),
        _downcast_lossless(cells.imag),
    )


def _add_sparse_histograms(
    histograms: np.ndarray,
    places: np.ndarray,
    mask: np.ndarray,
    counts: np.ndarray,
    sums: np.ndarray,
) -> None:
    cell_indices = np.flatnonzero(np.unpackbits(mask).view(bool))
    offsets = np.arange(len(places) + 1) * histograms[0].size
    cell_indices += np.repeat(
        places * histograms[0].size - offsets[:-1],
        np.diff(np.searchsorted(cell_indices, offsets)),
    )
    tallies = np.empty(len(cell_indices), complex)
    tallies.real, tallies.imag = counts, sums
    np.add.at(histograms.reshape(-1), cell_indices, tallies)


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest unsigned integer type if that is lossless; otherwise return a copy."""
    if values.min(initial=0) < 0 or (max_value := values.max(initial=0)) >= 2**32:
        return values.copy()
    int_values = values.astype(np.min_scalar_type(int(max_value)))
    return int_values if np.array_equal(int_values, values) else values.copy()


def _grow_level(
    tree: _Tree,
    child_histograms: np.ndarray,
    parents: Sequence[np.ndarray] | None,
    min_rows: int,
    mean: float = 0.0,
) -> tuple[_Tree, list[np.ndarray]]:
    """Split the last level's nodes, with targets centred on `mean`. Returns the tree and the split nodes' histograms.

    The histograms in `parents` are overwritten with those of their larger children to avoid copying a whole level.
    """
    nodes, histograms = tree.measured, list(child_histograms)
    if parents is not None:
        nodes = np.concatenate([nodes, np.where(nodes % 2, nodes + 1, nodes - 1)])
        histograms += [
            np.subtract(parent, child, out=parent)
            for parent, child in zip(parents, child_histograms)
        ]
    centred_batches = (
        (batch.real, batch.imag - mean * batch.real)
        for batch in map(np.array, _batch_nodes(histograms))
    )
    best_splits = np.concatenate(
        [station_trees.find_best_splits(batch, min_rows) for batch in centred_batches]
    )
    split_positions = np.argsort(nodes)
    split_positions = split_positions[best_splits[split_positions, 0] >= 0]
    nodes = nodes[split_positions]
    best_splits = best_splits[split_positions]
    cells = best_splits[:, 0]
    counts = best_splits[:, 1:3]
    means = best_splits[:, 3:] / best_splits[:, 1:3]

    children = len(tree.lefts) + np.arange(2 * len(nodes))
    splits = np.append(
        tree.splits, np.full(len(children), child_histograms.shape[2] - 1)
    )
    lefts = np.append(tree.lefts, children)
    gains = np.append(tree.gains, np.zeros(len(children)))
    splits[nodes], lefts[nodes] = cells, children[::2]
    gains[nodes] = (
        np.square(means[:, 0] - means[:, 1]) * counts.prod(axis=1) / counts.sum(axis=1)
    )
    smaller_children = children[::2] + counts.argmin(axis=1)
    return _Tree(
        splits, lefts, np.append(tree.values, means), gains, smaller_children
    ), [histograms[position] for position in split_positions]


def _build_ensemble(binning: Binning, trees: list[_Tree]) -> TreeEnsemble:
    num_features, num_bins = binning.edges.shape
    gains = sum(
        np.bincount(tree.splits // num_bins, tree.gains, num_features) for tree in trees
    )
    return TreeEnsemble(
        station_trees.ensemble(binning.edges, [tree[:3] for tree in trees]), gains
    )
