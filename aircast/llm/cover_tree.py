"""Exact maximum inner product search between two blocks of integer vectors, using dual cover tree traversal.

The tree follows Beygelzimer, Kakade and Langford (2006), and the bound follows Curtin and Ram (2014).
"""

import math
from dataclasses import dataclass, field
from heapq import heappop, heappush
from itertools import count

import numpy as np

from aircast.errors import InvalidDataError

BASE = 1.3
LEAF_SIZE = 64
NO_SCORE = -(2**63 - 1)

_CENTRE_BATCH_SIZE = 64

# Bounds are computed in floating point and widened by this relative tolerance so rounding never prunes a true result.
_TOLERANCE = 1e-9


@dataclass
class Node:
    """A tree node covering points `start` to `stop`. All lie within `radius` of `centre`, whose L2 norm is `norm`."""

    start: int
    stop: int
    centre: np.ndarray
    norm: float
    radius: float
    children: list["Node"] = field(default_factory=list)


class CoverTree:
    """A cover tree over `vectors`, built top-down. `order` permutes the vectors so each node is a contiguous range.

    A node's children are centred on an epsilon-net of its points at the next smaller power of `BASE`. The first child
    keeps the node's centre (nesting), the centres are further apart than that scale (separation), and each child's
    points lie within it (covering). Children with very few points are merged into leaves to be scored together.
    """

    def __init__(self, vectors: np.ndarray, leaf_size: int = LEAF_SIZE):
        self._points = vectors.astype(np.float64)
        self._leaf_size = leaf_size
        self.order = np.arange(len(vectors))
        self.root = self._node(0, self.order.copy(), self._points[0])
        stack = [self.root]
        while stack:
            node = stack.pop()
            if node.stop - node.start > leaf_size:
                stack += self._split(node)

    def _node(self, start: int, members: np.ndarray, centre: np.ndarray) -> Node:
        self.order[start : start + len(members)] = members
        radius = np.linalg.norm(self._points[members] - centre, axis=1).max()
        return Node(
            start,
            start + len(members),
            centre,
            float(np.linalg.norm(centre)),
            float(radius),
        )

    def _split(self, node: Node) -> list[Node]:
        """Create a node's children and return those that can be split further."""
        members = self.order[node.start : node.stop].copy()
        balls = (
            self._net(members, node.radius) if node.radius else list(members[:, None])
        )
        merge_threshold = self._leaf_size // 8
        points_to_merge = np.array(
            [point for ball in balls if len(ball) <= merge_threshold for point in ball],
            np.int64,
        )
        leaves = [
            points_to_merge[start : start + self._leaf_size]
            for start in range(0, len(points_to_merge), self._leaf_size)
        ]
        start = node.start
        for ball in [*(ball for ball in balls if len(ball) > merge_threshold), *leaves]:
            node.children.append(self._node(start, ball, self._points[ball[0]]))
            start += len(ball)
        return node.children[: len(node.children) - len(leaves)]

    def _net(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Greedily cover the members with balls of the next smaller scale. Each ball's first index is its centre."""
        scale = BASE ** (math.ceil(math.log(radius, BASE) - _TOLERANCE) - 1)
        balls = []
        points = self._points[members] - self._points[members[0]]
        while len(members):
            squared_norms = np.einsum("ij,ij->i", points, points)
            uncovered = np.ones(len(members), bool)
            inner_products = points[:_CENTRE_BATCH_SIZE] @ points.T
            for centre, in_ball in enumerate(
                squared_norms[:_CENTRE_BATCH_SIZE, None]
                + squared_norms
                - 2 * inner_products
                <= scale**2
            ):
                if uncovered[centre]:
                    in_ball[centre] = True
                    balls.append(members[in_ball & uncovered])
                    uncovered &= ~in_ball
            members = members[uncovered]
            points = points[uncovered]
        return balls


class DualTreeSearch:
    """Find the top `k` rows by inner product for each query, excluding its own id and breaking ties by smaller id.

    Row i of `scores` and `ids` holds the results for query i, best first. Scores are padded with `NO_SCORE` when there
    are too few candidates. `scored_pairs` counts the inner products computed after pruning.
    """

    def __init__(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        rows: np.ndarray,
        row_ids: np.ndarray,
        k: int,
    ):
        query_tree = CoverTree(queries)
        row_tree = CoverTree(rows)
        exact_dtype = _select_exact_dtype(queries, rows)
        self._queries = queries[query_tree.order].astype(exact_dtype)
        self._query_ids = query_ids[query_tree.order]
        self._rows = rows[row_tree.order].astype(exact_dtype)
        self._row_ids = row_ids[row_tree.order]
        self._query_norms = np.linalg.norm(self._queries, axis=1)
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.scored_pairs = 0
        self._traverse(query_tree.root, row_tree.root)
        input_order = np.argsort(query_tree.order)
        self.scores, self.ids = self.scores[input_order], self.ids[input_order]

    def _traverse(self, query_root: Node, row_root: Node) -> None:
        """Traverse both trees best-first, pruning node pairs that cannot improve any query's top k."""
        tiebreak = count()
        heap = [(-math.inf, next(tiebreak), query_root, row_root)]
        while heap:
            negated_bound, _, query_node, row_node = heappop(heap)
            if (
                -negated_bound
                < self.scores[query_node.start : query_node.stop, -1].min()
            ):
                continue
            if query_node.children and (
                query_node.radius > row_node.radius or not row_node.children
            ):
                pairs = [(child, row_node) for child in query_node.children]
            elif row_node.children:
                pairs = [(query_node, child) for child in row_node.children]
            else:
                self._score_leaves(query_node, row_node)
                continue
            for pair in pairs:
                heappush(
                    heap, (-_inner_product_upper_bound(*pair), next(tiebreak), *pair)
                )

    def _score_leaves(self, query_leaf: Node, row_leaf: Node) -> None:
        """Prune individual queries, score the rest against every row in `row_leaf`, and update their top k."""
        query_indices = np.arange(query_leaf.start, query_leaf.stop)
        row_slice = slice(row_leaf.start, row_leaf.stop)
        padded_radius = row_leaf.radius + _TOLERANCE * (row_leaf.radius + row_leaf.norm)
        bounds = (
            self._queries[query_indices] @ row_leaf.centre
            + self._query_norms[query_indices] * padded_radius
        )
        query_indices = query_indices[bounds >= self.scores[query_indices, -1]]
        scores = (self._queries[query_indices] @ self._rows[row_slice].T).astype(
            np.int64
        )
        ids = self._row_ids[row_slice]
        self.scored_pairs += scores.size
        scores[self._query_ids[query_indices, None] == ids] = NO_SCORE
        is_candidate = scores >= self.scores[query_indices, -1:]
        to_update = np.flatnonzero(is_candidate.any(axis=1))
        candidate_rows = is_candidate.any(axis=0)
        if len(to_update):
            query_indices = query_indices[to_update]
            scores = np.hstack(
                [self.scores[query_indices], scores[to_update][:, candidate_rows]]
            )
            ids = np.hstack(
                [
                    self.ids[query_indices],
                    np.tile(ids[candidate_rows], (len(to_update), 1)),
                ]
            )
            top_k = (
                np.arange(len(to_update))[:, None],
                np.lexsort((ids, -scores))[:, : self.scores.shape[1]],
            )
            self.scores[query_indices], self.ids[query_indices] = (
                scores[top_k],
                ids[top_k],
            )


def _inner_product_upper_bound(query_node: Node, rows: Node) -> float:
    """Return an upper bound on the inner product between any point of one node and any point of the other."""
    margin = (
        query_node.radius * rows.norm
        + rows.radius * query_node.norm
        + query_node.radius * rows.radius
    )
    return (
        float(query_node.centre @ rows.centre)
        + margin
        + _TOLERANCE * (margin + query_node.norm * rows.norm)
    )


def _select_exact_dtype(queries: np.ndarray, rows: np.ndarray) -> type:
    """Return the fastest dtype that represents every inner product exactly."""
    max_product = (
        np.linalg.norm(queries, axis=1).max()
        * np.linalg.norm(rows, axis=1).max()
        * (1 + _TOLERANCE)
    )
    if max_product >= 2**63:
        raise InvalidDataError(
            "The vectors are so long that their inner products may not fit in 64 bits."
        )
    return np.float64 if max_product < 2**53 else np.int64
