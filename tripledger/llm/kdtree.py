"""A balanced kd-tree over a bounded set of low-dimensional points."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np

from tripledger.task_files import register_pickle_by_value


class KdTree:
    """Splits at the median of the highest-variance axis until leaves have at most ``leaf_size`` points.

    The root is node 1, and node n has children 2n and 2n + 1. The leaf bounding boxes cover the whole
    space, so unseen points can also be assigned to a leaf. All distances are squared Euclidean.
    """

    def __init__(self, points: np.ndarray, leaf_size: float) -> None:
        self._points = points
        self._depth = int(np.ceil(np.log2(max(len(points) / max(leaf_size, 2), 1))))
        self._low = np.full((2 << self._depth, points.shape[1]), -np.inf)
        self._high = -self._low
        self._axes = np.zeros(1 << self._depth, np.int64)
        self._leaves = {1: np.arange(len(points))}
        for node in range(1, 1 << self._depth):
            self._split(node)

    def _split(self, node: int) -> None:
        rows = self._leaves.pop(node)
        left = 2 * node
        right = 2 * node + 1
        axis = self._axes[node] = self._points[rows].var(axis=0).argmax()
        rows = rows[self._points[rows, axis].argsort(kind="stable")]
        self._leaves[left], self._leaves[right] = np.array_split(rows, 2)
        self._low[[left, right]], self._high[[left, right]] = (
            self._low[node],
            self._high[node],
        )
        self._high[left, axis] = self._low[right, axis] = self._points[
            self._leaves[right][0], axis
        ]

    def _distances(
        self, points: np.ndarray, nodes: np.ndarray | list[int]
    ) -> np.ndarray:
        return ((points - points.clip(self._low[nodes], self._high[nodes])) ** 2).sum(
            axis=1
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf whose bounding box contains each point."""
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            axes = self._axes[nodes]
            goes_right = (
                points[np.arange(len(points)), axes] >= self._high[2 * nodes, axes]
            )
            nodes = 2 * nodes + goes_right
        return nodes

    def leaves_within(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Return the leaves whose bounding boxes are within ``squared_radius`` of ``point``."""
        nodes = np.ones(1, np.int64)
        for _ in range(self._depth):
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            nodes = nodes[self._distances(point, nodes) <= squared_radius]
        return nodes

    def nearest_first(
        self, point: np.ndarray, step: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield all row indices and distances from ``point``, nearest first, in batches of up to ``step``.

        Leaves are visited lazily in best-first order, twice as many in each round.
        """
        frontier, num_leaves = [(0.0, 1)], 1
        rows = np.empty(0, np.int64)
        distances = np.empty(0)
        while frontier:
            new_rows = self._open_leaves(point, frontier, num_leaves)
            offsets = self._points[new_rows] - point
            rows = np.concatenate([rows, new_rows])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )

            is_ready = distances <= (frontier[0][0] if frontier else np.inf)
            ready = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            for start in range(0, len(ready), step):
                yield rows[ready[start : start + step]], distances[
                    ready[start : start + step]
                ]
            rows = rows[~is_ready]
            distances = distances[~is_ready]
            num_leaves = 2 * num_leaves

    def _open_leaves(
        self, point: np.ndarray, frontier: list, num_leaves: int
    ) -> np.ndarray:
        """Pop the nearest ``num_leaves`` leaves off the heap of unvisited nodes and return their rows."""
        leaf_rows = []
        while frontier and len(leaf_rows) < num_leaves:
            _, node = heapq.heappop(frontier)
            if node in self._leaves:
                leaf_rows.append(self._leaves[node])
                continue
            children = [2 * node, 2 * node + 1]
            for entry in zip(self._distances(point, children).tolist(), children):
                heapq.heappush(frontier, entry)
        return np.concatenate(leaf_rows)


register_pickle_by_value(__name__)
