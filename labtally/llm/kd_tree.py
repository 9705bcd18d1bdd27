"""A kd-tree for batched neighbour search over successive distance ranges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Offset each split from its median so that rounding errors cannot move that point across it.
_TOLERANCE = 1e-9


class KdTree:
    """Splits points at the median of their widest axis, down to leaves of ``leaf_size`` or more.

    All distances are squared.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, indices: np.ndarray | None = None
    ):
        self._members = np.arange(len(points)) if indices is None else indices
        subset = points[self._members]
        self._low = subset.min(axis=0)
        self._high = subset.max(axis=0)
        self._halves: list[KdTree] = []
        if len(subset) < 2 * leaf_size:
            self._points = subset.T.copy()
            self._norms = (subset**2).sum(axis=1)
            return
        self._axis = int(np.argmax(self._high - self._low))
        halves = np.array_split(
            self._members[np.argsort(subset[:, self._axis], kind="stable")], 2
        )
        self._halves = [KdTree(points, leaf_size, half) for half in halves]

    def reach_for(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a radius per query that covers ``k`` points of its leaf, or all if fewer."""
        if not self._halves:
            kth = min(k, len(self._members)) - 1
            return np.partition(self._distances(queries), kth, axis=1)[:, kth]
        radii = np.empty(len(queries))
        is_upper = queries[:, self._axis] > self._halves[0]._high[self._axis]
        for child, mask in zip(self._halves, (~is_upper, is_upper)):
            if mask.any():
                radii[mask] = child.reach_for(queries[mask], k)
        return radii

    def shell(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        inner: np.ndarray,
        outer: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Find the points between the ``inner`` and ``outer`` radius of each ``active`` query.

        A query skips nodes whose bounding box is beyond its outer radius. Each leaf yields the
        indices of the queries that reached it, its point indices, and a mask of the pairs in range.
        """
        active_queries = queries[active]
        gaps = active_queries - active_queries.clip(self._low, self._high)
        active = active[np.einsum("ij,ij->i", gaps, gaps) <= outer[active]]
        if not len(active):
            return
        for child in self._halves:
            yield from child.shell(queries, active, inner, outer)
        if not self._halves:
            distances = self._distances(queries[active])
            in_range = (distances > inner[active, None]) & (
                distances <= outer[active, None]
            )
            yield active, self._members, in_range

    def _distances(self, queries: np.ndarray) -> np.ndarray:
        norms = np.einsum("ij,ij->i", queries, queries)
        return np.maximum(norms[:, None] + self._norms - 2 * queries @ self._points, 0)


class KdPartitioner:
    """Partitions the whole space into numbered cells using the first ``depth`` levels of a kd-tree.

    Splits are fitted to a sample. Node ``n`` has children ``2n`` and ``2n + 1``; the root is 1.
    """

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._axes = np.zeros(2**depth, np.int64)
        self._cuts = np.zeros(2**depth)
        node_points = {1: sample}
        for node in range(1, 2**depth):
            points = node_points.pop(node)
            if len(points):
                self._axes[node] = np.argmax(points.var(axis=0))
                self._cuts[node] = np.median(points[:, self._axes[node]]) + _TOLERANCE
            is_upper = points[:, self._axes[node]] > self._cuts[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_upper],
                points[is_upper],
            )

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell index of each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int64)
        for _ in range(self._depth):
            nodes = 2 * nodes + (points[rows, self._axes[nodes]] > self._cuts[nodes])
        return nodes - 2**self._depth
