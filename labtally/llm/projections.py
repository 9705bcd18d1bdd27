"""Approximate vector search using a small number of 2-stable random projections.

The method follows Sun et al., "SRS: solving c-approximate nearest neighbor queries in high
dimensional Euclidean space with a tiny index" (2014). Under ``m`` Gaussian projections, a squared
distance is multiplied by a chi-square variable with ``m`` degrees of freedom. Candidates are
retrieved from a kd-tree over the projected space, nearest first, and verified against the original
vectors. The search terminates once it is unlikely to have missed a better match.

Maximum inner product search reduces to nearest neighbour search when all vectors are lifted onto a
sphere by adding one coordinate (Neyshabur and Srebro, 2015).
"""

from __future__ import annotations

import math

import numpy as np

from labtally.llm.arrays import concat_ranges, run_offsets
from labtally.llm.kd_tree import KdTree

_LEAF_POINTS = 64
_VERIFIED_COMPONENTS = 2**15

# Growth factor of the squared search radius from one spherical shell to the next.
_GROWTH = 1.4

# Tolerance added to a shell's boundary to absorb rounding error in the distance that defines it.
_MARGIN = 1e-9


class Projection:
    """Gaussian projection to ``axes`` dimensions, with a confidence-based early termination test."""

    def __init__(self, axes: int, confidence: float, seed: int) -> None:
        self.axes = axes
        self._seed = seed
        self._quantile = chi_square_quantile(confidence, axes)

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the projections of the L2-normalised vectors, and the original norms."""
        norms = _norms(vectors)
        return vectors / norms[:, None] @ self._matrix(vectors.shape[1])[1:], norms

    def lift(self, norm_ratios: np.ndarray) -> np.ndarray:
        """Return the projection of the added coordinate, given each vector's norm / radius."""
        return np.sqrt(np.maximum(1 - norm_ratios**2, 0))[:, None] * self._matrix(0)

    def reach(
        self, scores: np.ndarray, norms: np.ndarray, radius: np.ndarray
    ) -> np.ndarray:
        """Return the squared projected search radius for matches scoring at least ``scores``."""
        return self._quantile * np.clip(2 - 2 * scores / norms / radius, 0, 4) + _MARGIN

    def _matrix(self, dimension: int) -> np.ndarray:
        """Generate the projection matrix, with one row per coordinate.

        Row 0 is for the added coordinate and is the same for every ``dimension``.
        """
        return np.random.default_rng(self._seed).standard_normal(
            (1 + dimension, self.axes)
        )


class ProjectedIndex:
    """A kd-tree index over the projections of vectors lifted onto a sphere of ``radius``."""

    def __init__(
        self, vectors: np.ndarray, count: int, projection: Projection, radius: float
    ) -> None:
        self._vectors = vectors
        self._count = count
        self._projection = projection
        self._radius = radius
        points, norms = projection.directions(vectors)
        norm_ratios = norms / radius
        lifted = points * norm_ratios[:, None] + projection.lift(norm_ratios)
        self._tree = KdTree(lifted, max(_LEAF_POINTS, count))
        self.verified = 0

    def search(
        self, queries: np.ndarray, min_scores: np.ndarray | float = -np.inf
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top matches as (query index, vector index, score) arrays.

        Results are sorted by query, then by descending score. Matches below ``min_scores`` are
        discarded, so a higher minimum lets the search terminate earlier.
        """
        query_points, norms = self._projection.directions(queries)
        thresholds = np.full(len(queries), min_scores)
        inner = np.full(len(queries), -1.0)
        outer = self._tree.reach_for(query_points, self._count) + _MARGIN
        top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        while True:
            outer = np.minimum(
                outer, self._projection.reach(thresholds, norms, self._radius)
            )
            active_idx = np.flatnonzero(inner < outer)
            if not len(active_idx):
                return top_k
            candidates = [top_k]
            prefilter_thresholds = thresholds - (
                _MARGIN * norms * self._radius + np.finfo(float).tiny
            )
            for leaf in self._tree.shell(query_points, active_idx, inner, outer):
                query_idx, vector_idx = self._screened(
                    queries, prefilter_thresholds, *leaf
                )
                scores = self._verify(queries, query_idx, vector_idx)
                is_match = scores >= thresholds[query_idx]
                candidates.append(
                    (query_idx[is_match], vector_idx[is_match], scores[is_match])
                )
            top_k, ranks = self._best(*map(np.concatenate, zip(*candidates)))
            is_kth = ranks == self._count
            thresholds[top_k[0][is_kth]] = top_k[2][is_kth]
            inner = np.maximum(inner, outer)
            outer = outer * _GROWTH

    def _screened(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        active_idx: np.ndarray,
        member_idx: np.ndarray,
        in_shell: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prefilter a leaf's in-shell pairs by score threshold, using a single matrix product."""
        self.verified += np.count_nonzero(in_shell)
        has_pairs = in_shell.any(axis=1)
        active_idx = active_idx[has_pairs]
        below_threshold = (
            queries[active_idx] @ self._vectors[member_idx].T
            < thresholds[active_idx, None]
        )
        rows, columns = (in_shell[has_pairs] & ~below_threshold).nonzero()
        return active_idx[rows], member_idx[columns]

    def _verify(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        """Score each pair separately. Unlike a matrix product, equal pairs round identically."""
        scores = np.empty(len(query_idx))
        batch_size = max(1, _VERIFIED_COMPONENTS // queries.shape[1])
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            pairs = queries.take(query_idx[batch], axis=0), self._vectors.take(
                vector_idx[batch], axis=0
            )
            np.einsum("ij,ij->i", *pairs, out=scores[batch])
        return scores

    def _best(
        self, query_idx: np.ndarray, vector_idx: np.ndarray, scores: np.ndarray
    ) -> tuple:
        """Return the top ``count`` matches per query and their 1-based ranks."""
        order = np.lexsort((vector_idx, -scores, query_idx))
        ranks = concat_ranges(1, np.diff(run_offsets(query_idx[order])))
        in_top_k = ranks <= self._count
        top_k_idx = order[in_top_k]
        return (query_idx[top_k_idx], vector_idx[top_k_idx], scores[top_k_idx]), ranks[
            in_top_k
        ]


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) at ``probability`` by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + i for i in range(int(value) + 100))
        half = value / 2
        return sum(
            math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in shapes
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    while high - low > 1e-6:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid floating-point underflow and overflow."""
    scale = np.abs(vectors).max(axis=1)
    return scale * np.linalg.norm(vectors / scale[:, None], axis=1)
