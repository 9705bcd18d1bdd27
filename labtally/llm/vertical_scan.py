"""Exact top-k inner product search over one shard of integer vectors, using branch and bound.

Vectors are stored in a columnar layout, and inner products are accumulated one block of dimensions
at a time (de Vries et al., "Efficient k-NN search on vertically decomposed data", 2002). The
remaining dimensions contribute at most the product of the two tail norms. Pairs whose upper bound
is below the query's score threshold are pruned, and the remaining candidates are compacted.
"""

from __future__ import annotations

import numpy as np

# The product of two norms stays below this, so a score and its gap to a threshold fit in 64 bits.
MAX_MASS = 2**62

_BLOCKS, _MIN_BLOCK = 8, 8
_QUERIES_AT_ONCE, _MAX_STRIDE = 128, 1024

# When fewer than one in this many pairs remain, per-pair scoring is faster than a matrix product.
_SPARSE_SHARE = 16

# Compensates for square root rounding error so that upper bounds are never underestimated.
SLACK = 1 + 1e-9


class VerticalIndex:
    """Columnar index with dimensions sorted by sum of squares and vectors by norm, both descending.

    The dimension order tightens the bounds quickly, and the vector order raises thresholds early.
    ``products`` counts the scalar multiplications performed so far.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        squares = vectors.astype(np.float64) ** 2
        order = np.lexsort((ids, -squares.sum(axis=1)))
        block_size = max(_MIN_BLOCK, -(-vectors.shape[1] // _BLOCKS))
        self._dimensions = np.argsort(-squares.sum(axis=0), kind="stable")
        self._blocks = [
            slice(i, i + block_size) for i in range(0, vectors.shape[1], block_size)
        ]
        self._ids = ids[order]
        self._columns, self._tails = self._vertical(vectors[order])
        self.products = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        thresholds: np.ndarray | int = -MAX_MASS,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and inner products of each query's top ``count`` matches.

        Self-matches and scores below the query's threshold are excluded. Higher thresholds allow
        earlier pruning.
        """
        query_columns, tail_norms = self._vertical(queries)
        thresholds = np.broadcast_to(thresholds, len(ids))
        # float64 is exact for integers below 2**53, and much faster for matrix multiplication.
        fits_float64 = (
            tail_norms[0].max(initial=0) * self._tails[0].max(initial=0) < 2**53
        )
        dtype = np.float64 if fits_float64 else np.int64
        query_columns = query_columns.astype(dtype)
        vector_columns = self._columns.astype(dtype)
        results = []
        for query_start in range(0, len(ids), _QUERIES_AT_ONCE):
            query_slice = slice(query_start, query_start + _QUERIES_AT_ONCE)
            top_k = _TopKResults(
                ids[query_slice], min(count, len(self._ids)), thresholds[query_slice]
            )
            start = 0
            while start < len(self._ids):
                vector_slice = slice(
                    start, start + min(3 * start + count + 1, _MAX_STRIDE)
                )
                query_idx, vector_idx, scores = self._survivors(
                    (query_columns[:, query_slice], tail_norms[:, query_slice]),
                    (vector_columns[:, vector_slice], self._tails[:, vector_slice]),
                    top_k.floors.astype(dtype),
                )
                top_k.offer(
                    query_idx,
                    self._ids[vector_slice][vector_idx],
                    scores.astype(np.int64),
                )
                start = vector_slice.stop
            results.append(top_k.listed())
        return tuple(map(np.concatenate, zip(*results)))

    def _vertical(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Transpose to one row per dimension and compute the tail norms from each block onwards."""
        columns = np.ascontiguousarray(vectors.T[self._dimensions])
        sq_norms = np.zeros((len(self._blocks) + 1, len(vectors)))
        for i, block in reversed(list(enumerate(self._blocks))):
            sq_norms[i] = sq_norms[i + 1] + (
                columns[block].astype(np.float64) ** 2
            ).sum(axis=0)
        return columns, np.sqrt(sq_norms) * SLACK

    def _survivors(
        self,
        query_batch: tuple[np.ndarray, ...],
        vector_batch: tuple[np.ndarray, ...],
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and full inner products of pairs that meet the query's threshold.

        Candidates are first scored as a dense matrix, dropping fully pruned rows and columns. Once
        few remain, they are scored as a sparse list of pairs.
        """
        (queries, query_norms), (vectors, vector_norms) = query_batch, vector_batch
        query_idx = np.arange(queries.shape[1])
        vector_idx = np.arange(vectors.shape[1])
        scores = np.zeros((len(query_idx), len(vector_idx)), thresholds.dtype)
        for block_idx in range(len(self._blocks) + 1):
            tail_bound = np.multiply.outer(
                query_norms[block_idx, query_idx], vector_norms[block_idx, vector_idx]
            )
            active = tail_bound >= thresholds[query_idx, None] - scores
            if (
                block_idx == len(self._blocks)
                or np.count_nonzero(active) * _SPARSE_SHARE < active.size
            ):
                break
            rows = active.any(axis=1)
            cols = active.any(axis=0)
            if not (rows.all() and cols.all()):
                query_idx = query_idx[rows]
                vector_idx = vector_idx[cols]
                scores = scores[np.ix_(rows, cols)]
            left = queries[self._blocks[block_idx], query_idx]
            right = vectors[self._blocks[block_idx], vector_idx]
            scores += left.T @ right
            self.products += scores.size * len(left)

        rows, cols = active.nonzero()
        query_idx = query_idx[rows]
        vector_idx = vector_idx[cols]
        scores = scores[rows, cols]
        for next_idx, block in enumerate(self._blocks[block_idx:], block_idx + 1):
            left = queries[block, query_idx]
            right = vectors[block, vector_idx]
            scores += np.einsum("ij,ij->j", left, right)
            self.products += left.size
            tail_bound = (
                query_norms[next_idx, query_idx] * vector_norms[next_idx, vector_idx]
            )
            active = tail_bound >= thresholds[query_idx] - scores
            query_idx = query_idx[active]
            vector_idx = vector_idx[active]
            scores = scores[active]
        return query_idx, vector_idx, scores


class _TopKResults:
    """Running top-k matches per query, sorted by descending score with ties broken by lowest id."""

    def __init__(
        self, query_ids: np.ndarray, count: int, thresholds: np.ndarray
    ) -> None:
        self._owners = query_ids
        self._given_floors = thresholds
        self._ids = np.zeros((len(query_ids), count), np.int64)
        self._scores = np.full((len(query_ids), count), -MAX_MASS)

    @property
    def floors(self) -> np.ndarray:
        return np.maximum(self._scores[:, -1], self._given_floors)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top k. They must already meet their query's threshold."""
        qualifies = (scores > self._scores[query_idx, -1]) | (
            ids < self._ids[query_idx, -1]
        )
        qualifies &= ids != self._owners[query_idx]
        if not qualifies.any():
            return
        num_queries, count = self._ids.shape
        query_idx = np.append(
            np.repeat(np.arange(num_queries), count), query_idx[qualifies]
        )
        ids = np.append(self._ids, ids[qualifies])
        scores = np.append(self._scores, scores[qualifies])
        order = np.lexsort((ids, -scores, query_idx))
        query_starts = np.searchsorted(query_idx[order], np.arange(num_queries))
        top_k_idx = order[query_starts[:, None] + np.arange(count)]
        self._ids, self._scores = ids[top_k_idx], scores[top_k_idx]

    def listed(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        filled = self._scores > -MAX_MASS
        return (
            self._owners[filled.nonzero()[0]],
            self._ids[filled],
            self._scores[filled],
        )
