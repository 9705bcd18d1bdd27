"""Top-k document retrieval for a single query that skips most entries of long posting lists.

Short lists are scored term-at-a-time. Their accumulated scores then act as one more list, with the
highest score as its upper bound, in a document-at-a-time pass over the long lists (Fontoura et al.,
"Evaluation strategies for top-k queries over memory-resident inverted indexes", 2011). The partial
scores also give that pass a high initial threshold.

The pass uses MaxScore. Lists whose upper bounds sum to less than the threshold are non-essential:
they generate no candidates, and their cursors only skip to candidates from the essential lists.
Documents are processed in batches in ascending order, and the threshold is raised after each batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

from labtally.llm.arrays import run_offsets, segment_sums

ScoredDocuments = tuple[np.ndarray, np.ndarray]

_END_OF_POSTINGS = np.iinfo(np.int64).max
_EMPTY_RESULT = (np.zeros(0, np.int64), np.zeros(0, np.int64))


class PostingCursor:
    """A forward-only cursor over ascending ``documents``, each scoring ``weight`` times its impact.

    ``bound`` is the upper bound on those scores, and ``visits`` counts the postings examined.
    """

    def __init__(
        self, documents: np.ndarray, impacts: np.ndarray, max_impact: int, weight: int
    ) -> None:
        self.documents = documents
        self._impacts = impacts
        self._weight = weight
        self.bound = max_impact * weight
        self.visits = 0

    def ahead(self, steps: int) -> int:
        """Peek at the document ``steps`` postings ahead, or ``_END_OF_POSTINGS`` past the end."""
        return (
            self.documents[steps - 1]
            if steps <= len(self.documents)
            else _END_OF_POSTINGS
        )

    def read_through(self, last_doc: int) -> ScoredDocuments:
        """Consume and score all postings up to and including ``last_doc``."""
        end = self.documents.searchsorted(last_doc, "right")
        postings = self.documents[:end], self._impacts[:end] * self._weight
        self._advance(end, visits=end)
        return postings

    def skip_to(self, targets: np.ndarray) -> np.ndarray | int:
        """Return this list's scores for the ascending ``targets``, skipping postings in between."""
        if not len(self.documents):
            return 0
        positions = self.documents[:-1].searchsorted(targets)
        scores = (
            self._impacts[positions]
            * (self.documents[positions] == targets)
            * self._weight
        )
        self._advance(positions[-1], visits=len(positions))
        return scores

    def _advance(self, steps: int, visits: int) -> None:
        self.documents, self._impacts = self.documents[steps:], self._impacts[steps:]
        self.visits += visits


def top_k_documents(
    cursors: Sequence[PostingCursor], count: int, short_postings: int
) -> ScoredDocuments:
    """Return the top ``count`` documents with positive scores, by descending score, then by id."""
    long_lists = [
        cursor for cursor in cursors if len(cursor.documents) > short_postings
    ]
    short_lists = [
        cursor for cursor in cursors if len(cursor.documents) <= short_postings
    ]
    documents, partial_scores = _sum_scores(
        [cursor.read_through(_END_OF_POSTINGS) for cursor in short_lists]
    )
    threshold = max(
        1,
        (
            np.partition(partial_scores, -count)[-count]
            if len(partial_scores) >= count
            else 0
        ),
    )
    accumulators = PostingCursor(
        documents, partial_scores, partial_scores.max(initial=0), weight=1
    )

    posting_lists = sorted([*long_lists, accumulators], key=lambda cursor: cursor.bound)
    cumulative_bounds = list(accumulate(cursor.bound for cursor in posting_lists))
    top_k, batch_size = _EMPTY_RESULT, 8 * count
    while True:
        first_essential = bisect_left(cumulative_bounds, threshold)
        essential = [
            cursor
            for cursor in posting_lists[first_essential:]
            if len(cursor.documents)
        ]
        if not essential:
            return top_k
        last_doc = min(cursor.ahead(batch_size) for cursor in essential)
        documents, scores = _sum_scores(
            [cursor.read_through(last_doc) for cursor in essential]
        )
        for i in reversed(range(first_essential)):
            is_competitive = scores >= threshold - cumulative_bounds[i]
            documents = documents[is_competitive]
            scores = scores[is_competitive]
            if not len(documents):
                break
            scores += posting_lists[i].skip_to(documents)
        top_k = _merge_top_k(
            top_k, (documents[scores >= threshold], scores[scores >= threshold]), count
        )
        if len(top_k[0]) == count:
            # Later documents lose ties, so they must score strictly higher.
            threshold = top_k[1][-1] + 1
        batch_size *= 4


def _sum_scores(posting_lists: list[ScoredDocuments]) -> ScoredDocuments:
    """Sum the scores per document across posting lists, in ascending document order."""
    documents, scores = map(np.concatenate, zip(_EMPTY_RESULT, *posting_lists))
    if len(posting_lists) == 1:
        return documents, scores
    order = np.argsort(documents, kind="stable")
    offsets = run_offsets(documents[order])
    return documents[order[offsets[:-1]]], segment_sums(scores[order], offsets)


def _merge_top_k(
    top_k: ScoredDocuments, candidates: ScoredDocuments, count: int
) -> ScoredDocuments:
    documents, scores = map(np.concatenate, zip(top_k, candidates))
    order = np.lexsort((documents, -scores))[:count]
    return documents[order], scores[order]
