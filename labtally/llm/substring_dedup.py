"""Passage-level deduplication with a count-min sketch as a prefilter.

Most word windows are unique, and grouping them all would shuffle several times the corpus size, so
the first pass only builds a sketch. The sketch never underestimates, so every repeated window
passes the filter, with a false positive rate of about 2%. A second pass groups only these
candidates, within each block and then across blocks, to find the first occurrence of each. The
128-bit grouping key combines the sketch key with an independent, secret fingerprint of the words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labtally.llm.arrays import (
    span_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    seeded_hash,
    rolling_hash,
    run_offsets,
    segment_sums,
)
from labtally.llm.blocks import REQUEST_SCHEMA, Block, BlockedCorpus, RequestType
from labtally.llm.corpus import Corpus
from labtally.llm.count_min import estimate_frequencies, sketch_keys
from labtally.llm.fingerprints import Fingerprinter
from labtally.llm.texts import Texts, Words

_BYTES_PER_WORD = 6
_OCCURRENCE_DTYPE = np.dtype([("key", "<u8"), ("check", "<u8"), ("doc_id", "<i8")])


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts earlier in the same
    document. Duplicates are detected on the original input, before any removal. Words are split on
    ASCII whitespace and compared exactly.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by
    spaces). A null text has no words, and no words are removed from texts shorter than ``window``.
    Null and duplicate ids are handled as described in :class:`Corpus`. Memory use per task is tens
    of times the size of its longest text.
    """
    if window < 1:
        raise ValueError("window must be positive")
    corpus = Corpus(documents)
    blocks = BlockedCorpus(corpus.texts, corpus.text_bytes)
    lookup = blocks.inquiry(_SEEN_BEFORE_REQUEST, _BYTES_PER_WORD)
    fingerprinter = Fingerprinter()

    def build_requests(block: Block) -> dict:
        candidates = _CandidateWindows(
            block, _Windows(block.texts, window), fingerprinter
        )
        return lookup.ask(block, candidates.sightings["key"], candidates.sightings)

    def deduplicate_block(block: Block) -> dict:
        windows = _Windows(block.texts, window)
        words = windows.words
        starts = _CandidateWindows(block, windows, fingerprinter).repeats(
            block.answers(_SEEN_BEFORE_REQUEST)
        )
        is_removed = span_mask(starts, starts + window, len(words.starts))
        return {
            "doc_id": block.ids,
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.offsets),
            "text": _joined(words, np.flatnonzero(~is_removed)),
        }

    estimates = sketch_keys(
        blocks, lambda texts: _Windows(texts, window).keys, _BYTES_PER_WORD
    )
    responses = lookup.answer(blocks.apply(build_requests, REQUEST_SCHEMA, estimates))
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return blocks.apply(deduplicate_block, schema, estimates.union(responses))


class _Windows:
    """Sliding word windows, with the first word index (``starts``) and hash (``keys``) of each."""

    def __init__(self, texts: Texts, width: int) -> None:
        self.words = Words(texts)
        self.starts = concat_ranges(
            self.words.offsets[:-1], np.maximum(self.words.counts - width + 1, 0)
        )
        self._width = width
        self.keys = mix64(rolling_hash(self.words.hashes(), width)[self.starts])

    def checks(self, starts: np.ndarray, fingerprinter: Fingerprinter) -> np.ndarray:
        """Fingerprint the windows at ``starts`` to resolve key collisions."""
        return fingerprinter.of_runs(fingerprinter.of_words(self.words), self._width)[
            starts
        ]


class _CandidateWindows:
    """A block's candidate duplicate windows. ``sightings`` holds the first occurrence of each."""

    def __init__(
        self, block: Block, windows: _Windows, fingerprinter: Fingerprinter
    ) -> None:
        candidates = np.flatnonzero(estimate_frequencies(block, windows.keys))
        starts = windows.starts[candidates]
        keys = windows.keys[candidates]
        checksums = windows.checks(starts, fingerprinter)
        order, offsets = _group_fingerprints(keys, checksums)
        self._starts = starts
        self._firsts = np.minimum.reduceat(order, offsets[:-1])

        doc_indices = (
            np.searchsorted(windows.words.offsets, starts, "right")[self._firsts] - 1
        )
        self.sightings = np.empty(len(self._firsts), _OCCURRENCE_DTYPE)
        self.sightings["key"], self.sightings["check"] = (
            keys[self._firsts],
            checksums[self._firsts],
        )
        self.sightings["doc_id"] = block.ids[doc_indices]

    def repeats(self, seen_before: np.ndarray) -> np.ndarray:
        """Return the sorted start indices of windows that also occur earlier in the corpus."""
        return np.delete(self._starts, self._firsts[seen_before == 0])


def _group_fingerprints(
    keys: np.ndarray, checksums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints, and the offsets of each run of equal ones."""
    order = np.argsort(keys)
    offsets = run_offsets(keys[order], checksums[order])
    group_keys = keys[order[offsets[:-1]]]
    if (group_keys[1:] == group_keys[:-1]).any():
        order = np.lexsort((checksums, keys))
        offsets = run_offsets(keys[order], checksums[order])
    return order, offsets


def _has_earlier_occurrence(sightings: np.ndarray) -> np.ndarray:
    """Flag windows that also occur in another block, in a document with a smaller id."""
    order, offsets = _group_fingerprints(
        sightings["key"].copy(), sightings["check"].copy()
    )
    ids = sightings["doc_id"][order]
    seen = np.empty(len(order), bool)
    seen[order] = ids > np.repeat(
        np.minimum.reduceat(ids, offsets[:-1]), np.diff(offsets)
    )
    return seen


def _earliest_occurrences(_: np.ndarray, sightings: np.ndarray) -> np.ndarray:
    """Return each occurrence's index, or -1 if an earlier one rules it out as the global first."""
    return np.where(_has_earlier_occurrence(sightings), -1, np.arange(len(sightings)))


_SEEN_BEFORE_REQUEST = RequestType(
    "seen before", _OCCURRENCE_DTYPE, _has_earlier_occurrence, _earliest_occurrences
)


def _joined(words: Words, kept_indices: np.ndarray) -> pa.StringArray:
    """Join the retained words of each text with single spaces."""
    offsets = np.searchsorted(kept_indices, words.offsets)
    needs_separator = np.ones(len(kept_indices), bool)
    needs_separator[offsets[1:][np.diff(offsets) > 0] - 1] = False
    starts = words.starts[kept_indices]
    ends = words.ends[kept_indices]
    data = words.texts.data.copy()
    data[ends[needs_separator]] = ord(" ")
    ends += needs_separator
    joined = Texts(
        data[span_mask(starts, ends, len(data))],
        lengths_to_offsets(ends - starts)[offsets],
    )
    return joined.to_binary().cast(pa.string())
