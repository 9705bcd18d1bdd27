"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator, and its golden-ratio increment.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def seeded_hash(values: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit values, using a different hash function for each seed."""
    return mix64(
        values + np.multiply(np.asarray(seed, np.uint64), np.uint64(_GOLDEN_GAMMA))
    )


def rolling_hash(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Return an order-dependent hash of each window of ``width`` entries spaced ``stride`` apart."""
    if width == 1:
        return hashes
    left_width = width - 1 if width % 2 else width // 2
    left = rolling_hash(hashes, left_width, stride)
    right = (hashes if width % 2 else left)[left_width * stride :]
    combined = left[: len(right)] * np.uint64(
        pow(_GOLDEN_GAMMA, width - left_width, 2**64)
    )
    combined += right
    return combined


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. An empty sequence sums to 0."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=totals.dtype)
    return totals


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans.

    The spans must be sorted by start.
    """
    ends = np.maximum.accumulate(ends)
    boundaries = np.column_stack([starts, ends]).ravel()
    lengths = np.diff(np.maximum.accumulate(boundaries), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of sequences totalling at most ``limit`` elements, or one oversized sequence."""
    start = 0
    while start < len(offsets) - 1:
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and their offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
