"""Content-defined text segmentation, used to co-locate identical byte windows.

A window's anchor is its fixed-length substring with the smallest hash (Schleimer et al.,
"Winnowing", 2003), so identical windows have the same anchor regardless of position. Adjacent
windows usually share an anchor. A segment is a run of windows with the same anchor.
"""

from __future__ import annotations

import numpy as np

from labtally.llm.arrays import mix64, seeded_hash, rolling_hash, run_offsets
from labtally.llm.texts import Texts

# Number of windows hashed per chunk, small enough to keep the arrays in the CPU cache.
_STRIDE = 2**15


class Segments:
    """Segments that contain each ``window``-byte window of the input texts exactly once.

    ``sightings`` has one anchor hash per selected position. An anchor that appears only once in the
    whole corpus has no repeated window. The other arrays are indexed by segment: its ``anchor``,
    ``text`` index, ``start`` byte offset, ``length``, and whether it is ``periodic``, meaning its
    anchor occurs at multiple positions. Only periodic segments can contain internal repeats.
    """

    def __init__(self, texts: Texts, window: int, anchor_bytes: int) -> None:
        changes, anchors = _anchor_changes(texts, window, anchor_bytes)
        text_starts = texts.offsets[:-1]
        stops = np.maximum(texts.offsets[1:] - window + 1, text_starts)
        boundaries = np.sort(np.concatenate([changes, text_starts, stops]))
        text_idx = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
        runs = np.flatnonzero(
            boundaries[:-1] < np.minimum(stops[text_idx], boundaries[1:])
        )
        text_idx = text_idx[runs]
        starts = boundaries[runs]
        ends = boundaries[runs + 1]
        self.sightings = anchors[np.searchsorted(changes, starts, "right") - 1]

        # In periodic text the anchor moves but keeps its hash. Merge such runs in bounded chunks.
        offsets = run_offsets(
            self.sightings, text_idx, (starts - text_starts[text_idx]) // window
        )
        heads = offsets[:-1]
        self.anchor = self.sightings[heads]
        self.text = text_idx[heads]
        self.start = starts[heads]
        self.length = ends[offsets[1:] - 1] - self.start + window - 1
        self.periodic = np.diff(offsets) > 1


def _anchor_changes(
    texts: Texts, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor position changes, and the new anchor hashes."""
    octets = texts.octets()
    position_bits = (_STRIDE + window).bit_length()
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for first in range(0, len(texts.data) - window + 1, _STRIDE):
        last = min(first + _STRIDE, len(texts.data) - window)
        hashes = _substring_hashes(octets[first : last + window - 7], anchor_bytes)
        keys = hashes >> position_bits << position_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        min_keys = _sliding_minimum(keys.view(np.int64), window - anchor_bytes + 1)
        # Chunks overlap by one window. Skip it, since the previous chunk already covered it.
        change_offsets = run_offsets(min_keys)[int(first > 0) : -1]
        changes.append(first + change_offsets)
        anchors.append(mix64(hashes[min_keys[change_offsets] & (2**position_bits - 1)]))
    return np.concatenate(changes), np.concatenate(anchors)


def _substring_hashes(octets: np.ndarray, size: int) -> np.ndarray:
    """Hash every substring of ``size`` bytes. ``size`` must be at least 8."""
    mixed = seeded_hash(octets, 1)
    hashes = rolling_hash(mixed, size // 8, stride=8)
    if size % 8:
        tails = mixed[size - 8 :]
        hashes = mix64(hashes[: len(tails)]) + tails
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
