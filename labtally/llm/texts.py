"""Contiguous byte representation of a text column, with vectorized word tokenization."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labtally.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    seeded_hash,
)

SYMBOL, LETTER, DIGIT, BLANK = range(4)

# The code points with the Unicode property White_Space.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
_LOW_BYTES = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored contiguously in ``data`` and delimited by ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build from the UTF-8 bytes of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[memoryview]:
        view = memoryview(self.data)
        return (view[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def octets(self) -> np.ndarray:
        """Return the eight-byte window starting at each byte as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def lower_ascii(self) -> Texts:
        """Lowercase A to Z, leaving all other bytes unchanged."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    def classes(self) -> np.ndarray:
        """Return each byte's character class: ``LETTER``, ``DIGIT``, ``BLANK`` or ``SYMBOL``."""
        table = _class_table()
        classes = translate_bytes(self.data, table[:256])
        non_ascii_idx = np.flatnonzero(self.data >= 0x80)
        if len(non_ascii_idx):
            utf8_bytes = self.data[non_ascii_idx]
            code_points = np.frombuffer(
                utf8_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
            )
            classes[non_ascii_idx] = table[code_points][
                np.cumsum(utf8_bytes >= 0xC0) - 1
            ]
        return classes


class Words:
    """Word boundaries within each text, where a word is a maximal run of word bytes.

    By default, any byte other than space, tab, line feed, vertical tab, form feed and carriage
    return is a word byte. ``starts`` and ``ends`` are byte positions, and ``offsets`` delimits the
    words of each text.
    """

    def __init__(self, texts: Texts, word_mask: np.ndarray | None = None) -> None:
        if word_mask is None:
            word_mask = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
        continues_word[texts.offsets] = False
        self.texts, self._in_word = texts, word_mask
        self.starts = np.flatnonzero(word_mask > continues_word[:-1])
        self.ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.BinaryArray:
        """Return the bytes of each word, for comparisons that cannot tolerate hash collisions."""
        word_bytes = self.texts.data[self._in_word]
        return Texts(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).to_binary()

    def heads(self, num_bytes: int) -> np.ndarray:
        """Return each word's prefix of ``num_bytes`` bytes (at most eight) as an integer."""
        prefix_masks = _LOW_BYTES[np.minimum(self.ends - self.starts, num_bytes)]
        return self.texts.octets()[self.starts] & prefix_masks

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in eight-byte chunks."""
        lengths = self.ends - self.starts
        hashes = seeded_hash(self.heads(8), lengths)
        long_idx = np.flatnonzero(lengths > 8)
        num_chunks = (lengths[long_idx] - 1) // 8
        word_idx = long_idx[parent_indices(num_chunks)]
        chunk_starts = self.starts[word_idx] + 8 * concat_ranges(1, num_chunks)
        remaining = self.ends[word_idx] - chunk_starts
        chunks = (
            self.texts.octets()[chunk_starts] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        suffix_hashes = np.add.reduceat(
            seeded_hash(chunks, remaining), lengths_to_offsets(num_chunks)[:-1]
        )
        hashes[long_idx] = mix64(hashes[long_idx] + suffix_hashes)
        return hashes


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return ``table[data]`` for a table of up to 256 bytes, without upcasting the indices."""
    return np.frombuffer(
        bytearray(data).translate(table.tobytes().ljust(256)), table.dtype
    )


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, based on Unicode category."""
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    characters = Texts(data, offsets).to_binary().cast(pa.string())
    table = np.full(len(code_points), SYMBOL, np.uint8)
    table[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    table[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = DIGIT
    table[_WHITE_SPACE] = BLANK
    return table
