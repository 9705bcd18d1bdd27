"""Fingerprinting of strings and word n-grams in untrusted text.

The fast hashes in :mod:`labtally.llm.arrays` are meant for filters, where a collision only costs
time. They are public, so anyone can craft colliding words. Values that determine a result are
either compared exactly or hashed with SipHash under a secret key generated for each run.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

import numpy as np
import pandas as pd

from labtally.llm.arrays import seeded_hash
from labtally.llm.texts import Words


class Fingerprinter:
    """Computes 64-bit fingerprints of words and n-grams that are consistent across tasks.

    Distinct inputs collide only by chance, even if chosen adversarially.
    """

    def __init__(self) -> None:
        self._secret = secrets.token_urlsafe(12)

    def of_strings(self, strings: np.ndarray) -> np.ndarray:
        """Fingerprint each element of an array of ``bytes`` objects."""
        return pd.util.hash_array(strings, hash_key=self._secret, categorize=False)

    def of_words(self, words: Words) -> np.ndarray:
        encoded = words.spellings().dictionary_encode()
        vocab_hashes = self.of_strings(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return vocab_hashes[encoded.indices.to_numpy()]

    def of_runs(self, word_ids: np.ndarray, width: int) -> np.ndarray:
        """Fingerprint every n-gram of ``width`` words, given the word fingerprints."""
        return _joined(word_ids, width, lambda left, right: seeded_hash(right, left))


class ExactEncoder:
    """A collision-free :class:`Fingerprinter`. Ids start at 1 and are only valid within a call."""

    def of_words(self, words: Words) -> np.ndarray:
        return (
            words.spellings().dictionary_encode().indices.to_numpy().astype(np.uint64)
            + 1
        )

    def of_runs(self, word_ids: np.ndarray, width: int) -> np.ndarray:
        def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return pd.factorize(left << 32 | right)[0].view(np.uint64) + 1

        return _joined(word_ids, width, encode_pairs)


def _joined(
    items: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` items to one value by recursive doubling."""
    if width == 1:
        return items
    left_width = width - 1 if width % 2 else width // 2
    left = _joined(items, left_width, combine)
    right = (items if width % 2 else left)[left_width:]
    return combine(left[: len(right)], right)
