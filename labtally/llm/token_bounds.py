"""Upper bound on a text's byte-level BPE token count, as a native column expression.

The token count never exceeds the byte length. A single regular expression tightens that bound
using two properties of the vocabulary:

- A space followed by letters is pre-tokenized as a separate piece. If that piece merges into a
  single token, it counts as one.
- Two adjacent letters that can merge cannot both remain single-byte tokens. Each such pair lowers
  the bound by one, provided at least one byte separates it from the next pair.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from labtally.llm.vocabulary import Vocabulary

_VOWELS = "aeio"


def token_upper_bound(text: Column, vocabulary: Vocabulary | None = None) -> Column:
    """Return an upper bound on the token count, valid for any vocabulary if none is given."""
    if vocabulary is None:
        return F.octet_length(text)
    alpha_tokens = pa.array(
        [
            tok
            for tok in vocabulary.tokens.to_pylist()
            if tok and re.fullmatch(b" ?[A-Za-z]+", tok)
        ],
        pa.binary(),
    )
    is_single_token = pc.equal(pc.list_value_length(vocabulary.merge(alpha_tokens)), 1)
    tokens = sorted(alpha_tokens.filter(is_single_token).cast(pa.string()).to_pylist())
    word_pattern = _trie_pattern(token[1:] for token in tokens if token[0] == " ")
    pair_pattern = _letter_pair_pattern(set(tokens))
    # Skip pairs where a contraction could put a piece boundary between the two letters.
    merge_pattern = rf" {word_pattern}(?![A-Za-z\P{{ASCII}}])|(?:{pair_pattern})(?<!'...?)([A-Za-z]?)"
    return F.octet_length(F.regexp_replace(text, merge_pattern, "_$1"))


def _letter_pair_pattern(tokens: set[str]) -> str:
    """Build a letter-pair regex from letters that form a token before, or after, all ``_VOWELS``.

    This covers most pairs in a text and is much faster to match than listing every pair.
    """
    before_vowel, after_vowel = (
        "".join(
            letter
            for letter in string.ascii_lowercase
            if tokens.issuperset((letter + vowel)[::direction] for vowel in _VOWELS)
        )
        for direction in (1, -1)
    )
    class_pairs = ((before_vowel, _VOWELS), (_VOWELS, after_vowel))
    return (
        "|".join(f"[{left}][{right}]" for left, right in class_pairs if left and right)
        or "(?!)"
    )


def _trie_pattern(sorted_words: Iterable[str]) -> str:
    """Build a trie regex that matches the sorted words, factoring out common prefixes.

    Alternatives are tried in order, so leaves are combined into a character class and the branches
    with the most words come first.
    """
    groups = groupby(sorted_words, lambda word: word[:1])
    suffixes = {char: [word[1:] for word in group] for char, group in groups}
    leaves = "".join(
        char for char, char_suffixes in suffixes.items() if char_suffixes == [""]
    )
    prefixes = sorted(
        suffixes.keys() - {"", *leaves}, key=lambda char: (-len(suffixes[char]), char)
    )
    branches = [char + _trie_pattern(suffixes[char]) for char in prefixes]
    branches += [f"[{leaves}]"] * bool(leaves) + [""] * ("" in suffixes)
    return (
        branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches or ['(?!)'])})"
    )
