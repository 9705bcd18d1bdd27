"""Vectorised, regex-free pre-tokenisation: find the boundaries byte-level BPE cannot merge across.

The pieces are the matches of ``SPLIT_PATTERN``. With its limited lookahead encoded in the character
classes, the pattern becomes a finite automaton in which each class is a state transition function.
Function composition is associative, so the state after every byte is computed by a prefix scan that
doubles its stride at each step. A byte drops out of the scan once its function is constant.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from labtally.llm.texts import BLANK, DIGIT, LETTER, SYMBOL, Texts, translate_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Contraction suffixes, which the pattern splits off together with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# Context-dependent classes, in addition to the four base character classes.
_LAST_SPACE, _LAST_BLANK, _APOSTROPHE, _SUFFIX, _SUFFIX_END, _CONTINUATION = range(
    4, 10
)
_NUM_CLASSES = 10

# States in addition to the four that represent a run of a base class.
_BETWEEN, _AFTER_SPACE, _IN_CONTRACTION = range(4, 7)
_NUM_STATES = 7


def piece_offsets(texts: Texts) -> np.ndarray:
    """Return each piece's starting byte offset and the final end offset. Pieces never span texts."""
    automaton = _build_automaton()
    classes = _classes_in_context(texts)
    text_starts = texts.offsets[:-1][texts.lengths > 0]

    functions = translate_bytes(classes, automaton.function_of_class)
    functions[text_starts] = automaton.composition[_BETWEEN, functions[text_starts]]
    unresolved = np.flatnonzero(functions >= _NUM_STATES)
    stride = 1
    while len(unresolved):
        composed = automaton.composition[
            functions[unresolved - stride], functions[unresolved]
        ]
        functions[unresolved] = composed
        unresolved = unresolved[composed >= _NUM_STATES]
        stride = 2 * stride

    transition_idx = functions[:-1] * np.uint8(_NUM_CLASSES) + classes[1:]
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = translate_bytes(transition_idx, automaton.starts_piece)
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _classes_in_context(texts: Texts) -> np.ndarray:
    """Return each byte's character class, refined by lookahead within the same text."""
    data, classes = texts.data, texts.classes()
    is_whitespace = classes == BLANK
    is_whitespace_end = np.append(is_whitespace[:-1] > is_whitespace[1:], False)[
        : len(data)
    ]
    is_whitespace_end[texts.offsets[1:][texts.lengths > 0] - 1] = False
    is_last_space = is_whitespace_end & (data == ord(" "))
    classes += is_last_space * np.uint8(_LAST_SPACE - BLANK)

    is_continuation = data & 0xC0 == 0x80
    last_whitespace_idx = np.flatnonzero(is_whitespace_end > is_last_space)
    while is_continuation[last_whitespace_idx].any():
        classes[last_whitespace_idx] = _CONTINUATION
        last_whitespace_idx -= is_continuation[last_whitespace_idx]
    classes[last_whitespace_idx] = _LAST_BLANK

    apostrophes = np.flatnonzero(data == ord("'"))
    remaining_bytes = (
        texts.offsets[np.searchsorted(texts.offsets, apostrophes, "right")]
        - apostrophes
        - 1
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(suffix)]
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[data[matches + offset] == letter]
        classes[matches] = _APOSTROPHE
        classes[matches + 1] = _SUFFIX
        classes[matches + len(suffix)] = _SUFFIX_END
    return classes


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the state after a byte of the given class, and whether that byte starts a piece."""
    if char_class == _CONTINUATION:
        return state, False
    if char_class == _LAST_SPACE:
        return _AFTER_SPACE, True
    if char_class == _LAST_BLANK:
        return _BETWEEN, True
    if char_class == _APOSTROPHE:
        return (
            (SYMBOL, False)
            if state in (SYMBOL, _AFTER_SPACE)
            else (_IN_CONTRACTION, True)
        )
    if char_class in (_SUFFIX, _SUFFIX_END):
        if state != _IN_CONTRACTION:
            return _transition(state, LETTER)
        return (_IN_CONTRACTION if char_class == _SUFFIX else _BETWEEN), False
    has_prefix_space = state == _AFTER_SPACE and char_class in (LETTER, DIGIT, SYMBOL)
    return char_class, state != char_class and not has_prefix_space


@dataclass(frozen=True)
class _Automaton:
    """Lookup tables for numbered transition functions. Function ``s`` always gives state ``s``."""

    function_of_class: np.ndarray
    composition: np.ndarray
    starts_piece: np.ndarray


@cache
def _build_automaton() -> _Automaton:
    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    transitions = np.array(
        [
            [_transition(state, char_class) for char_class in range(_NUM_CLASSES)]
            for state in range(_NUM_STATES)
        ]
    )
    class_functions = [tuple(column) for column in transitions[:, :, 0].T.tolist()]
    functions = [(state,) * _NUM_STATES for state in range(_NUM_STATES)]
    unseen = set(class_functions) - set(functions)
    while unseen:
        functions += sorted(unseen)
        unseen = {compose(a, b) for a in functions for b in functions} - set(functions)
    return _Automaton(
        np.array([functions.index(function) for function in class_functions], np.uint8),
        np.array(
            [[functions.index(compose(a, b)) for b in functions] for a in functions],
            np.uint8,
        ),
        transitions[:, :, 1].astype(bool).ravel(),
    )
