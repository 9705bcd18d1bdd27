"""Tests for suffix array construction and exact byte-level deduplication."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtally.llm import suffix_dedup
from labtally.llm.suffix_array import suffix_array
from labtally.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_text
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    random_text,
    table,
    make_messy_table,
)


def assert_sorts_suffixes(text: bytes) -> None:
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


def test_sorts_suffixes_of_all_short_binary_texts():
    for size in range(9):
        for text in itertools.product(b"\x00\xff", repeat=size):
            assert_sorts_suffixes(bytes(text))


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.tuples(st.text("abc", max_size=6), st.integers(1, 40)), max_size=12))
def test_sorts_suffixes_of_repetitive_texts(parts):
    assert_sorts_suffixes("".join(word * repeats for word, repeats in parts).encode())


def test_sorts_suffixes_of_long_texts():
    previous, fibonacci = b"b", b"a"
    while len(fibonacci) < 2_000:
        previous, fibonacci = fibonacci, fibonacci + previous
    assert_sorts_suffixes(fibonacci)
    assert_sorts_suffixes(random_text(random.Random(5), 1_500, vocabulary=40).encode())


def assert_matches_brute_force(rows, texts, window):
    expected = brute_force.without_repeated_bytes(texts, window)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans, kept_chunks = expected[row.doc_id]
        assert (row.spans, row.kept) == (spans, b"".join(kept_chunks))
        assert (
            row.n_removed
            == row.n_bytes - len(row.kept)
            == sum(end - start for start, end in spans)
        )


@pytest.mark.parametrize("window", [21, 200])
def test_matches_brute_force(spark, window):
    rng = random.Random(6)
    passage = random_text(rng, 90)
    overlapping = [
        f"{random_text(rng, 20)} {apply_random_edits(rng, passage, n % 5)}"
        for n in range(60)
    ]
    multibyte_boundary_texts = [
        f"{first}{passage[:300]}{last}" for first, last in ("éé", "ũè")
    ]
    texts = assign_random_ids(
        [
            *overlapping,
            *multibyte_boundary_texts,
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1][100_000:],
        ]
    )
    rows = remove_repeated_bytes(make_messy_table(spark, texts), window).collect()
    assert_matches_brute_force(rows, texts, window)


def test_splits_skewed_anchor_without_missing_duplicates(spark, monkeypatch):
    rng = random.Random(7)
    shared_line = random_text(rng, 18)
    texts = assign_random_ids(
        [
            f"{random_text(rng, 9, 3)} {shared_line} {random_text(rng, 9, 3)}"
            for _ in range(150)
        ]
    )
    original_search = suffix_dedup._search
    searched_sizes = []

    def search_spy(blocks, window, anchor_sizes, array_bytes):
        searched_sizes.append(anchor_sizes[0])
        return original_search(blocks, window, anchor_sizes, array_bytes)

    monkeypatch.setattr(suffix_dedup, "_search", search_spy)
    rows = remove_repeated_bytes(table(spark, texts), array_bytes=2_000).collect()
    assert_matches_brute_force(rows, texts, 200)
    assert len(searched_sizes) > 2


def test_strip_preserves_columns_and_utf8_character_boundaries(spark):
    shared = "0123456789"
    texts = {1: f"<é{shared}é>", 2: f"(ũ{shared}è)", 3: None, 4: shared[:9], 5: shared}
    documents_df = table(spark, texts)
    stripped_df = strip_repeated_text(documents_df, window=10)
    assert stripped_df.columns == documents_df.columns
    actual = dict(stripped_df.select("doc_id", "text").collect())
    assert actual == {1: "<>", 2: "()", 3: None, 4: shared[:9], 5: ""}


def test_empty_table(spark):
    assert remove_repeated_bytes(table(spark, {})).collect() == []
