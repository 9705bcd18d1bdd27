"""Test that histogram-based packing matches sequential packing and preserves every token."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtally.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_pieces,
    plan_slots,
)
from labtally.llm.queries import tokenizer_file
from labtally.llm.vocabulary import Vocabulary
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assign_random_ids,
    random_text,
    table,
    make_messy_table,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_tokenizer_json(tokenizer_file("byte_bpe_50k.json"))


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths from (sequence, offset, length) tuples, asserting no gaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_plan_matches_sequential_packing(lengths):
    placements = [
        (
            slots.first_sequence + sequence,
            slots.first_offset + position * slots.length,
            slots.length,
        )
        for slots in plan_slots(Counter(lengths), 30)
        for sequence, position in (
            divmod(slot, slots.per_sequence) for slot in range(slots.pieces)
        )
    ]
    assert sorted(length for *_, length in placements) == sorted(lengths)
    assert get_sequence_lengths(placements) == sorted(
        map(sum, brute_force.pack_sequentially(lengths, 30))
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(9)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert sum(slots.pieces for slots in plan) == sum(histogram.values())
    assert len(plan) < 20_000


def test_packed_sequences_preserve_all_tokens(spark, vocabulary):
    rng = random.Random(10)
    texts = assign_random_ids(
        [*(random_text(rng, rng.randrange(40)) for _ in range(150)), *EDGE_CASE_TEXTS]
    )
    packed_df = pack_pieces(
        chunk_documents(make_messy_table(spark, texts), vocabulary, 100), 100
    )
    pieces = packed_df.orderBy("doc_id", "piece").collect()
    assert get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in pieces
    ) == sorted(
        map(sum, brute_force.pack_sequentially([row.length for row in pieces], 100))
    )

    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    tokens_by_doc = defaultdict(list)
    for row in pieces:
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 100
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        tokens_by_doc[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    encode = brute_force.tiktoken_encoding("byte_bpe_50k.tiktoken").encode_ordinary
    assert tokens_by_doc == {
        doc_id: [*encode(text or ""), 0] for doc_id, text in texts.items()
    }


def test_duplicate_pieces_get_distinct_slots(spark):
    schema = f"{PIECES_SCHEMA}, rank string, offset int"
    pieces_df = spark.createDataFrame([(1, 0, 4, "mine", -1)] * 5, schema)
    rows = pack_pieces(pieces_df, 8).collect()
    assert get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    ) == [4, 8, 8]
    assert {row.rank for row in rows} == {"mine"}


def test_rejects_pieces_with_invalid_lengths(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, length) for length in (None, 0, 8, 9)], PIECES_SCHEMA
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(pieces_df, 8)


def test_empty_table(spark, vocabulary):
    assert pack_pieces(chunk_documents(table(spark, {}), vocabulary)).collect() == []
