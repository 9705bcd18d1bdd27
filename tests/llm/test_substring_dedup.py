"""Tests that passage deduplication keeps only the first occurrence, regardless of sketch error."""

import random
from collections import Counter

import numpy as np
import pytest

from labtally.llm.blocks import BlockedCorpus
from labtally.llm.count_min import estimate_frequencies, sketch_keys
from labtally.llm.substring_dedup import remove_repeated_passages
from labtally.llm.texts import Words
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    random_text,
    table,
    make_messy_table,
)


@pytest.fixture(params=["direct", "relayed"])
def routing(request, monkeypatch):
    if request.param == "relayed":
        monkeypatch.setattr("labtally.llm.blocks.MAX_DIRECT_SHARDS", 0)


@pytest.mark.parametrize("window", [3, 20])
def test_matches_brute_force(spark, routing, window):
    rng = random.Random(3)
    passage = random_text(rng, 45)
    overlapping = [
        f"{random_text(rng, 30)}\n{apply_random_edits(rng, passage, n % 3)}\t"
        for n in range(90)
    ]
    repetitive = [random_text(rng, 200, vocabulary=2) for _ in range(30)]
    texts = assign_random_ids(
        [*overlapping, *repetitive, f"{passage} {passage}", *EDGE_CASE_TEXTS * 2]
    )
    rows = remove_repeated_passages(make_messy_table(spark, texts), window).collect()
    assert len(rows) == len(texts)
    assert {row[0]: row[1:] for row in rows} == brute_force.remove_duplicate_windows(
        texts, window
    )


def test_windows_use_original_text_and_respect_document_boundaries(spark):
    texts = {
        1: "a b c",
        2: "a b c d e",
        3: "x c d e y",
        4: "p q",
        5: "r",
        6: "p q r",
        7: "A b c",
    }
    rows = (
        remove_repeated_passages(table(spark, texts), window=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        "a b c",
        "d e",
        "x y",
        "p q",
        "r",
        "p q r",
        "A b c",
    ]


@pytest.mark.parametrize("texts", [{}, {1: None}])
def test_handles_empty_table_and_null_text(spark, texts):
    rows = remove_repeated_passages(table(spark, texts)).collect()
    assert rows == [(doc_id, 0, 0, "") for doc_id in texts]


def test_sketch_never_underestimates_and_rarely_overestimates(spark, routing):
    rng = random.Random(4)
    texts = assign_random_ids(
        [random_text(rng, 300, vocabulary=100_000) for _ in range(200)]
    )
    blocks = BlockedCorpus(table(spark, texts), text_bytes=0)
    estimates = sketch_keys(
        blocks, lambda batch: Words(batch).hashes(), bytes_per_key=6
    )

    def estimate_levels(block):
        keys = Words(block.texts).hashes()
        return {
            "key": keys.view(np.int64),
            "level": estimate_frequencies(block, keys).astype(np.int32),
        }

    rows = blocks.apply(estimate_levels, "key long, level int", estimates).collect()
    counts = Counter(key for key, _ in rows)
    assert len(set(rows)) == len(counts)
    assert all(level >= 7 * np.log2(counts[key]) - 1e-6 for key, level in rows)
    assert np.mean([level > 0 for key, level in rows if counts[key] == 1]) < 0.03


def test_relayed_routing_keeps_one_copy_of_passage_shared_by_all_blocks(
    spark, monkeypatch
):
    for name, value in {
        "MAX_DIRECT_SHARDS": 0,
        "BLOCK_BYTES": 200,
        "SHARD_KEYS": 1,
    }.items():
        monkeypatch.setattr(f"labtally.llm.blocks.{name}", value)
    texts = dict.fromkeys(range(500), "one and the same passage in all documents")
    rows = remove_repeated_passages(table(spark, texts), window=7).collect()
    assert {row.doc_id: row.text for row in rows} == dict.fromkeys(texts, "") | {
        0: texts[0]
    }
