"""Check the built-in queries' schemas and compare their default output against brute force."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pytest

from labtally.llm import queries
from tests.llm import brute_force
from tests.llm.samples import (
    HASH_COLLISION_PAIRS,
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    random_text,
    table,
)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(27)
    base_text = random_text(rng, 150)
    tail = random_text(rng, 19)
    near_duplicates = [
        apply_random_edits(rng, base_text, n_edits) for n_edits in range(8)
    ]
    collision_texts = [
        f"{word}{suffix}"
        for pair in HASH_COLLISION_PAIRS
        for word in pair
        for suffix in ("", f" {tail}")
    ]
    return assign_random_ids(
        [
            *near_duplicates,
            base_text,
            *collision_texts,
            *EDGE_CASE_TEXTS[:-2],
            HUGE_TEXT,
            HUGE_TEXT[-999:],
        ]
    )


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    documents_df = table(spark, texts).selectExpr("*", "'host' AS source")
    documents_df.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def collect_by_id(df, schema: str) -> dict:
    """Assert the leading columns' names and types, and return their values keyed by doc_id."""
    expected_dtypes = [
        ("doc_id", "bigint"),
        *(tuple(field.split()) for field in schema.split(",")),
    ]
    assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
    return {row[0]: row[1 : len(expected_dtypes)] for row in df.collect()}


def sha256_hex(data: bytes) -> str:
    return sha256(data).hexdigest()


def token_ids(text: str | None) -> np.ndarray:
    encoding = brute_force.tiktoken_encoding("byte_bpe_50k.tiktoken")
    return np.array(encoding.encode_ordinary(text or ""), "<u4")


def test_near_duplicate_groups(spark, texts, folder):
    component_ids = brute_force.components(texts, brute_force.links(texts, 3, "0.9"))
    actual_df = queries.near_duplicate_groups(spark, folder)
    assert collect_by_id(actual_df, "n_shingles bigint, component_id bigint") == {
        doc_id: (len(brute_force.shingles(text, 3)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }


def test_repeated_passages(spark, texts, folder):
    actual_df = queries.repeated_passages(spark, folder)
    assert collect_by_id(
        actual_df, "n_words bigint, n_removed bigint, kept_sha256 string"
    ) == {
        doc_id: (n_words, n_removed, sha256_hex(kept_text.encode()))
        for doc_id, (
            n_words,
            n_removed,
            kept_text,
        ) in brute_force.remove_duplicate_windows(texts, 20).items()
    }


def test_repeated_bytes(spark, texts, folder):
    # Every word in HUGE_TEXT is unique, so the brute-force reference only needs its suffix.
    suffixes = {doc_id: text and text[-5_000:] for doc_id, text in texts.items()}
    expected = {}
    for doc_id, (spans, kept_chunks) in brute_force.without_repeated_bytes(
        suffixes, 200
    ).items():
        text = texts[doc_id] or ""
        n_bytes = len(text.encode())
        kept_bytes = text[:-5_000].encode() + b"".join(kept_chunks)
        expected[doc_id] = (
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256_hex(kept_bytes),
        )
    schema = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert collect_by_id(queries.repeated_bytes(spark, folder), schema) == expected


def test_document_quality(spark, texts, folder):
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    actual = collect_by_id(
        queries.document_quality(spark, folder),
        ",".join(f"{name} bigint" for name in metric_names),
    )
    assert actual == {
        doc_id: brute_force.compute_quality_metrics(text)
        for doc_id, text in texts.items()
    }


def test_token_round_trip(spark, texts, folder):
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert collect_by_id(queries.token_round_trip(spark, folder), schema) == {
        doc_id: (
            len(ids := token_ids(text)),
            sha256_hex(ids.tobytes()),
            sha256_hex((text or "").encode()),
        )
        for doc_id, text in texts.items()
    }


def test_packed_pieces(spark, texts, folder):
    packed_df = queries.packed_pieces(spark, folder)
    assert packed_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,"
        "sequence_id:bigint,offset:bigint>"
    )
    pieces = packed_df.collect()
    for doc_id, text in texts.items():
        ids = np.append(token_ids(text), np.zeros(1, "<u4"))
        start = 0
        for index, piece in enumerate(
            sorted(row for row in pieces if row.doc_id == doc_id)
        ):
            assert (piece.piece, piece.start) == (index, start)
            assert index == 0 or piece.length == 2048
            assert piece.ids_crc32 == zlib.crc32(
                ids[start : start + piece.length].tobytes()
            )
            start += piece.length
        assert start == len(ids)

    sequence_lengths = {}
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_lengths.get(piece.sequence_id, 0)
        sequence_lengths[piece.sequence_id] = piece.offset + piece.length
    assert max(sequence_lengths.values()) <= 2048
