"""Test that BPE encoding matches the reference tokenizer libraries and round-trips."""

import random
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from labtally.llm.bpe import Codec, decode_documents, encode_documents
from labtally.llm.pretokenize import SPLIT_PATTERN, piece_offsets
from labtally.llm.queries import tokenizer_file
from labtally.llm.texts import Texts
from labtally.llm.vocabulary import Vocabulary
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.samples import EDGE_CASE_TEXTS, table

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Synthetic alphabet that covers all combinations of contractions, whitespace and multibyte chars.
EDGE_CASE_CHARS = "''''stremvld   \n\t\x1c\u00a0\u2003\u3000aZé日1٣².!😀\u0301"


def make_edge_case_texts() -> list[str]:
    rng = random.Random(8)
    mixed_texts = [
        "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randrange(40))) for _ in range(1_000)
    ]
    unicode_sample = [
        chr(code) for code in range(0, 0x32000, 23) if not 0xD800 <= code < 0xE000
    ]
    long_word = "".join(rng.choices("aeinrst", k=5_000))
    return [
        *mixed_texts,
        *EDGE_CASE_TEXTS[1:],
        "'s".join(unicode_sample),
        long_word,
        "a <|endoftext|> b",
    ]


def encode_to_lists(codec: Codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(Texts.of(pa.array(texts, pa.string())))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_ranks(tokenizer_file(RANKS_FILE))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=6))
def test_pretokenization_matches_split_regex(texts):
    batch = Texts.of(pa.array(texts, pa.string()))
    pieces = [
        bytes(piece).decode() for piece in Texts(batch.data, piece_offsets(batch))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_when_cache_overflows(name):
    codec = Codec(
        SimpleNamespace(value=Vocabulary.from_ranks(tokenizer_file(name))), 200
    )
    texts = make_edge_case_texts()
    for start in range(0, len(texts), 100):
        batch = texts[start : start + 100]
        assert encode_to_lists(codec, batch) == [
            tiktoken_encoding(name).encode_ordinary(t) for t in batch
        ]


def test_matches_huggingface_tokenizers():
    path = tokenizer_file("byte_bpe_50k.json")
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True
    texts = make_edge_case_texts()
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    codec = Codec(SimpleNamespace(value=Vocabulary.from_tokenizer_json(path)))
    assert encode_to_lists(codec, texts) == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        Vocabulary.from_tokenizer_json(tokenizer_file("word_bpe_49k.json"))


def test_round_trip_with_offsets(spark, vocabulary):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "it's nobody's")]
    encoded_df = encode_documents(
        table(spark, rows), vocabulary, with_offsets=True, with_decoded=True
    )
    reference = tiktoken_encoding(RANKS_FILE)
    for (doc_id, text), row in zip(rows, encoded_df.collect(), strict=True):
        data, ids = (text or "").encode(), reference.encode_ordinary(text or "")
        assert (row.doc_id, row.n_tokens, row.decoded) == (doc_id, len(ids), data)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        tokens = [data[start:end] for start, end in pairwise([*row.offsets, len(data)])]
        assert tokens == reference.decode_tokens_bytes(ids)
    decoded = decode_documents(encoded_df, vocabulary).collect()
    assert decoded == [(doc_id, (text or "").encode()) for doc_id, text in rows]


def test_replaces_invalid_utf8_and_rejects_unknown_ids(spark, vocabulary):
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    (row,) = encode_documents(invalid_df, vocabulary, with_decoded=True).collect()
    assert row.decoded == "a\ufffdb".encode()
    with pytest.raises(ValueError, match="not in the vocabulary"):
        Codec(SimpleNamespace(value=vocabulary)).spell(np.array([60_000]))


def test_empty_table_and_null_ids(spark, vocabulary):
    assert encode_documents(table(spark, {}), vocabulary).collect() == []
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert decode_documents(null_ids_df, vocabulary).collect() == [(1, b"")]
