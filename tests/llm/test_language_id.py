"""Test that code lengths match a reference PPM model and identify the language of unseen text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labtally.llm.language_id import identify_languages, learn_languages
from labtally.llm.queries import document_languages, read_table
from labtally.llm.texts import Texts
from tests.llm.brute_force import ppm_probabilities
from tests.llm.samples import HUGE_TEXT, random_text, table

LABELLED_SCHEMA = "lang string, text string"

# Synthetic training sentences.
EXAMPLES = {
    "de": ["die katze schläft über der küche", "der hund läuft schnell", "ö", ""],
    "en": [
        "the cat sleeps above the kitchen",
        "the dog runs",
        "the dog runs",
        "abracadabra",
    ],
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(lang, text) for lang, texts in EXAMPLES.items() for text in texts]
    return table(spark, [*rows, (None, "zzz"), ("fr", None)], LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(examples):
    return learn_languages(examples, order=3)


def test_code_lengths_match_reference_ppm(model):
    texts = [
        text.encode() for text in ["the katze runs 😀", "", "t", "abraca küche abra"]
    ]
    expected = [
        [
            -np.log2(
                ppm_probabilities(
                    [example.encode() for example in train_texts], text, 3
                )
            ).sum()
            for text in texts
        ]
        for train_texts in EXAMPLES.values()
    ]
    np.testing.assert_allclose(model.code_lengths(Texts.of(pa.array(texts))), expected)


def test_next_byte_probabilities_sum_to_one(model):
    for context in (b"", b"the", b"abr", b"xyz", b"r k"):
        texts = Texts.of(
            pa.array([context, *(context + bytes([byte]) for byte in range(256))])
        )
        bits = model.code_lengths(texts)
        np.testing.assert_allclose(np.exp2(bits[:, :1] - bits[:, 1:]).sum(axis=1), 1)


def test_retains_all_ngrams_with_thousands_of_languages(spark):
    rng = random.Random(17)
    rows = [(f"l{i:04}", random_text(rng, 4)) for i in range(5_000)]
    model = learn_languages(table(spark, rows, LABELLED_SCHEMA))
    text = rows[7][1].encode()
    expected = [
        -np.log2(ppm_probabilities([example.encode()], text, 3)).sum()
        for _, example in rows
    ]
    np.testing.assert_allclose(
        model.code_lengths(Texts.of(pa.array([text])))[:, 0], expected
    )


def test_max_bytes_samples_whole_rows_and_keeps_small_language_intact(spark):
    chars = [chr(byte) for byte in range(28, 128)]
    rows = [*(("big", char * 10) for char in chars), ("small", "ab"), ("small", "cd")]
    model = learn_languages(table(spark, rows, LABELLED_SCHEMA), max_bytes=400)
    big_bits, small_bits = model.code_lengths(Texts.of(pa.array(chars)))
    sampled = [
        char.encode() * 10
        for char, bits in zip(chars, big_bits)
        if bits < big_bits.max()
    ]
    assert 20 <= len(sampled) <= 25
    for bits, train_texts in ((big_bits, sampled), (small_bits, [b"ab", b"cd"])):
        probabilities = [
            ppm_probabilities(train_texts, char.encode(), 3)[0] for char in chars
        ]
        np.testing.assert_allclose(bits, -np.log2(probabilities))


def test_edge_case_rows(spark, model):
    rows = [
        (1, "the dog"),
        (1, "the dog"),
        (None, "die küche"),
        (2, None),
        (3, ""),
        (4, "12 😀 ?"),
    ]
    predictions = identify_languages(
        table(spark, [*rows, (5, HUGE_TEXT)]), model
    ).collect()
    assert [row.lang_pred for row in predictions[:-1]] == [
        "en",
        "en",
        "de",
        "und",
        "und",
        "und",
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )
    assert identify_languages(table(spark, {}), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    for train_rows, expected in (
        ([("b", "xy"), ("a", "xy")], ("a", 0.5)),
        ([], ("und", 0.0)),
    ):
        model = learn_languages(table(spark, train_rows, LABELLED_SCHEMA))
        assert (
            identify_languages(table(spark, {1: "xy"}), model).first()[1:3] == expected
        )


def test_held_out_accuracy(spark, medium_tables):
    labelled_df = read_table(spark, medium_tables, "documents")
    held_out_df = (
        document_languages(spark, medium_tables)
        .filter("held_out")
        .join(labelled_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
