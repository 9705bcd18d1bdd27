"""Tests for toxicity classification of held-out texts, including word-pair interactions."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labtally.llm.factorization_machine import FactorizationMachine, SparseRows
from labtally.llm.queries import document_toxicity, read_table
from labtally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    learn_toxicity,
    score_toxicity,
)
from tests.llm.samples import HUGE_TEXT, LONG_TEXT, random_text, table

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic terms. Each slur is toxic with one group and harmless with the other, an XOR pattern
# that a linear model cannot represent.
PHRASE_LABELS = {
    "snargle zorbs": 1,
    "snargle quexians": 0,
    "blivet zorbs": 0,
    "blivet quexians": 1,
}


def generate_labeled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    """Generate labeled texts, balancing the four phrases so no single word predicts the label."""
    rng = random.Random(seed)
    phrases = [*PHRASE_LABELS] * (count // 4)
    texts = [
        f"{random_text(rng, rng.choice([5, 20, 200]))} {phrase}!" for phrase in phrases
    ]
    return texts, [PHRASE_LABELS[phrase] for phrase in phrases]


@pytest.fixture(scope="module")
def examples(spark):
    texts, labels = generate_labeled_texts(14, 2_000)
    label_rows = list(enumerate(labels))
    edge_case_rows = [*label_rows[:5], (None, 1), (3, None), (-1, 1)]
    return table(spark, enumerate(texts)), table(
        spark, label_rows + edge_case_rows, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return learn_toxicity(*examples)


def test_learns_interactions_that_linear_model_misses(examples, model):
    texts, labels = generate_labeled_texts(15, 400)
    assert np.abs(model.scores(pa.array(texts)) - labels).max() < 0.3
    linear_model = learn_toxicity(*examples, TrainingConfig(rank=0))
    assert np.mean((linear_model.scores(pa.array(texts)) >= 0.5) == labels) < 0.6


def test_training_sample_is_size_limited_and_deduplicated(spark):
    rng = random.Random(16)
    texts = [
        *(random_text(rng, 5) for _ in range(300)),
        *["copied insult"] * 300,
        HUGE_TEXT,
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id >= 300)) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = learn_toxicity(
        table(spark, enumerate(texts)), labels_df, TrainingConfig(max_bytes=5_000)
    )
    assert len(model.terms) == 0


def test_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-1.0, rng.normal(size=5), rng.normal(size=(5, 3)))
    values = np.array([1.0, 0.0, 0.5, 2.0, 0.0])
    pairwise_sum = np.triu(
        fm.factors @ fm.factors.T * np.outer(values, values), 1
    ).sum()
    log_odds = np.array([0, fm.weights @ values + pairwise_sum]) - 1
    rows = SparseRows(np.flatnonzero(values), values[values > 0], np.array([0, 0, 3]))
    np.testing.assert_allclose(fm.probabilities(rows), 1 / (1 + np.exp(-log_odds)))


def test_handles_edge_case_rows(spark, model):
    obfuscated_text = f"“SNARGLE” {HUGE_TEXT} Zorbs."
    rows = [
        (1, None),
        (1, ""),
        (None, "😀"),
        (2, LONG_TEXT),
        (3, obfuscated_text),
        (3, obfuscated_text),
    ]
    documents_df = table(spark, rows)
    scored_rows = score_toxicity(documents_df, model).collect()
    assert [row.predicted for row in scored_rows] == [0, 0, 0, 0, 1, 1]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert drop_toxic(documents_df, model).collect() == documents_df.collect()[:4]
    assert score_toxicity(table(spark, {}), model).collect() == []


def test_scores_are_neutral_without_training_labels(spark):
    model = learn_toxicity(table(spark, {1: "text"}), table(spark, [], LABELS_SCHEMA))
    assert model.scores(pa.array(["text", ""])).tolist() == [0.5, 0.5]


def test_held_out_accuracy(spark, medium_tables):
    scored_df = document_toxicity(spark, medium_tables).filter("held_out")
    labeled_df = scored_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    positive_rates = dict(labeled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.7
