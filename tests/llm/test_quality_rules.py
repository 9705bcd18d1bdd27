"""Tests that quality metrics match brute force and host filtering accounts for sample size."""

import random

import pytest

from labtally.llm.quality_rules import (
    MEASURES,
    beta_prior,
    judge_documents,
    keep_good_documents,
)
from labtally.llm.queries import document_quality, read_table
from labtally.operators.lookups import BROADCAST_MAX_BYTES_KEY
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.samples import EDGE_CASE_TEXTS, random_text, table

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_quality_metrics_and_base_rules(spark):
    rng = random.Random(11)
    half_repeated = [f"{'z ' * repeats}{random_text(rng, 30)}" for repeats in (30, 31)]
    multiline_text = "a b\n\n \na b\n \na b\r\n#*$%&|<>!\na b"
    repetitive = [random_text(rng, size, vocabulary=3) for size in range(70)]
    texts = [
        random_text(rng, 49),
        random_text(rng, 50),
        *half_repeated,
        multiline_text,
        *repetitive,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(doc_id, text, "host") for doc_id, text in enumerate(texts)]
    results = (
        judge_documents(table(spark, rows, SOURCE_DOCUMENTS_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in results[:4]] == [True, False, False, True]
    for row, text in zip(results, texts, strict=True):
        assert tuple(row[name] for name in MEASURES) == compute_quality_metrics(text)
        assert not (row.kept and row.base_failed)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "-1"])
def test_drops_low_quality_host_only_with_sufficient_samples(
    spark, set_conf, broadcast_bytes
):
    set_conf(BROADCAST_MAX_BYTES_KEY, broadcast_bytes)
    valid_text = random_text(random.Random(12), 60)
    page_counts = {"farm": (36, 4), "unlucky": (2, 1), None: (9, 1)}
    page_counts |= {f"usual{i}": (2, 18) for i in range(12)}
    rows = [
        (None, text, host)
        for host, (n_invalid, n_valid) in page_counts.items()
        for text in ["too short"] * n_invalid + [valid_text] * n_valid
    ]
    documents_df = table(spark, rows, SOURCE_DOCUMENTS_SCHEMA)
    filtered_df = keep_good_documents(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert dict(filtered_df.groupBy("source").count().collect()) == {
        host: n_valid for host, (_, n_valid) in page_counts.items() if host != "farm"
    }


def test_beta_prior_recovers_distribution_parameters():
    mean, correlation, n_documents = 0.2, 1 / 11, 50
    variance = mean * (1 - mean) * (correlation + (1 - correlation) / n_documents)
    assert beta_prior(mean, variance, 1 / n_documents) == pytest.approx((2, 8))
    assert beta_prior(mean, 0.0001, 1 / n_documents) == pytest.approx((200, 800))


def test_quality_predictions_match_labels(spark, medium_tables):
    quality_df = document_quality(spark, medium_tables).filter("NOT base_failed")
    labeled_df = quality_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    assert labeled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.98


def test_empty_table(spark):
    assert judge_documents(table(spark, [], SOURCE_DOCUMENTS_SCHEMA)).collect() == []
