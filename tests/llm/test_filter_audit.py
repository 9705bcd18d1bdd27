"""Test that the packed counters match running every permutation of the filters."""

import random

import pytest
from pyspark.sql import functions as F

from labtally.llm.filter_audit import (
    PackedCounters,
    audit_filters,
    find_cheapest_orders,
)
from labtally.llm.queries import filter_interactions
from labtally.llm.text_filters import FILTERS, flag_filter_failures, with_labels
from tests.comparing import assert_matches_statement, assert_rows
from tests.llm import brute_force
from tests.llm.samples import HUGE_TEXT, EDGE_CASE_TEXTS, random_text, table

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.mark.parametrize("filters", ["a", "abc", "abcde"])
def test_matches_brute_force_over_all_filter_orders(spark, filters):
    rng = random.Random(21)
    names = filters + "xy"
    groups = [None, "", "en", "en", "de"]
    rows = [
        (rng.choice(groups), *rng.choices([True, False, None], k=len(names)))
        for _ in range(200)
    ] * 2
    input_df = table(
        spark, rows, ", ".join(["mask string", *(f"{name} boolean" for name in names)])
    )
    failures, losses = (
        {name: F.col(name) for name in columns} for columns in (filters, "xy")
    )
    audit_rows = audit_filters(input_df, failures, F.col("mask"), losses).collect()

    for group in ("", "en", "de"):
        flag_sets = [
            {name for name, flag in zip(names, row[1:]) if flag}
            for row in rows
            if (row[0] or "") == group
        ]
        actual = {
            (tuple(row[1]), row[2]): row[3:] for row in audit_rows if row.part == group
        }
        outcomes = [(flags & set(filters), flags) for flags in flag_sets]
        assert actual == brute_force.audited(outcomes, filters, "xy")
    assert len(audit_rows) == 3 * len(actual)


def test_large_counts_do_not_overflow_into_next_field():
    counters = PackedCounters(filters=5, marks=2)
    max_count = (2**63 - 1) // 120
    unit_totals = counters.totals([(0b1100001, 1)])
    assert unit_totals.shape == (7, 600) and unit_totals.max() == 120
    assert (
        counters.totals([(0b1100001, max_count - 1), (0b1100001, 1)])
        == unit_totals * max_count
    ).all()
    with pytest.raises(OverflowError):
        counters.totals([(0b1100001, max_count), (0, 1)])


def test_filter_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(200)]
    filler = " ".join(words).ljust(1000, "😀")
    expected_failures = {
        " \t".join(words): set(),
        " ".join(words[:199]): {"too_short"},
        " ".join(words): {"too_short"},
        " ".join(words[:100] * 2): set(),
        " ".join(words[:100] * 2 + ["w0"]): {"repetitive"},
        " ".join(words[:100] * 2 + ["W0"]): set(),
        filler[:970] + "A" * 30: set(),
        filler[:969] + "Z" * 31: {"shouting"},
        filler[:900] + "É" * 100: set(),
        **{filler + symbol: {"has_symbols"} for symbol in "#$%&*|"},
        filler + "<>@^": set(),
        HUGE_TEXT: set(),
    }
    rows = (
        flag_filter_failures(table(spark, enumerate(expected_failures)))
        .orderBy("doc_id")
        .collect()
    )
    assert [{name for name in FILTERS if row[name]} for row in rows] == list(
        expected_failures.values()
    )


def test_duplicate_flag_requires_smaller_id_with_same_text(spark):
    rows = [
        (5, "a"),
        (-2, "a"),
        (-2, "a"),
        (None, "a"),
        (7, "a "),
        (7, "a"),
        (8, ""),
        (3, None),
    ]
    input_df = table(spark, rows).withColumn("meta.url", F.lit("u"))
    flagged_df = flag_filter_failures(input_df, ["meta.url", "text", "kept"])
    assert flagged_df.columns == ["doc_id", "meta.url", "text", "kept", *FILTERS]
    assert flagged_df.count() == len(rows)
    assert_rows(
        flagged_df.filter("is_copy").select("doc_id", "text"),
        (5, "a"),
        (7, "a"),
        (8, ""),
    )


def test_label_join_does_not_duplicate_rows(spark):
    labels_df = table(
        spark, [(1, 1, 0), (1, 0, None), (2, None, 1), (None, 1, 1)], LABELS_SCHEMA
    )
    labelled_df = with_labels(
        spark.createDataFrame([(1,), (2,), (None,)], "doc_id long"), labels_df
    )
    assert_rows(labelled_df, (1, True, False), (2, None, True), (None, None, None))


def test_empty_table_returns_no_rows_and_invalid_names_raise(spark):
    flagged_df = flag_filter_failures(table(spark, {}))
    assert (
        audit_filters(flagged_df, {name: F.col(name) for name in FILTERS}).collect()
        == []
    )
    for failures, losses in (({}, {}), ({"a": F.lit(True)}, {"kept": F.lit(True)})):
        with pytest.raises(ValueError):
            audit_filters(flagged_df, failures, losses=losses)


def test_query_matches_reference_sql(spark, tiny_tables, tmp_path):
    rng = random.Random(22)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 250, vocab_size) for vocab_size in (20, 900)),
        "A#",
    ] * 2
    rows = [
        (doc_id, text, rng.choice([None, "", "en"]))
        for doc_id, text in enumerate(texts)
    ]
    labels = [(doc_id, *rng.choices([None, 0, 1, 1], k=2)) for doc_id in range(5, 40)]
    documents_df = table(spark, rows, "doc_id long, text string, lang string")
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    for data_dir in (tiny_tables, str(tmp_path)):
        audit_df = filter_interactions(spark, data_dir)
        assert_matches_statement(
            audit_df, data_dir, "filter_interactions", min_rows=1200
        )


def test_cheapest_order_balances_filter_cost_and_selectivity(spark):
    rows = [("de", "a")] * 6 + [("de", "b")] * 2 + [("de", "")] * 2 + [(None, "")]
    input_df = spark.createDataFrame(rows, "lang string, failed string")
    failures = {name: F.col("failed") == name for name in "ba"}
    audit_df = audit_filters(input_df, failures, part=F.col("lang"))
    assert sorted(find_cheapest_orders(audit_df, {}).collect()) == [
        ("", ["a", "b"], 1 + 1, 1 + 1),
        ("de", ["a", "b"], 10 + 4, 10 + 8),
    ]
    assert sorted(find_cheapest_orders(audit_df, {"a": 10}).collect()) == [
        ("", ["a", "b"], 10 + 1, 10 + 1),
        ("de", ["b", "a"], 10 + 80, 100 + 4),
    ]
    assert find_cheapest_orders(audit_df.limit(0), {"a": 10}).collect() == []
