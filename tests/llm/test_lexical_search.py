"""Test that hybrid search matches brute-force BM25 ranking while reading far fewer postings."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtally.llm import lexical_search
from labtally.llm.hybrid_ranking import PostingCursor, top_k_documents
from labtally.llm.lexical_search import LexicalIndex, BM25Params, search_documents
from labtally.llm.queries import benchmark_matches
from labtally.llm.stored_index import StoredIndex
from labtally.operators.lookups import BROADCAST_MAX_BYTES_KEY
from labtally.sources.storage import Location
from tests.comparing import assert_matches_statement
from tests.llm.brute_force import rank_by_bm25
from tests.llm.samples import (
    HUGE_TEXT,
    EDGE_CASE_TEXTS,
    assign_random_ids,
    table,
    make_messy_table,
)

QUERIES_SCHEMA = "query_id long, text string"
POSTINGS_STRATEGY = st.dictionaries(st.integers(0, 60), st.integers(0, 4), min_size=1)


def make_skewed_text(rng: random.Random, num_words: int) -> str:
    return ", ".join(f"Wö{int(rng.paretovariate(0.4))}" for _ in range(num_words))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(23)
    skewed_texts = [make_skewed_text(rng, rng.randrange(1, 80)) for _ in range(500)]
    return assign_random_ids(
        [
            *skewed_texts,
            *[skewed_texts[0]] * 250,
            *EDGE_CASE_TEXTS,
            "?! _-_",
            "snake_case",
        ]
    )


@pytest.fixture(scope="module")
def queries(texts):
    rng = random.Random(24)
    skewed_texts = [make_skewed_text(rng, rng.randrange(1, 12)) for _ in range(25)]
    edge_cases = [
        None,
        "",
        "...",
        "unknown",
        "wö1 wö1 WÖ1",
        "ÉTÉ 😀 one",
        "case",
        "two words ab",
    ]
    return assign_random_ids(
        [*skewed_texts, *edge_cases, next(iter(texts.values()))], seed=1
    )


def cursor(postings: dict[int, int], weight: int = 1) -> PostingCursor:
    doc_ids, impacts = np.array(sorted(postings.items())).T
    return PostingCursor(doc_ids, impacts, impacts.max(), weight)


@settings(deadline=None)
@given(
    st.lists(st.tuples(POSTINGS_STRATEGY, st.integers(0, 9))),
    st.integers(1, 4),
    st.integers(0, 12),
)
def test_ranking_is_independent_of_short_postings_threshold(
    terms, count, short_postings
):
    totals = {
        doc_id: sum(weight * postings.get(doc_id, 0) for postings, weight in terms)
        for doc_id in range(61)
    }
    expected = sorted((-score, doc_id) for doc_id, score in totals.items() if score)[
        :count
    ]
    doc_ids, scores = top_k_documents(
        [cursor(*term) for term in terms], count, short_postings
    )
    assert list(zip(-scores, doc_ids)) == expected


def test_score_threshold_from_short_posting_lists_prunes_long_lists():
    common_cursors = [
        cursor({doc_id: 1 + doc_id % period for doc_id in range(50_000)})
        for period in (5, 7)
    ]
    rare_cursor = cursor(
        {doc_id: 100 + doc_id % 11 for doc_id in range(0, 50_000, 500)}
    )
    doc_ids, _ = top_k_documents(
        [*common_cursors, rare_cursor], count=5, short_postings=1_000
    )
    assert (
        list(doc_ids)
        == sorted(
            range(0, 50_000, 500), key=lambda doc_id: -(doc_id % 11 + doc_id % 7)
        )[:5]
    )
    assert all(common_cursor.visits <= 100 for common_cursor in common_cursors)


def test_matches_brute_force(spark, texts, queries):
    queries_df = table(
        spark,
        [*queries.items(), *list(queries.items())[:3], (None, "one")],
        QUERIES_SCHEMA,
    )
    result_df = search_documents(make_messy_table(spark, texts), queries_df, count=7)
    assert sorted(result_df.collect()) == rank_by_bm25(texts, queries, 7)


def test_multiple_segments_shards_and_blocks_without_broadcast(
    spark, set_conf, monkeypatch, texts, queries
):
    for name, size in {
        "RACK_BYTES": 9_000,
        "BLOCK_TERMS": 50,
        "VOCABULARY_BYTES": 0,
    }.items():
        monkeypatch.setattr(lexical_search, name, size)
    set_conf(BROADCAST_MAX_BYTES_KEY, "-1")
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    result_df = search_documents(
        table(spark, texts), table(spark, queries, QUERIES_SCHEMA), count=300
    )
    assert sorted(result_df.collect()) == rank_by_bm25(texts, queries, 300)


def test_full_index_is_reusable_across_queries_and_bm25_params(spark):
    texts = {1: f"{HUGE_TEXT} needle", 2: "needle needle hay", 3: "hay", 4: None}
    index = LexicalIndex(table(spark, texts))
    for queries, k1, b in (({1: "Needle"}, 12, 25), ({2: "hay h229999"}, 20, 100)):
        result_df = index.search(
            table(spark, queries, QUERIES_SCHEMA), weighting=BM25Params(k1, b)
        )
        assert sorted(result_df.collect()) == rank_by_bm25(texts, queries, 20, k1, b)


def test_incremental_stored_index_matches_full_build(
    spark, tmp_path, monkeypatch, texts, queries
):
    index = StoredIndex(spark, str(tmp_path))
    queries_df = table(spark, queries, QUERIES_SCHEMA)
    first_batch = dict(list(texts.items())[::2])
    assert index.add(make_messy_table(spark, first_batch)) == len(first_batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create_file", lambda *_: 1 / 0)
        index.add(table(spark, texts))
    modified_texts = texts | dict.fromkeys(first_batch, "wö1 unknown")
    assert index.add(table(spark, modified_texts)) == len(texts) - len(first_batch)
    assert index.add(table(spark, texts)) == 0
    result_df = StoredIndex(spark, str(tmp_path)).current().search(queries_df, count=7)
    assert sorted(result_df.collect()) == rank_by_bm25(texts, queries, 7)


@pytest.mark.parametrize(
    ("texts", "asked"), [({}, {1: "a"}), ({1: ""}, {1: "a"}), ({1: "a"}, {})]
)
def test_empty_corpus_or_queries_return_no_matches(spark, texts, asked):
    assert (
        search_documents(
            table(spark, texts), table(spark, asked, QUERIES_SCHEMA)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = benchmark_matches(spark, medium_tables)
    assert_matches_statement(result_df, medium_tables, "benchmark_matches", min_rows=20)
