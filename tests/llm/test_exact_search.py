"""Test that branch-and-bound search matches brute force with fewer multiplications."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtally.llm import exact_search
from labtally.llm.exact_search import ExactSearch, top_k_inner_products
from labtally.llm.queries import exact_embedding_matches
from labtally.llm.vertical_scan import VerticalIndex
from tests.comparing import assert_matches_statement
from tests.llm.brute_force import rank_by_dot_product
from tests.llm.samples import assign_random_ids, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 20,
    [1.0, None],
    [math.nan],
    [-math.inf],
    [-0.001],
    [9.0] * 30,
]


def search_index(
    vectors: np.ndarray, num_queries: int, count: int
) -> tuple[set, VerticalIndex]:
    ids = np.arange(len(vectors))
    index = VerticalIndex(ids[::-1], vectors[::-1])
    return (
        set(zip(*index.search(ids[:num_queries], vectors[:num_queries], count))),
        index,
    )


def brute_force_search(vectors: np.ndarray, num_queries: int, count: int) -> set:
    rows = vectors.tolist()
    ranked = rank_by_dot_product(
        dict(enumerate(rows)), dict(enumerate(rows[:num_queries])), count, 1
    )
    return {(query_id, vec_id, score) for query_id, _, vec_id, score in ranked}


@settings(deadline=None)
@given(
    st.integers(1, 300),
    st.integers(0, 40),
    st.sampled_from([1, 50, 2**28]),
    st.integers(1, 7),
)
def test_index_is_exact_with_ties_and_beyond_double_precision(
    size, dim, max_abs, count
):
    vectors = np.random.default_rng(size).integers(-max_abs, max_abs + 1, (size, dim))
    vectors[size // 2 :: 2] = vectors[0]
    assert search_index(vectors, 9, count)[0] == brute_force_search(vectors, 9, count)


@settings(deadline=None)
@given(st.integers(9, 200), st.integers(0, 20), st.integers(-9, 30), st.integers(1, 7))
def test_min_score_drops_only_lower_scoring_hits(size, dim, min_score, count):
    ids = np.arange(size)
    vectors = np.random.default_rng(size).integers(-2, 3, (size, dim))
    actual = VerticalIndex(ids, vectors).search(
        ids[:9], vectors[:9], count, min_score + ids[:9]
    )
    expected = brute_force_search(vectors, 9, count)
    assert set(zip(*actual)) == {
        hit for hit in expected if hit[2] >= min_score + hit[0]
    }


def test_bounds_prune_most_work_when_few_dimensions_dominate():
    rng = np.random.default_rng(25)
    std_devs = rng.permutation(1000 * 0.8 ** np.arange(64))
    vectors = (rng.normal(size=(4_000, 64)) * std_devs).astype(np.int64)
    actual, index = search_index(vectors, 10, count=5)
    assert actual == brute_force_search(vectors, 10, count=5)
    assert index.products < 0.2 * 10 * vectors.size


@pytest.mark.parametrize("count", [3, 500])
def test_matches_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(exact_search, "SHELF_COMPONENTS", 3_000)
    monkeypatch.setattr(exact_search, "BLOCK_COMPONENTS", 600)
    random_vectors = np.random.default_rng(26).normal(size=(200, 20)).tolist()
    vectors = assign_random_ids(
        [*EDGE_CASE_VECTORS, *random_vectors, *[random_vectors[0]] * 100]
    )
    queries = dict(list(vectors.items())[:40])
    duplicate_id_rows = [(vec_id, [-99.0]) for vec_id in list(vectors)[10:13]]
    messy_df = table(
        spark,
        [*vectors.items(), *queries.items(), *duplicate_id_rows, (None, [50.0])],
        VECTORS_SCHEMA,
    )
    result_df = top_k_inner_products(
        messy_df, table(spark, queries, VECTORS_SCHEMA), count, scale=8
    )
    assert sorted(result_df.collect()) == rank_by_dot_product(
        vectors, queries, count, 8
    )


def test_low_norm_vectors_are_pruned_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "SHELF_COMPONENTS", 2_000)
    rng = np.random.default_rng(27)
    matrix = rng.normal(size=(2_000, 8)) * rng.lognormal(size=(2_000, 1))
    vectors, queries = (
        dict(enumerate(rows.tolist())) for rows in (matrix, matrix[:30])
    )
    input_dfs = table(spark, vectors, VECTORS_SCHEMA), table(
        spark, queries, VECTORS_SCHEMA
    )
    vector_tiles_df, query_tiles_df = ExactSearch(
        *input_dfs, count=5, scale=256
    ).remaining_tiles()
    assert vector_tiles_df.count() < 0.1 * len(
        vectors
    ) and query_tiles_df.count() <= len(queries)
    result_df = top_k_inner_products(*input_dfs, count=40)
    assert sorted(result_df.collect()) == rank_by_dot_product(vectors, queries, 40, 256)


def test_ties_at_pruning_bound_prefer_smaller_id(spark):
    vectors = assign_random_ids(
        [[4.0, 0.0]] * 200 + [[1.0, 0.0]] * 50 + [[0.0, 0.0]] * 50
    )
    queries = {
        9_001: [2.0, 0.0],
        9_002: [-1.0, 0.0],
        9_003: [0.0, 0.0],
        9_004: [0.0, 1.0],
    }
    result_df = top_k_inner_products(
        table(spark, vectors, VECTORS_SCHEMA), table(spark, queries, VECTORS_SCHEMA)
    )
    assert sorted(result_df.collect()) == rank_by_dot_product(vectors, queries, 5, 256)


def test_single_vector_and_empty_tables_return_no_matches(spark):
    single_df = table(spark, {1: [1.0]}, VECTORS_SCHEMA)
    empty_df = table(spark, {}, VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (single_df, single_df),
        (single_df, empty_df),
        (empty_df, single_df),
    ):
        assert top_k_inner_products(vectors_df, queries_df).collect() == []


@pytest.mark.parametrize("side", [0, 1])
def test_search_is_exact_for_large_norms_when_scores_fit_int64(spark, side):
    matrix = np.random.default_rng(5).normal(size=(60, 12))
    inputs = [dict(enumerate(matrix.tolist())), dict(enumerate(matrix[:6].tolist()))]
    inputs[side] |= dict(
        enumerate((matrix[:20] * np.logspace(7, 12, 20)[:, None]).tolist(), 100)
    )
    result_df = top_k_inner_products(
        *(table(spark, rows, VECTORS_SCHEMA) for rows in inputs)
    )
    assert sorted(result_df.collect()) == rank_by_dot_product(*inputs, 5, 256)


def test_rejects_scores_that_would_overflow(spark):
    vectors_df = table(spark, {1: [1e30], 2: [1.0]}, VECTORS_SCHEMA)
    with pytest.raises(ValueError, match="64 bits"):
        top_k_inner_products(vectors_df, vectors_df)


def test_query_matches_reference_sql(spark, medium_tables):
    result_df = exact_embedding_matches(spark, medium_tables)
    assert_matches_statement(
        result_df, medium_tables, "exact_embedding_matches", min_rows=5
    )
