"""Test the recall and early termination of approximate nearest neighbour search."""

import math

import numpy as np
import pytest

from labtally.llm.kd_tree import KdTree, KdPartitioner
from labtally.llm.neighbours import SearchConfig, VectorIndex, nearest_neighbours
from labtally.llm.projections import ProjectedIndex, chi_square_quantile
from labtally.llm.queries import embedding_neighbours, read_table
from tests.llm.samples import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(rows, vectors: dict, k: int) -> float:
    """Return mean recall@k, asserting that the scores and ranks in the rows are correct."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    recalls = []
    for query_id in {row.query_id for row in rows}:
        scores = dict(zip(ids.tolist(), matrix @ vectors[query_id]))
        true_top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        hits = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in hits] == list(range(1, k + 1))
        assert hits == sorted(hits, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in hits] == pytest.approx(
            [scores[row.vec_id] for row in hits]
        )
        recalls.append(len({row.vec_id for row in hits}.intersection(true_top_k)) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark, medium_tables):
    vectors_df = read_table(spark, medium_tables, "embeddings").select(
        "vec_id", "embedding"
    )
    vectors = dict(vectors_df.collect())
    rows = embedding_neighbours(spark, medium_tables).collect()
    assert {row.query_id for row in rows} == {
        vec_id for vec_id in vectors if vec_id % 20 == 0
    }
    assert compute_recall(rows, vectors, 20) >= 0.9


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(1_500, 16)) * rng.lognormal(size=(1_500, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors, VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 40"), 10, SearchConfig(shard_rows=400)
    )
    assert compute_recall(result_df.collect(), vectors, 10) >= 0.9


def test_most_clustered_vectors_are_pruned_before_verification():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (4_000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectedIndex(vectors, 10, SearchConfig().projection(), radius=1.0)
    _, neighbour_ids, _ = index.search(vectors[::100])
    true_top_k = np.argsort(-vectors[::100] @ vectors.T, axis=1)[:, :10]
    assert np.isin(true_top_k, neighbour_ids).mean() >= 0.9
    assert index.verified < 0.05 * 40 * 4_000


@pytest.mark.parametrize("size", [1e-170, 1.0, 1e150])
def test_matrix_product_prefilter_does_not_change_results(monkeypatch, size):
    vectors = np.random.default_rng(5).normal(size=(400, 33)).repeat(3, axis=0)
    radius = np.linalg.norm(vectors, axis=1).max() * size
    index = ProjectedIndex(vectors * size, 10, SearchConfig().projection(), radius)
    prefiltered = index.search(vectors[::40] * size)

    def keep_all_pairs(queries, thresholds, query_indices, vector_indices, in_shell):
        return (
            query_indices[in_shell.nonzero()[0]],
            vector_indices[in_shell.nonzero()[1]],
        )

    monkeypatch.setattr(index, "_screened", keep_all_pairs)
    np.testing.assert_array_equal(prefiltered, index.search(vectors[::40] * size))


def test_clustered_queries_probe_few_cells(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(80, 32)).repeat(50, axis=0) + rng.normal(
        0, 0.1, (4_000, 32)
    )
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    vectors_df = table(spark, vectors, VECTORS_SCHEMA)
    config = SearchConfig(shard_rows=125)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = VectorIndex(vectors_df, config)
    _, probes_df = index.search_at_home(queries_df, 5)
    assert probes_df.count() < 0.25 * 200 * index.cells.count()
    assert (
        compute_recall(
            nearest_neighbours(vectors_df, queries_df, 5, config).collect(), vectors, 5
        )
        >= 0.9
    )


def test_kd_partitioner_splits_sample_evenly_and_assigns_any_point():
    sample = np.random.default_rng(4).normal(size=(64, 3))
    assert np.bincount(KdPartitioner(sample, 3).cells(sample)).tolist() == [8] * 8
    assert set(KdPartitioner(sample[:0], 2).cells(sample * 1e9)) <= set(range(4))


def test_shell_query_returns_each_point_in_range_once():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(500, 3))
    centres = rng.normal(size=(7, 3))
    squared_distances = ((centres[:, None] - points) ** 2).sum(axis=2)
    leaves = KdTree(points, 8).shell(
        centres, np.arange(7), np.full(7, 0.5), np.full(7, 2.0)
    )
    pairs = sorted(
        (query_ids[i], point_ids[j])
        for query_ids, point_ids, in_shell in leaves
        for i, j in np.argwhere(in_shell)
    )
    assert pairs == sorted(
        zip(*((squared_distances > 0.5) & (squared_distances <= 2)).nonzero())
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.99, 12) == pytest.approx(26.217, abs=1e-3)


def test_edge_case_rows_and_ties(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, start=10),
        (None, [9.0, 9.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    rows += [(vec_id, [1.0, 0.0]) for vec_id in (3, 1, 2, 2)] + [
        (4, [-2.0, 0.0]),
        (4, [-3.0, 5.0]),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA)
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 2 OR vec_id >= 10")
    )
    assert sorted(result_df.collect()) == [
        (2, 1, 1, 1.0),
        (2, 2, 3, 1.0),
        (2, 3, 4, -2.0),
    ]


def test_ties_among_many_duplicates_prefer_smallest_ids(spark):
    vectors_df = table(
        spark, {vec_id: [0.1, 0.7, -0.3] for vec_id in range(900)}, VECTORS_SCHEMA
    )
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, SearchConfig(shard_rows=300)
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 2, 3]


def test_empty_table(spark):
    assert (
        nearest_neighbours(
            table(spark, [], VECTORS_SCHEMA), table(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
