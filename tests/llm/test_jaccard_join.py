"""Test that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random

import pytest

from labtally.llm import jaccard_join, linking
from labtally.llm.jaccard_join import JaccardJoin
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    assign_random_ids,
    random_text,
    table,
    make_messy_table,
)


@pytest.fixture(scope="module")
def texts():
    """Build borderline and exact duplicates, an edit chain, a shared passage and edge cases."""
    rng = random.Random(1)
    base = random_text(rng, 120)
    chain = [random_text(rng, 150)]
    passage = random_text(rng, 60)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    near_duplicates = [
        apply_random_edits(rng, base, rng.randrange(9)) for _ in range(120)
    ]
    overlapping = [
        f"{passage} {random_text(rng, rng.randrange(12))}" for _ in range(40)
    ]
    repetitive = [
        random_text(rng, rng.randrange(1, 14), vocabulary=2) for _ in range(60)
    ]
    return assign_random_ids(
        [
            *near_duplicates,
            *chain,
            *overlapping,
            *repetitive,
            *[chain[9].upper()] * 20,
            *EDGE_CASE_TEXTS * 2,
        ]
    )


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8")])
def test_matches_brute_force(spark, monkeypatch, texts, width, threshold):
    monkeypatch.setattr(jaccard_join, "SLICE_DOCUMENTS", 25)
    monkeypatch.setattr(jaccard_join, "LOT_SHINGLES", 4_000)
    join = JaccardJoin(make_messy_table(spark, texts), width, float(threshold))
    edges = brute_force.links(texts, width, threshold)
    component_ids = brute_force.components(texts, edges)
    assert sorted(join.components().collect()) == [
        (doc_id, len(brute_force.shingles(texts[doc_id], width)), component_ids[doc_id])
        for doc_id in sorted(texts)
    ]

    representatives = {row.representative for row in join.members().collect()}
    expected_pairs = {
        pair: similarity
        for pair, similarity in edges.items()
        if representatives.issuperset(pair)
    }
    assert {
        (a, b): similarity for a, b, similarity in join.pairs().collect()
    } == expected_pairs
    assert 1.0 not in expected_pairs.values()
    assert len({row.matches for row in join.required_matches().collect()}) > 2


@pytest.mark.parametrize(("width", "threshold", "own"), [(3, 0.9, 9), (5, 0.8, 21)])
def test_shared_template_does_not_inflate_candidate_pairs(spark, width, threshold, own):
    """Most pages just miss the threshold due to non-template words shared with one other page."""
    rng = random.Random(18)
    template = random_text(rng, 186)
    parts = [random_text(rng, own, 10**9) for _ in range(1_501)]
    pages = [
        f"{prefix} {template} {suffix}" for prefix, suffix in zip(parts, parts[1:])
    ]
    near_duplicates = [
        f"{template} {random_text(rng, own - rng.randrange(3), 10**9)}"
        for _ in range(500)
    ]
    join = JaccardJoin(
        table(spark, enumerate([*pages, *near_duplicates])), width, threshold
    )
    component_ids = dict(join.components().select("doc_id", "component_id").collect())
    assert component_ids == {doc_id: min(doc_id, len(pages)) for doc_id in range(2_000)}
    assert join.meetings < 40 * len(component_ids)


def test_threshold_is_inclusive_and_dedup_keeps_smallest_id(spark):
    words = [f"w{i}" for i in range(30)]
    texts = {
        1: words[:9],
        2: words[:10],
        3: words[10:18],
        4: words[10:19],
        5: [],
        6: [],
    }
    documents_df = table(
        spark, {doc_id: " ".join(text) for doc_id, text in texts.items()}
    )
    deduplicated_df = JaccardJoin(documents_df, width=1, threshold=0.9).survivors()
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 4, 5, 6]


def test_empty_table(spark):
    assert JaccardJoin(table(spark, {})).components().collect() == []


def test_connected_components_span_edge_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "LOT_LINKS", 20)
    rng = random.Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)]
    component_ids = brute_force.components(range(60), edges)
    result_df = linking.linked_groups(spark.createDataFrame(edges, "a long, b long"))
    assert dict(result_df.collect()) == {
        node: root for node, root in component_ids.items() if node != root
    }
