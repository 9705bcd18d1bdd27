"""Tests comparing the generic operators with brute-force reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from labtally.operators.components import connected_components
from labtally.operators.hierarchy import build_ancestor_chains
from labtally.operators.itemsets import find_frequent_itemsets
from labtally.operators.panel import WORD_BITS, Panel
from labtally.operators.ranking import top_n_per_group


def find_roots_by_flood_fill(edges):
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_connected_components_on_chains_hubs_and_random_graphs(spark):
    rng = random.Random(3)
    graphs = {
        "ascending chain": list(itertools.pairwise(range(200))),
        "shuffled chain": list(itertools.pairwise(rng.sample(range(200), 200))),
        "hub": [(50, spoke) for spoke in range(100)] * 2,
        "sparse": [(rng.randrange(300), rng.randrange(300)) for _ in range(170)],
    }
    edges = [(name, *edge) for name, graph in graphs.items() for edge in graph]
    components_df = connected_components(
        spark.createDataFrame(edges, "graph string, a long, b long"), ["graph"]
    )
    assert sorted(components_df.collect()) == sorted(
        (name, node, root)
        for name, graph in graphs.items()
        for node, root in find_roots_by_flood_fill(graph).items()
        if node != root
    )


def test_ancestor_chains_handle_deep_trees_cycles_and_unknown_parents(spark):
    rng = random.Random(5)
    parents = {unit: rng.choice([None, *range(90)]) for unit in range(80)}
    parents |= {unit: unit + 1 for unit in range(100, 170)} | {170: 150, 200: 200}

    def get_chain(unit):
        visited = []
        while unit is not None and unit not in visited:
            visited.append(unit)
            unit = parents.get(unit)
        return visited

    units_df = spark.createDataFrame(
        parents.items(), "organisationunitid long, parentid long"
    )
    assert dict(build_ancestor_chains(units_df).collect()) == {
        unit: get_chain(unit) for unit in parents
    }


def test_frequent_itemsets_across_bitset_word_boundaries(spark):
    rng = random.Random(9)
    panel = Panel(range(WORD_BITS + 3))
    positions = [0, 1, 7, 8, 30, WORD_BITS - 1, WORD_BITS, WORD_BITS + 2]
    baskets = [
        (
            rng.choice([5, 20]),
            sorted(rng.sample(positions, rng.randrange(8))),
            rng.randint(1, 3),
        )
        for _ in range(80)
    ]
    support = Counter()
    for min_support, items, weight in baskets:
        for size in range(len(items) + 1):
            for itemset in itertools.combinations(items, size):
                support[min_support, itemset] += weight

    def encode_bitset(items):
        return list(reversed(divmod(sum(1 << item for item in items), 1 << WORD_BITS)))

    baskets_df = spark.createDataFrame(
        [
            (min_support, encode_bitset(items), weight)
            for min_support, items, weight in baskets
        ],
        "needed int, fields array<long>, weight long",
    )
    itemsets_df = find_frequent_itemsets(
        baskets_df, panel, ["needed"], F.expr("weight >= needed")
    )
    rows = itemsets_df.select("needed", panel.members("fields"), "weight").collect()
    assert sorted(
        (min_support, tuple(items), weight) for min_support, items, weight in rows
    ) == sorted(
        (min_support, itemset, weight)
        for (min_support, itemset), weight in support.items()
        if weight >= min_support
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_n_per_group_with_and_without_window_group_limit(
    spark, set_conf, threshold
):
    set_conf("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    df = spark.range(100).selectExpr("id < 2 AS small", "id")
    assert sorted(top_n_per_group(df, ["small"], [F.desc("id")], 3).collect()) == [
        (False, 97, 3),
        (False, 98, 2),
        (False, 99, 1),
        (True, 0, 2),
        (True, 1, 1),
    ]
