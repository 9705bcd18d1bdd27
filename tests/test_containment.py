"""Tests for the inverted index that matches cells with many options on an axis.

The index size is linear in the number of cell-option links.
"""

import random

import pytest

from labtally import LabTables, reports
from labtally.operators.containment import InvertedIndex
from labtally.operators.lookups import BROADCAST_MAX_BYTES_KEY
from labtally.plans import Tally, preset
from labtally.plans.presets import MAIN_REPORT
from tests.comparing import assert_rows
from tests.labs import (
    AMK,
    AMP,
    BY_RESULT,
    BY_WARD_RESULT,
    ECO_AW,
    make_messy_lab,
    tag_list,
)

LINK_SCHEMA = "scope long, holder long, member long"
PROBE_SCHEMA = "scope long, a long, b long, c long"


@pytest.fixture(scope="module")
def wide_cells(tmp_path_factory) -> str:
    lab = make_messy_lab(tmp_path_factory.mktemp("wide"), seed=5)
    rng = random.Random(5)
    for combo in [BY_RESULT, BY_WARD_RESULT] * 10:
        lab.new_cell(combo, [*rng.sample(list(lab.options.values()), 9), *range(300)])
    return lab.write()


@pytest.mark.parametrize("bound", ["1000000", "-1"])
def test_index_lookup_matches_brute_force(spark, set_conf, bound):
    set_conf(BROADCAST_MAX_BYTES_KEY, bound)
    rng = random.Random(6)
    sets = {(key % 2, key // 2): rng.sample(range(9), key % 9) for key in range(40)}
    links = [(*key, member) for key, members in sets.items() for member in members]
    probes = [
        (key % 3, *rng.choices([*range(10), None], k=3)) for key in range(100)
    ] * 2
    index = InvertedIndex(spark.createDataFrame(links, LINK_SCHEMA), len(links))
    expected = [
        (*probe, set_id)
        for probe in probes
        for (scope, set_id), members in sets.items()
        if scope == probe[0] and set(probe[1:]) <= set(members)
    ]
    assert_rows(
        index.containing(spark.createDataFrame(probes, PROBE_SCHEMA), "abc"), *expected
    )


def test_lookup_reads_only_shortest_posting_list(spark):
    links = [
        (0, set_id, member) for set_id in range(500) for member in (-1, -2, set_id // 2)
    ]
    index = InvertedIndex(spark.createDataFrame(links, LINK_SCHEMA), len(links))
    candidates = index.candidates(
        spark.createDataFrame([(0, -1, 7, -2)], PROBE_SCHEMA), "abc"
    )
    assert_rows(candidates.select("holder"), (14,), (15,))
    assert index.links.count() == len(links)


def test_inverted_index_is_used_only_for_wide_cells(spark, messy_tables, wide_cells):
    for folder, is_inverted in ((messy_tables, False), (wide_cells, True)):
        tally = Tally.of(LabTables.from_folder(spark, folder), preset(MAIN_REPORT))
        assert tally.cells.is_inverted == is_inverted


def test_drug_class_counts_aggregate_antibiotics_by_class(spark, lab):
    lab.row("dataelement", AMP)["attributevalues"] += tag_list([(4, f"class {AMK}")])
    lab.value(1, AMP, "Resistant")
    assert_rows(
        reports.drug_class_counts(spark, lab.write()).drop("sourceid", "startdate"),
        (ECO_AW, f"class {AMK}", "Resistant", "intensive", 3),
        (ECO_AW, f"class {AMK}", "Susceptible", "intensive", 1),
        (ECO_AW, f"class {AMP}", "Resistant", "intensive", 1),
        (ECO_AW, f"class {AMP}", "Susceptible", "intensive", 1),
    )
