"""Tests for label collation: code point order by default, or locale-specific order."""

import pytest
from pyspark.sql import functions as F

from labtally import explore
from labtally.operators.ranking import with_global_row_number
from tests.labs import ORGANISM, make_empty_lab

SPELLINGS = ["zeta", "Zeta", "älg", "alg", "alg", "ALG", "öl", "ost", "ｏｓｔ", "ost"]


@pytest.fixture(scope="module")
def spellings(tmp_path_factory) -> str:
    lab = make_empty_lab(tmp_path_factory.mktemp("spellings"))
    for event_id, text in enumerate(SPELLINGS):
        lab.event(event_id, 1, "2020-02-01", {ORGANISM: text})
    return lab.write()


@pytest.mark.parametrize(
    ("locale", "order"),
    [
        (None, "ALG Zeta alg ost zeta älg öl ｏｓｔ"),
        ("de", "alg ALG älg öl ost ｏｓｔ zeta Zeta"),
        ("sv", "alg ALG ost ｏｓｔ zeta Zeta älg öl"),
    ],
)
def test_sorts_accents_and_case_by_locale_collation(spark, spellings, locale, order):
    labels = explore.organism_sample_labels(spark, spellings, locale=locale)
    assert [row.so for row in labels.collect()] == [
        f"{text}:" for text in order.split()
    ]
    assert dict(labels.dtypes)["so"] == "string"


@pytest.mark.parametrize(
    ("locale", "headings"),
    [
        ("de", "alg alg alg öl ost ost zeta zeta"),
        ("sv", "alg alg ost ost zeta zeta älg öl"),
    ],
)
def test_label_index_groups_spellings_by_locale_collation(
    spark, spellings, locale, headings
):
    index = explore.label_index(spark, spellings, locale).collect()
    assert [(row.position, row.heading[:-1]) for row in index] == [
        *enumerate(headings.split(), 1)
    ]


def test_rejects_unknown_locale(spark, spellings):
    with pytest.raises(ValueError, match="unknown locale 'elvish'"):
        explore.organism_sample_labels(spark, spellings, locale="elvish")


def test_global_row_numbers_are_consecutive_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = with_global_row_number(
        spark.range(1000).repartition(3), [F.desc("id")]
    ).collect()
    assert sorted(rows) == [
        (row_number, 1000 - row_number) for row_number in range(1, 1001)
    ]
