"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from labtally import LabTables, quality, reports, surveillance
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.lookups import (
    BROADCAST_MAX_BYTES_KEY,
    SizedJoinSide,
    CandidateSet,
    prepare_lookup,
)
from labtally.plans import REPORT_NAMES
from labtally.sources.bucketed import save_bucketed
from tests.comparing import assert_matches_statement


@pytest.fixture(autouse=True)
def as_if_large(set_conf):
    """Disable automatic broadcast joins so small test tables are planned like large ones."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.maxMetadataStringLength", "1000")


@pytest.fixture
def final_plan(capsys):
    def capture_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("\n+- == Initial Plan ==")[0]

    return capture_plan


def find_data_value_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*trackedentitydatavalue.*", plan)


SINGLE_SCAN_OUTPUTS = [
    *REPORT_NAMES,
    "report_version_diff",
    "sql_report_functions",
    "event_drop_reasons",
    "antibiogram",
    "resistance_by_patient_group",
    "co_resistance",
    "top_organisms",
    "suggest_value_mappings",
]


def test_join_side_with_long_strings_is_sized_without_collecting(
    spark, set_conf, monkeypatch
):
    set_conf(BROADCAST_MAX_BYTES_KEY, "10000")
    monkeypatch.setattr(type(spark.range(1)), "toArrow", None)
    for string_length, is_small in ((10, True), (10_000, False)):
        df = spark.range(30).selectExpr(
            f"repeat(string(id % 3), {string_length}) AS organism"
        )
        side = SizedJoinSide(df.groupBy("organism").count())
        assert side.is_small == is_small
        assert (
            broadcast_or_salted_join(df, side, ["organism"]).select("count").collect()
            == [(10,)] * 30
        )


def test_main_report_shuffles_values_events_and_counts_once_each(
    spark, tiny_tables, final_plan
):
    plan = final_plan(reports.susceptibility_by_sample_ward(spark, tiny_tables))
    leading_keys = re.findall(r"Exchange hashpartitioning\((\w+)", plan)
    assert sorted(leading_keys) == [
        "deid",
        "programstageinstanceid",
        "programstageinstanceid",
    ]


def test_main_report_shuffles_once_with_bucketed_tables(spark, tiny_tables, final_plan):
    spark.sql("CREATE DATABASE bucketed")
    tables = save_bucketed(
        LabTables.from_folder(spark, tiny_tables), "bucketed", buckets=2
    )
    report_df = reports.susceptibility_by_sample_ward(spark, tables)
    plan = final_plan(report_df)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["deid"]
    assert re.search(
        r"PartitionFilters: \[[^\]]*dataelementid#\w+ IN", *find_data_value_scans(plan)
    )
    assert_matches_statement(report_df, tiny_tables, "susceptibility_by_sample_ward")


def test_sorted_report_is_range_partitioned_only_once(spark, tiny_tables, final_plan):
    plan = final_plan(reports.susceptibility_by_code(spark, tiny_tables))
    assert sorted(re.findall(r"Exchange (\w+)partitioning", plan)) == ["hash"] * 3 + [
        "range"
    ]


@pytest.mark.parametrize("job", [quality.audit_sample, surveillance.top_organisms])
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, tiny_tables, final_plan, job
):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan(job(spark, tiny_tables)))


@pytest.mark.parametrize(("rows", "is_broadcast"), [(100, True), (200, False)])
def test_broadcasts_only_within_size_limit(
    spark, set_conf, final_plan, rows, is_broadcast
):
    set_conf(BROADCAST_MAX_BYTES_KEY, "1000")
    facts_df = spark.range(1000)
    lookup_df = spark.range(rows)
    for joined_df in (
        facts_df.join(prepare_lookup(lookup_df), "id"),
        CandidateSet(lookup_df, "id").filter(facts_df),
    ):
        assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast
        assert joined_df.count() == rows


def test_lookup_over_row_limit_is_not_truncated(spark):
    assert prepare_lookup(spark.range(250_000)).count() == 250_000
