"""Tests for the count reports against hand-computed results for a six-event dataset."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from labtally import Fields, explore, reports
from labtally.operators.matching import OptionByCode
from labtally.plans import Axis, ReportPlan, preset
from labtally.reports.sql_access import register_reports
from labtally.settings import DEFAULTS
from tests.labs import (
    AMK,
    BY_RESULT,
    BY_SAMPLE,
    BY_WARD,
    BY_WARD_RESULT,
    CAMPAIGN,
    ECO,
    ECO_AW,
    KPN,
    ORGANISM,
    SAMPLE,
    WARD,
    tag_list,
)

FEBRUARY = (date(2020, 2, 1), date(2020, 2, 29), 7)
MARCH = (date(2020, 3, 1), date(2020, 3, 31), None)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def collect_counts_by_cell(df):
    return {(row.deid, row.categoryoptioncomboid): row.value for row in df.collect()}


def test_counts_organisms_by_sample(spark, lab):
    assert rows(reports.organism_by_sample(spark, lab.write())) == [
        (ECO, 1, *FEBRUARY, lab.cell(BY_SAMPLE, "BLOOD"), 3),
        (KPN, 2, *MARCH, lab.cell(BY_SAMPLE, "URINE"), 1),
    ]


def test_ward_report_excludes_events_without_ward(spark, lab):
    assert rows(reports.organism_by_sample_ward(spark, lab.write())) == [
        (ECO, 1, *FEBRUARY, lab.cell(BY_WARD, "BLOOD", "ICU"), 2),
        (KPN, 2, *MARCH, lab.cell(BY_WARD, "URINE", "OPD"), 1),
    ]


def test_main_report_is_unaffected_by_duplicates_status_and_deleted_flag(spark, lab):
    for table in (
        "trackedentitydatavalue",
        "categoryoptioncombos_categoryoptions",
        "categorycombos_optioncombos",
    ):
        lab.rows[table] *= 2
    lab.row("programstageinstance", 1).update(status="SKIPPED", deleted=True)
    assert rows(reports.susceptibility_by_sample_ward(spark, lab.write())) == [
        (ECO_AW, 1, *FEBRUARY, lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", "AMK_R"), 2),
        (ECO_AW, 1, *FEBRUARY, lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", "AMP_S"), 1),
    ]


def test_counts_fan_out_across_extra_combo_axis(spark, lab):
    assert collect_counts_by_cell(
        reports.susceptibility_by_attribute(spark, lab.write())
    ) == {
        (ECO_AW, lab.cell(BY_WARD_RESULT, "BLOOD", ward, result)): count
        for ward in ("ICU", "OPD")
        for result, count in (("AMK_R", 3), ("AMP_S", 1))
    }


def test_only_code_matching_accepts_inexact_suffixes_and_spellings(spark, lab):
    lab.element(116, "ecoXAW", [(1, "eco")], categorycomboid=BY_RESULT)
    lab.row("dataelement", ECO_AW)["categorycomboid"] = BY_RESULT
    lab.value(1, AMK, "Rejected")
    folder = lab.write()
    amk, amp = (lab.cell(BY_RESULT, "BLOOD", result) for result in ("AMK_R", "AMP_S"))
    assert collect_counts_by_cell(reports.susceptibility_by_code(spark, folder)) == {
        (ECO_AW, amk): 4,
        (ECO_AW, amp): 1,
        (116, amk): 4,
        (116, amp): 1,
    }
    by_attribute = collect_counts_by_cell(
        reports.susceptibility_by_attribute(spark, folder)
    )
    assert by_attribute == {(ECO_AW, amk): 3, (ECO_AW, amp): 1}


def test_two_spellings_of_one_organism_count_twice_under_any_attribute(spark, lab):
    lab.row("dataelement", ECO)["attributevalues"] = tag_list(
        [(3, "eco"), (None, "ecoli")]
    )
    lab.value(1, ORGANISM, "ecoli")
    counts = collect_counts_by_cell(reports.organism_by_sample_ward(spark, lab.write()))
    assert counts[ECO, lab.cell(BY_WARD, "BLOOD", "ICU")] == 3


def test_periods_with_same_dates_fan_out_and_null_keys_form_a_group(spark, lab):
    lab.month(9, 2020, 2, CAMPAIGN)
    lab.row("programstageinstance", 4).update(
        executiondate=None, organisationunitid=None
    )
    blood = lab.cell(BY_SAMPLE, "BLOOD")
    urine = lab.cell(BY_SAMPLE, "URINE")
    assert rows(reports.organism_by_sample(spark, lab.write())) == [
        (ECO, 1, *FEBRUARY[:2], 7, blood, 3),
        (ECO, 1, *FEBRUARY[:2], 9, blood, 3),
        (KPN, None, None, None, None, urine, 1),
    ]


def test_custom_axis_and_settings(spark, lab):
    lab.row("dataelement", ORGANISM)["code"] = "germ"
    axes = [Axis("place", Fields(uid=f"u{WARD}"), OptionByCode())]
    settings = replace(DEFAULTS, organism_code="germ")
    counts = collect_counts_by_cell(
        reports.organism_by_sample_ward_sex(spark, lab.write(), axes, settings)
    )
    assert counts == {
        (measure, lab.cell(BY_WARD, sample, ward)): count
        for sample in ("BLOOD", "URINE")
        for measure, ward, count in ((ECO, "ICU", 3), (KPN, "OPD", 1))
    }


def test_custom_event_filter(spark, lab):
    report = reports.completed_event_counts(
        spark, lab.write(), F.day("executiondate") == 29
    )
    assert collect_counts_by_cell(report) == {
        (ECO_AW, lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", "AMK_R")): 1
    }


def test_plan_requires_measure_and_unique_axis_names():
    plan = preset("organism_by_sample")
    with pytest.raises(ValueError, match="differently named"):
        ReportPlan(plan.measure, plan.axes * 2)
    with pytest.raises(ValueError, match="does not map texts to measures"):
        ReportPlan(plan.axes[0], plan.axes)


def test_fields_require_exactly_one_selector():
    with pytest.raises(ValueError, match="exactly one"):
        Fields(code="a", uid="b")


def test_raw_labels_keep_blank_organisms_but_not_blank_samples(spark, lab):
    lab.event(7, 1, "2020-02-13", {ORGANISM: None, SAMPLE: ""})
    lab.event(8, 1, "2020-02-14", {SAMPLE: ""})
    assert [
        tuple(row)
        for row in explore.organism_sample_labels(spark, lab.write()).collect()
    ] == [
        (":", 1, "202002", 1),
        (":BLOOD", 1, "202002", 1),
        ("eco:BLOOD", 3, "202002", 1),
        ("eco:OTHER", 1, "202002", 1),
        ("kpn:URINE", 1, "202003", 2),
    ]


def test_drop_reasons_assign_one_reason_per_event(spark, lab):
    lab.event(7, 1, "2020-02-13", {})
    reasons = reports.event_drop_reasons(spark, lab.write()).select("reason", "events")
    assert dict(reasons.collect()) == {
        "counted": 2,
        "no_ward": 1,
        "no_result": 1,
        "no_organism": 2,
        "unmapped_sample": 1,
    }


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (reports.organism_by_sample, "deid"),
        (reports.organism_by_sample_ward, "deid"),
        (reports.susceptibility_by_code, "deid"),
        (explore.resolved_results, "programstageinstanceid"),
    ],
)
def test_results_are_sorted_across_partitions(
    spark, set_conf, tiny_tables, job, column
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [row[column] for row in job(spark, tiny_tables).collect()]
    assert keys == sorted(keys) and len(set(keys)) > 1


def test_reregistering_sql_function_replaces_it(spark, lab):
    def register_and_query_total():
        register_reports(spark, lab.write(), ["organism_by_sample"])
        return spark.sql("SELECT sum(value) FROM organism_by_sample()").first()[0]

    assert register_and_query_total() == 4
    lab.drop_events(1)
    assert register_and_query_total() == 3


def test_list_metadata_filters_by_kind_and_uid(spark, lab):
    metadata = explore.list_metadata(
        spark, lab.write(), kinds=["element"], element_uid=f"u{ECO}"
    )
    assert rows(metadata) == [("element", ECO, None, f"u{ECO}", "eco", f"n{ECO}")]
