"""Tests for listings, data quality checks and publishing against hand-computed results.

Most tests use the six-event lab fixture.
"""

import json
from datetime import UTC, date, datetime

from labtally import LabTables, explore, publishing, quality, reports, streaming
from labtally.reports.sql_access import register_reports
from labtally.sources.schemas import SCHEMAS
from tests.comparing import assert_rows
from tests.labs import (
    AGE,
    AMK,
    BY_RESULT,
    BY_SAMPLE,
    BY_WARD,
    BY_WARD_RESULT,
    ECO,
    ECO_AW,
    KPN,
    ORGANISM,
    QUARTERLY,
    SAMPLE,
    WARD,
)

FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)
LATER = datetime(2020, 6, 1)


def test_lists_events_with_values_matching_element_codes(spark, lab):
    lab.value(1, ORGANISM, "kpn")
    lab.value(2, ORGANISM, "eco")
    lab.value(3, SAMPLE, "AMK")
    lab.value(404, ORGANISM, "eco")
    lab.row("programstageinstance", 6).update(
        executiondate=None, organisationunitid=None
    )
    folder = lab.write()
    assert_rows(
        explore.events_with_known_organism(spark, folder),
        *((event_id, "202002", 1) for event_id in (1, 1, 2, 3)),
        (4, "202003", 2),
        (6, None, None),
    )
    assert_rows(explore.events_with_known_sample(spark, folder), (3, "202002", 1))


def test_cell_listings_join_through_link_tables(spark, lab):
    blood = lab.cell(BY_SAMPLE, "BLOOD")
    urine = lab.cell(BY_SAMPLE, "URINE")
    blood_icu = lab.cell(BY_WARD, "BLOOD", "ICU")
    blood_option = lab.options["BLOOD"]
    del lab.rows["categoryoptioncombo"][3:]
    lab.add("categorycombos_optioncombos", BY_SAMPLE, blood)
    folder, combo_name = lab.write(), f"n{BY_SAMPLE}"

    def make_blood_row(cell):
        return f"n{cell}", f"u{cell}", f"u{blood_option}", "BLOOD", combo_name

    assert_rows(
        explore.combo_options(spark, folder),
        *[(f"n{blood}", f"u{blood}", combo_name, "BLOOD")] * 2,
        (f"n{urine}", f"u{urine}", combo_name, "URINE"),
    )
    assert_rows(explore.combos_with_option(spark, folder), *[make_blood_row(blood)] * 2)
    cross_join_rows = [make_blood_row(blood), make_blood_row(blood_icu)] * 3
    assert_rows(explore.combo_cross_listing(spark, folder), *cross_join_rows)
    assert_rows(
        explore.combo_option_sets(spark, folder).filter(
            f"categoryoptioncomboid <= {blood_icu}"
        ),
        (BY_SAMPLE, blood, f"{blood_option}", 1, combo_name),
        (BY_SAMPLE, urine, f"{lab.options['URINE']}", 1, combo_name),
        (BY_WARD, blood_icu, f"{blood_option},{lab.options['ICU']}", 2, f"n{BY_WARD}"),
    )


def test_organism_mappings_and_event_option_arrays(spark, lab):
    folder = lab.write()
    assert_rows(
        explore.organism_mappings(spark, folder)
        .filter("organism = 'eco'")
        .drop("organism"),
        *((rule, 4, 1, f"n{ECO}") for rule in ("code", "tag")),
        *((rule, 4, 1, f"n{ECO_AW}") for rule in ("prefix", "tag_aw")),
    )
    amk, amp = (
        ",".join(str(lab.options[code]) for code in ("BLOOD", result, "ICU"))
        for result in ("AMK_R", "AMP_S")
    )
    assert_rows(
        explore.event_option_arrays(spark, folder),
        (1, amk, 1),
        (1, amp, 1),
        (2, amk, 1),
    )


def test_drilldown_missing_cells_and_count_inflation(spark, lab):
    missing_cell = lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", "AMP_S")
    links = lab.rows["categorycombos_optioncombos"]
    links[:] = [link for link in links if link["categoryoptioncomboid"] != missing_cell]
    lab.value(2, WARD, "OPD")
    folder = lab.write()
    assert_rows(
        reports.cell_drilldown(spark, folder),
        *(
            (
                event_id,
                ECO_AW,
                lab.cell(BY_WARD_RESULT, "BLOOD", ward, "AMK_R"),
                1,
                FEBRUARY,
                1,
            )
            for event_id, ward in [(1, "ICU"), (2, "ICU"), (2, "OPD")]
        ),
    )
    options = [lab.options[code] for code in ("BLOOD", "AMP_S", "ICU")]
    assert_rows(
        reports.missing_cells(spark, folder), (ECO_AW, *options, BY_WARD_RESULT, 1, 1)
    )
    assert_rows(
        reports.count_inflation(spark, folder),
        (ECO, 1, FEBRUARY, 3, 2, 1),
        (KPN, 2, MARCH, 1, 1, 0),
    )


def test_by_code_report_counts_spellings_inserted_after_registration(spark, lab):
    lab.row("dataelement", ECO_AW)["categorycomboid"] = BY_RESULT
    tables = LabTables.from_folder(spark, lab.write())
    tables.values.write.saveAsTable("growing_values")
    tables = tables.replace(values=spark.table("growing_values"))
    register_reports(spark, tables, ["susceptibility_by_code"])
    total_query = "SELECT sum(value) FROM susceptibility_by_code()"
    assert_rows(spark.sql(total_query), (4,))
    new_row = f"(1, {AMK}, 'Res.', NULL)"
    spark.sql(f"INSERT INTO growing_values VALUES {new_row}, {new_row}")
    assert_rows(spark.sql(total_query), (5,))
    cell = lab.cell(BY_RESULT, "BLOOD", "AMK_R")
    assert_rows(
        reports.report_version_diff(spark, tables),
        (ECO_AW, 1, FEBRUARY, cell, 4, 3, -1),
    )


def test_totals_rates_and_rollups_from_published_values(spark, lab):
    resistant, susceptible = (
        lab.cell(BY_RESULT, "BLOOD", code) for code in ("AMK_R", "AMK_S")
    )
    lab.month(8, 2020, 3)
    lab.month(9, 2020, 4)
    lab.add("reportperiod", 30, QUARTERLY, date(2020, 1, 1), date(2020, 3, 31))
    for period, value in {7: 1, 8: 2, 9: 4}.items():
        lab.stored(ECO_AW, period, 1, resistant, value)
    lab.stored(ECO_AW, 9, 2, resistant, 8)
    lab.stored(ECO_AW, 9, 2, susceptible, 5)
    lab.stored(ECO_AW, 7, 2, resistant, 100, deleted=True)
    for unit, parent in {1: 2, 2: 3}.items():
        lab.add("organisationunit", unit, parent)
    folder = lab.write()
    assert_rows(
        reports.published_period_totals(spark, folder),
        (30, "Quarterly", ECO_AW, 1, resistant, 20, 3, 2),
    )
    rates = reports.published_resistance_rates(spark, folder)
    assert_rows(rates, (ECO_AW, 2020, "AMK", 20, 15, 0.75))
    april_filter = f"periodid = 9 AND categoryoptioncomboid = {resistant}"
    assert_rows(
        reports.site_hierarchy_rollup(spark, folder).filter(april_filter),
        (1, ECO_AW, 9, resistant, 4, 1),
        (2, ECO_AW, 9, resistant, 12, 2),
        (3, ECO_AW, 9, resistant, 12, 2),
    )


def test_publish_dry_run_and_restart_report_changes(spark, lab):
    codes = ("AMK_R", "AMK_S", "AMK_I", "AMP_S")
    cell_by_code = {
        code: lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", code) for code in codes
    }
    for code, value in {"AMK_R": 2, "AMP_S": None, "AMK_S": 9}.items():
        lab.stored(ECO_AW, 7, 1, cell_by_code[code], value)
    field_values = {ORGANISM: "eco", SAMPLE: "BLOOD", WARD: "ICU", AMK: "Intermediate"}
    lab.event(7, 1, "2020-03-05", field_values)
    folder = lab.write()
    assert_rows(
        publishing.publish_dry_run(spark, folder).drop(
            "dataelementid", "sourceid", "enddate"
        ),
        (FEBRUARY, cell_by_code["AMK_R"], 2, 2, "same"),
        (FEBRUARY, cell_by_code["AMP_S"], None, 1, "change"),
        (FEBRUARY, cell_by_code["AMK_S"], 9, None, "stale"),
        (MARCH, cell_by_code["AMK_I"], None, 1, "insert"),
    )
    assert_rows(
        publishing.publish_restart_after_stop(spark, folder),
        ("stopped", 7, FEBRUARY, 3, 11),
        ("restarted", 7, FEBRUARY, 3, 12),
        ("restarted", 8, MARCH, 1, 1),
    )


def test_published_susceptibility_counts_and_sql_functions(spark, lab):
    folder = lab.write()
    amk, amp = (
        lab.cell(BY_WARD_RESULT, "BLOOD", "ICU", code) for code in ("AMK_R", "AMP_S")
    )
    by_ward = publishing.publish_susceptibility_by_sample_ward(spark, folder)
    assert_rows(
        by_ward.select("periodid", "categoryoptioncomboid", "value"),
        (7, amk, 2),
        (7, amp, 1),
    )
    # With no ward axis, the event without a ward is included and counts fan out to both wards.
    by_code = publishing.publish_susceptibility_by_code(spark, folder)
    assert_rows(by_code.select("value"), (3,), (3,), (1,), (1,))
    assert_rows(
        reports.sql_report_functions(spark, folder).select("report", "deid", "value"),
        ("organism_by_sample_ward", ECO, 2),
        ("organism_by_sample_ward", KPN, 1),
        ("susceptibility_by_sample_ward", ECO_AW, 2),
        ("susceptibility_by_sample_ward", ECO_AW, 1),
    )


def test_late_data_updates_count_and_preserves_created_timestamp(spark, lab):
    earlier, now = (datetime(2020, month, 15, tzinfo=UTC) for month in (2, 4))
    values = publishing.republish_after_late_data(
        spark, lab.write(), earlier_run_time=earlier, run_time=now
    )
    actual = values.selectExpr(
        "dataelementid", "value", "month(created)", "month(lastupdated)"
    )
    assert_rows(actual, (ECO, 2, 2, 4), (KPN, 1, 4, 4))


def test_dangling_references_count_rows_and_distinct_ids(spark, lab):
    lab.add("organisationunit", 1)
    for event_id in (404, 404, 405):
        lab.value(event_id, AGE, "1")
    actual = {
        row[:2]: row[3:]
        for row in quality.dangling_references(spark, lab.write()).collect()
    }
    assert {
        foreign_key: counts for foreign_key, counts in actual.items() if any(counts)
    } == {
        ("trackedentitydatavalue", "programstageinstanceid"): (3, 2, 404),
        ("programstageinstance", "organisationunitid"): (1, 1, 2),
    }


def test_value_quality_checks(spark, lab):
    lab.value(1, WARD, "icu ", LATER)
    lab.value(1, WARD, "icu ", None)
    lab.value(2, SAMPLE, "")
    lab.element(900, "eco")
    folder = lab.write()
    assert_rows(
        quality.conflicting_values(spark, folder), (1, WARD, 2, 3, "icu ", "icu ")
    )
    assert_rows(
        quality.unresolved_values(spark, folder).drop("last_seen"),
        ("ward", WARD, "icu ", 1, 1, datetime(2020, 2, 3, 8, 37)),
        ("sample", SAMPLE, "OTHER", 1, 1, datetime(2020, 2, 12)),
    )
    assert_rows(
        quality.suggest_value_mappings(spark, folder),
        ("ward", "icu ", 2, "ICU", 0),
        ("sample", "OTHER", 1, None, None),
    )
    assert_rows(
        quality.ambiguous_metadata(spark, folder),
        ("element_code", "eco", f"{ECO},900", 2),
    )


def test_event_quality_checks(spark, lab):
    lab.row("programstageinstance", 1)["created"] = datetime(2020, 1, 1)
    lab.row("programstageinstance", 2)["created"] = datetime(2020, 3, 1)
    for event_id, organism in {7: "eco", 8: "eco", 9: "Eco"}.items():
        lab.event(event_id, 2, "2020-06-30", {ORGANISM: organism}, patient=1)
    folder, june = lab.write(), date(2020, 6, 1)
    assert_rows(
        quality.field_completeness(spark, folder),
        (1, FEBRUARY, 5, 4, 5, 4, 3, 2, 0.4),
        (2, MARCH, 1, 1, 1, 1, 0, 0, 0.0),
        (2, june, 3, 3, 0, 0, 0, 0, 0.0),
    )
    assert_rows(
        quality.late_arrival_profile(spark, folder).filter(f"startdate = '{FEBRUARY}'"),
        (FEBRUARY, 0, 4, 4, 0.8),
        (FEBRUARY, 1, 1, 5, 1.0),
    )
    expected_gap = (2, date(2020, 4, 1), date(2020, 5, 31), 2, 1, 3)
    assert_rows(quality.site_reporting_gaps(spark, folder), expected_gap)
    assert_rows(quality.duplicate_events(spark, folder), (8, 7, 2))


def test_cleaning_logs_every_value_and_writes_valid_source_tables(spark, lab, tmp_path):
    lab.drop_events()
    lab.event(
        1, 1, "2020-02-03", {ORGANISM: "eco", SAMPLE: " blood", WARD: "OPD"}, patient=1
    )
    lab.value(1, ORGANISM, "ECO", LATER)
    lab.value(1, WARD, "", LATER)
    lab.event(
        2, 1, "2020-02-03", {ORGANISM: "eco", SAMPLE: "BLOOD", AGE: "x"}, patient=1
    )
    lab.event(3, 1, "2020-02-03", {ORGANISM: "eco"})
    lab.row("programstageinstance", 3)["deleted"] = True
    for _ in range(2):
        lab.value(404, AGE, None)
    assert_rows(
        quality.clean_lab_records(spark, lab.write(), str(tmp_path / "clean")),
        (1, ORGANISM, "eco", 1, "kept", "eco"),
        (1, ORGANISM, "ECO", 1, "kept", "eco"),
        (1, SAMPLE, " blood", 1, "kept", "BLOOD"),
        (1, WARD, "OPD", 1, "superseded", None),
        (1, WARD, "", 1, "blank", None),
        (2, ORGANISM, "eco", 1, "duplicate", None),
        (2, SAMPLE, "BLOOD", 1, "duplicate", None),
        (2, AGE, "x", 1, "bad_integer", None),
        (3, ORGANISM, "eco", 1, "deleted", None),
        (404, AGE, None, 2, "unknown_event", None),
    )
    cleaned = LabTables.from_folder(spark, str(tmp_path / "clean"))
    event_time = datetime(2020, 2, 3)
    assert_rows(
        cleaned.values, (1, ORGANISM, "eco", LATER), (1, SAMPLE, "BLOOD", event_time)
    )
    assert cleaned.events.schema == SCHEMAS["programstageinstance"]
    assert_rows(cleaned.events.select("programstageinstanceid"), (1,))


def test_export_writes_one_document_per_site_and_month(spark, lab, tmp_path):
    cell = lab.cell(BY_SAMPLE, "BLOOD")
    comment = 'a "made-up"\nnote \\ 😀'
    lab.add("categoryoptioncombo", 20, "default")
    lab.add("organisationunit", 1)
    lab.element(900, "twin", uid=f"u{ECO_AW}")
    timestamp = datetime.fromisoformat("2021-03-14T00:30:00.000007Z")
    lab.stored(ECO, 7, 1, cell, 1, comment=comment, lastupdated=timestamp)
    lab.stored(KPN, 7, 1, cell, None, comment="")
    lab.stored(ECO, 404, 1, cell, 3)
    lab.stored(ECO_AW, 7, 1, cell, 4)
    lab.stored(ECO, 7, 1, 404, 5)
    lab.stored(ECO, 7, 1, cell, 6, attributeoptioncomboid=404)
    lab.stored(ECO, 7, 404, cell, 7)
    result = publishing.export_value_sets(spark, lab.write(), str(tmp_path / "out"))
    skip_reasons = ["no_period", "no_element", "no_cell", "no_attribute", "no_site"]
    assert_rows(
        result.select("value", "comment", "outcome"),
        (1, comment, "exported"),
        (None, "", "exported"),
        *(
            (value, None, outcome)
            for value, outcome in enumerate(skip_reasons, start=3)
        ),
    )
    files = (tmp_path / "out" / "value_sets").glob("*.json")
    (document,) = (
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    )
    assert (document["sourceid"], document["period"]) == (1, "202002")
    assert document["figures"][0]["lastupdated"] == "2021-03-14T00:30:00.000007Z"


def test_streaming_counts_event_completion_and_current_values(spark, lab):
    lab.value(1, ORGANISM, "eco", LATER)
    lab.value(3, WARD, "OPD", LATER)
    lab.value(3, WARD, "ICU", None)
    folder = lab.write()
    assert_rows(
        streaming.stream_monthly_organism_counts(spark, folder),
        (1, FEBRUARY, "eco", 4),
        (2, MARCH, "kpn", 1),
    )
    event_filter = "programstageinstanceid = 3"
    completed_events = streaming.stream_event_completion(spark, folder)
    assert_rows(completed_events.filter(event_filter), (3, 1, LATER, "ward"))
    current_values = streaming.stream_current_values(spark, folder)
    assert_rows(
        current_values.filter(f"{event_filter} AND dataelementid = {WARD}"),
        (3, WARD, "OPD", LATER),
    )
