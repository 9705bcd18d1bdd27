"""Tests that incremental refreshes read only the affected data and publish the changed counts."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from labtally import LabTables, SourceError, indexes, publishing, trials
from labtally.indexes.shelves import BucketedValueIndex, read_site_month_records
from labtally.indexes.texts import find_site_months_with_texts
from labtally.operators.changes import SiteMonths
from labtally.plans import Tally, preset
from labtally.plans.differences import MappingDiff, find_changed_events
from labtally.plans.presets import MAIN_REPORT, ORGANISM_REPORT
from labtally.sources.storage import Location
from labtally.trials import RUN_TIME
from tests.comparing import assert_matches_statement, assert_rows, fetch_statement_rows
from tests.labs import (
    AMK,
    ANTIBIOTICS,
    BY_RESULT,
    BY_WARD,
    COL,
    ECO,
    ECO_AW,
    KPN,
    KPN_AW,
    NOTES,
    ORGANISM,
    SAMPLE,
    WARD,
    make_messy_lab,
    tag_list,
    unreadable,
    write_rows,
)

LATER = datetime(2024, 2, 1, tzinfo=UTC)
AS_OF = datetime(2021, 1, 1)
FEBRUARY, MARCH, MAY = (date(2020, month, 1) for month in (2, 3, 5))
DATA_VALUE_TABLE = "trackedentitydatavalue"
USUAL = {ORGANISM: "eco", SAMPLE: "BLOOD", WARD: "ICU"}
DATA_VALUE_COLUMNS = [
    "dataelementid",
    "periodid",
    "sourceid",
    "value",
    "month(lastupdated)",
]


def test_removed_and_moved_events_update_old_and_new_site_months(spark, lab, tmp_path):
    lab.event(7, 3, "2020-02-05", USUAL)
    old_snapshot = lab.write()
    target = str(tmp_path / "target")
    publishing.publish_organism_by_sample_ward(spark, old_snapshot, target, RUN_TIME)
    lab.drop_events(4)
    lab.row("programstageinstance", 2).update(executiondate=datetime(2020, 5, 1))
    lab.event(8, None, "2020-06-01", USUAL)

    expected = [
        (ECO, 7, 1, 1, 2),
        (ECO, 9, 1, 1, 2),
        (KPN, 8, 2, 0, 2),
        (ECO, 7, 3, 1, 1),
    ]
    for _ in range(2):
        values = publishing.refresh_from_snapshots(
            spark,
            lab.write(),
            target,
            previous=old_snapshot,
            report=ORGANISM_REPORT,
            run_time=LATER,
        )
        assert_rows(values.selectExpr(*DATA_VALUE_COLUMNS), *expected)


def test_change_detection_ignores_edits_that_do_not_affect_counts(spark, lab):
    old_snapshot = lab.write()
    lab.rows["trackedentitydatavalue"] *= 2
    lab.value(1, AMK, "no such result")
    lab.value(2, SAMPLE, "URINE")
    lab.row("programstageinstance", 3).update(
        status=None, executiondate=datetime(2020, 2, 1)
    )
    lab.row("dataelement", COL)["groupuids"] = ANTIBIOTICS
    lab.row("dataelement", ECO_AW).update(name="renamed")
    before, after = (
        Tally.of(LabTables.from_folder(spark, folder), preset(MAIN_REPORT))
        for folder in (old_snapshot, lab.write())
    )
    changed_events = find_changed_events(
        before, MappingDiff(before, after).comparable()
    )
    assert_rows(changed_events.select("programstageinstanceid"), (2,), (4,))


@pytest.mark.parametrize("report", [MAIN_REPORT, "susceptibility_by_code"])
def test_deltas_match_diff_of_full_reports(spark, tmp_path, report):
    lab = make_messy_lab(tmp_path, seed=3)
    old_snapshot = lab.write()
    del lab.rows["programstageinstance"][::31]
    del lab.rows["trackedentitydatavalue"][::43]
    for event in lab.rows["programstageinstance"][::17]:
        event["organisationunitid"] = None if event["deleted"] else 2
    for row in lab.rows["trackedentitydatavalue"][::59]:
        row["value"] = "Resistent"
    lab.row("dataelement", ECO_AW)["attributevalues"] += tag_list([(1, "ecoo")])
    lab.row("dataelement", KPN_AW)["categorycomboid"] = BY_RESULT
    del lab.rows["categoryoptioncombos_categoryoptions"][::97]
    new_snapshot = lab.write()

    key_columns = ["deid", "sourceid", "startdate", "categoryoptioncomboid"]
    before, after = (
        {
            tuple(map(row.get, key_columns)): row["value"]
            for row in fetch_statement_rows(folder, report)
        }
        for folder in (old_snapshot, new_snapshot)
    )
    deltas = [(*key, after.get(key, 0) - before.get(key, 0)) for key in before | after]
    actual = publishing.snapshot_count_changes(
        spark, new_snapshot, previous=old_snapshot, report=report
    )
    assert_rows(actual, *(row for row in deltas if row[-1]))
    assert {-1, 0, 1} <= {row[-1] for row in deltas}


def test_tag_change_reads_only_affected_site_months(spark, lab, tmp_path):
    lab.event(7, 1, "2020-02-05", USUAL | {ORGANISM: "E. coli"})
    lab.event(8, 3, "2020-02-05", USUAL)
    old_snapshot = lab.write()
    target, text_index_path, value_index_path = (
        str(tmp_path / name) for name in ("target", "index", "shelves")
    )
    publishing.publish_organism_by_sample_ward(spark, old_snapshot, target, RUN_TIME)
    indexes.index_texts(spark, old_snapshot, text_index_path, as_of=AS_OF)
    indexes.shelve_values(
        spark, old_snapshot, value_index_path, as_of=AS_OF, shelf_events=1
    )

    # Keep only newer values in the source so that older ones must come from the bucketed index.
    lab.rows["trackedentitydatavalue"].clear()
    lab.event(9, 4, "2022-01-01", USUAL | {ORGANISM: "E. coli"})
    lab.row("dataelement", ECO)["attributevalues"] += tag_list([(1, "E. coli")])
    _, *unaffected_bucket_files = sorted(
        Path(value_index_path).glob("values/shelf=*/*.parquet")
    )
    with unreadable(unaffected_bucket_files):
        values = publishing.refresh_after_metadata_edit(
            spark,
            lab.write(),
            target,
            previous=old_snapshot,
            index=text_index_path,
            shelves=value_index_path,
            report=ORGANISM_REPORT,
            run_time=LATER,
        )
    expected = [
        (ECO, 7, 1, 3, 2),
        (ECO, 9, 4, 1, 2),
        (ECO, 7, 3, 1, 1),
        (KPN, 8, 2, 1, 1),
    ]
    assert_rows(values.selectExpr(*DATA_VALUE_COLUMNS), *expected)


def test_removing_cell_option_zeroes_count_without_indexes(spark, lab):
    old_snapshot = lab.write()
    cell = lab.cell(BY_WARD, "URINE", "OPD")
    links = lab.rows["categoryoptioncombos_categoryoptions"]
    links.remove(
        {"categoryoptioncomboid": cell, "categoryoptionid": lab.options["URINE"]}
    )
    values = publishing.refresh_after_metadata_edit(
        spark,
        lab.write(),
        previous=old_snapshot,
        report=ORGANISM_REPORT,
        run_time=LATER,
    )
    assert_rows(values.selectExpr(*DATA_VALUE_COLUMNS), (KPN, 8, 2, 0, 2))


def test_text_index_handles_long_values_initials_and_late_arriving_events(
    spark, lab, tmp_path
):
    lab.value(1, NOTES, "x" * 100 + "a")
    lab.value(4, NOTES, "x" * 100 + "b")
    lab.value(9, AMK, "Intermediate")
    indexes.index_texts(spark, lab.write(), str(tmp_path / "index"), as_of=AS_OF)
    lab.event(9, 5, "2020-05-05", {})
    tables = LabTables.from_folder(spark, lab.write())

    search_terms = [
        (NOTES, "x" * 100 + "b", False),
        (AMK, "I", True),
        (AMK, "R", False),
    ]
    search_df = spark.createDataFrame(
        search_terms, "dataelementid long, value string, by_initial boolean"
    )
    site_months = find_site_months_with_texts(
        tables, search_df, str(tmp_path / "index")
    )
    assert site_months.months == [MARCH, MAY]


def test_bucketed_index_handles_events_moved_or_added_after_build(spark, lab, tmp_path):
    lab.value(9, AMK, "early")
    index_path = str(tmp_path / "shelves")
    with pytest.raises(SourceError, match="no finished Shelves"):
        BucketedValueIndex(Location(spark, index_path))
    bucket_stats = indexes.shelve_values(
        spark, lab.write(), index_path, as_of=AS_OF, shelf_events=1
    )
    assert_rows(bucket_stats.select("events", "value_rows"), (1, 1), (5, 18), (1, 5))

    lab.row("programstageinstance", 4).update(executiondate=datetime(2020, 5, 1))
    lab.event(9, 2, "2020-05-05", {})
    lab.value(9, AMK, "late", AS_OF)
    site_months = SiteMonths(
        spark.createDataFrame([(2, MAY)], "sourceid long, startdate date")
    )
    february_file = sorted(Path(index_path).glob("values/shelf=*/*.parquet"))[1]
    with unreadable([february_file]):
        _, values = read_site_month_records(
            LabTables.from_folder(spark, lab.write()), site_months, index_path
        )
        actual = sorted(row.value for row in values.collect())
    assert actual == ["", "OPD", "Resistant", "URINE", "early", "kpn", "late"]


def test_refresh_skips_source_files_covered_by_bucketed_index(spark, lab, tmp_path):
    lab.event(9, 1, "2020-02-20", USUAL)
    *old_rows, late_row = lab.rows[DATA_VALUE_TABLE]
    folder = lab.write()
    index_path = str(tmp_path / "shelves")
    values_dir = tmp_path / "landing" / f"{DATA_VALUE_TABLE}.parquet"
    values_dir.mkdir(parents=True)

    def load_tables() -> LabTables:
        landing_values = LabTables.from_folder(
            spark, str(values_dir.parent), verify=False
        ).values
        return LabTables.from_folder(spark, folder).replace(values=landing_values)

    write_rows(old_rows, DATA_VALUE_TABLE, values_dir / "old.parquet")
    indexes.shelve_values(spark, load_tables(), index_path, as_of=AS_OF)
    write_rows(
        [late_row | {"lastupdated": AS_OF}],
        DATA_VALUE_TABLE,
        values_dir / "new.parquet",
    )
    mtime_ns = (values_dir / "old.parquet").stat().st_mtime_ns
    with unreadable([values_dir / "old.parquet"]):
        os.utime(values_dir / "old.parquet", ns=(mtime_ns, mtime_ns))
        values = publishing.incremental_refresh(
            spark,
            load_tables(),
            since=AS_OF,
            shelves=index_path,
            report=ORGANISM_REPORT,
            run_time=LATER,
        )
    assert_rows(values.selectExpr(*DATA_VALUE_COLUMNS), (ECO, 7, 1, 3, 2))


def test_refresh_from_bucketed_index_matches_refresh_from_source(spark, messy_tables):
    refreshed = trials.shelved_refresh(spark, messy_tables)
    assert_matches_statement(refreshed, messy_tables, "incremental_refresh", min_rows=1)
