"""Tests that refreshing published counts from a change log matches a snapshot-diff refresh."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from labtally import LabTables, SourceError, publishing
from labtally.plans.presets import ORGANISM_REPORT
from labtally.sources.change_log import CHANGE_TYPE, EVENTS, VALUES, ChangeLog
from labtally.sources.schemas import SCHEMAS
from labtally.trials import RUN_TIME
from tests.comparing import assert_rows
from tests.labs import ECO, KPN, ORGANISM, SAMPLE, WARD, make_messy_lab

LATER = datetime(2024, 2, 1, tzinfo=UTC)


def write_change_log(folder: Path, events=(), values=()) -> str:
    """Write (change type, row) pairs as Parquet files in change data feed format."""
    folder.mkdir()
    for name, changes in {EVENTS: events, VALUES: values}.items():
        schema = to_arrow_schema(SCHEMAS[name]).append(
            pa.field(CHANGE_TYPE, pa.string())
        )
        rows = [row | {CHANGE_TYPE: change_type} for change_type, row in changes]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def test_refresh_handles_deleted_updated_and_completed_events(spark, lab, tmp_path):
    lab.event(7, 3, "2020-02-05", {ORGANISM: "eco", SAMPLE: "BLOOD", WARD: "ICU"})
    lab.rows[VALUES].append(lab.rows[VALUES][-1])
    lab.event(8, 4, "2020-02-06", {ORGANISM: "eco", SAMPLE: "BLOOD"})
    target = str(tmp_path / "target")
    publishing.publish_organism_by_sample_ward(spark, lab.write(), target, RUN_TIME)

    updated_event = lab.row(EVENTS, 2)
    event_changes = [("delete", lab.row(EVENTS, 4))]
    for month in (4, 5):
        event_changes.append(("update_preimage", dict(updated_event)))
        updated_event["executiondate"] = datetime(2020, month, 1)
        event_changes.append(("update_postimage", dict(updated_event)))
    lab.drop_events(4)
    deleted_duplicate = lab.rows[VALUES].pop(-3)
    lab.value(8, WARD, "ICU")
    value_changes = [("delete", deleted_duplicate), ("insert", lab.rows[VALUES][-1])]
    log_path = write_change_log(
        tmp_path / "log", reversed(event_changes), value_changes
    )

    corrected_rows = [
        (ECO, 7, 1, 1, 2),
        (ECO, 9, 1, 1, 2),
        (KPN, 8, 2, 0, 2),
        (ECO, 7, 4, 1, 2),
    ]
    for _ in range(2):
        refreshed_df = publishing.refresh_from_change_log(
            spark,
            lab.write(),
            target,
            log=log_path,
            report=ORGANISM_REPORT,
            run_time=LATER,
        )
        columns = [
            "dataelementid",
            "periodid",
            "sourceid",
            "value",
            "month(lastupdated)",
        ]
        assert_rows(
            refreshed_df.selectExpr(*columns), *corrected_rows, (ECO, 7, 3, 1, 1)
        )


def test_matches_refresh_from_snapshots(spark, tmp_path):
    lab = make_messy_lab(tmp_path, seed=5)
    log_path = str(tmp_path / "log")
    old_snapshot = lab.write()
    del lab.rows[EVENTS][::31]
    del lab.rows[VALUES][::43]
    for event in lab.rows[EVENTS][::17]:
        event["organisationunitid"] = None if event["deleted"] else 2
    for row in lab.rows[VALUES][::59]:
        row["value"] = "Resistant"
    lab.rows[VALUES] += [lab.rows[VALUES][1]] * 500
    new_snapshot = lab.write()

    changes_df = publishing.log_changes(
        spark, new_snapshot, log_path, previous=old_snapshot
    )
    assert_rows(
        changes_df.where("copies > 100").select(CHANGE_TYPE, "copies"), ("insert", 500)
    )
    expected_df = publishing.refresh_from_snapshots(
        spark, new_snapshot, previous=old_snapshot, run_time=LATER
    )
    assert expected_df.where(expected_df["lastupdated"] == LATER).count() > 50
    actual_df = publishing.refresh_from_change_log(
        spark, new_snapshot, log=log_path, run_time=LATER
    )
    assert_rows(actual_df, *expected_df.collect())


def test_states_include_only_events_with_net_changes(spark, lab, tmp_path):
    transient_row = lab.rows[VALUES][0] | {"value": "kpn"}
    value_changes = [("insert", transient_row), ("delete", transient_row)]
    log_path = write_change_log(
        tmp_path / "log", [("insert", lab.row(EVENTS, 3))], value_changes
    )
    before, after = ChangeLog.read(spark, log_path).states(
        LabTables.from_folder(spark, lab.write())
    )
    assert_rows(before.events)
    assert_rows(after.events.select("programstageinstanceid"), (3,))
    for state in (before, after):
        assert_rows(state.values.select("value"), ("eco",), ("BLOOD",), ("Resistant",))


def test_empty_log_publishes_nothing(spark, lab, tmp_path):
    log_path = write_change_log(tmp_path / "log")
    assert_rows(publishing.refresh_from_change_log(spark, lab.write(), log=log_path))


@pytest.mark.parametrize(
    ("kind", "site", "complaint"),
    [
        ("insert", 9, "does not lead to the source, at event 1"),
        ("delete", 1, "does not lead to the source, at event 1"),
        (None, 1, "unknown _change_type None"),
    ],
)
def test_rejects_log_inconsistent_with_source(
    spark, lab, tmp_path, kind, site, complaint
):
    log_path = write_change_log(
        tmp_path / "log", [(kind, lab.row(EVENTS, 1) | {"organisationunitid": site})]
    )
    with pytest.raises(SourceError, match=complaint):
        ChangeLog.read(spark, log_path).states(
            LabTables.from_folder(spark, lab.write())
        )
