"""Tests for publishing: upserts, preservation of existing data, and validation errors."""

import logging
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labtally import LabTables, PublishRefused, SourceError, publishing, reports
from labtally.publishing.publisher import Publisher
from labtally.publishing.staging import stage_counts
from labtally.sources.storage import Location
from labtally.sources.value_store import ValueStore
from labtally.trials import RUN_TIME
from tests.labs import (
    BY_WARD,
    CAMPAIGN,
    ECO,
    KPN,
    MONTHLY,
    ORGANISM,
    SAMPLE,
    WARD,
    unreadable,
)

LATER = datetime(2024, 2, 1, tzinfo=UTC)
COUNTS_SCHEMA = (
    "deid long, sourceid long, startdate date, categoryoptioncomboid long, value long"
)


def publish(spark, source, target, run_time=RUN_TIME):
    return publishing.publish_organism_by_sample_ward(spark, source, target, run_time)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def index_by_data_element(values_df) -> dict[int, dict]:
    return {row["dataelementid"]: row for row in values_df.toArrow().to_pylist()}


def read_monthly_periods(spark, target) -> dict[int, date]:
    periods_df = ValueStore(Location(spark, target)).current().periods
    return dict(
        periods_df.filter(f"periodtypeid = {MONTHLY}")
        .select("periodid", "startdate")
        .collect()
    )


def test_upsert_inserts_new_keys_and_updates_only_value_and_audit_columns(
    spark, lab, target
):
    existing_row = lab.stored(ECO, 7, 1, lab.cell(BY_WARD, "BLOOD", "ICU"), -1)
    existing_row.update(created=None, comment="keep", followup=None, deleted=True)
    values = index_by_data_element(publish(spark, lab.write(), target))

    audit_fields = {"storedby": "lab_counts", "lastupdated": RUN_TIME}
    assert values[ECO] == existing_row | audit_fields | {"value": 2}
    assert values[KPN] == audit_fields | {
        "dataelementid": KPN,
        "periodid": 8,
        "sourceid": 2,
        "categoryoptioncomboid": lab.cell(BY_WARD, "URINE", "OPD"),
        "attributeoptioncomboid": 20,
        "value": 1,
        "created": RUN_TIME,
        "comment": None,
        "followup": False,
        "deleted": False,
    }
    assert read_monthly_periods(spark, target) == {
        7: date(2020, 2, 1),
        8: date(2020, 3, 1),
    }


def test_target_lifecycle_republish_update_and_soft_delete(spark, lab, target):
    folder = lab.write()
    inputs = {path: path.read_bytes() for path in Path(folder).iterdir()}
    initial = index_by_data_element(publish(spark, folder, target))
    assert index_by_data_element(publish(spark, folder, target)) == initial
    assert inputs == {path: path.read_bytes() for path in Path(folder).iterdir()}

    lab.drop_events(2, 4)
    reduced_source = lab.write()
    corrected = {
        ECO: initial[ECO] | {"value": 1, "lastupdated": LATER},
        KPN: initial[KPN],
    }
    assert (
        index_by_data_element(publish(spark, reduced_source, target, LATER))
        == corrected
    )

    after_soft_delete = corrected | {
        KPN: initial[KPN] | {"deleted": True, "lastupdated": LATER}
    }
    for run_time in (LATER, datetime(2025, 1, 1, tzinfo=UTC)):
        values_df = publishing.retire_stale_values(
            spark, reduced_source, target, run_time=run_time
        )
        assert index_by_data_element(values_df) == after_soft_delete


def test_period_ids_start_at_one_in_chronological_order(spark, lab, target, caplog):
    lab.rows["reportperiod"].clear()
    with caplog.at_level(logging.INFO, "labtally"):
        periods_df = publishing.append_periods(spark, lab.write(), target)
    assert sorted(map(tuple, periods_df.collect())) == [
        (1, MONTHLY, date(2020, 2, 1), date(2020, 2, 29)),
        (2, MONTHLY, date(2020, 3, 1), date(2020, 3, 31)),
    ]
    assert "New month 2020-03-01 is period 2" in caplog.messages


def test_non_monthly_periods_do_not_duplicate_counts_or_replace_months(
    spark, lab, target
):
    lab.month(20, 2020, 2, CAMPAIGN)
    lab.month(21, 2020, 3, CAMPAIGN)
    tables = LabTables.from_folder(spark, lab.write())
    report_with_duplicates_df = reports.organism_by_sample_ward(spark, tables)
    store = ValueStore(Location(spark, target), tables)
    Publisher(tables, store).publish(stage_counts("own", report_with_duplicates_df))
    assert sorted(store.current().values.select("periodid", "value").collect()) == [
        (7, 2),
        (22, 1),
    ]


def test_counts_without_site_or_month_are_skipped_and_logged(
    spark, lab, target, caplog
):
    lab.row("programstageinstance", 1)["executiondate"] = None
    lab.row("programstageinstance", 4)["organisationunitid"] = None
    with caplog.at_level(logging.INFO, "labtally"):
        summary_df = publishing.refresh_reports(
            spark, lab.write(), target, ["organism_by_sample_ward"]
        )
    assert summary_df.collect() == [("organism_by_sample_ward", 0, 1, 0, 2, 1)]
    assert "2 skipped" in caplog.text


def test_counts_are_cast_to_match_string_value_column(spark, lab, target):
    for site in (1, 9):
        lab.stored(ECO, 7, site, lab.cell(BY_WARD, "BLOOD", "ICU"), 0)
    folder = lab.write()
    stored_table = pq.read_table(f"{folder}/datavalue.parquet")
    string_table = stored_table.drop_columns("value").append_column(
        "value", [["many", "~007"]]
    )
    pq.write_table(string_table, f"{folder}/datavalue.parquet")
    values_df = publish(spark, folder, target)
    assert sorted(row.value for row in values_df.collect()) == ["1", "2", "~007"]
    with pytest.raises(SourceError, match="datavalue.value is string"):
        reports.published_period_totals(spark, folder)


def test_run_time_defaults_to_a_single_current_timestamp(spark, lab, target):
    started_at = datetime.now(UTC)
    rows = index_by_data_element(
        publish(spark, lab.write(), target, run_time=None)
    ).values()
    (timestamp,) = {
        row[column] for row in rows for column in ("created", "lastupdated")
    }
    assert started_at <= timestamp <= datetime.now(UTC)
    assert ValueStore(Location(spark, target)).current().run_time == timestamp


def test_soft_delete_rejects_target_with_unlisted_report(spark, lab, target):
    folder = lab.write()
    publishing.publish_organism_by_sample(spark, folder, target)
    with pytest.raises(PublishRefused, match="also holds organism_by_sample"):
        publishing.retire_stale_values(spark, folder, target)
    values_df = publishing.retire_stale_values(
        spark, folder, target, ["organism_by_sample"]
    )
    assert [row.deleted for row in values_df.collect()] == [False, False]


def test_incremental_refresh_reads_only_affected_month_partition(spark, lab, target):
    publish(spark, lab.write(), target)
    lab.event(7, 2, "2020-03-20", {ORGANISM: "kpn", SAMPLE: "URINE", WARD: "OPD"})
    with unreadable(Path(target).glob("data/*/periodid=7/*.parquet")):
        values_df = publishing.incremental_refresh(
            spark,
            lab.write(),
            target,
            since=datetime(2020, 3, 2),
            report="organism_by_sample_ward",
        )
    actual = {
        key: (row["value"], row["lastupdated"])
        for key, row in index_by_data_element(values_df).items()
    }
    assert actual[ECO] == (2, RUN_TIME) and (2, RUN_TIME) < actual[KPN] < (3, RUN_TIME)


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda lab: lab.rows["periodtype"].pop(0), "'Monthly' is missing"),
        (lambda lab: lab.add("periodtype", 9, "Monthly"), "'Monthly' is doubled"),
        (lambda lab: lab.month(8, 2020, 2), "month .*2020-02-01.* is doubled"),
        (
            lambda lab: [lab.stored(1, 2, 3, 4, value) for value in (5, 6)],
            "key .* is doubled",
        ),
    ],
)
def test_rejects_invalid_source_before_writing(spark, lab, target, spoil, complaint):
    spoil(lab)
    with pytest.raises(PublishRefused, match=complaint):
        publish(spark, lab.write(), target)
    assert not Path(target).exists()


def test_rejects_duplicate_key_with_conflicting_counts(spark):
    counts_df = spark.createDataFrame(
        [(1, 1, date(2020, 2, 1), 1, value) for value in (1, 2)], COUNTS_SCHEMA
    )
    with pytest.raises(PublishRefused, match="doubled"):
        stage_counts("own", counts_df)


def test_rejects_unknown_reports_and_timezone_naive_run_times(spark, lab, target):
    with pytest.raises(ValueError, match="unknown report 'weather'"):
        publishing.refresh_reports(
            spark, lab.write(), target, ["organism_by_sample", "weather"]
        )
    with pytest.raises(ValueError, match="no time zone"):
        publish(spark, lab.write(), target, datetime(2024, 1, 1))
    assert not Path(target).exists()


class TestValueStore:
    @pytest.fixture
    def store(self, spark, lab, target) -> ValueStore:
        for period_id in (1, 2, 3):
            lab.stored(ECO, period_id, 1, 1, 0)
        return ValueStore(
            Location(spark, target), LabTables.from_folder(spark, lab.write())
        )

    @staticmethod
    def set_periods(store, value, *period_ids):
        base = store.current()
        df = base.values.filter(F.col("periodid").isin(*period_ids))
        return store.commit(
            base,
            base.periods,
            df.withColumn("value", F.lit(value).cast("long")),
            [*period_ids],
        )

    def test_subsequent_commits_write_only_affected_periods(self, store):
        self.set_periods(store, 10, 1)
        self.set_periods(store, 20, 2)
        self.set_periods(store, 30, 2, 3)
        latest = self.set_periods(store, 40, 3)
        values_df = ValueStore(store.location).current().values
        assert sorted(values_df.select("periodid", "value").collect()) == [
            (1, 10),
            (2, 30),
            (3, 40),
        ]
        assert [folder.period_ids for folder in latest.value_folders] == [
            [3],
            [2, 3],
            None,
        ]
        unused_prefixes = [
            Path(folder).name.split("-")[0] for folder in store.unused_folders()
        ]
        assert unused_prefixes == ["periods", "periods", "periods", "values"]

    def test_failed_commit_is_not_visible_to_readers(self, store):
        base = store.current()
        failing_df = base.values.withColumn(
            "value", F.raise_error("disk full").cast("long")
        )
        with pytest.raises(Exception, match="disk full"):
            store.commit(base, base.periods.limit(0), failing_df)
        assert store.current().periods.count() == 1
        with pytest.raises(SourceError, match="nothing has been published"):
            ValueStore(store.location).current()

    def test_rejects_commit_from_stale_snapshot(self, store):
        stale_snapshot = store.current()
        self.set_periods(store, 10, 1)
        with pytest.raises(PublishRefused, match="another run"):
            store.commit(stale_snapshot, stale_snapshot.periods, stale_snapshot.values)
        assert store.current().values.agg(F.sum("value")).first()[0] == 10
