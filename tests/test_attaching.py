"""Tests for querying catalog-attached folders from other sessions and applications."""

import os
import re
import subprocess
import sys
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import labtally
from labtally import LabTables, PublishRefused, SourceError, publishing, trials
from labtally.publishing.attaching import attach
from labtally.sources.catalog import Database, IsolatedSession
from labtally.sources.catalog_store import AttachedFolder, CatalogStore, open_store
from labtally.sources.folder_views import attach_tables
from tests.comparing import assert_matches_statement, assert_rows
from tests.labs import ECO, KPN, ORGANISM, SAMPLE, WARD, tag_list, write_rows

FEBRUARY, MARCH, APRIL = (date(2020, month, 1) for month in (2, 3, 4))
EVENTS = "programstageinstance"
VALUES = "trackedentitydatavalue"

DATA_VALUES_QUERY = """
    SELECT dataelementid, periodid, startdate, value FROM datavalue JOIN period USING (periodid)
"""
COUNTS_QUERY = "SELECT deid, periodid, startdate, value FROM organism_by_sample_ward()"
FIRST_RUN_ROWS = [(ECO, 7, FEBRUARY, 2), (KPN, 8, MARCH, 1)]
SECOND_RUN_ROWS = [*FIRST_RUN_ROWS, (KPN, 9, APRIL, 1)]


@pytest.fixture
def database(spark) -> Database:
    return Database.named_or_new(spark, None, "test")


@pytest.fixture
def ask(database):
    return IsolatedSession(database).sql


@pytest.fixture
def target(spark, lab, tmp_path) -> str:
    """Publish the first run to a folder and return its path."""
    folder = str(tmp_path / "last year's figures")
    publishing.publish_organism_by_sample_ward(spark, lab.write(), folder)
    return folder


def write_april_only_source(lab) -> str:
    """Write an April-only source, so publishing leaves earlier months in the first run's files."""
    lab.drop_events(*range(1, 7))
    lab.event(9, 1, "2020-04-01", {ORGANISM: "kpn", SAMPLE: "BLOOD", WARD: "ICU"})
    return lab.write()


class TestPublishedFolders:
    def test_attach_and_drop_database_leave_files_intact(
        self, spark, target, database, ask
    ):
        files_before = sorted(Path(target).rglob("*"))
        attach(database, published=target)
        assert_rows(ask(DATA_VALUES_QUERY), *FIRST_RUN_ROWS)
        spark.sql(f"DROP DATABASE {database.name} CASCADE")
        assert sorted(Path(target).rglob("*")) == files_before

    def test_publish_to_catalog_updates_folder_and_views(
        self, spark, lab, target, database, ask, capsys
    ):
        attach(database, published=target)
        catalog_target = f"catalog:{database.name}"
        publishing.publish_organism_by_sample_ward(
            spark, write_april_only_source(lab), catalog_target
        )
        assert_rows(ask(DATA_VALUES_QUERY), *SECOND_RUN_ROWS)
        assert_rows(ask("SELECT number FROM published_run"), (2,))
        assert open_store(spark, target).current().values.count() == len(
            SECOND_RUN_ROWS
        )

        ask("SELECT value FROM datavalue WHERE periodid = 9").explain()
        plan = capsys.readouterr().out
        assert plan.count("FileScan") == 1
        assert re.search(r"PartitionFilters: \[[^]]*periodid#\w+ = 9", plan)

    def test_reattach_refreshes_stale_views_after_interrupted_run(
        self, spark, lab, target, database, ask, monkeypatch
    ):
        def raise_connection_error(_):
            raise ConnectionError("the catalog is away")

        attach(database, published=target)
        catalog_target = f"catalog:{database.name}"
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(AttachedFolder, "follow", raise_connection_error)
            publishing.publish_organism_by_sample_ward(
                spark, write_april_only_source(lab), catalog_target
            )
        assert_rows(ask(DATA_VALUES_QUERY), *FIRST_RUN_ROWS)
        assert_rows(ask("SELECT periodid FROM period"), (7,), (8,))
        attach(database, published=f"file:{target}/")
        assert_rows(ask(DATA_VALUES_QUERY), *SECOND_RUN_ROWS)

    def test_database_allows_only_one_target(
        self, spark, lab, target, database, tmp_path
    ):
        tables = LabTables.from_folder(spark, lab.write())
        with pytest.raises(SourceError, match="nothing has been published"):
            attach(database, published=str(tmp_path / "other"))
        attach(database, published=target)
        with pytest.raises(PublishRefused, match="already shows file:"):
            attach(database, published=str(tmp_path / "other"))
        with pytest.raises(PublishRefused, match="already shows file:"):
            CatalogStore(database, tables).start()

        populated_db = Database.named_or_new(spark, None, "taken")
        CatalogStore(populated_db, tables).start()
        with pytest.raises(PublishRefused, match="figures of its own"):
            attach(populated_db, published=target)
        with pytest.raises(ValueError, match="only folders"):
            attach(database, published=f"catalog:{populated_db.name}")

    def test_republish_to_catalog_matches_reference_sql(self, spark, messy_tables):
        actual_df = trials.republish_attached_folder(spark, messy_tables)
        assert_matches_statement(
            actual_df, messy_tables, "republish_after_late_data", min_rows=1
        )


class TestSourceFolders:
    def test_functions_read_new_and_rewritten_files_without_refresh(
        self, lab, database, ask, tmp_path, capsys
    ):
        source = tmp_path / "a `live` source"
        for name, rows in lab.rows.items():
            (source / f"{name}.parquet").mkdir(parents=True)
            write_rows(rows, name, source / f"{name}.parquet" / "first.parquet")
        attach(database, str(source))
        assert_rows(ask(COUNTS_QUERY), (ECO, 7, FEBRUARY, 2), (KPN, None, MARCH, 1))

        lab.event(
            7, 1, "2020-02-20", {ORGANISM: "E. coli", SAMPLE: "BLOOD", WARD: "ICU"}
        )
        for name in (EVENTS, VALUES):
            late_rows = [
                row for row in lab.rows[name] if row["programstageinstanceid"] == 7
            ]
            write_rows(late_rows, name, source / f"{name}.parquet" / "second.parquet")
        lab.row("dataelement", ECO)["attributevalues"] += tag_list([(1, "E. coli")])
        elements_path = source / "dataelement.parquet" / "first.parquet"
        write_rows(lab.rows["dataelement"], "dataelement", elements_path)
        assert_rows(ask(COUNTS_QUERY), (ECO, 7, FEBRUARY, 3), (KPN, None, MARCH, 1))

        ask(f"{COUNTS_QUERY} WHERE sourceid = 2").explain("formatted")
        assert re.search(
            r"PushedFilters: .*EqualTo\(organisationunitid,2", capsys.readouterr().out
        )

    def test_views_apply_same_type_coercion_as_job_reader(
        self, spark, lab, database, tmp_path, set_conf
    ):
        lab.stored(ECO, 7, 1, 1, 0)
        tables = LabTables.from_folder(spark, lab.write())
        folder = str(tmp_path / "foreign")
        reorder_expr = "transform(attributevalues, t -> struct(t.value, int(t.attributeid) attributeid))"
        column_overrides = {
            EVENTS: {
                "executiondate": F.col("executiondate").cast("timestamp"),
                "organisationunitid": F.col("organisationunitid").cast("int"),
            },
            "dataelement": {
                "attributevalues": F.array_append(F.expr(reorder_expr), None)
            },
            "datavalue": {
                "created": F.lit(datetime(2020, 3, 8, 0, 30)).cast("timestamp_ntz")
            },
        }
        for name, columns in column_overrides.items():
            df = tables.table(name).withColumns(columns).withColumn("extra", F.lit(1))
            df.write.parquet(f"{folder}/{name}.parquet")

        set_conf("spark.sql.session.timeZone", "America/Havana")
        attach_tables(database, folder, list(column_overrides))
        for name in column_overrides:
            actual_df = spark.table(database / name)
            expected_df = LabTables.from_folder(spark, folder).table(name)
            assert (actual_df.dtypes, actual_df.collect()) == (
                expected_df.dtypes,
                expected_df.collect(),
            )

    def test_creates_no_views_when_table_is_missing(self, lab, database, tmp_path):
        write_rows(lab.rows[VALUES], VALUES, tmp_path / f"{VALUES}.parquet")
        with pytest.raises(SourceError, match=f"{EVENTS} cannot be read"):
            attach(database, str(tmp_path))
        assert not database.has(VALUES)


def test_separate_application_queries_published_values_and_functions(
    spark, lab, target, tmp_path
):
    path_args = [
        "--source",
        lab.write(),
        "--published",
        Path(target).name,
        "--output",
        "seen",
    ]
    submit_args = "--master local[2] --conf spark.ui.enabled=false -c spark.sql.shuffle.partitions=2"
    environment = {
        "PYTHONPATH": str(Path(labtally.__file__).parents[1]),
        "PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell",
    }
    command = [
        "-m",
        "labtally",
        "attach",
        *path_args,
        "--sql",
        f"{DATA_VALUES_QUERY} UNION ALL {COUNTS_QUERY}",
    ]
    subprocess.run(
        [sys.executable, *command],
        cwd=tmp_path,
        env=os.environ | environment,
        timeout=300,
    ).check_returncode()
    assert_rows(
        spark.read.parquet(str(tmp_path / "seen")), *FIRST_RUN_ROWS, *FIRST_RUN_ROWS
    )
