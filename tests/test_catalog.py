"""Tests for querying published catalog tables and report functions from another session."""

import re
from datetime import UTC, date, datetime
from functools import partial

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from labtally import Fields, LabTables, PublishRefused, SourceError, publishing
from labtally.cli import main
from labtally.functions.text import sql_literal
from labtally.operators.matching import ElementByCode, OptionByCode
from labtally.plans import Axis, ReportPlan
from labtally.reports.routines import (
    create_report_functions,
    create_query_function,
    get_standard_plans,
    copy_source_tables,
)
from labtally.sources.catalog import Database, IsolatedSession
from labtally.sources.catalog_store import CatalogStore
from labtally.streaming import stream_publish_susceptibility
from labtally.streaming.feeds import read_file_stream
from labtally.trials import RUN_TIME
from tests.comparing import assert_rows
from tests.labs import BY_WARD, ECO, KPN, ORGANISM, SAMPLE, WARD, tag_list, write_rows

LATER = datetime(2024, 2, 1, tzinfo=UTC)
FEBRUARY, MARCH, APRIL = (date(2020, month, 1) for month in (2, 3, 4))
DATA_VALUE_TABLE = "trackedentitydatavalue"


@pytest.fixture
def database(spark) -> Database:
    return Database.named_or_new(spark, None, "test")


@pytest.fixture
def ask(database):
    """Return a SQL runner bound to a session opened before the database is populated."""
    return IsolatedSession(database).sql


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


class TestNamedTables:
    @pytest.fixture
    def tables(self, spark, lab) -> LabTables:
        for period_id in (1, 2):
            lab.stored(ECO, period_id, 1, 1, 0)
        return LabTables.from_folder(spark, lab.write())

    @staticmethod
    def set_period(store, base, period_id, value):
        values_df = base.values.filter(F.col("periodid") == period_id)
        periods_df = base.periods.union(
            base.periods.limit(1).withColumn("periodid", F.lit(value))
        )
        store.commit(
            base,
            periods_df,
            values_df.withColumn("value", F.col("value") + value),
            [period_id],
        )

    def test_second_run_upserts_into_published_tables(self, spark, lab, database, ask):
        target = f"catalog:{database.name}"
        publishing.publish_organism_by_sample_ward(spark, lab.write(), target, RUN_TIME)
        values_query = (
            "SELECT dataelementid, periodid, startdate, value, month(lastupdated)"
        )
        values_query += " FROM datavalue JOIN period USING (periodid)"
        assert_rows(ask(values_query), (ECO, 7, FEBRUARY, 2, 1), (KPN, 8, MARCH, 1, 1))

        lab.drop_events(2, 4)
        lab.event(9, 1, "2020-04-01", {ORGANISM: "kpn", SAMPLE: "BLOOD", WARD: "ICU"})
        publishing.publish_organism_by_sample_ward(spark, lab.write(), target, LATER)
        expected_rows = [
            (ECO, 7, FEBRUARY, 1, 2),
            (KPN, 8, MARCH, 1, 1),
            (KPN, 9, APRIL, 1, 2),
        ]
        assert_rows(ask(values_query), *expected_rows)
        run_df = ask("SELECT number, month(run_time), reports[0] FROM published_run")
        assert_rows(run_df, (2, 2, "organism_by_sample_ward"))

    def test_commit_is_atomic_for_readers(self, tables, database, ask, monkeypatch):
        store = CatalogStore(database, tables)
        observed_states = []
        base = store.start()

        def record_state():
            state_query = "SELECT (SELECT count(*) FROM period), (SELECT sum(value) FROM datavalue)"
            observed_states.append(tuple(ask(state_query).first()))

        for name in ("write", "point"):
            method = getattr(database, name)
            monkeypatch.setattr(
                database,
                name,
                lambda *args, method=method: (method(*args), record_state())[0],
            )
        self.set_period(store, base, 1, 10)
        assert observed_states == [(1, 0), (1, 0), (2, 10)]

    def test_failed_and_conflicting_commits_are_not_visible(
        self, tables, database, ask, capsys
    ):
        store = CatalogStore(database, tables)
        stale_base = store.start()
        self.set_period(store, stale_base, 1, 10)
        failing_df = stale_base.values.withColumn(
            "value", F.raise_error("disk full").cast("long")
        )
        with pytest.raises(Exception, match="disk full"):
            store.commit(store.current(), stale_base.periods.limit(0), failing_df)
        with pytest.raises(PublishRefused, match="another run"):
            self.set_period(store, stale_base, 2, 20)
        assert_rows(ask("SELECT periodid, value FROM datavalue"), (1, 10), (2, 0))
        assert_rows(ask("SELECT periodid FROM period"), (7,), (10,))
        assert [name[:6] for name in store.unused_tables()] == ["period"] * 3 + [
            "values"
        ]

        plan = get_query_plan(
            ask("SELECT value FROM datavalue WHERE periodid = 2"), capsys
        )
        assert len(re.findall(r"PartitionFilters: \[[^]]*periodid#\w+ = 2", plan)) == 2
        assert "periods_" not in plan

    def test_append_periods_leaves_values_unchanged(
        self, spark, lab, tables, database, ask
    ):
        target = f"catalog:{database.name}"
        publishing.append_periods(spark, tables, target)
        lab.event(9, 1, "2020-04-01", {})
        publishing.append_periods(spark, lab.write(), target)
        periods_df = ask("SELECT periodid, startdate FROM period")
        assert_rows(periods_df, (7, FEBRUARY), (8, MARCH), (9, APRIL))
        assert_rows(ask("SELECT periodid, value FROM datavalue"), (1, 0), (2, 0))

    def test_streaming_publish_updates_views(self, spark, lab, database, ask, tmp_path):
        source = lab.write()
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        stream_df = read_file_stream(
            spark, str(landing_dir), DATA_VALUE_TABLE, files_per_batch=1
        )
        job = partial(
            stream_publish_susceptibility,
            spark,
            source,
            str(tmp_path / "job"),
            stream_df,
        )
        for event_id, expected_total in ((1, 2), (2, 3)):
            rows = [
                row
                for row in lab.rows[DATA_VALUE_TABLE]
                if row["programstageinstanceid"] == event_id
            ]
            write_rows(rows, DATA_VALUE_TABLE, landing_dir / f"{event_id}.parquet")
            job(published=f"catalog:{database.name}")
            assert_rows(ask("SELECT sum(value) FROM datavalue"), (expected_total,))
        with pytest.raises(ValueError, match="began with published='catalog:"):
            job()

    def test_rejects_conflicting_tables_and_invalid_database_names(
        self, spark, tables, database
    ):
        with pytest.raises(SourceError, match="nothing has been published"):
            CatalogStore(database).current()
        spark.sql(f"CREATE VIEW {database / 'period'} AS SELECT 1")
        with pytest.raises(PublishRefused, match="period exists"):
            CatalogStore(database, tables)
        with pytest.raises(ValueError, match="no database name"):
            Database(spark, "lab; --")


class TestReportFunctions:
    @pytest.fixture
    def stored(self, spark, lab, database):
        lab.event(
            7, 1, "2020-02-20", {ORGANISM: "E. coli", SAMPLE: "BLOOD", WARD: "ICU"}
        )
        copy_source_tables(
            database,
            LabTables.from_folder(spark, lab.write()),
            get_standard_plans().values(),
        )
        main(["define", "--database", database.name])
        return lab

    def test_counts_in_other_session_reflect_tag_and_row_updates(
        self, spark, stored, database, ask
    ):
        counts_query = (
            "SELECT deid, startdate, periodid, value FROM organism_by_sample_ward()"
        )
        assert_rows(ask(counts_query), (ECO, FEBRUARY, 7, 2), (KPN, MARCH, None, 1))

        stored.row("dataelement", ECO)["attributevalues"] += tag_list([(1, "E. coli")])
        database.store(
            "dataelement", LabTables.from_folder(spark, stored.write()).elements
        )
        events_df = spark.table(database / "programstageinstance")
        database.store(
            "programstageinstance", events_df.filter("organisationunitid = 1")
        )
        assert_rows(ask(counts_query), (ECO, FEBRUARY, 7, 3))

    def test_redefinition_replaces_function_already_used_by_session(
        self, stored, database, ask, capsys
    ):
        plan = get_query_plan(
            ask("SELECT * FROM susceptibility_by_sample_ward()"), capsys
        )
        assert len(re.findall(r"FileScan parquet \S*trackedentitydatavalue", plan)) == 1
        assert not re.search(
            r"CartesianProduct|NestedLoop|hashpartitioning\((axis|dataelem)", plan
        )

        ward_report = ReportPlan(
            Axis("organism", Fields(code="organism"), ElementByCode()),
            (Axis("ward", Fields(code="WARD_TYPE"), OptionByCode()),),
        )
        create_report_functions(
            database, {"susceptibility_by_sample_ward": ward_report}
        )
        actual_df = ask("SELECT * FROM susceptibility_by_sample_ward()").filter(
            f"deid = {KPN}"
        )
        expected_rows = [
            (stored.cell(BY_WARD, sample, "OPD"),) for sample in ("BLOOD", "URINE")
        ]
        assert_rows(actual_df.select("categoryoptioncomboid"), *expected_rows)

    def test_reports_missing_tables_before_creating_functions(self, database):
        with pytest.raises(SourceError, match="cannot be read"):
            create_report_functions(database, get_standard_plans())
        assert not database.has("organism_by_sample_ward_rows")


class TestPublishedFunctions:
    USUAL = {
        "deid": ECO,
        "sourceid": 1,
        "startdate": "DATE '2020-03-01'",
        "enddate": "DATE '2020-03-31'",
        "periodid": "NULL",
        "categoryoptioncomboid": 5,
        "value": 3,
    }

    @pytest.fixture
    def publish(self, spark, lab, database):
        target = f"catalog:{database.name}"
        source = lab.write()
        job = partial(
            publishing.publish_functions, spark, source, target, database=database.name
        )
        return lambda *functions: job(functions=functions)

    def rows(self, *overrides: dict) -> str:
        """Build a query with one row per dict of overrides, using USUAL for default values."""
        select_lists = (
            (f"{expr} AS {name}" for name, expr in (self.USUAL | x).items())
            for x in overrides
        )
        return " UNION ALL ".join(
            f"SELECT {', '.join(columns)}" for columns in select_lists
        )

    def test_publishes_custom_reports_in_single_commit(self, database, ask, publish):
        create_query_function(
            database, "first", self.rows({}, {"periodid": 4}, {"sourceid": "NULL"})
        )
        create_query_function(
            database, "second", self.rows({"deid": KPN}) + " -- a closing remark"
        )
        publish("first", "second")
        values_query = "SELECT dataelementid, periodid, startdate, value"
        values_query += " FROM datavalue JOIN period USING (periodid)"
        assert_rows(ask(values_query), (ECO, 8, MARCH, 3), (KPN, 8, MARCH, 3))
        run_df = ask("SELECT number, array_join(reports, ' ') FROM published_run")
        assert_rows(run_df, (1, "first second"))

        create_query_function(database, "first", self.rows({"value": 4}))
        with pytest.raises(AnalysisException, match="sourceid"):
            create_query_function(database, "first", "SELECT 1 AS deid")
        publish("first")
        assert_rows(ask(values_query), (ECO, 8, MARCH, 4), (KPN, 8, MARCH, 3))

    @pytest.mark.parametrize(
        ("change", "complaint"),
        [
            ({"startdate": "DATE '2020-03-02'"}, "no monthly count"),
            ({"startdate": "DATE '2020-01-01'"}, "no monthly count"),
            ({"enddate": "NULL"}, "no monthly count"),
            ({"categoryoptioncomboid": "NULL"}, "no monthly count"),
            ({"value": 4}, "count key .* is doubled"),
            ({"deid": KPN}, "among flawed and sound"),
        ],
    )
    def test_single_invalid_row_aborts_publish(
        self, database, publish, change, complaint
    ):
        create_query_function(database, "sound", self.rows({"deid": KPN}))
        create_query_function(database, "flawed", self.rows({}, change))
        with pytest.raises(PublishRefused, match=complaint):
            publish("flawed", "sound")
        assert not database.has("datavalue")

    def test_invalid_functions_raise_descriptive_errors(self, spark, database, publish):
        body = "RETURNS TABLE (deid DOUBLE) RETURN SELECT 1.5D"
        spark.sql(f"CREATE FUNCTION {database / 'rough'}() {body}")
        with pytest.raises(SourceError, match="rough.deid is double, expected bigint"):
            publish("rough")
        with pytest.raises(SourceError, match="absent cannot be called"):
            publish("absent")
        with pytest.raises(ValueError, match="no function name"):
            publish("rough`(); --")


def test_sql_literal_round_trips_special_characters(spark):
    text = 'it\'s \\n \\ ${spark.app.name} "é😀"\n%_'
    assert spark.sql(f"SELECT {sql_literal(text)}").first()[0] == text
