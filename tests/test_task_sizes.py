"""Test that task sizes are bounded and full tables are not shuffled or written unnecessarily."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from labtally import LabTables, trials
from labtally.columns import STORED_KEY
from labtally.indexes import index_texts
from labtally.operators.workload import EVENTS_PER_TASK_KEY
from labtally.publishing import log_changes
from labtally.publishing.staging import (
    combine_staged_counts,
    refuse_doubled,
    stage_counts,
)
from labtally.reports.routines import (
    build_union_sql,
    create_report_functions,
    get_standard_plans,
    copy_source_tables,
)
from labtally.session import small_tasks
from labtally.sources.catalog import Database, IsolatedSession
from tests.comparing import assert_matches_statement
from tests.labs import AMK, AMP, ORGANISM, SAMPLE, WARD

EVENT_VALUES = {
    ORGANISM: "eco",
    SAMPLE: "BLOOD",
    WARD: "ICU",
    AMK: "Resistant",
    AMP: "Susceptible",
}
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_PARTITION_BYTES = str(16 * 2**20)


@pytest.fixture
def many_sites(lab, set_conf) -> str:
    """Write enough events for about ten tasks, though Spark would use one based on byte size."""
    set_conf(EVENTS_PER_TASK_KEY, "20")
    for event_id in range(100, 300):
        lab.event(event_id, event_id // 2, "2020-02-05", EVENT_VALUES)
    return lab.write()


def assert_no_task_skew(df) -> None:
    row_counts = Counter(
        row[-1] for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(row_counts.values()) < row_counts.total() / 4


def extract_shuffle_keys(plan: str) -> list[str]:
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\w+", "", key) for key in matches]


@pytest.fixture
def on_write(spark, monkeypatch):
    """Return a function that registers a callback and records its result for each DataFrame write."""
    dataframe_cls, captured = type(spark.range(1)), []

    def register_callback(callback):
        class RecordingWriter(DataFrameWriter):
            def parquet(self, *args, **kwargs):
                captured.append(callback(self._df))
                super().parquet(*args, **kwargs)

            def saveAsTable(self, *args, **kwargs):
                captured.append(callback(self._df))
                super().saveAsTable(*args, **kwargs)

        monkeypatch.setattr(dataframe_cls, "write", property(RecordingWriter))
        return captured

    return register_callback


@pytest.fixture
def written_shuffles(on_write, capsys) -> list[list[str]]:
    def capture_shuffle_keys(df):
        df.explain()
        return extract_shuffle_keys(capsys.readouterr().out)

    return on_write(capture_shuffle_keys)


def get_partition_size_settings(session) -> tuple[str, str]:
    return session.conf.get(ADVISORY_PARTITION_SIZE_KEY), session.conf.get(
        MAX_PARTITION_BYTES_KEY
    )


@pytest.fixture
def bytes_for(on_write):
    """Return a lookup of the partition size settings used to write tables with a given column."""
    writes = on_write(
        lambda df: (df.columns, get_partition_size_settings(df.sparkSession))
    )
    return lambda column: {
        size for columns, sizes in writes if column in columns for size in sizes
    }


def test_small_tasks_keeps_smaller_setting_and_restores_config(spark, set_conf):
    set_conf(ADVISORY_PARTITION_SIZE_KEY, "4KB")
    set_conf(MAX_PARTITION_BYTES_KEY, "1g")
    with small_tasks(spark):
        assert get_partition_size_settings(spark) == ("4096", SMALL_PARTITION_BYTES)
    assert get_partition_size_settings(spark) == ("4KB", "1g")


def test_report_functions_with_task_sizing_include_rows_added_later(
    spark, lab, many_sites, set_conf
):
    set_conf(
        EVENTS_PER_TASK_KEY,
        str(max(1, 200 // (spark.sparkContext.defaultParallelism + 10))),
    )
    database = Database.named_or_new(spark, None, "sized")
    plans = get_standard_plans()
    copy_source_tables(
        database, LabTables.from_folder(spark, many_sites), plans.values()
    )
    create_report_functions(database, plans)
    lab.event(300, 1, "2021-06-01", EVENT_VALUES)
    updated_folder = lab.write()
    copy_source_tables(
        database, LabTables.from_folder(spark, updated_folder), plans.values()
    )
    result_df = IsolatedSession(database).sql(build_union_sql(plans))
    assert_no_task_skew(result_df)
    assert_matches_statement(
        result_df, updated_folder, "sql_report_functions", min_rows=100
    )


def test_stream_writes_each_input_row_once(spark, lab, on_write):
    folder = lab.write()
    required_columns = {"programstageinstanceid", "value", "sourceid"}
    written_counts = on_write(
        lambda df: df.count() if required_columns <= set(df.columns) else 0
    )
    result_df = trials.stream_named_tables(spark, folder)
    assert_matches_statement(
        result_df, folder, "stream_publish_susceptibility", min_rows=1
    )
    assert 0 < sum(written_counts) <= len(lab.rows["trackedentitydatavalue"])


def test_snapshots_are_compared_in_small_tasks(spark, lab, bytes_for):
    old_snapshot = LabTables.from_folder(spark, lab.write())
    new_snapshot = old_snapshot.replace(
        values=old_snapshot.values.filter("programstageinstanceid <> 2")
    )
    assert log_changes(spark, new_snapshot, previous=old_snapshot).count() == 4
    assert bytes_for("copies") == {SMALL_PARTITION_BYTES}


def test_duplicate_check_only_covers_measures_shared_by_reports(spark, monkeypatch):
    schema = "deid long, sourceid long, categoryoptioncomboid long, value long"
    reports = [
        stage_counts(
            name,
            spark.createDataFrame(
                [(measure, 1, combo_id, 1) for measure in measures], schema
            ).withColumn("startdate", F.expr("DATE '2020-02-01'")),
        )
        for name, combo_id, measures in (("first", 1, (1, 2)), ("second", 2, (2, 3)))
    ]
    checked_measures = []
    monkeypatch.setattr(
        "labtally.publishing.staging.refuse_doubled",
        lambda df, *_: checked_measures.extend(row.deid for row in df.collect()),
    )
    assert combine_staged_counts(reports).rows.count() == 4
    assert checked_measures == [2, 2]


def test_text_index_does_not_shuffle_by_event_and_text(spark, lab, written_shuffles):
    assert index_texts(spark, lab.write(), as_of=trials.RUN_TIME).count() > 0
    assert not any(
        "programstageinstanceid, dataelementid, text" in x for x in written_shuffles
    )


def test_isolated_session_runs_report_functions_in_small_tasks(spark, lab, bytes_for):
    database = Database.named_or_new(spark, None, "called")
    plans = get_standard_plans()
    folder = lab.write()
    copy_source_tables(database, LabTables.from_folder(spark, folder), plans.values())
    create_report_functions(database, plans)
    result_df = IsolatedSession(database).read(build_union_sql(plans))
    assert bytes_for("report") == {SMALL_PARTITION_BYTES}
    assert_matches_statement(result_df, folder, "sql_report_functions", min_rows=1)


def test_stored_key_duplicate_check_runs_in_small_tasks(spark, lab, monkeypatch):
    lab.stored(1, 7, 1, 1, 5)
    stored_df = LabTables.from_folder(spark, lab.write()).stored_values
    captured_settings = []
    original_first = type(stored_df).first

    def spy_first(df):
        captured_settings.append(get_partition_size_settings(spark))
        return original_first(df)

    monkeypatch.setattr(type(stored_df), "first", spy_first)
    refuse_doubled(stored_df, STORED_KEY, "stored key")
    assert captured_settings == [(SMALL_PARTITION_BYTES, SMALL_PARTITION_BYTES)]
