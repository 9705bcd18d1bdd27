"""Tests that streaming jobs resume after an interruption without data loss or duplicates."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from labtally import LabTables, SourceError, streaming
from labtally.sources.storage import Location
from labtally.streaming.feeds import BATCH_BYTES_KEY, read_file_stream
from labtally.streaming.running_table import (
    RunningAggregateTable,
    sum_by_key,
    unused_folders,
)
from labtally.trials import RUN_TIME
from tests.comparing import assert_matches_statement
from tests.labs import AMK, ECO_AW, KPN_AW, WARD, unreadable, write_rows

EVENTS = "programstageinstance"
VALUES = "trackedentitydatavalue"


@pytest.mark.parametrize("name", streaming.__all__)
def test_resumes_after_batch_is_written_but_not_committed_to_checkpoint(
    spark, messy_tables, tmp_path, monkeypatch, name
):
    job = getattr(streaming, name)
    target = str(tmp_path / "job")
    if job is streaming.stream_publish_susceptibility:
        job = partial(job, run_time=RUN_TIME)
    original_merge = RunningAggregateTable.merge
    merged_batch_ids = []

    def merge_and_fail_once(table, batch_df, batch_id):
        original_merge(table, batch_df, batch_id)
        merged_batch_ids.append(batch_id)
        if batch_id == 1 and merged_batch_ids.count(1) == 1:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(RunningAggregateTable, "merge", merge_and_fail_once)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, messy_tables, target)
    merges_before_failure = len(merged_batch_ids)
    assert_matches_statement(job(spark, messy_tables, target), messy_tables, name)
    assert set(merged_batch_ids[merges_before_failure:]) == {1, 2}


def test_published_counts_update_from_file_stream(spark, lab, tmp_path):
    lab.stored(1, 8, 1, 1, 5)
    source = lab.write()
    landing = tmp_path / "landing"
    landing.mkdir()

    def ingest_file(name, rows):
        write_rows(rows, VALUES, landing / f"{name}.parquet")
        stream = read_file_stream(spark, str(landing), VALUES, files_per_batch=1)
        values_df = streaming.stream_publish_susceptibility(
            spark, source, str(tmp_path / "job"), stream
        )
        return sorted(values_df.select("dataelementid", "value").collect())

    rows_without_wards = [
        row for row in lab.rows[VALUES] if row["dataelementid"] != WARD
    ]
    assert ingest_file("no-wards", rows_without_wards) == []
    lab.value(4, AMK, "Resistant")
    # March must not get period ID 8, or the orphaned row referencing that ID would count as March.
    assert ingest_file("everything-again", lab.rows[VALUES]) == [
        (ECO_AW, 1),
        (ECO_AW, 2),
        (KPN_AW, 1),
    ]


def test_multi_file_table_is_replayed_without_copying(spark, messy_tables, tmp_path):
    events = pq.read_table(Path(messy_tables) / "programstageinstance.parquet")
    folder = tmp_path / "source" / "programstageinstance.parquet"
    folder.mkdir(parents=True)
    for offset in range(0, events.num_rows, 200):
        pq.write_table(events.slice(offset, 200), folder / f"{offset}.parquet")
    result_df = streaming.stream_daily_intake(
        spark, str(folder.parent), str(tmp_path / "job")
    )
    assert_matches_statement(result_df, messy_tables, "stream_daily_intake")
    assert not (tmp_path / "job" / "replay").exists()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("files", [1, 2, 3, 5])
def test_new_source_file_is_ingested_on_resume(spark, set_conf, lab, tmp_path, files):
    set_conf(BATCH_BYTES_KEY, "1")
    folder = tmp_path / "source" / f"{EVENTS}.parquet"
    folder.mkdir(parents=True)

    def ingest_and_count_events(*row_indices: int) -> int:
        for index in row_indices:
            write_rows([lab.rows[EVENTS][index]], EVENTS, folder / f"{index}.parquet")
        intake_df = streaming.stream_daily_intake(
            spark, str(folder.parent), str(tmp_path / "job")
        )
        return sum(row.events for row in intake_df.collect())

    assert ingest_and_count_events(*range(files)) == files
    assert ingest_and_count_events(files) == files + 1
    assert (
        len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]")))
        == files + 1
    )


def test_rejects_modified_or_untrackable_source_on_resume(spark, lab, tmp_path):
    source = lab.write()
    target = str(tmp_path / "job")
    streaming.stream_daily_intake(spark, source, target)
    write_rows(lab.rows[EVENTS][:2], EVENTS, Path(source) / f"{EVENTS}.parquet")
    with pytest.raises(SourceError, match="has changed or is gone"):
        streaming.stream_daily_intake(spark, source, target)
    with pytest.raises(SourceError, match="cannot tell which rows"):
        streaming.stream_daily_intake(
            spark, LabTables.from_folder(spark, source), target
        )


@pytest.mark.parametrize(
    ("job", "rows_before", "rows_after"),
    [
        (streaming.stream_publish_susceptibility, 2, 3),
        (streaming.stream_new_resistance_alerts, 1, 2),
    ],
)
def test_batch_reads_only_affected_partitions(
    spark, lab, tmp_path, job, rows_before, rows_after
):
    source = lab.write()
    landing = tmp_path / "landing"
    target = tmp_path / "job"
    landing.mkdir()

    def ingest_file(name, rows):
        write_rows(rows, VALUES, landing / f"{name}.parquet")
        return job(
            spark, source, str(target), read_file_stream(spark, str(landing), VALUES, 1)
        )

    assert ingest_file("history", lab.rows[VALUES]).count() == rows_before
    lab.value(4, AMK, "Resistant", datetime(2020, 3, 2))
    february_partitions = ("startdate=2020-02-01", "periodid=7")
    with unreadable(
        file
        for file in target.rglob("*.parquet")
        if file.parent.name in february_partitions
    ):
        result_df = ingest_file("march", lab.rows[VALUES][-1:])
    assert result_df.count() == rows_after


def test_running_table_merges_idempotently_and_compacts_folders(
    spark, set_conf, tmp_path
):
    set_conf("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")

    def make_batch(batch_id):
        return spark.sql(f"SELECT 'all' AS key, {2**batch_id}L AS bits")

    table = RunningAggregateTable(
        Location(spark, str(tmp_path)), make_batch(0).schema, sum_by_key("key")
    )
    assert table.read().collect() == []
    (tmp_path / "0-3-unfinished").mkdir()
    for batch_id in [0, 1, 1, 2, 3, 3, *range(4, 18)]:
        table.merge(make_batch(batch_id), batch_id)
        assert table.read().collect() == [("all", 2 ** (batch_id + 1) - 1)]
    used = {Path(file).parent.name for file in table.read().inputFiles()}
    unused = {
        Path(folder).name for folder in unused_folders(Location(spark, str(tmp_path)))
    }
    assert len(used) == 3
    assert unused == {folder.name for folder in tmp_path.iterdir()} - used
