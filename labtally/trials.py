"""Deterministic wrappers that run the time-dependent jobs with fixed timestamps.

Each trial writes to a new target and always returns the same rows for the same input tables. This
makes it possible to compare two versions of the library, the metadata or a cluster's configuration.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from labtally import indexes, publishing, streaming
from labtally.publishing.attaching import attach
from labtally.publishing.rehearsals import snapshot_before
from labtally.reports.routines import (
    create_report_functions,
    get_standard_plans,
    copy_source_tables,
)
from labtally.sources.catalog import Database, IsolatedSession
from labtally.sources.catalog_store import CATALOG_PREFIX
from labtally.sources.storage import resolve_output_folder
from labtally.sources.tables import Source, open_tables

RUN_TIME = datetime(2024, 1, 1, tzinfo=UTC)
ONE_MONTH_EARLIER = datetime(2023, 12, 1, tzinfo=UTC)
SIX_MONTHS_EARLIER = datetime(2023, 7, 1, tzinfo=UTC)


def publish_susceptibility_by_sample_ward(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Publish the main report and return the stored values."""
    return publishing.publish_susceptibility_by_sample_ward(
        spark, source, run_time=RUN_TIME
    )


def publish_susceptibility_by_code(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the results mapped by code and return the stored values."""
    return publishing.publish_susceptibility_by_code(spark, source, run_time=RUN_TIME)


def publish_organism_by_sample_ward(spark: SparkSession, source: Source) -> DataFrame:
    """Publish organism counts by sample and ward and return the stored values."""
    return publishing.publish_organism_by_sample_ward(spark, source, run_time=RUN_TIME)


def publish_organism_by_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Publish organism counts by sample and return the stored values."""
    return publishing.publish_organism_by_sample(spark, source, run_time=RUN_TIME)


def incremental_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Publish the last month's changes and return the stored values."""
    return publishing.incremental_refresh(
        spark, source, since=ONE_MONTH_EARLIER, run_time=RUN_TIME
    )


def shelved_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Refresh incrementally, reading older values from month-old ``shelve_values`` output."""
    shelves_uri = resolve_output_folder(spark, None, "shelves").uri
    indexes.shelve_values(spark, source, shelves_uri, as_of=ONE_MONTH_EARLIER)
    return publishing.incremental_refresh(
        spark, source, since=ONE_MONTH_EARLIER, shelves=shelves_uri, run_time=RUN_TIME
    )


def shelve_values(spark: SparkSession, source: Source) -> DataFrame:
    """Snapshot the values for incremental refreshes, as of one month before the run time."""
    return indexes.shelve_values(spark, source, as_of=ONE_MONTH_EARLIER)


def index_texts(spark: SparkSession, source: Source) -> DataFrame:
    """Build the text index as of one month before the run time."""
    return indexes.index_texts(spark, source, as_of=ONE_MONTH_EARLIER)


def publish_named_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Publish to catalog tables and return what a second session reads during and after the run."""
    return publishing.publish_named_tables(spark, source, run_time=RUN_TIME)


def publish_functions(spark: SparkSession, source: Source) -> DataFrame:
    """Publish with the tables, reports and target in the catalog, then query the stored values."""
    database = Database.named_or_new(spark, None, "lab")
    plans = get_standard_plans()
    copy_source_tables(database, open_tables(spark, source), plans.values())
    create_report_functions(database, plans)
    target = CATALOG_PREFIX + database.name
    publishing.publish_functions(
        spark, source, target, database=database.name, run_time=RUN_TIME
    )
    return IsolatedSession(database).read("SELECT * FROM datavalue")


def republish_after_late_data(spark: SparkSession, source: Source) -> DataFrame:
    """Publish twice, with run times six months apart, and return the stored values."""
    return publishing.republish_after_late_data(
        spark, source, earlier_run_time=SIX_MONTHS_EARLIER, run_time=RUN_TIME
    )


def attach_folders(spark: SparkSession, source: Source) -> DataFrame:
    """Return current counts queried through SQL alongside those published six months earlier."""
    return publishing.attach_folders(
        spark, source, _publish_earlier_snapshot(spark, source)
    )


def republish_attached_folder(spark: SparkSession, source: Source) -> DataFrame:
    """Attach a published folder, republish to it by catalog name and query the stored values."""
    database = Database.named_or_new(spark, None, "published")
    attach(database, published=_publish_earlier_snapshot(spark, source))
    publishing.publish_organism_by_sample_ward(
        spark, source, CATALOG_PREFIX + database.name, RUN_TIME
    )
    return IsolatedSession(database).read("SELECT * FROM datavalue")


def _publish_earlier_snapshot(spark: SparkSession, source: Source) -> str:
    """Publish organism counts as of six months earlier to a new folder and return its URI."""
    target = resolve_output_folder(spark, None, "published").uri
    snapshot = snapshot_before(open_tables(spark, source), SIX_MONTHS_EARLIER)
    publishing.publish_organism_by_sample_ward(
        spark, snapshot, target, SIX_MONTHS_EARLIER
    )
    return target


def retire_stale_values(spark: SparkSession, source: Source) -> DataFrame:
    """Mark stale values and return the stored values."""
    return publishing.retire_stale_values(spark, source, run_time=RUN_TIME)


def stream_publish_susceptibility(spark: SparkSession, source: Source) -> DataFrame:
    """Process all value rows as a stream and return the stored values."""
    return streaming.stream_publish_susceptibility(spark, source, run_time=RUN_TIME)


def stream_named_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Stream all value rows, publish each batch to catalog tables and return the stored values."""
    target = CATALOG_PREFIX + Database.named_or_new(spark, None, "live").name
    return streaming.stream_publish_susceptibility(
        spark, source, run_time=RUN_TIME, published=target
    )
