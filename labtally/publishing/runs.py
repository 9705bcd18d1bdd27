"""Publishing jobs.

Each job writes to ``target``, which is seeded with the source's period and value tables. The target
is a folder, or ``catalog:<database>`` for tables that can be queried by name in SQL. The source is
never modified. ``target`` defaults to a new folder under ``spark.checkpoint.dir``, and ``run_time``,
which is used to timestamp the rows, defaults to the current time.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import EVENT, MONTH, STORED_KEY
from labtally.functions.dates import timestamp_ntz_literal
from labtally.indexes.shelves import BucketedValueIndex, read_site_month_records
from labtally.operators.changes import SiteMonths, event_range_filter
from labtally.operators.fields import placed_events
from labtally.operators.lookups import CandidateSet
from labtally.plans import Tally, preset
from labtally.plans.presets import (
    MAIN_REPORT,
    ORGANISM_REPORT,
    SCHEDULED_REPORTS,
    validate_report_names,
)
from labtally.plans.tally import TALLY_INPUT_TABLES
from labtally.publishing.publisher import MonthPeriods, Publisher, get_period_type_id
from labtally.publishing.staging import refuse_doubled, stage_reports, stage_tally
from labtally.session import run_concurrently
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog_store import CATALOG_PREFIX, open_store
from labtally.sources.storage import Location, resolve_output_folder, scratch_scope
from labtally.sources.tables import LabTables, Source, open_tables
from labtally.sources.value_store import Store

log = logging.getLogger(__name__)


def open_target(tables: LabTables, target: str | None) -> Store:
    """Open the store at ``target``, seeded with the source's periods and values."""
    return open_store(tables.spark, target, seed=tables)


@scratch_scope()
def refresh_reports(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    reports: Sequence[str] = SCHEDULED_REPORTS,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the scheduled refresh: publish reports sequentially and return a summary of each.

    All reports share one scan of the value table. Each report is committed separately.
    """
    validate_report_names(reports)
    log.info("Starting refresh of %s", ", ".join(reports))
    tables = open_tables(spark, source)
    publisher = Publisher(tables, open_target(tables, target), run_time, settings)
    summaries = []
    for staged in stage_reports(tables, reports, settings):
        summary = publisher.publish(staged)
        summaries.append(
            asdict(summary) | {"stored_rows": publisher.store.current().values.count()}
        )
    return spark.createDataFrame(pa.Table.from_pylist(summaries))


@scratch_scope()
def publish_report(
    spark: SparkSession,
    source: Source,
    report: str,
    target: str | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute a standard report, create any missing monthly periods and upsert its counts.

    Returns the full value table after the write. Rerunning changes only ``lastupdated``.
    """
    tables = open_tables(spark, source).opened(*TALLY_INPUT_TABLES)
    publisher, tally = run_concurrently(
        spark,
        partial(Publisher, tables, open_target(tables, target), run_time, settings),
        partial(Tally.of, tables, preset(report, settings)),
    )
    publisher.publish(stage_tally(report, tally))
    return publisher.store.current().values


def publish_susceptibility_by_sample_ward(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the main report: antibiotic results per organism, by sample type and ward type."""
    return publish_report(spark, source, MAIN_REPORT, target, run_time, settings)


def publish_susceptibility_by_code(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish antibiotic results per organism and sample type, mapped by code pattern."""
    return publish_report(
        spark, source, "susceptibility_by_code", target, run_time, settings
    )


def publish_organism_by_sample_ward(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish organism counts by sample type and ward type."""
    return publish_report(spark, source, ORGANISM_REPORT, target, run_time, settings)


def publish_organism_by_sample(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish organism counts by sample type."""
    return publish_report(
        spark, source, "organism_by_sample", target, run_time, settings
    )


@scratch_scope()
def incremental_refresh(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    since: datetime,
    shelves: str | None = None,
    report: str = MAIN_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Republish only site-months with an event or value written at or after ``since`` (local time).

    Affected site-months are fully recomputed, so their counts match a full run. Every scan has a
    literal predicate on timestamps or event ids, and only the affected target periods are read.
    Given the folder of a bucketed value index (``shelves``), historical values of other site-months
    are skipped entirely. Returns the full value table after the write.
    """
    tables = open_tables(spark, source)
    publisher = Publisher(tables, open_target(tables, target), run_time, settings)
    new_events = tables.events.filter(
        F.col("created") >= timestamp_ntz_literal(since)
    ).select(EVENT)
    if shelves is None:
        updated_values = tables.values.filter(
            F.col("lastupdated") >= timestamp_ntz_literal(since)
        )
    else:
        updated_values = BucketedValueIndex(Location(spark, shelves)).later_values(
            tables, since
        )
    changed_events = CandidateSet(
        new_events.union(updated_values.select(EVENT)).distinct(), EVENT
    )
    events = placed_events(tables)
    affected_site_months = SiteMonths(
        changed_events.filter(events.filter(event_range_filter(changed_events.rows)))
    )

    tally = Tally.of(tables, preset(report, settings))
    publisher.publish(
        stage_tally(
            report,
            tally.over(*read_site_month_records(tables, affected_site_months, shelves)),
        )
    )
    return publisher.store.current().values


def append_periods(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the period table, adding each month that has events but no monthly period.

    For this job, ``target`` is a new Parquet folder for the period table only. With
    ``catalog:<database>``, the published periods are extended instead and the values are unchanged.
    """
    tables = open_tables(spark, source)
    type_id = get_period_type_id(tables, settings.period_type)
    dated_events = placed_events(tables).dropna(subset=MONTH)
    if str(target).startswith(CATALOG_PREFIX):
        store = open_target(tables, target)
        base_version = store.current()
        months = MonthPeriods(dated_events, base_version.periods, type_id)
        if base_version.is_seed:
            refuse_doubled(base_version.values, STORED_KEY, "stored key")
        written_periods = store.commit(
            base_version, months.extended, base_version.values.limit(0), period_ids=[]
        ).periods
    else:
        months = MonthPeriods(dated_events, tables.periods, type_id)
        folder = resolve_output_folder(spark, target, "periods")
        written_periods = folder.write_table(months.extended.hint("rebalance"))
    months.announce()
    return written_periods
