"""Correct published counts after changes that cannot be detected from timestamps.

Deleted rows, moved events and metadata edits are not tracked in the source. Detecting them requires
either the ``previous`` snapshot, from which the target was last published, or a change log since
then. Only changed counts are published, as recomputed totals rather than increments. A count with
no remaining events therefore becomes 0, and rerunning does not change any value.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import COUNT_KEY
from labtally.indexes.shelves import read_site_month_records
from labtally.indexes.texts import find_site_months_with_texts
from labtally.operators.changes import SiteMonths, diff_row_counts
from labtally.operators.lookups import union_all
from labtally.plans import Tally, preset
from labtally.plans.differences import MappingDiff, compute_count_deltas
from labtally.plans.presets import MAIN_REPORT
from labtally.publishing.publisher import Publisher
from labtally.publishing.runs import open_target
from labtally.publishing.staging import stage_unique_counts
from labtally.session import run_concurrently
from labtally.settings import DEFAULTS, Settings
from labtally.sources.change_log import CHANGE_TYPE, ChangeLog
from labtally.sources.storage import materialize, resolve_output_folder, scratch_scope
from labtally.sources.tables import Source, open_tables


def snapshot_count_changes(
    spark: SparkSession,
    source: Source,
    *,
    previous: Source,
    report: str = MAIN_REPORT,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the change in each count since a previous snapshot, without publishing.

    Returns measure, site, month, option combo and ``delta``, including counts with no site or month.
    """
    return compute_count_deltas(
        *_build_tallies(spark, previous, source, report, settings)
    )


@scratch_scope()
def refresh_from_snapshots(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    previous: Source,
    report: str = MAIN_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the counts that changed since a previous snapshot of the records and metadata.

    Affected site-months are fully recomputed. For a moved event, this covers both its old and its
    new site-month. Returns the full value table after the write.
    """
    old_tally, new_tally = _build_tallies(spark, previous, source, report, settings)
    publisher = Publisher(
        new_tally.tables, open_target(new_tally.tables, target), run_time, settings
    )
    publisher.publish(
        stage_unique_counts(
            report, _recount_keys(new_tally, compute_count_deltas(old_tally, new_tally))
        )
    )
    return publisher.store.current().values


def log_changes(
    spark: SparkSession, source: Source, target: str | None = None, *, previous: Source
) -> DataFrame:
    """Write a change log of the rows added and removed since a previous snapshot.

    One snapshot diff can then be reused for any number of reports and targets, and the older
    snapshot can be deleted. Returns the logged rows of both tables, labeled by ``table_name``.
    """
    change_log = ChangeLog.between(
        open_tables(spark, previous), open_tables(spark, source)
    )
    changes_by_table = change_log.write(resolve_output_folder(spark, target, "changes"))
    data_columns = {
        name: df.drop(CHANGE_TYPE, "copies").columns
        for name, df in changes_by_table.items()
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"), CHANGE_TYPE, "copies", *data_columns[name]
        )
        for name, df in changes_by_table.items()
    )


@scratch_scope()
def refresh_from_change_log(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    log: str,
    report: str = MAIN_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the counts affected by a change log of inserts, updates and deletes.

    Equivalent to :func:`refresh_from_snapshots` when the metadata is unchanged, but needs no
    previous snapshot and compares only the logged events. ``log`` is a folder as described in
    :mod:`labtally.sources.change_log`. Returns the full value table after the write.
    """
    tables = open_tables(spark, source)
    publisher = Publisher(tables, open_target(tables, target), run_time, settings)
    states = ChangeLog.read(spark, log).states(tables)
    tally = Tally.of(tables, preset(report, settings))
    old_counts, new_counts = (
        tally.over(state.events, state.values).counts() for state in states
    )
    changed_counts = diff_row_counts(old_counts, new_counts, weight="value")
    publisher.publish(stage_unique_counts(report, _recount_keys(tally, changed_counts)))
    return publisher.store.current().values


@scratch_scope()
def refresh_after_metadata_edit(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    previous: Source,
    index: str | None = None,
    shelves: str | None = None,
    report: str = MAIN_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the counts changed by an edit to tags, groups or option combos.

    ``previous`` only needs to contain the old metadata. Only site-months containing texts whose
    mapping changed are recomputed, under both mappings. Given the folders of a text index
    (``index``) and a bucketed value index (``shelves``), no other historical value rows are read.
    Returns the full value table after the write.
    """
    old_tally, new_tally = _build_tallies(spark, previous, source, report, settings)
    publisher = Publisher(
        new_tally.tables, open_target(new_tally.tables, target), run_time, settings
    )
    affected_site_months = find_site_months_with_texts(
        new_tally.tables, MappingDiff(old_tally, new_tally).texts(), index
    )
    records = read_site_month_records(new_tally.tables, affected_site_months, shelves)
    old_counts, new_counts = (
        tally.over(*records).counts() for tally in (old_tally, new_tally)
    )
    corrected_counts = diff_row_counts(
        old_counts, new_counts, weight="value"
    ).withColumn("value", F.col("after"))
    publisher.publish(stage_unique_counts(report, corrected_counts))
    return publisher.store.current().values


def _recount_keys(tally: Tally, changed_counts: DataFrame) -> DataFrame:
    """Return the current ``value`` of each given count key by fully recomputing its site-month."""
    keys = materialize(changed_counts.select(COUNT_KEY), "deltas")
    counts = tally.over(
        *read_site_month_records(tally.tables, SiteMonths(keys))
    ).counts()
    return keys.join(counts, COUNT_KEY, "left").fillna(0, "value")


def _build_tallies(
    spark: SparkSession,
    previous: Source,
    source: Source,
    report: str,
    settings: Settings,
) -> list[Tally]:
    plan = preset(report, settings)
    tasks = (
        partial(Tally.of, open_tables(spark, snapshot), plan)
        for snapshot in (previous, source)
    )
    return run_concurrently(spark, *tasks)
