"""Simulate late data, failures and concurrent reads to validate a new storage system before use."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import PERIOD
from labtally.errors import LabTallyError
from labtally.functions.dates import timestamp_ntz_literal
from labtally.operators.lookups import union_all
from labtally.plans.presets import MAIN_REPORT, ORGANISM_REPORT
from labtally.publishing.publisher import Publisher
from labtally.publishing.runs import open_target, publish_report
from labtally.publishing.staging import stage_reports
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog import Database, IsolatedSession
from labtally.sources.catalog_store import CatalogStore, open_store
from labtally.sources.schemas import SCHEMAS, STORED_VALUES
from labtally.sources.storage import scratch_scope
from labtally.sources.tables import LabTables, Source, open_tables
from labtally.sources.value_store import Version

log = logging.getLogger(__name__)


def snapshot_before(tables: LabTables, cutoff: datetime) -> LabTables:
    """Filter the tables to events and values written before a wall-clock cutoff."""
    return tables.replace(
        events=tables.events.filter(F.col("created") < timestamp_ntz_literal(cutoff)),
        values=tables.values.filter(
            F.col("lastupdated") < timestamp_ntz_literal(cutoff)
        ),
    )


def republish_after_late_data(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    earlier_run_time: datetime,
    report: str = ORGANISM_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish an earlier snapshot, then the full dataset, to the same target.

    The second run updates past months in place. Returns the full value table after that run.
    """
    tables = open_tables(spark, source)
    target = open_target(tables, target).target
    earlier_snapshot = snapshot_before(tables, earlier_run_time)
    publish_report(spark, earlier_snapshot, report, target, earlier_run_time, settings)
    return publish_report(spark, tables, report, target, run_time, settings)


class SimulatedFailure(LabTallyError):
    """Raised to deliberately interrupt a run during a simulation."""


def _inject_failure() -> None:
    raise SimulatedFailure("stopped between the two writes")


def publish_restart_after_stop(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    report: str = MAIN_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Inject a failure between a publish's two writes, rerun it, and capture what readers see.

    Returns the row count and total of each visible period in the ``stopped`` and ``restarted``
    phases. The first must match the unmodified target and the second a successful run.
    """
    tables = open_tables(spark, source)
    store = open_target(tables, target)
    failing_publisher = Publisher(
        tables,
        open_store(spark, store.target, tables, _inject_failure),
        run_time,
        settings,
    )
    store.start()
    reader = open_store(spark, store.target)

    try:
        failing_publisher.publish(*stage_reports(tables, [report], settings))
    except SimulatedFailure as error:
        log.info("Rehearsal: %s", error)
    stopped_totals = _compute_period_totals(reader.current(), "stopped")
    publish_report(spark, tables, report, store.target, run_time, settings)
    return stopped_totals.unionByName(
        _compute_period_totals(reader.current(), "restarted")
    )


@scratch_scope()
def publish_named_tables(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    report: str = MAIN_REPORT,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish to ``period`` and ``datavalue`` in the catalog and capture what a SQL reader sees.

    An isolated session queries both by name in ``database``: once between the two writes
    (``pending``) and again after the commit (``published``). Returns each phase's value rows with
    their period bounds, plus one row per period with no values. The first phase must match the
    target's previous state. For a regular run, pass ``catalog:<database>`` as the target of any
    publishing job.
    """
    tables = open_tables(spark, source)
    db = Database.named_or_new(spark, database, "published")
    reader, snapshots = IsolatedSession(db), []

    def capture_snapshot(phase: str) -> None:
        snapshots.append(
            reader.read(
                f"SELECT '{phase}' AS phase, * FROM ({_values_periods_join_sql()})"
            )
        )

    instrumented_store = CatalogStore(
        db, tables, between_writes=lambda: capture_snapshot("pending")
    )
    publisher = Publisher(tables, instrumented_store, run_time, settings)
    CatalogStore(db, tables).start()
    publisher.publish(*stage_reports(tables, [report], settings))
    capture_snapshot("published")
    return union_all(snapshots)


def _values_periods_join_sql() -> str:
    """Build SQL equivalent to a full outer join of ``datavalue`` and ``period``.

    Spark cannot broadcast a full outer join or split its skewed partitions, so all values for a
    period would go to one task. A left join unioned with the unmatched periods gives the same rows.
    """
    columns = SCHEMAS[STORED_VALUES].names
    null_padded_columns = ", ".join(
        name if name == PERIOD else "NULL" for name in columns
    )
    return f"""
        SELECT {", ".join(columns)}, startdate, enddate
        FROM datavalue LEFT JOIN period USING ({PERIOD})
        UNION ALL
        SELECT {null_padded_columns}, startdate, enddate
        FROM period ANTI JOIN (SELECT DISTINCT {PERIOD} FROM datavalue) USING ({PERIOD})
    """


def _compute_period_totals(version: Version, phase: str) -> DataFrame:
    totals = version.values.groupBy(PERIOD).agg(
        F.count("*").alias("stored_rows"), F.sum("value").alias("total")
    )
    return (
        version.periods.join(totals, PERIOD, "left")
        .select(
            F.lit(phase).alias("phase"), PERIOD, "startdate", "stored_rows", "total"
        )
        .fillna(0, ["stored_rows", "total"])
    )
