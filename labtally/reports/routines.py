"""Expose the count reports as persistent catalog table functions that use current metadata."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labtally.operators.cells import FixedComboScope
from labtally.operators.fields import placed_events
from labtally.operators.workload import Workload
from labtally.plans import ReportPlan, preset
from labtally.plans.presets import (
    REPORT_NAMES,
    SCHEDULED_REPORTS,
    validate_report_names,
)
from labtally.plans.sql_text import build_report_sql
from labtally.plans.tally import TALLY_INPUT_TABLES
from labtally.session import get_shuffle_partitions, run_concurrently
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog import Database, IsolatedSession, validate_identifier
from labtally.sources.tables import LabTables, Source, open_tables

_REPORT_COLUMN_TYPES = {
    "deid": "BIGINT",
    "sourceid": "BIGINT",
    "startdate": "DATE",
    "enddate": "DATE",
    "periodid": "BIGINT",
    "categoryoptioncomboid": "BIGINT",
    "value": "BIGINT",
}


def get_standard_plans(
    reports: Sequence[str] = SCHEDULED_REPORTS, settings: Settings = DEFAULTS
) -> dict[str, ReportPlan]:
    """Return the preset plans for the given reports, keyed by report name."""
    validate_report_names(reports)
    return {name: preset(name, settings) for name in reports}


def create_report_functions(
    database: Database,
    plans: Mapping[str, ReportPlan],
    source_namespace: str | None = None,
) -> None:
    """Create a table function ``<name>()`` per plan, callable in any session after ``USE <database>``.

    Each call reads the current lab tables in ``source_namespace``, which defaults to the database
    itself. Recreating a function takes effect even in sessions that have already called it, because
    it only selects from the view ``<name>_rows``, whose definition sessions do not cache.

    Sessions do cache the file listings of plain Parquet tables, so they need ``REFRESH TABLE`` after
    another session rewrites one. Tables written by :meth:`Database.store` and tables of an attached
    folder never need a refresh.

    If the events need more tasks than the cores can run at once, the task count is fixed at creation
    time. This does not affect results, but recreate the functions after significant data growth.
    """
    namespace = source_namespace or f"`{database.name}`"
    tables = LabTables.from_catalog(database.spark, namespace).opened(
        *_get_table_roles(plans.values())
    )
    workload = _estimate_workload_for_growth(tables)
    queries = {
        name: build_report_sql(plan, namespace, workload)
        for name, plan in plans.items()
    }
    for name, query in queries.items():
        create_query_function(database, name, query)


def create_query_function(database: Database, name: str, query: str) -> None:
    """Create a table function from a custom SQL query, like :func:`create_report_functions`.

    Columns are selected by name and cast to the report schema. Table names must be fully qualified.
    A query that is missing a report column is rejected, leaving any existing definition unchanged.
    """
    view = f"{validate_identifier(name, 'function')}_rows"
    casts = ", ".join(
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in _REPORT_COLUMN_TYPES.items()
    )
    schema_ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in _REPORT_COLUMN_TYPES.items()
    )
    database.point(view, f"SELECT {casts} FROM (\n{query}\n)")
    database.spark.sql(
        f"CREATE OR REPLACE FUNCTION {database / name}() RETURNS TABLE ({schema_ddl})"
        f" READS SQL DATA RETURN SELECT * FROM {database / view}"
    )


def copy_source_tables(
    database: Database, tables: LabTables, plans: Iterable[ReportPlan]
) -> None:
    """Copy the tables that the plans read into the database, replacing earlier copies."""

    def copy_table(name: str) -> None:
        database.store(name, tables.table(name))

    run_concurrently(
        database.spark,
        *(partial(copy_table, name) for name in get_required_tables(plans)),
    )


def get_required_tables(plans: Iterable[ReportPlan]) -> list[str]:
    """Return the stored names of the tables that the plans' table functions read."""
    return [getattr(LabTables, role).stored_name for role in _get_table_roles(plans)]


def build_union_sql(reports: Iterable[str]) -> str:
    """Build a ``UNION ALL`` of the report functions, with each name in a ``report`` column."""
    return " UNION ALL ".join(
        f"SELECT '{name}' AS report, * FROM {name}()" for name in reports
    )


def catalog_report_functions(
    spark: SparkSession,
    source: Source,
    database: str | None = None,
    reports: Sequence[str] = REPORT_NAMES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the source tables into a database, create the report functions and query them.

    Returns the rows of all functions, read through SQL from a separate session.
    """
    plans = get_standard_plans(reports, settings)
    target_db = Database.named_or_new(spark, database, "reports")
    copy_source_tables(target_db, open_tables(spark, source), plans.values())
    create_report_functions(target_db, plans)
    return IsolatedSession(target_db).read(build_union_sql(plans))


def _estimate_workload_for_growth(tables: LabTables) -> Workload | None:
    """Allow for growth with at least one task per shuffle partition. Return None for small tables."""
    workload = Workload.of(placed_events(tables))
    # Rounding can produce one more task than there are cores.
    if workload.tasks <= tables.spark.sparkContext.defaultParallelism + 1:
        return None
    return replace(
        workload, tasks=max(workload.tasks, get_shuffle_partitions(tables.events))
    )


def _get_table_roles(plans: Iterable[ReportPlan]) -> list[str]:
    scope_tables = {
        "cells" if isinstance(plan.cells, FixedComboScope) else "combos"
        for plan in plans
    }
    return [*TALLY_INPUT_TABLES, *sorted(scope_tables)]
