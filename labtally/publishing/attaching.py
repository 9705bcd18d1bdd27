"""Register folder-based source tables, report functions and published values in the SQL catalog.

All persistent data stays in the folders; the catalog only holds references to it. Attaching copies
no rows, so any number of applications and catalogs can attach, with or without a metastore.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from labtally.plans import ReportPlan
from labtally.plans.presets import SCHEDULED_REPORTS
from labtally.reports.routines import (
    build_union_sql,
    create_report_functions,
    get_standard_plans,
    get_required_tables,
)
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog import Database, IsolatedSession
from labtally.sources.catalog_store import CATALOG_PREFIX, AttachedFolder
from labtally.sources.folder_views import attach_tables
from labtally.sources.storage import Location, resolve_output_folder
from labtally.sources.tables import LabTables, Source
from labtally.sources.value_store import ValueStore

_COUNTS_VS_STORED_SQL = """
SELECT report, deid, sourceid, startdate, enddate, periodid, categoryoptioncomboid, value, published
FROM ({counts})
LEFT JOIN (
    SELECT dataelementid AS deid, sourceid, periodid, categoryoptioncomboid, value AS published
    FROM datavalue WHERE attributeoptioncomboid = {attribute_combo:d}
) USING (deid, sourceid, periodid, categoryoptioncomboid)
"""


def attach(
    database: Database,
    source: str | None = None,
    published: str | None = None,
    plans: Mapping[str, ReportPlan] | None = None,
) -> None:
    """Register the tables of a source folder, a published folder, or both in the catalog.

    A source also gets one SQL function per plan; ``plans`` defaults to the scheduled reports. If
    both folders are given, the functions read period ids from the published one, so they include
    months created by publishing. Attaching is idempotent and refreshes the catalog entries.
    """
    if source is None and published is None:
        raise ValueError("give a source, a published folder or both")
    _require_folders(source, published)
    plans = get_standard_plans() if plans is None else plans
    table_names = get_required_tables(plans.values())
    period_table = LabTables.periods.stored_name
    if published is not None:
        AttachedFolder(Location(database.spark, published), database).follow()
        database.point(period_table, f"SELECT * FROM {database / 'period'}")
        table_names.remove(period_table)
    if source is not None:
        attach_tables(database, source, table_names)
        create_report_functions(database, plans)


def attach_folders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    database: str | None = None,
    reports: Sequence[str] = SCHEDULED_REPORTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attach source and target folders, and compare current counts with published values in SQL.

    Returns the output of each ``report`` function as read from a separate session, with the current
    ``value`` and the ``published`` value for the same key (null if there is none). A target that
    has never been published to is seeded with the source's periods and values.
    """
    _require_folders(source, target)
    plans = get_standard_plans(reports, settings)
    folder = resolve_output_folder(spark, target, "published")
    ValueStore(folder, LabTables.from_folder(spark, str(source))).start()
    db = Database.named_or_new(spark, database, "lab")
    attach(db, str(source), folder.uri, plans)
    attribute_combo_id = settings.attribute_option_combo_id
    query = _COUNTS_VS_STORED_SQL.format(
        counts=build_union_sql(plans), attribute_combo=attribute_combo_id
    )
    return IsolatedSession(db).read(query)


def _require_folders(source: Source | None, target: str | None) -> None:
    if isinstance(source, LabTables) or str(target).startswith(CATALOG_PREFIX):
        raise ValueError("only folders can be attached")
