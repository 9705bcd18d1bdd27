"""Expose the count reports as temporary SQL table functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from labtally.plans import Tally, preset
from labtally.plans.presets import SCHEDULED_REPORTS
from labtally.reports.routines import build_union_sql
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import Source, open_tables


def register_reports(
    spark: SparkSession,
    source: Source,
    reports: Sequence[str] = SCHEDULED_REPORTS,
    settings: Settings = DEFAULTS,
) -> None:
    """Make each report callable in this session, as in ``SELECT * FROM organism_by_sample()``.

    Like any table, the functions deliver rows in no set order. They map texts by the metadata
    as it was when they were registered; registering again replaces them. A statement that calls
    several of them reads the values once.
    """
    plans = [replace(preset(name, settings), ordered=False) for name in reports]
    for name, tally in zip(
        reports, Tally.sharing_scan(open_tables(spark, source), plans)
    ):
        report_df = tally.report()
        report_df.createOrReplaceTempView(f"{name}_rows")
        schema_ddl = ", ".join(
            f"{column} {dtype}" for column, dtype in report_df.dtypes
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE ({schema_ddl})"
            f" RETURN SELECT * FROM {name}_rows"
        )


def sql_report_functions(
    spark: SparkSession,
    source: Source,
    reports: Sequence[str] = SCHEDULED_REPORTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register reports as SQL table functions and read them all in one query."""
    register_reports(spark, source, reports, settings)
    return spark.sql(build_union_sql(reports))
