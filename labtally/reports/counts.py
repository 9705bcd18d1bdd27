"""Monthly count reports.

Each returns ``(deid, sourceid, startdate, enddate, periodid, categoryoptioncomboid, value)``:
measure, site, month, the period with that month's bounds (null if there is none, and one
row per period if there are several), reporting cell and count. Reports count combinations of
matched values, not events, so an event with two organisms counts twice. Events without a site
or date are grouped under null. Cells with a zero count are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession

from labtally.plans import Axis, ReportPlan, Tally, preset
from labtally.plans.presets import (
    MAIN_REPORT,
    ORGANISM_REPORT,
    sample_axis,
    sex_axis,
    ward_axis,
)
from labtally.plans.tally import TALLY_INPUT_TABLES
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import Source, open_tables

COMPLETED_EVENTS_FILTER = "status = 'COMPLETED' AND deleted IS NOT TRUE"


def run_report(spark: SparkSession, source: Source, plan: ReportPlan) -> DataFrame:
    """Run the report defined by ``plan``."""
    return Tally.of(
        open_tables(spark, source).opened(*TALLY_INPUT_TABLES), plan
    ).report()


def susceptibility_by_sample_ward(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count antibiotic results by organism, sample type and ward type (the main report).

    Organisms and results are mapped through metadata tags, so a new antibiotic or spelling
    needs only new metadata.
    """
    return run_report(spark, source, preset(MAIN_REPORT, settings))


def susceptibility_by_attribute(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count antibiotic results by organism and sample type, mapped by tag; no ward is required."""
    return run_report(spark, source, preset("susceptibility_by_attribute", settings))


def susceptibility_by_code(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count antibiotic results by organism and sample type, for databases without tags.

    Measures and result options are matched by code pattern. Rows are ordered
    by measure.
    """
    return run_report(spark, source, preset("susceptibility_by_code", settings))


def organism_by_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count organisms by sample type, mapped by code and ordered by measure."""
    return run_report(spark, source, preset("organism_by_sample", settings))


def organism_by_sample_ward(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count organisms by sample type and ward type, mapped by tag and ordered by measure."""
    return run_report(spark, source, preset(ORGANISM_REPORT, settings))


def organism_by_sample_ward_sex(
    spark: SparkSession,
    source: Source,
    axes: Sequence[Axis] | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count organisms by sample type, ward type and sex, or by custom ``axes``."""
    if axes is None:
        axes = [sample_axis(settings), ward_axis(settings), sex_axis(settings)]
    plan = replace(preset(ORGANISM_REPORT, settings), axes=tuple(axes), ordered=False)
    return run_report(spark, source, plan)


def completed_event_counts(
    spark: SparkSession,
    source: Source,
    event_filter: Column | str = COMPLETED_EVENTS_FILTER,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the main report on filtered events (by default, completed and not deleted)."""
    tables = open_tables(spark, source)
    return susceptibility_by_sample_ward(
        spark, tables.replace(events=tables.events.filter(event_filter)), settings
    )
