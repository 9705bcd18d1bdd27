"""Diagnostic jobs that trace report counts to source events and explain excluded records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import OPTION_COMBO, COMBO, COUNT_KEY, EVENT, MEASURE, MONTH, SITE
from labtally.operators.fields import in_fields, placed_events
from labtally.operators.lookups import union_all
from labtally.plans import Tally, preset
from labtally.plans.presets import MAIN_REPORT, ORGANISM_REPORT
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import Source, open_tables


def cell_drilldown(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's contribution to each count in the main report."""
    tally = Tally.of(open_tables(spark, source), preset(MAIN_REPORT, settings))
    return (
        tally.event_contributions()
        .groupBy(EVENT, MEASURE, OPTION_COMBO, SITE, MONTH)
        .agg(F.count("*").alias("contribution"))
    )


def count_inflation(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare organism totals with distinct event counts to detect double counting."""
    tally = Tally.of(open_tables(spark, source), preset(ORGANISM_REPORT, settings))
    event_counts_df = (
        tally.event_contributions().groupBy(EVENT, MEASURE, SITE, MONTH).count()
    )
    return event_counts_df.groupBy(MEASURE, SITE, MONTH).agg(
        F.sum("count").alias("counted"),
        F.count("*").alias("events"),
        F.count_if(F.col("count") > 1).alias("repeated_events"),
    )


def missing_cells(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find option combinations that occur in the data but have no cell in the main report."""
    tally = Tally.of(open_tables(spark, source), preset(MAIN_REPORT, settings))
    group_keys = [MEASURE, "sample_optionid", "result_optionid", "ward_optionid", COMBO]
    event_counts_df = tally.lost_combinations().groupBy(EVENT, *group_keys).count()
    return event_counts_df.groupBy(*group_keys).agg(
        F.sum("count").alias("lost"), F.count("*").alias("events")
    )


def report_version_diff(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the counts that differ between code-based and tag-based mapping."""
    versions = ["by_code", "by_attribute"]
    plans = [preset(f"susceptibility_{version}", settings) for version in versions]
    tallies = Tally.sharing_scan(open_tables(spark, source), plans)
    counts_df = union_all(
        tally.counts().withColumnRenamed("value", version)
        for version, tally in zip(versions, tallies)
    )
    return (
        counts_df.groupBy(*COUNT_KEY)
        .agg(
            *(
                F.coalesce(F.sum(version), F.lit(0)).alias(version)
                for version in versions
            )
        )
        .withColumn("difference", F.col("by_attribute") - F.col("by_code"))
        .filter(F.col("difference") != 0)
    )


def event_drop_reasons(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events by site, month and reason for exclusion from the main report.

    The first unmatched axis determines the reason: ``no_<axis>`` if no value was recorded, or
    ``unmapped_<axis>`` if the value has no mapping in the metadata. An event that matches on
    every axis is labelled ``counted`` or ``no_cell``.
    """
    tables = open_tables(spark, source)
    tally = Tally.of(tables, preset(MAIN_REPORT, settings))
    reason = F.coalesce("reason", F.lit(f"no_{tally.plan.measure.name}")).alias(
        "reason"
    )
    return (
        placed_events(tables)
        .join(_classify_events(tally), EVENT, "left")
        .groupBy(SITE, MONTH, reason)
        .agg(F.count("*").alias("events"))
    )


def _classify_events(tally: Tally) -> DataFrame:
    """Assign a reason to each event with a value on any report axis, using a single shuffle."""
    hit_map, plan = tally.hit_map, tally.plan
    # Checks are ordered by reason precedence. Each row gets a bitmask of the checks it passes.
    checks = {}
    for axis in (plan.measure, *plan.axes):
        checks[f"no_{axis.name}"] = in_fields(hit_map.fields[axis])
        checks[f"unmapped_{axis.name}"] = hit_map.on_axis(axis)
    passed_mask = sum(
        F.when(check, 1 << bit).otherwise(0)
        for bit, check in enumerate(checks.values())
    )
    failure_reasons = [
        F.when(F.bit_get(F.bit_or("passed"), F.lit(bit)) == 0, reason)
        for bit, reason in enumerate(checks)
    ]
    option_columns = {
        axis.option_column: F.when(hit_map.on_axis(axis), F.col("target"))
        for axis in plan.axes
    }
    # Like hit sets, these sets of combos and options are bounded by the size of the metadata.
    cell_key_sets = [F.collect_set(column).alias(column) for column in tally.cell_key]
    events_df = (
        hit_map.matched(tally.tables.values, "left")
        .withColumns(option_columns | {"passed": passed_mask})
        .groupBy(EVENT)
        .agg(F.coalesce(*failure_reasons).alias("gap"), *cell_key_sets)
    )
    for column in tally.cell_key:
        events_df = events_df.withColumn(column, F.explode_outer(column))
    outcome = F.when(F.count(OPTION_COMBO) > 0, "counted").otherwise("no_cell")
    return (
        tally.cells.join(events_df, "left")
        .groupBy(EVENT, "gap")
        .agg(F.coalesce("gap", outcome).alias("reason"))
    )
