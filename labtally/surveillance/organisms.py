"""Organism frequencies by sample type and ward."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import EVENT, PATIENT, SITE
from labtally.operators.fields import (
    in_fields,
    resolve_named_field_ids,
    placed_events,
    get_texts_by_role,
)
from labtally.operators.hot_keys import HotKeys
from labtally.operators.ranking import top_n_per_group
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import LabTables, Source, open_tables


def top_organisms(
    spark: SparkSession, source: Source, places: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most common organisms per site and sample type, with their share of the group."""
    tables = open_tables(spark, source)
    field_ids_by_role = _resolve_role_field_ids(tables, settings, "organism", "sample")
    organisms_df, samples_df = get_texts_by_role(tables.values, field_ids_by_role)
    # Use a struct as a null-safe join key, so groups with a null site still match.
    counts_df = (
        organisms_df.join(samples_df, EVENT)
        .join(placed_events(tables), EVENT)
        .groupBy(SITE, "sample", "organism")
        .agg(F.struct(SITE, "sample").alias("group"), F.count("*").alias("isolates"))
    )
    totals_df = counts_df.groupBy("group").agg(F.sum("isolates").alias("total"))
    share = (F.col("isolates") / F.col("total")).alias("share")
    return (
        top_n_per_group(counts_df, ["group"], [F.desc("isolates"), "organism"], places)
        .join(totals_df, "group")
        .select(SITE, "sample", "place", "organism", "isolates", share)
    )


def organism_subtotals(
    spark: SparkSession,
    source: Source,
    hot_rows: int = 100,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count yearly isolates and patients per organism by sample and ward, with all subtotals.

    An isolate or patient counts once per output row, so a subtotal can be less than the sum of
    its detail rows. ``level`` distinguishes subtotal nulls from missing samples or wards.

    Joining an event's organisms, samples and wards produces their Cartesian product. Events with
    more than ``hot_rows`` such values are salted to spread their organisms across tasks.
    """
    tables = open_tables(spark, source)
    field_ids_by_role = _resolve_role_field_ids(
        tables, settings, "organism", "sample", "ward"
    )
    organisms_df, samples_df, wards_df = get_texts_by_role(
        tables.values, field_ids_by_role
    )
    event_dimensions_df = (
        placed_events(tables)
        .select(EVENT, PATIENT, "year")
        .join(_flag_extra_texts(samples_df, "sample"), EVENT, "left")
        .join(_flag_extra_texts(wards_df, "ward"), EVENT, "left")
    )
    hot_events = HotKeys(
        tables.values.filter(in_fields(*field_ids_by_role.values())), EVENT, hot_rows
    )
    grouping_flags = {
        axis: F.col("level").contains(axis) for axis in ("sample", "ward")
    }
    # On a rolled-up axis, keep only each event's first value to avoid double counting.
    duplicate_conditions = [
        ~is_grouped & F.expr(f"further_{axis} IS TRUE")
        for axis, is_grouped in grouping_flags.items()
    ]
    return (
        hot_events.salted_join(organisms_df, event_dimensions_df)
        .withColumn(
            "level", F.explode(F.lit(["sample_ward", "sample", "ward", "total"]))
        )
        .filter(~reduce(or_, duplicate_conditions))
        .withColumns(
            {
                axis: F.when(is_grouped, F.col(axis))
                for axis, is_grouped in grouping_flags.items()
            }
        )
        .groupBy("organism", "year", "level", "sample", "ward")
        .agg(
            F.count("*").alias("isolates"), F.count_distinct(PATIENT).alias("patients")
        )
    )


def _flag_extra_texts(values_df: DataFrame, role: str) -> DataFrame:
    """Flag all but the first value per event. The downstream join needs the same shuffle anyway."""
    row_number = F.row_number().over(Window.partitionBy(EVENT).orderBy(role))
    return values_df.withColumn(f"further_{role}", row_number > 1)


def _resolve_role_field_ids(
    tables: LabTables, settings: Settings, *roles: str
) -> dict[str, list[int]]:
    return resolve_named_field_ids(
        tables, {role: settings.reporting_fields[role] for role in roles}
    )
