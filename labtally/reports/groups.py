"""Counts for option groups, such as drug classes, that have no corresponding stored cell."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import OPTION_COMBO, COMBO, ELEMENT, MEASURE, MONTH, OPTION, SITE
from labtally.operators.cells import FixedComboScope
from labtally.operators.fields import resolve_field_ids, explode_attribute_tags
from labtally.operators.lookups import prepare_lookup
from labtally.plans import ReportPlan, Tally, preset
from labtally.plans.presets import MAIN_REPORT, result_axis
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import LabTables, Source, open_tables


def count_by_option_group(
    tables: LabTables, plan: ReportPlan, groups: DataFrame
) -> DataFrame:
    """Compute a plan's monthly counts, using the rows of ``groups`` as its reporting cells.

    Each group has an ``options`` array, with any number of options per axis, and label columns.
    A combination is counted in every group that contains all its options, so groups may overlap.
    """
    scope = FixedComboScope(0)
    group_cells = prepare_lookup(
        groups.withColumn(OPTION_COMBO, F.monotonically_increasing_id())
    )
    group_tables = tables.replace(
        cells=group_cells.select(OPTION_COMBO),
        combo_cells=group_cells.select(scope.combo().alias(COMBO), OPTION_COMBO),
        cell_options=group_cells.select(
            OPTION_COMBO, F.explode("options").alias(OPTION)
        ),
    )
    counts = Tally.of(group_tables, replace(plan, cells=scope)).counts()
    label_columns = groups.drop("options").columns
    return counts.join(group_cells, OPTION_COMBO).select(
        MEASURE, SITE, MONTH, *label_columns, "value"
    )


def drug_class_counts(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the main report by drug class, result and level of care, across all sample types.

    ``care`` is ``intensive`` or ``other``. An antibiotic with two classes counts in both. Counts
    are computed from the source records, so they include combinations that have no stored cell.
    """
    tables = open_tables(spark, source)
    axis = result_axis(settings)
    result_values = [settings.resistant, settings.intermediate, settings.susceptible]
    result_mappings = axis.rule.matches(tables, *resolve_field_ids(tables, axis.fields))
    drug_classes = explode_attribute_tags(
        tables.elements, settings.drug_class_attribute_id
    )
    options_by_class = (
        result_mappings.filter(F.col("value").isin(result_values))
        .join(drug_classes.select(ELEMENT, F.col("value").alias("drug_class")), ELEMENT)
        .groupBy("drug_class", F.col("value").alias("result"))
        .agg(F.collect_set("target").alias("results"))
    )

    care_levels = F.lit(["intensive", "other"])
    ward_care_level = F.when(
        F.col("code") == settings.intensive_care, "intensive"
    ).otherwise("other")
    matches_care_level = F.array_contains("categories", "sample") | (
        F.array_contains("categories", "ward") & (F.col("care") == ward_care_level)
    )
    options_by_care = (
        tables.options.withColumn("care", F.explode(care_levels))
        .filter(matches_care_level)
        .groupBy("care")
        .agg(F.collect_set(OPTION).alias("places"))
    )
    groups = (
        options_by_class.withColumn("care", F.explode(care_levels))
        .join(options_by_care, "care")
        .select(
            "drug_class",
            "result",
            "care",
            F.concat("results", "places").alias("options"),
        )
    )
    return count_by_option_group(tables, preset(MAIN_REPORT, settings), groups)
