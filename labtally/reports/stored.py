"""Reports built from the published counts, without reading the raw lab records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    ATTRIBUTE_COMBO,
    OPTION_COMBO,
    ELEMENT,
    OPTION,
    PERIOD,
    SITE,
    STORED_KEY,
    UNIT,
)
from labtally.operators.fields import explode_attribute_tags
from labtally.operators.hierarchy import build_ancestor_chains, explode_ancestors
from labtally.operators.lookups import prepare_lookup
from labtally.operators.periods import (
    PERIOD_BOUND_COLUMNS,
    get_periods_by_type,
    get_periods_with_type,
)
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import LabTables, Source, open_tables


def published_values_labelled(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-deleted published values with measure, site, period and option labels.

    Rows with missing metadata are kept, with null labels.
    """
    tables = open_tables(spark, source)
    named_options_df = tables.cell_options.join(
        tables.options.dropna(subset="name"), OPTION
    )
    names_in_id_order = F.sort_array(F.collect_set(F.struct(OPTION, "name")))["name"]
    lookups = {
        ELEMENT: tables.elements.select(ELEMENT, F.col("name").alias("element_name")),
        SITE: tables.units.select(
            F.col(UNIT).alias(SITE), F.col("name").alias("site_name")
        ),
        PERIOD: get_periods_with_type(tables).select(
            PERIOD, "startdate", "period_type"
        ),
        OPTION_COMBO: named_options_df.groupBy(OPTION_COMBO).agg(
            F.array_join(names_in_id_order, " | ").alias("option_names")
        ),
    }
    values_df = _get_active_values(tables)
    for join_key, lookup_df in lookups.items():
        values_df = values_df.join(prepare_lookup(lookup_df), join_key, "left")
    return values_df.select(
        *STORED_KEY,
        "value",
        *(column for lookup_df in lookups.values() for column in lookup_df.columns[1:]),
    )


def published_period_totals(
    spark: SparkSession,
    source: Source,
    period_types: Sequence[str] = ("Quarterly", "Yearly"),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll up monthly values to each stored period of the given types that contains the month."""
    tables = open_tables(spark, source)
    months_df = get_periods_by_type(tables, settings.period_type).select(
        F.col(PERIOD).alias("month_id"),
        F.struct(*PERIOD_BOUND_COLUMNS).alias("month"),
        F.year("startdate").alias("year"),
    )
    # Explode each period into the years it spans to turn the range join into an equi-join on year.
    rollup_periods_df = get_periods_by_type(tables, *period_types).withColumn(
        "year", F.explode(F.sequence(F.year("startdate"), F.year("enddate")))
    )
    month_to_period_df = (
        months_df.join(rollup_periods_df, "year")
        .filter("startdate <= month.startdate AND month.enddate <= enddate")
        .select("month_id", PERIOD, "period_type")
    )
    return (
        _get_non_null_values(tables)
        .withColumnRenamed(PERIOD, "month_id")
        .join(prepare_lookup(month_to_period_df), "month_id")
        .groupBy(PERIOD, "period_type", ELEMENT, SITE, OPTION_COMBO, ATTRIBUTE_COMBO)
        .agg(F.sum("value").alias("total"), F.count("*").alias("months"))
    )


def published_resistance_rates(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute yearly resistance rates per measure and antibiotic from the stored cells' option tags."""
    tables = open_tables(spark, source)
    result_options_df = explode_attribute_tags(
        tables.options, settings.antibiotic_attribute_id
    ).select(
        OPTION,
        F.col("value").alias("antibiotic"),
        F.array_contains("attributevalues.value", settings.resistant).alias(
            "is_resistant"
        ),
    )
    cell_results_df = (
        tables.cell_options.join(result_options_df, OPTION)
        .groupBy(OPTION_COMBO, "antibiotic")
        .agg(F.bool_or("is_resistant").alias("is_resistant"))
    )
    period_years_df = get_periods_by_type(tables, settings.period_type).select(
        PERIOD, F.year("startdate").alias("year")
    )
    return (
        _get_attribute_combo_values(tables, settings)
        .join(prepare_lookup(period_years_df), PERIOD)
        .join(prepare_lookup(cell_results_df), OPTION_COMBO)
        .groupBy(ELEMENT, "year", "antibiotic")
        .agg(
            F.sum("value").alias("tested"),
            F.sum(F.when(F.col("is_resistant"), F.col("value")).otherwise(0)).alias(
                "resistant"
            ),
        )
        .withColumn("resistant_share", F.try_divide("resistant", "tested"))
    )


def site_hierarchy_rollup(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up published values from each site to all of its ancestor units, at any depth.

    A site has one value per key and appears once per ancestor chain, so the row count equals
    the site count.
    """
    tables = open_tables(spark, source)
    return (
        explode_ancestors(
            _get_attribute_combo_values(tables, settings),
            build_ancestor_chains(tables.units),
        )
        .groupBy(UNIT, ELEMENT, PERIOD, OPTION_COMBO)
        .agg(F.sum("value").alias("total"), F.count("*").alias("sites"))
    )


def _get_active_values(tables: LabTables) -> DataFrame:
    return tables.stored_values.filter("deleted IS NOT TRUE")


def _get_non_null_values(tables: LabTables) -> DataFrame:
    return _get_active_values(tables).filter(F.col("value").isNotNull())


def _get_attribute_combo_values(tables: LabTables, settings: Settings) -> DataFrame:
    return _get_non_null_values(tables).filter(
        F.col(ATTRIBUTE_COMBO) == settings.attribute_option_combo_id
    )
