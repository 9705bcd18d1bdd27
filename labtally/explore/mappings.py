"""Diagnostic queries for each step that maps recorded values to reporting metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, ELEMENT, EVENT, MONTH, OPTION, SITE
from labtally.functions.collation import Collation
from labtally.functions.dates import month_key
from labtally.functions.text import join_with_commas, is_non_empty
from labtally.operators.fields import (
    resolve_field_ids,
    in_fields,
    placed_events,
    filter_non_blank_values,
)
from labtally.operators.hits import HitMap
from labtally.operators.isolates import isolates
from labtally.operators.lookups import prepare_lookup, union_all
from labtally.operators.workload import estimate_num_tasks
from labtally.plans.presets import organism_rules, result_axis, sample_axis, ward_axis
from labtally.settings import DEFAULTS, Fields, Settings
from labtally.sources.tables import LabTables, Source, open_tables


def organism_sample_labels(
    spark: SparkSession,
    source: Source,
    settings: Settings = DEFAULTS,
    locale: str | None = None,
) -> DataFrame:
    """Count events per raw ``organism:sample`` label, month and site, ordered by label.

    No mapping is applied, so the counts can be used to cross-check the reports. Multiple organism
    or sample values are concatenated in code point order, and a missing part is left empty. Labels
    are also sorted by code point unless ``locale`` is given.
    """
    sort_keys = Collation(spark, locale).order("so")
    tables = open_tables(spark, source).opened("values", "events", "elements")
    organism_ids, sample_ids = resolve_field_ids(
        tables, settings.organism_fields, settings.sample_fields
    )
    value_cols = {
        name: F.when(in_fields(ids), F.struct("value", ELEMENT))
        for name, ids in (("organism", organism_ids), ("sample", sample_ids))
    }
    # collect_set deduplicates, so repeated rows do not grow the aggregation buffer.
    label_parts = (
        F.array_join(F.sort_array(F.collect_set(name))["value"], "")
        for name in value_cols
    )
    labels = (
        tables.values.filter(
            in_fields(organism_ids) | (in_fields(sample_ids) & is_non_empty("value"))
        )
        .withColumns(value_cols)
        .groupBy(EVENT)
        .agg(F.concat_ws(":", *label_parts).alias("so"))
    )
    return (
        labels.join(placed_events(tables), EVENT)
        .groupBy("so", MONTH, SITE)
        .count()
        .select("so", "count", month_key(MONTH).alias("period"), SITE)
        .orderBy(*sort_keys, F.asc_nulls_last("period"), F.asc_nulls_last(SITE))
    )


def events_with_known_organism(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events whose organism matches an element code, once per matching value and field."""
    return _events_with_element_code(
        open_tables(spark, source), settings.organism_fields
    )


def events_with_known_sample(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return events whose sample matches an element (not option) code, once per value and field."""
    return _events_with_element_code(open_tables(spark, source), settings.sample_fields)


def _events_with_element_code(tables: LabTables, fields: Fields) -> DataFrame:
    element_codes = prepare_lookup(tables.elements.select(F.col("code").alias("value")))
    return (
        filter_non_blank_values(tables.values, *resolve_field_ids(tables, fields))
        .join(element_codes, "value", "left_semi")
        .select(EVENT, ELEMENT, "value")
        .distinct()
        .join(placed_events(tables), EVENT)
        .select(EVENT, month_key(MONTH).alias("period"), SITE)
    )


def organism_mappings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the measures matched for each recorded organism value and mapping rule."""
    tables = open_tables(spark, source)
    rules = organism_rules(settings)
    match_counts = (
        union_all(
            rule.vocabulary(tables).withColumn("rule", F.lit(name))
            for name, rule in rules.items()
        )
        .join(tables.elements.select(F.col(ELEMENT).alias("target"), "name"), "target")
        .groupBy(F.col("value").alias("organism"), "rule")
        .agg(F.count_distinct("target").alias("elements"), F.max("name").alias("label"))
    )
    return (
        isolates(tables, settings)
        .groupBy("organism")
        .agg(F.count("*").alias("events"))
        .withColumn("rule", F.explode(F.lit(list(rules))))
        .join(prepare_lookup(match_counts), ["organism", "rule"], "left")
        .fillna(0, "elements")
    )


def resolved_results(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each mapped antibiotic result with its option and display names, ordered by event."""
    tables = open_tables(spark, source)
    axis = result_axis(settings)
    hit_map = HitMap(tables, [axis])
    antibiotics = tables.elements.select(ELEMENT, "name").toDF(
        ANTIBIOTIC, "antibiotic_name"
    )
    options = tables.options.select(OPTION, "name").toDF(OPTION, "option_name")
    # Range-partition while each event is still one narrow row, so the final sort needs no shuffle.
    events = (
        hit_map.per_event(tables).select(EVENT, SITE, "hits").repartitionByRange(EVENT)
    )
    return (
        hit_map.each_hit(events, axis, ELEMENT, "value", "target")
        .withColumnsRenamed(
            {ELEMENT: ANTIBIOTIC, "value": "ris_code", "target": OPTION}
        )
        .join(prepare_lookup(antibiotics), ANTIBIOTIC)
        .join(prepare_lookup(options), OPTION)
        .select(
            EVENT,
            SITE,
            ANTIBIOTIC,
            "antibiotic_name",
            "ris_code",
            OPTION,
            "option_name",
        )
        .orderBy(EVENT)
    )


def event_option_arrays(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each event's (sample, result, ward) option ids used to look up option combos."""
    tables = open_tables(spark, source)
    sample = sample_axis(settings)
    ward = ward_axis(settings)
    result = result_axis(settings)
    hit_map = HitMap(tables, [sample, ward, result])
    option_cols = [axis.option_column for axis in (sample, result, ward)]
    num_partitions = estimate_num_tasks(tables.events, tables.events.count())
    events = hit_map.per_event(tables).repartition(num_partitions, EVENT)
    return (
        hit_map.with_options(events, [sample, ward, result])
        .groupBy(EVENT, *option_cols)
        .agg(F.count("*").alias("combinations"))
        .select(
            EVENT,
            join_with_commas(F.array(*option_cols)).alias("option_ids"),
            "combinations",
        )
    )
