"""Value-level quality checks: invalid, conflicting, unmapped, misspelled and frequent values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, SITE
from labtally.functions.text import (
    normalize_ascii,
    is_non_empty,
    parse_strict_date,
    parse_strict_integer,
)
from labtally.operators.fields import (
    resolve_named_field_ids,
    placed_events,
    explode_attribute_tags,
    with_axis,
)
from labtally.operators.hot_keys import HOT_KEY_THRESHOLD, HotKeys
from labtally.operators.lookups import CandidateSet, prepare_lookup, union_all
from labtally.operators.matching import ElementByTag, OptionByCode, OptionByTagPair
from labtally.session import overridden
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import resolve_output_folder
from labtally.sources.tables import LabTables, Source, open_tables


def validate_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Split the value table into an accepted and a quarantine table under ``target``.

    Both are written in one pass, as the partitions ``outcome=accepted/verdict=ok`` and
    ``outcome=quarantine``. Quarantined rows include their ``verdict``. Returns the number of rows
    written per field and verdict.
    """
    outcome = F.when(F.col("verdict") == "ok", "accepted").otherwise("quarantine")
    validated = with_verdict(open_tables(spark, source)).withColumn("outcome", outcome)
    folder = resolve_output_folder(spark, target, "validated")
    # Allow one open writer per verdict so that tasks do not have to sort before writing.
    with overridden(spark, {"spark.sql.maxConcurrentOutputFileWriters": "8"}):
        validated.write.partitionBy("outcome", "verdict").parquet(folder.uri)
    written_values = folder.read_table(validated.schema)
    return written_values.groupBy(ELEMENT, "verdict").agg(
        F.count("*").alias("value_rows")
    )


def with_verdict(tables: LabTables) -> DataFrame:
    """Return every value row with a ``verdict``: its first validation failure, or ``ok``.

    Rows are joined to the missing event ids rather than the full event table. There are usually
    few enough to broadcast, which avoids shuffling the values.
    """
    referenced_events = tables.values.select(EVENT).distinct()
    missing_events = CandidateSet(
        referenced_events.join(tables.events, EVENT, "left_anti"), EVENT
    )
    flagged_values = tables.values.join(
        missing_events.keys.withColumn("is_missing", F.lit(True)), EVENT, "left"
    )
    return add_verdict(flagged_values, tables, F.col("is_missing")).select(
        *tables.values.columns, "verdict"
    )


def add_verdict(
    values: DataFrame, tables: LabTables, is_event_missing: Column
) -> DataFrame:
    """Add the validation ``verdict`` to a DataFrame with field and value columns."""
    fields = prepare_lookup(
        tables.elements.select(ELEMENT, "valuetype", F.lit(True).alias("is_field"))
    )
    value = F.col("value")
    value_type = F.col("valuetype")
    verdict = (
        F.when(is_event_missing, "unknown_event")
        .when(F.col("is_field").isNull(), "unknown_field")
        .when(~is_non_empty("value"), "blank")
        .when(
            (value_type == "INTEGER")
            & parse_strict_integer(value, 9, signed=True).isNull(),
            "bad_integer",
        )
        .when((value_type == "DATE") & parse_strict_date(value).isNull(), "bad_date")
        .otherwise("ok")
    )
    return values.join(fields, ELEMENT, "left").select(
        *values.columns, verdict.alias("verdict")
    )


def conflicting_values(
    spark: SparkSession, source: Source, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Find event fields with multiple distinct values, and report the earliest and latest.

    Nearly all fields have a single row, so one shuffle filters those out before the more expensive
    distinct count. Events with more than ``hot_key_threshold`` rows skip the filter and go straight
    to that count, which is pre-aggregated and partitioned by value.
    """
    values = open_tables(spark, source).values
    regular_values, hot_values = HotKeys(values, EVENT, hot_key_threshold).split(
        values.filter(is_non_empty("value"))
    )
    field_row_count = F.count("*").over(Window.partitionBy(EVENT, ELEMENT))
    candidates = (
        regular_values.withColumn("rows", field_row_count)
        .filter("rows > 1")
        .drop("rows")
    )

    # Treat a null timestamp as the oldest; min() alone would ignore it.
    first_written = F.when(F.count("lastupdated") == F.count("*"), F.min("lastupdated"))
    value_stats = (
        candidates.unionByName(hot_values)
        .groupBy(EVENT, ELEMENT, "value")
        .agg(
            F.count("*").alias("rows"),
            first_written.alias("first"),
            F.max("lastupdated").alias("last"),
        )
    )
    return (
        value_stats.groupBy(EVENT, ELEMENT)
        .agg(
            F.count("*").alias("distinct_values"),
            F.sum("rows").alias("value_rows"),
            F.min(F.struct("first", "value"))["value"].alias("earliest_value"),
            F.max(F.struct("last", "value"))["value"].alias("latest_value"),
        )
        .filter(F.col("distinct_values") > 1)
    )


def unresolved_values(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find values with no metadata mapping, with event and site counts and first and last use."""
    tables = open_tables(spark, source)
    axis_fields = resolve_named_field_ids(tables, settings.reporting_fields)
    rules = {
        "organism": ElementByTag(),
        "sample": OptionByCode(),
        "ward": OptionByCode(),
        "result": OptionByTagPair(),
    }
    value_key = ["axis", ELEMENT, "value"]
    mappings = union_all(
        rule.matches(tables, axis_fields[axis]).withColumn("axis", F.lit(axis))
        for axis, rule in rules.items()
    )
    return (
        with_axis(tables.values, axis_fields)
        .join(prepare_lookup(mappings.select(*value_key)), value_key, "left_anti")
        .select(EVENT, *value_key)
        .distinct()
        .join(placed_events(tables), EVENT)
        .groupBy(*value_key)
        .agg(
            F.count("*").alias("events"),
            F.count_distinct(SITE).alias("sites"),
            F.min("executiondate").alias("first_seen"),
            F.max("executiondate").alias("last_seen"),
        )
    )


def suggest_value_mappings(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest an allowed value within one edit, if any, for each unknown organism, sample or ward.

    Padding and ASCII case are ignored. Two strings within edit distance 1 become equal after
    deleting at most one character from each, so an equi-join on these deletion variants finds
    every near match.
    """
    tables = open_tables(spark, source)
    allowed_values = prepare_lookup(get_allowed_values(tables, settings))
    allowed_variants = allowed_values.select(
        "axis",
        F.col("value").alias("suggestion"),
        normalize_ascii("value").alias("known"),
        F.explode(_deletion_variants(normalize_ascii("value"))).alias("stem"),
    )
    # A value two or more characters longer than the longest allowed value cannot match.
    within_max_length = (
        F.length("typed") <= allowed_values.agg(F.max(F.length("value")) + 1).scalar()
    )
    match = F.struct(F.levenshtein("typed", "known").alias("distance"), "suggestion")
    return (
        with_axis(tables.values, get_coded_fields(tables, settings))
        .join(allowed_values, ["axis", "value"], "left_anti")
        .groupBy("axis", "value")
        .agg(F.count("*").alias("value_rows"))
        .withColumn("typed", normalize_ascii("value"))
        .withColumn(
            "stem",
            F.explode_outer(
                F.when(within_max_length, _deletion_variants(F.col("typed")))
            ),
        )
        .join(prepare_lookup(allowed_variants), ["axis", "stem"], "left")
        .groupBy("axis", "value", "value_rows")
        .agg(F.min(F.when(match["distance"] <= 1, match)).alias("nearest"))
        .select("axis", "value", "value_rows", "nearest.suggestion", "nearest.distance")
    )


def get_coded_fields(tables: LabTables, settings: Settings) -> dict[str, list[int]]:
    """Return the field ids for each axis that has a list of allowed values."""
    axes = {
        axis: settings.reporting_fields[axis] for axis in ("organism", "sample", "ward")
    }
    return resolve_named_field_ids(tables, axes)


def get_allowed_values(tables: LabTables, settings: Settings) -> DataFrame:
    """Return the allowed organism, sample and ward values as ``(axis, value)`` rows."""
    organisms = explode_attribute_tags(
        tables.elements, settings.organism_attribute_id
    ).select(F.lit("organism").alias("axis"), "value")
    codes = tables.options.filter(is_non_empty("code")).select(
        F.explode("categories").alias("axis"), F.col("code").alias("value")
    )
    return organisms.unionByName(codes.filter(F.col("axis").isin("sample", "ward")))


def _deletion_variants(text: Column) -> Column:
    """Return an array of the string and all its single-character deletions."""
    positions = F.sequence(F.lit(1), F.length(text) + 1)
    return F.array_distinct(
        F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))
    )


def approx_frequent_values(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find frequent values and their approximate counts, using one fixed-size sketch per field.

    Every value in at least ``share`` of its field's non-blank rows is returned, and none below
    half that threshold. The count error is well under ``share / 4`` of those rows.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must lie between 0.0001 and 1, got {share}")
    # The sketch's error is at most 3.5 / max_items_tracked of the row count.
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(15 / share)
    return (
        open_tables(spark, source)
        .values.filter(is_non_empty("value"))
        .groupBy(ELEMENT)
        .agg(
            F.count("*").alias("field_rows"),
            F.expr(f"approx_top_k(value, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        .select(
            ELEMENT, "field_rows", F.inline("frequent").alias("value", "value_rows")
        )
        .filter(F.col("value_rows") >= 0.75 * share * F.col("field_rows"))
        .select(ELEMENT, "value", "field_rows", "value_rows")
    )
