"""Event-level quality checks: completeness, duplicate detection and audit sampling."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, MONTH, PATIENT, SITE
from labtally.functions.text import is_non_empty
from labtally.operators.fields import (
    in_fields,
    resolve_named_field_ids,
    placed_events,
    filter_non_blank_values,
)
from labtally.operators.hot_keys import with_group_aggregates
from labtally.operators.lookups import CandidateSet
from labtally.operators.ranking import top_n_per_group
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables


def field_completeness(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count events per site and month with each reporting axis populated, and with all four."""
    tables = open_tables(spark, source)
    axis_fields = resolve_named_field_ids(tables, settings.reporting_fields)
    populated_axes = (
        filter_non_blank_values(tables.values, *axis_fields.values())
        .groupBy(EVENT)
        .agg(
            *(
                F.bool_or(in_fields(ids)).alias(axis)
                for axis, ids in axis_fields.items()
            )
        )
    )
    return (
        placed_events(tables)
        .join(populated_axes, EVENT, "left")
        .groupBy(SITE, MONTH)
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(axis).alias(f"with_{axis}") for axis in axis_fields),
            F.count_if(reduce(and_, map(F.col, axis_fields))).alias("complete"),
        )
        .withColumn("complete_share", F.col("complete") / F.col("events"))
    )


def duplicate_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find events with the same patient, site, time and content as an event with a smaller id.

    Values are read only for events that share a patient, site and time with another. Each
    duplicate references the smallest id in its group, which avoids pairwise comparison.
    """
    tables = open_tables(spark, source)
    visit_key = [PATIENT, SITE, "executiondate"]
    events = placed_events(tables).select(EVENT, *visit_key).dropna()
    candidates = CandidateSet(
        with_group_aggregates(events, visit_key, alike=F.count("*")).filter(
            "alike > 1"
        ),
        EVENT,
    )
    content_hashes = (
        candidates.filter(tables.values.filter(is_non_empty("value")))
        .select(EVENT, ELEMENT, "value")
        .distinct()
        .groupBy(EVENT)
        .agg(
            _set_digest(F.concat_ws(":", F.col(ELEMENT).cast("string"), "value")).alias(
                "content"
            )
        )
    )
    records = materialize(candidates.rows.join(content_hashes, EVENT), "records")
    dedup_key = [*visit_key, "content"]
    return (
        with_group_aggregates(
            records, dedup_key, duplicate_of=F.min(EVENT), group_size=F.count("*")
        )
        .filter(F.col(EVENT) != F.col("duplicate_of"))
        .select(EVENT, "duplicate_of", "group_size")
    )


def _set_digest(value: Column) -> Column:
    """Aggregate distinct strings into an order-independent 240-bit digest.

    Each string is hashed in full with SHA-256 and the hashes are combined with XOR, so the
    aggregation state has a fixed size. Accidental collisions are far rarer than hardware faults.
    """
    digest = F.sha2(value, 256)
    chunks = (
        F.conv(F.substring(digest, start, 15), 16, 10) for start in (1, 16, 31, 46)
    )
    return F.array(*(F.bit_xor(chunk.cast("bigint")) for chunk in chunks))


def audit_sample(
    spark: SparkSession, source: Source, size: int = 20, seed: int = 42
) -> DataFrame:
    """Draw a random sample of events, stratified by site and year, to check against paper records.

    Events are ranked by a seeded hash of their id, so the sample does not depend on row order or
    partitioning. ``weight`` is the number of events that each sampled event represents.
    """
    stratum_key = [SITE, "year"]
    events = (
        placed_events(open_tables(spark, source)).select(EVENT, *stratum_key).dropna()
    )
    stratum_sizes = events.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_events")
    )
    sampled_events = top_n_per_group(
        events, stratum_key, [F.xxhash64(F.lit(seed), EVENT), EVENT], size
    )
    weight = F.col("stratum_events") / F.least("stratum_events", F.lit(size))
    return sampled_events.join(stratum_sizes, stratum_key).select(
        EVENT, *stratum_key, "stratum_events", weight.alias("weight")
    )
