"""Incrementally maintained views of the lab records, built with Structured Streaming.

Each job processes all available input and returns the current state of its table. It accepts
streaming DataFrames as ``events`` or ``values``; if omitted, it replays the source tables.
Its checkpoint and tables are stored under ``target``, and calling it again with the same target
resumes from the checkpoint. No watermark is used, because corrections arrive years late.
Results do not depend on row order or micro-batch boundaries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, ELEMENT, EVENT, MONTH, SITE, UNIT
from labtally.functions.dates import day_of
from labtally.operators.changes import event_range_filter, collect_months
from labtally.operators.fields import (
    resolve_field_ids,
    in_fields,
    resolve_named_field_ids,
    placed_events,
    filter_non_blank_values,
    with_axis,
)
from labtally.operators.lookups import CandidateSet, union_all
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source
from labtally.streaming.feeds import StreamJob
from labtally.streaming.running_table import (
    RunningAggregateTable,
    max_by_key,
    min_by_key,
    with_batch_id,
    sum_by_key,
)

# Month partition value for events with a null date.
_NULL_DATE_SENTINEL = date(1900, 1, 1)


def stream_current_values(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    values: DataFrame | None = None,
) -> DataFrame:
    """Maintain the latest value per event and field from a stream of inserts and corrections.

    The latest row is kept even if its value is blank. Null timestamps sort as oldest, and ties
    are broken by the lexicographically greatest value.
    """
    job = StreamJob(spark, source, target, "current-values")
    updates_df = job.values(values).select(EVENT, ELEMENT, "lastupdated", "value")
    current_table = RunningAggregateTable(
        job.folder / "current", updates_df.schema, max_by_key(EVENT, ELEMENT)
    )
    job.run(updates_df, current_table.merge)
    return current_table.read().select(EVENT, ELEMENT, "value", "lastupdated")


def stream_monthly_organism_counts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    values: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain isolate counts per site, month and organism, counting each on first arrival."""
    job = StreamJob(spark, source, target, "organism-counts")
    organisms_df = filter_non_blank_values(
        job.values(values), *resolve_field_ids(job.tables, settings.organism_fields)
    )
    isolates_df = (
        _deduplicate_stream(
            organisms_df.select(EVENT, F.col("value").alias("organism"))
        )
        .join(placed_events(job.tables), EVENT)
        .select(SITE, MONTH, "organism", F.lit(1).cast("bigint").alias("isolates"))
    )
    counts_table = RunningAggregateTable(
        job.folder / "counts", isolates_df.schema, sum_by_key(SITE, MONTH, "organism")
    )
    job.run(isolates_df, counts_table.merge)
    return counts_table.read()


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it.

    Rows are first deduplicated per input partition, so a heavily duplicated row does not cause skew.
    """
    with_partition_id_df = stream_df.withColumn("part", F.spark_partition_id())
    return with_partition_id_df.dropDuplicates().drop("part").dropDuplicates()


def stream_daily_intake(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    events: DataFrame | None = None,
    late_after_days: int = 30,
) -> DataFrame:
    """Count total, late, future-dated and undated events per site and entry day."""
    job = StreamJob(spark, source, target, "daily-intake")
    delay_days = F.datediff(day_of("created"), day_of("executiondate"))
    daily_counts_df = (
        job.events(events)
        .filter(F.col("created").isNotNull())
        .groupBy(F.col(UNIT).alias(SITE), day_of("created").alias("entry_day"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(delay_days > late_after_days).alias("late"),
            F.count_if(delay_days < 0).alias("future_dated"),
            F.count_if(delay_days.isNull()).alias("undated"),
        )
    )
    return _upsert_latest(job, daily_counts_df, SITE, "entry_day")


def stream_event_completion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    events: DataFrame | None = None,
    values: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track when each event had all four reporting axes populated, and which axis was last.

    The two streams are unioned and aggregated into one fixed-size state row per event. They can
    arrive in either order, without the buffering that a stream-stream join requires.
    """
    job = StreamJob(spark, source, target, "event-completion")
    axes = resolve_named_field_ids(job.tables, settings.reporting_fields)
    events_df = job.events(events).select(EVENT, UNIT, F.lit(True).alias("is_entered"))
    axis_values_df = filter_non_blank_values(job.values(values), *axes.values()).select(
        EVENT, ELEMENT, "lastupdated"
    )
    first_timestamps = [
        F.min(F.when(in_fields(field_ids), F.col("lastupdated"))).alias(axis)
        for axis, field_ids in axes.items()
    ]
    completed_at = F.greatest(*axes)
    last_axis = F.coalesce(
        *(F.when(F.col(axis) == completed_at, axis) for axis in reversed(axes))
    )
    completed_df = (
        union_all([events_df, axis_values_df])
        .groupBy(EVENT)
        .agg(
            F.bool_or("is_entered").alias("is_entered"),
            F.max(UNIT).alias(SITE),
            *first_timestamps,
        )
        .dropna(subset=["is_entered", *axes])
        .select(
            EVENT,
            SITE,
            completed_at.alias("completed_at"),
            last_axis.alias("last_axis"),
        )
    )
    return _upsert_latest(job, completed_df, EVENT)


def _upsert_latest(job: StreamJob, updates_df: DataFrame, *key_cols: str) -> DataFrame:
    """Run a stateful aggregation and upsert its output, keeping the latest row per key."""
    latest_table = RunningAggregateTable(
        job.folder / "latest",
        with_batch_id(updates_df, 0).schema,
        max_by_key(*key_cols),
    )
    job.run(
        updates_df,
        lambda batch_df, batch_id: latest_table.merge(
            with_batch_id(batch_df, batch_id), batch_id
        ),
    )
    return latest_table.read().select(*updates_df.columns)


def stream_new_resistance_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    values: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track the first time each site recorded an organism as resistant to an antibiotic.

    An alert requires both an event's organism and its resistant result, which may arrive in
    different micro-batches. The earliest timestamp of each is kept in a state table partitioned
    by event month. Each batch reads only its own months and recomputes only the affected events.
    """
    job = StreamJob(spark, source, target, "resistance-alerts")
    axes = resolve_named_field_ids(
        job.tables,
        {"organism": settings.organism_fields, "result": settings.antibiotic_fields},
    )
    is_organism = F.col("axis") == "organism"
    stream_df = (
        with_axis(job.values(values).dropna(subset="lastupdated"), axes)
        .filter(is_organism | (F.col("value") == settings.resistant))
        .select(
            EVENT,
            F.when(is_organism, F.col("value")).alias("organism"),
            F.when(~is_organism, F.col(ELEMENT)).alias(ANTIBIOTIC),
            "lastupdated",
        )
    )
    partition_month = F.coalesce(MONTH, F.lit(_NULL_DATE_SENTINEL)).alias(MONTH)
    event_lookup_df = (
        placed_events(job.tables)
        .select(EVENT, SITE, partition_month)
        .dropna(subset=SITE)
    )
    state_table = RunningAggregateTable(
        job.folder / "halves",
        stream_df.join(event_lookup_df, EVENT).schema,
        min_by_key(EVENT, "organism", ANTIBIOTIC, SITE, MONTH),
        split_by=MONTH,
    )
    alerts_table = RunningAggregateTable(
        job.folder / "alerts",
        _join_resistance_findings(state_table.read()).schema,
        min_by_key(SITE, "organism", ANTIBIOTIC),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        earliest_df = min_by_key(EVENT, "organism", ANTIBIOTIC)(batch_df)
        enriched_df = materialize(
            earliest_df.join(
                event_lookup_df.filter(event_range_filter(batch_df)), EVENT
            ),
            "batch",
        )
        state_table.merge(enriched_df, batch_id)
        affected_events = CandidateSet(enriched_df.select(EVENT).distinct(), EVENT)
        partition_filter = F.col(MONTH).isin(collect_months(enriched_df))
        state_df = state_table.read(
            lambda df: affected_events.filter(df.filter(partition_filter))
        )
        alerts_table.merge(
            _join_resistance_findings(materialize(state_df, "halves")), batch_id
        )

    job.run(stream_df, process_batch)
    return alerts_table.read().select(SITE, "organism", ANTIBIOTIC, EVENT, "alerted_at")


def _join_resistance_findings(state_df: DataFrame) -> DataFrame:
    """Join organisms to resistant results by event, using the later timestamp as ``alerted_at``."""
    organisms_df = state_df.filter(F.col("organism").isNotNull()).select(
        EVENT, SITE, "organism", F.col("lastupdated").alias("named_at")
    )
    results_df = state_df.filter(F.col(ANTIBIOTIC).isNotNull()).select(
        EVENT, ANTIBIOTIC, "lastupdated"
    )
    alerted_at = F.greatest("named_at", "lastupdated").alias("alerted_at")
    return organisms_df.join(results_df, EVENT).select(
        SITE, "organism", ANTIBIOTIC, alerted_at, EVENT
    )
