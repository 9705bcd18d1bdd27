"""Reconcile stored counts with current events, before or after publishing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    ATTRIBUTE_COMBO,
    OPTION_COMBO,
    ELEMENT,
    MEASURE,
    MONTH,
    PERIOD,
    SITE,
)
from labtally.errors import PublishRefused
from labtally.functions.dates import month_end
from labtally.operators.lookups import prepare_lookup, union_all
from labtally.operators.periods import PERIOD_BOUND_COLUMNS, get_periods_by_type
from labtally.plans import Tally, preset
from labtally.plans.presets import MAIN_REPORT, SCHEDULED_REPORTS, validate_report_names
from labtally.publishing.publisher import resolve_run_time
from labtally.publishing.runs import open_target
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import Source, open_tables
from labtally.sources.value_store import repartition_by_period


def publish_dry_run(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview how publishing the main report would affect each count, without writing.

    The outcome is ``insert``, ``change``, ``same`` or ``stale``. A stale count is a stored
    antibiotic count that no longer has source events and that the upsert would leave in place.
    """
    tables = open_tables(spark, source)
    key_columns = [ELEMENT, SITE, *PERIOD_BOUND_COLUMNS, OPTION_COMBO]
    measures = tables.elements.filter(
        F.col("code").endswith(settings.antibiotic_suffix)
    )
    stored_counts = (
        tables.stored_values.filter(
            F.col(ATTRIBUTE_COMBO) == settings.attribute_option_combo_id
        )
        .join(prepare_lookup(measures.select(ELEMENT)), ELEMENT)
        .join(prepare_lookup(get_periods_by_type(tables, settings.period_type)), PERIOD)
        .select(
            *key_columns,
            F.col("value").alias("stored_value"),
            F.lit(True).alias("is_stored"),
        )
    )
    contributions = _get_contributions_by_period(
        Tally.of(tables, preset(MAIN_REPORT, settings))
    )
    outcome = (
        F.when(~F.col("is_stored"), "insert")
        .when(F.col("new_value").isNull(), "stale")
        .when(F.col("stored_value") == F.col("new_value"), "same")
        .otherwise("change")
    )
    # Union both sides so that a single shuffle handles both aggregation and key matching.
    return (
        union_all([stored_counts, contributions.withColumn("is_stored", F.lit(False))])
        .groupBy(*key_columns)
        .agg(
            F.max("stored_value").alias("stored_value"),
            F.sum(F.when(~F.col("is_stored"), 1)).alias("new_value"),
            F.bool_or("is_stored").alias("is_stored"),
        )
        .select(*key_columns, "stored_value", "new_value", outcome.alias("outcome"))
    )


def retire_stale_values(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    reports: Sequence[str] = SCHEDULED_REPORTS,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Soft-delete published monthly counts that the given reports no longer produce.

    An upsert never updates a cell whose count has dropped to zero. Only rows written by
    ``settings.stored_by`` are soft-deleted; manually entered values are preserved. Returns the
    full value table as written.

    Raises :class:`PublishRefused` if the target contains a report not listed in ``reports``,
    since all of that report's counts would be deleted.
    """
    validate_report_names(reports)
    tables = open_tables(spark, source)
    store = open_target(tables, target)
    snapshot = store.current()
    if unlisted_reports := sorted(snapshot.reports.difference(reports)):
        raise PublishRefused(f"{store.target} also holds {', '.join(unlisted_reports)}")
    run_time = resolve_run_time(run_time)
    months = prepare_lookup(
        get_periods_by_type(
            tables.replace(periods=snapshot.periods), settings.period_type
        )
    )
    join_keys = [ELEMENT, PERIOD, SITE, OPTION_COMBO]
    tallies = Tally.sharing_scan(tables, [preset(name, settings) for name in reports])
    active_keys = (
        union_all(map(_get_contributions_by_period, tallies))
        .join(months, PERIOD_BOUND_COLUMNS)
        .select(*join_keys)
        .distinct()
    )

    is_stale = (
        (F.col("storedby") == settings.stored_by)
        & (F.col(ATTRIBUTE_COMBO) == settings.attribute_option_combo_id)
        & F.expr(
            "period_type IS NOT NULL AND deleted IS NOT TRUE AND is_produced IS NULL"
        )
    )
    updates = {"deleted": F.lit(True), "lastupdated": F.lit(run_time)}
    updated_values = (
        snapshot.values.join(months.select(PERIOD, "period_type"), PERIOD, "left")
        .join(active_keys.withColumn("is_produced", F.lit(True)), join_keys, "left")
        .withColumns(
            {
                name: F.when(is_stale, new_value).otherwise(F.col(name))
                for name, new_value in updates.items()
            }
        )
    )
    return store.commit(
        snapshot,
        snapshot.periods,
        repartition_by_period(updated_values),
        run_time=run_time,
    ).values


def _get_contributions_by_period(tally: Tally) -> DataFrame:
    """Return contributions that have a site and month, using the stored value column names."""
    contributions = tally.contributions().dropna(subset=[SITE, MONTH])
    return contributions.select(
        F.col(MEASURE).alias(ELEMENT),
        SITE,
        MONTH,
        month_end(MONTH).alias("enddate"),
        OPTION_COMBO,
    )
