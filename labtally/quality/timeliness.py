"""Timeliness checks: site reporting gaps and late-arriving records.

Window functions run over monthly aggregates, so their partitions do not grow with event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import MONTH, SITE
from labtally.functions.dates import month_number, seconds_between
from labtally.operators.fields import placed_events
from labtally.sources.tables import Source, open_tables

_PERCENTILES = (50, 90, 99)


def site_reporting_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find each site's runs of months with no events between two months that have events."""
    site_window = Window.partitionBy(SITE).orderBy(MONTH)
    next_active_month = F.lead(MONTH).over(site_window)
    return (
        placed_events(open_tables(spark, source))
        .dropna(subset=[SITE, MONTH])
        .groupBy(SITE, MONTH)
        .count()
        .select(
            SITE,
            F.add_months(MONTH, 1).alias("gap_start"),
            F.date_sub(next_active_month, 1).alias("gap_end"),
            (month_number(next_active_month) - month_number(MONTH) - 1).alias("months"),
            F.col("count").alias("events_before"),
            F.lead("count").over(site_window).alias("events_after"),
        )
        .filter(F.col("months") > 0)
    )


def late_arrival_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each month's events by arrival lag, to show when its counts become final."""
    lag_months = F.greatest(month_number("created") - month_number(MONTH), F.lit(0))
    month_window = Window.partitionBy(MONTH)
    return (
        _load_timestamped_events(spark, source)
        .groupBy(MONTH, lag_months.alias("lag_months"))
        .agg(F.count("*").alias("events"))
        .withColumn(
            "events_so_far", F.sum("events").over(month_window.orderBy("lag_months"))
        )
        .withColumn(
            "share_so_far", F.col("events_so_far") / F.sum("events").over(month_window)
        )
    )


def approx_reporting_delay(
    spark: SparkSession, source: Source, accuracy: int = 5000
) -> DataFrame:
    """Estimate each site's median and tail delay from sampling to data entry, in seconds.

    The percentiles come from mergeable sketches, with a rank error of about ``1 / accuracy``.
    """
    delay_percentiles = F.percentile_approx(
        seconds_between("executiondate", "created"),
        [p / 100 for p in _PERCENTILES],
        accuracy,
    )
    return (
        _load_timestamped_events(spark, source)
        .groupBy(SITE)
        .agg(
            F.count("*").alias("events"),
            *(
                delay_percentiles[i].alias(f"p{p}_seconds")
                for i, p in enumerate(_PERCENTILES)
            ),
        )
    )


def _load_timestamped_events(spark: SparkSession, source: Source) -> DataFrame:
    return placed_events(open_tables(spark, source)).dropna(
        subset=["executiondate", "created"]
    )
