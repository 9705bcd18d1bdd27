"""Outbreak detection from monthly organism counts per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import MONTH, SITE
from labtally.functions.dates import month_number
from labtally.operators.fields import placed_events
from labtally.operators.isolates import isolates
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import Source, open_tables


def outbreak_signals(
    spark: SparkSession,
    source: Source,
    months: int = 12,
    min_isolates: int = 3,
    deviations: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find months in which a site's count of an organism is well above its rolling baseline.

    The count must be more than ``deviations`` Poisson standard deviations above the mean of the
    preceding ``months`` months. A site is only assessed once it has been reporting for the whole
    baseline period.
    """
    tables = open_tables(spark, source)
    month_window = Window.partitionBy(SITE, "organism").orderBy(month_number(MONTH))
    baseline = F.coalesce(
        F.sum("isolates").over(month_window.rangeBetween(-months, -1)), F.lit(0)
    )
    first_month_df = (
        placed_events(tables).groupBy(SITE).agg(F.min(MONTH).alias("opened"))
    )
    # Scale by the number of months so the test uses only integer arithmetic.
    excess = (months * F.col("isolates") - F.col("baseline")).cast("decimal(18,0)")
    return (
        isolates(tables, settings)
        .dropna(subset=[SITE, MONTH])
        .groupBy(SITE, "organism", MONTH)
        .agg(F.count("*").alias("isolates"))
        .withColumn("baseline", baseline)
        .filter((F.col("isolates") >= min_isolates) & (excess > 0))
        .filter(excess * excess > deviations**2 * months * F.col("baseline"))
        .join(first_month_df, SITE)
        .filter(F.add_months("opened", months) <= F.col(MONTH))
        .withColumn("expected", F.col("baseline") / months)
        .drop("opened")
    )
