"""Forecast next year's monthly isolate counts by site and organism."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import MONTH, SITE
from labtally.operators.isolates import isolates
from labtally.operators.lookups import SizedJoinSide, prepare_lookup
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables

# At or above this mean monthly isolate count, an empty month is a reporting gap rather than chance.
_BUSY_SITE = 4.0

# Decay factor, per trailing empty month, for the probability that a high-volume site reports again.
_RETURN_RATE = 0.9

# Isolate count at which a site's organism distribution and the network prior get equal weight.
_SHRINKAGE = 200.0

# Damping exponent that controls how much of last year's growth carries forward.
_DAMPING = 0.6


def forecast_organism_counts(
    spark: SparkSession,
    source: Source,
    year: int = 2023,
    history_years: int = 3,
    min_isolates: int = 12,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast monthly isolate counts in ``year`` for each site and organism from prior years.

    Most series are too sparse to show seasonality or trend, so both are estimated across the whole
    network. The forecast is the product of the site's latest level, growth, the month's seasonal
    index and the organism's share at the site. ``actual`` and ``last_year`` are included for
    comparison. Series with fewer than ``min_isolates`` historical isolates are excluded.
    """
    counts_df = materialize(
        isolates(open_tables(spark, source), settings)
        .filter(
            F.col(SITE).isNotNull() & F.col("year").between(year - history_years, year)
        )
        .groupBy(SITE, "organism", "year", F.month(MONTH).alias("month"))
        .count(),
        "monthly",
    )
    history_df = counts_df.filter(F.col("year") < year)
    workload_df = materialize(
        history_df.groupBy(SITE, "year", "month").agg(F.sum("count").alias("count")),
        "workload",
    )
    seasonality_df = prepare_lookup(_seasonal_factors(workload_df))

    def count_for_year(target_year: int) -> Column:
        return F.sum(F.when(F.col("year") == target_year, F.col("count")))

    actuals_df = counts_df.groupBy(SITE, "organism", "month").agg(
        count_for_year(year).alias("actual"),
        count_for_year(year - 1).alias("last_year"),
    )
    forecast = (
        F.col("level")
        * _damped_growth(workload_df, year - 1)
        * F.col("season")
        * F.col("share")
    )
    return (
        _organism_shares(history_df, min_isolates)
        .join(_site_levels(workload_df, seasonality_df, year - 1), SITE, "left")
        .withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .join(seasonality_df, "month", "left")
        .join(actuals_df, [SITE, "organism", "month"], "left")
        .fillna({"level": 0.0, "season": 1.0, "actual": 0, "last_year": 0})
        .select(
            SITE,
            "organism",
            F.make_date(F.lit(year), "month", F.lit(1)).alias(MONTH),
            "actual",
            "last_year",
            forecast.alias("forecast"),
        )
    )


def _seasonal_factors(workload_df: DataFrame) -> DataFrame:
    """Compute each month's seasonal index, relative to the mean reporting month per site and year."""
    monthly_avg = F.avg("count").over(Window.partitionBy(SITE, "year"))
    by_month = workload_df.withColumn("usual", monthly_avg).groupBy("month")
    return by_month.agg((F.sum("count") / F.sum("usual")).alias("season"))


def _damped_growth(workload_df: DataFrame, last_year: int) -> Column:
    """Compute damped year-over-year growth from site-months reported in both of the last two years."""
    paired_df = (
        workload_df.groupBy(SITE, "month")
        .pivot("year", [last_year - 1, last_year])
        .sum("count")
        .toDF(SITE, "month", "before", "after")
        .dropna()
    )
    growth = F.coalesce(F.sum("after") / F.sum("before"), F.lit(1.0))
    return paired_df.agg(F.pow(growth, _DAMPING)).scalar()


def _site_levels(
    workload_df: DataFrame, seasonality_df: DataFrame, last_year: int
) -> DataFrame:
    """Estimate each site's mean monthly isolate count last year, adjusted for reporting gaps."""
    adjusted_level = (
        F.sum("count") / F.sum("season") * F.pow(_RETURN_RATE, 12 - F.max("month"))
    )
    level = F.when(F.avg("count") >= _BUSY_SITE, adjusted_level).otherwise(
        F.sum("count") / 12
    )
    last_year_df = workload_df.filter(F.col("year") == last_year).join(
        seasonality_df, "month"
    )
    return last_year_df.groupBy(SITE).agg(level.alias("level"))


def _organism_shares(history_df: DataFrame, min_isolates: int) -> DataFrame:
    """Return the series to forecast, with each organism's smoothed share of the site's isolates."""
    series_df = history_df.groupBy(SITE, "organism").agg(F.sum("count").alias("count"))
    site_totals_df = series_df.groupBy(SITE).agg(F.sum("count").alias("at_site"))
    organism_totals_df = series_df.groupBy("organism").agg(
        F.sum("count").alias("of_organism")
    )
    network_share = F.col("of_organism") / history_df.agg(F.sum("count")).scalar()
    share = (F.col("count") + _SHRINKAGE * network_share) / (
        F.col("at_site") + _SHRINKAGE
    )
    return (
        series_df.filter(F.col("count") >= min_isolates)
        .join(SizedJoinSide(organism_totals_df).rows, "organism")
        .join(site_totals_df, SITE)
        .select(SITE, "organism", share.alias("share"))
    )
