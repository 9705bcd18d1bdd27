"""Resistance rates and comparisons across time, wards, sites and patient groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, MONTH, SITE
from labtally.functions.dates import month_number
from labtally.functions.stats import wilson_limits
from labtally.functions.text import parse_strict_date, parse_strict_integer
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.isolates import (
    RESULT_SETS,
    Susceptibility,
    EventFeature,
    count_results,
    get_first_isolates,
)
from labtally.operators.lookups import SizedJoinSide
from labtally.settings import DEFAULTS, Fields, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables


def antibiogram(
    spark: SparkSession, source: Source, z: float = 1.96, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute yearly resistance rates per organism and antibiotic, with Wilson score intervals."""
    return _aggregate_resistance(
        Susceptibility(open_tables(spark, source), settings).results(), z
    )


def first_isolate_antibiogram(
    spark: SparkSession,
    source: Source,
    min_tested: int = 30,
    z: float = 1.96,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the antibiogram from the first isolate per patient, organism and year.

    Patients with resistant infections are cultured repeatedly, which inflates all-isolate rates.
    Rows with fewer than ``min_tested`` results are kept with ``reportable`` set to false.
    """
    susceptibility = Susceptibility(open_tables(spark, source), settings)
    antibiogram_df = _aggregate_resistance(
        susceptibility.results(
            get_first_isolates(susceptibility.isolates, *RESULT_SETS)
        ),
        z,
    )
    return antibiogram_df.withColumn("reportable", F.col("tested") >= min_tested)


def _aggregate_resistance(results_df: DataFrame, z: float) -> DataFrame:
    lower_bound, upper_bound = wilson_limits(F.col("resistant"), F.col("tested"), z)
    return (
        results_df.groupBy("year", "organism", ANTIBIOTIC)
        .agg(
            F.count("*").alias("tested"),
            F.count_if("is_resistant").alias("resistant"),
            F.count_if(~F.col("is_resistant") & ~F.col("is_susceptible")).alias(
                "intermediate"
            ),
            F.count_if("is_susceptible").alias("susceptible"),
        )
        .withColumn("resistant_share", F.col("resistant") / F.col("tested"))
        .withColumns({"share_low": lower_bound, "share_high": upper_bound})
    )


def resistance_trend(
    spark: SparkSession, source: Source, months: int = 12, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly counts with resistance rates for the current and previous rolling windows.

    Each window spans ``months`` calendar months, including months with no results.
    """
    results_df = (
        Susceptibility(open_tables(spark, source), settings)
        .results()
        .dropna(subset=MONTH)
    )
    month_window = Window.partitionBy("organism", ANTIBIOTIC).orderBy(
        month_number(MONTH)
    )

    def compute_rolling_share(months_ago: int) -> Column:
        window = month_window.rangeBetween(1 - months - months_ago, -months_ago)
        return F.sum("resistant").over(window) / F.sum("tested").over(window)

    monthly_counts_df = count_results(results_df, "organism", ANTIBIOTIC, MONTH)
    return monthly_counts_df.withColumns(
        {
            "rolling_share": compute_rolling_share(0),
            "previous_share": compute_rolling_share(months),
        }
    )


def icu_resistance_odds(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the odds ratio of resistance in ICU versus other wards, per organism and antibiotic.

    The Mantel-Haenszel estimate is stratified by site to control for confounding by sites that
    have both high ICU volume and high resistance.
    """
    icu_feature = EventFeature(
        settings.ward_fields, F.col("value") == settings.intensive_care
    )
    results_df = Susceptibility(
        open_tables(spark, source), settings, {"icu": icu_feature}
    ).results()
    is_icu = F.col("icu")
    is_resistant = F.col("is_resistant")
    count_conditions = {
        "icu_tested": is_icu,
        "icu_resistant": is_icu & is_resistant,
        "other_tested": ~is_icu,
        "other_resistant": ~is_icu & is_resistant,
    }
    concordant = (
        "icu_resistant / (icu_tested + other_tested) * (other_tested - other_resistant)"
    )
    discordant = (
        "other_resistant / (icu_tested + other_tested) * (icu_tested - icu_resistant)"
    )
    return (
        results_df.dropna(subset=[SITE, "icu"])
        .groupBy("organism", ANTIBIOTIC, SITE)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .groupBy("organism", ANTIBIOTIC)
        .agg(
            *(F.sum(name).alias(name) for name in count_conditions),
            F.expr(f"try_divide(sum({concordant}), sum({discordant}))").alias(
                "odds_ratio"
            ),
        )
    )


def site_resistance_ratio(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the observed-to-expected ratio of resistant results per site and year.

    Expected counts use the network-wide resistance rate for each organism, antibiotic and year.
    This adjusts for case mix, so a site is not penalized for seeing more resistant species.
    """
    results_df = Susceptibility(open_tables(spark, source), settings).results()
    stratum_cols = ["year", "organism", ANTIBIOTIC]
    valid_df = results_df.dropna(subset=[SITE, "year"])
    counts_df = materialize(count_results(valid_df, SITE, *stratum_cols), "mix")
    network_rates_df = counts_df.groupBy(*stratum_cols).agg(
        (F.sum("resistant") / F.sum("tested")).alias("share")
    )
    return (
        broadcast_or_salted_join(
            counts_df, SizedJoinSide(network_rates_df), stratum_cols
        )
        .groupBy(SITE, "year")
        .agg(
            F.sum("tested").alias("tested"),
            F.sum("resistant").alias("observed"),
            F.sum(F.col("tested") * F.col("share")).alias("expected"),
        )
        .withColumn("ratio", F.try_divide("observed", "expected"))
    )


def resistance_by_patient_group(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count results per organism and antibiotic by age band, sex and infection origin.

    An infection is community-acquired if sampled within two days of admission, and
    hospital-acquired if later. Missing, malformed or contradictory values map to ``unknown``.
    """
    value = F.col("value")
    sex_fields = Fields(code=settings.sex_code)
    features = {
        "age": EventFeature(
            Fields(code=settings.age_code), parse_strict_integer(value, max_digits=2)
        ),
        "female": EventFeature(sex_fields, value == "F"),
        "male": EventFeature(sex_fields, value == "M"),
        "admitted": EventFeature(
            Fields(code=settings.admitted_code), parse_strict_date(value)
        ),
    }
    age = F.col("age")
    days_since_admission = F.datediff("day", "admitted")
    is_female = F.col("female")
    is_male = F.col("male")
    group_exprs = {
        "age_band": F.when(age < 15, "0-14")
        .when(age < 65, "15-64")
        .when(age >= 65, "65+"),
        "sex": F.when(is_female & ~is_male, "F").when(is_male & ~is_female, "M"),
        "origin": F.when(days_since_admission > 2, "hospital").when(
            days_since_admission >= 0, "community"
        ),
    }
    susceptibility = Susceptibility(open_tables(spark, source), settings, features)
    labeled_df = susceptibility.isolates.withColumns(
        {name: label.otherwise("unknown") for name, label in group_exprs.items()}
    )
    return count_results(
        susceptibility.results(labeled_df), "organism", ANTIBIOTIC, *group_exprs
    )
