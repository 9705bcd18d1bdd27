"""Metrics for choosing an empiric treatment before a patient's own results are available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, EVENT, SITE
from labtally.functions.stats import log_likelihood_ratio
from labtally.operators.fields import get_distinct_texts
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.isolates import RESULT_SETS, Susceptibility
from labtally.operators.lookups import SizedJoinSide
from labtally.operators.significance import with_adjusted_p
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables


def empiric_coverage(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each antibiotic's coverage across all organisms, per year and sample type.

    Each organism's susceptibility rate is weighted by how often the organism is isolated, not by
    how often it is tested for that antibiotic. ``isolates`` counts dated isolates with any result,
    and ``assessed_share`` is the fraction of those whose organism was tested for the antibiotic.
    """
    tables = open_tables(spark, source)
    study = Susceptibility(tables, settings)
    samples = get_distinct_texts(tables, settings.sample_fields, "sample")
    group_cols = ["year", "sample", "organism"]
    tested = _get_tested_result_sets(
        study, study.isolates.join(samples, EVENT), group_cols
    )
    isolate_counts = tested.groupBy(*group_cols).agg(F.count("*").alias("found"))
    totals = isolate_counts.groupBy("year", "sample").agg(
        F.sum("found").alias("isolates")
    )
    susceptibility_rate = F.avg(F.col("is_susceptible").cast("int"))
    return (
        study.results(tested)
        .groupBy(*group_cols, ANTIBIOTIC)
        .agg(F.count("*").alias("tested"), susceptibility_rate.alias("works"))
        .join(isolate_counts, group_cols)
        .groupBy("year", "sample", ANTIBIOTIC)
        .agg(
            F.sum("tested").alias("tested"),
            F.sum("found").alias("assessed"),
            (F.sum(F.col("found") * F.col("works")) / F.sum("found")).alias("coverage"),
        )
        .join(totals, ["year", "sample"])
        .withColumn("assessed_share", F.col("assessed") / F.col("isolates"))
        .select(
            "year",
            "sample",
            ANTIBIOTIC,
            "isolates",
            "tested",
            "assessed_share",
            "coverage",
        )
    )


def selective_testing(
    spark: SparkSession,
    source: Source,
    min_isolates: int = 10,
    min_shortfall: float = 0.25,
    false_discovery_rate: float = 0.05,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Flag sites that test an organism for an antibiotic markedly less often than other sites do.

    Such a site probably tests only difficult cases, which inflates its resistance rate. Returns
    one row per site, year and organism with at least ``min_isolates``, for each antibiotic that
    another site tested it for. ``p_value`` is the likelihood-ratio bound on the probability of
    such a shortfall under equal testing rates, and ``adjusted_p`` corrects it for multiple
    comparisons. ``is_selective`` is true if ``adjusted_p`` is within the false discovery rate and
    the relative shortfall against the other sites' tested share is at least ``min_shortfall``.
    """
    study = Susceptibility(open_tables(spark, source), settings)
    join_keys = ["year", "organism"]
    group_cols = [SITE, "year", "organism"]
    tested = _get_tested_result_sets(study, study.isolates, group_cols)
    isolate_counts = materialize(
        tested.groupBy(*group_cols).agg(F.count("*").alias("isolates")), "found"
    )
    test_counts = (
        study.results(tested)
        .groupBy(*group_cols, ANTIBIOTIC)
        .agg(F.count("*").alias("tested"))
    )
    test_counts = materialize(test_counts, "tests")
    network_totals = SizedJoinSide(
        test_counts.groupBy(*join_keys, ANTIBIOTIC)
        .agg(F.sum("tested").alias("all_tested"))
        .join(
            isolate_counts.groupBy(*join_keys).agg(
                F.sum("isolates").alias("all_isolates")
            ),
            join_keys,
        )
    )
    site_counts = F.col("tested"), F.col("isolates")
    total_counts = F.col("all_tested"), F.col("all_isolates")
    others_share = F.try_divide(
        total_counts[0] - site_counts[0], total_counts[1] - site_counts[1]
    )
    comparisons = (
        broadcast_or_salted_join(
            isolate_counts.filter(F.col("isolates") >= min_isolates),
            network_totals,
            join_keys,
        )
        .join(test_counts, [*group_cols, ANTIBIOTIC], "left")
        .fillna(0, "tested")
        .filter("all_tested > tested")
        .withColumns(
            {
                "tested_share": site_counts[0] / site_counts[1],
                "others_share": others_share,
            }
        )
    )
    tested_share = F.col("tested_share")
    llr = F.when(
        tested_share < others_share, log_likelihood_ratio(*site_counts, *total_counts)
    )
    meets_min_shortfall = tested_share <= (1 - min_shortfall) * others_share
    is_selective = meets_min_shortfall & (F.col("adjusted_p") <= false_discovery_rate)
    metric_cols = [
        "isolates",
        "tested",
        "tested_share",
        "others_share",
        "p_value",
        "adjusted_p",
    ]
    return with_adjusted_p(comparisons, llr).select(
        *group_cols, ANTIBIOTIC, *metric_cols, is_selective.alias("is_selective")
    )


def _get_tested_result_sets(
    study: Susceptibility, isolates: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Return the grouping columns and result sets of tested isolates, dropping rows with nulls."""
    tested = isolates.filter(study.panel.size("tested_set") > 0)
    return materialize(tested.select(*group_cols, *RESULT_SETS).dropna(), "tested")
