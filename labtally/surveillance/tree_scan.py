"""Retrospective outbreak detection with a scan statistic over the organisation tree and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import MONTH, SITE, UNIT
from labtally.functions.dates import month_end
from labtally.functions.text import join_with_commas
from labtally.operators.hierarchy import build_ancestor_chains, explode_ancestors
from labtally.operators.isolates import Susceptibility
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize, materialize_with_metrics
from labtally.sources.tables import Source, open_tables

# Key columns of a scanned time series. An empty profile denotes the organism as a whole.
_SERIES_KEY = [UNIT, "organism", "profile"]

# An alarm is redundant if a descendant's alarm scores as high, or has this share of its excess.
CHILD_DOMINANCE_THRESHOLD = 0.75


def outbreak_scan(
    spark: SparkSession,
    source: Source,
    alpha: float = 0.05,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Scan every organisation subtree and every window of consecutive months for excess cases.

    The baseline for an organism is all isolates in the subtree, and the baseline for an exact
    resistance profile is all isolates of its organism there. Volume growth, shared seasonality and
    reporting gaps therefore raise no alarm. Windows are scored by Kulldorff's log likelihood ratio.

    ``exp(-ratio)`` bounds the probability of such an excess at a constant rate (Hoeffding, 1963).
    ``p_value`` is that bound times the number of windows in the whole scan (Bonferroni), so the
    family-wise error rate is at most ``alpha`` and no simulation is needed. Each series reports its
    highest-scoring non-overlapping windows, and an outbreak is reported at the lowest unit that
    contains it.
    """
    tables = open_tables(spark, source)
    ancestor_chains = build_ancestor_chains(tables.units)
    series, scan_metrics = materialize_with_metrics(
        _build_series(
            _count_monthly_cases(Susceptibility(tables, settings), ancestor_chains)
        ),
        "series",
        windows=F.coalesce(
            F.sum(F.col("months") / 2 * (F.col("months") + 1)), F.lit(1.0)
        ),
    )
    p_value = F.exp(-F.col("log_likelihood_ratio")) * scan_metrics["windows"]
    significant = _score_windows(series).filter(p_value <= alpha)
    alarms = materialize(_drop_overlapping_windows(significant), "alarms")
    return (
        _deduplicate_alarms(alarms, ancestor_chains)
        .join(tables.units.select(UNIT, F.col("name").alias("unit_name")), UNIT, "left")
        .select(
            UNIT,
            "unit_name",
            "organism",
            F.nullif(F.col("profile"), F.lit("")).alias("resistant_to"),
            "startdate",
            "enddate",
            "observed",
            "expected",
            "log_likelihood_ratio",
            p_value.alias("p_value"),
        )
    )


def _count_monthly_cases(
    study: Susceptibility, ancestor_chains: DataFrame
) -> DataFrame:
    """Count ``cases`` per series and month. Isolates without resistance have a null profile."""
    resistant_to = F.nullif(
        join_with_commas(study.panel.members("resistant_set")), F.lit("")
    )
    site_counts = (
        study.isolates.dropna(subset=[SITE, MONTH])
        .groupBy(SITE, "organism", "resistant_set", MONTH)
        .count()
        .withColumn("profile", F.explode(F.array(F.lit(""), resistant_to)))
    )
    grouped = explode_ancestors(site_counts, ancestor_chains).groupBy(
        *_SERIES_KEY, MONTH
    )
    return materialize(grouped.agg(F.sum("count").alias("cases")), "cases")


def _build_series(monthly_cases: DataFrame) -> DataFrame:
    """Build one row per series, with cumulative cases and workload for each month with a case."""
    keyed_cases = monthly_cases.withColumn(
        "among", F.when(F.col("profile") == "", "").otherwise(F.col("organism"))
    )
    baseline_window = Window.partitionBy(UNIT, "among")
    workload = (
        keyed_cases.groupBy(UNIT, "among", MONTH)
        .agg(F.sum("cases").alias("load"))
        .withColumns(
            {
                "load_so_far": F.sum("load").over(baseline_window.orderBy(MONTH)),
                "all_load": F.sum("load").over(baseline_window),
                "months": F.count("*").over(baseline_window),
            }
        )
    )
    cumulative_cases = F.sum("cases").over(
        Window.partitionBy(*_SERIES_KEY).orderBy(MONTH)
    )
    step = F.struct(MONTH, "cases", "cases_so_far", "load", "load_so_far")
    steps = F.sort_array(F.collect_list(step)).alias("steps")
    return (
        keyed_cases.dropna(subset="profile")
        .join(workload, [UNIT, "among", MONTH])
        .withColumn("cases_so_far", cumulative_cases)
        .groupBy(*_SERIES_KEY, "all_load", "months")
        .agg(F.sum("cases").alias("all_cases"), steps)
    )


def _score_windows(series: DataFrame) -> DataFrame:
    """Score the windows with excess cases. The number of months bounds the windows per series.

    Windows that start or end in a month without cases are skipped, because trimming such a month
    can only raise the score.
    """

    def window_sum(metric: str) -> Column:
        return F.expr(f"last.{metric}_so_far - first.{metric}_so_far + first.{metric}")

    def log_term(observed: Column, expected: Column) -> Column:
        return F.coalesce(
            observed * F.log(F.try_divide(observed, expected)), F.lit(0.0)
        )

    observed = F.col("observed")
    expected = F.col("expected")
    total = F.col("all_cases")
    llr = log_term(observed, expected) + log_term(total - observed, total - expected)
    return (
        series.select("*", F.posexplode("steps").alias("skipped", "first"))
        .withColumn(
            "last", F.explode(F.slice("steps", F.col("skipped") + 1, F.size("steps")))
        )
        .withColumns(
            {
                "observed": window_sum("cases"),
                "expected": window_sum("load") / F.col("all_load") * total,
            }
        )
        .filter(observed > expected)
        .select(
            *_SERIES_KEY,
            llr.alias("log_likelihood_ratio"),
            "first.startdate",
            month_end("last.startdate").alias("enddate"),
            observed,
            expected,
        )
    )


def _windows_overlap(left: Column, right: Column) -> Column:
    return (left["startdate"] <= right["enddate"]) & (
        right["startdate"] <= left["enddate"]
    )


def _drop_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Greedily select non-overlapping windows for each series, in descending order of score."""

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        has_overlap = F.exists(acc, lambda other: _windows_overlap(window, other))
        return F.when(has_overlap, acc).otherwise(F.array_append(acc, window))

    window_struct = F.struct(*windows.drop(*_SERIES_KEY).columns)
    ranked = windows.groupBy(*_SERIES_KEY).agg(
        F.sort_array(F.collect_list(window_struct), asc=False).alias("ranked")
    )
    empty_array = F.slice("ranked", 1, 0)
    return ranked.select(
        *_SERIES_KEY, F.inline(F.aggregate("ranked", empty_array, append_if_disjoint))
    )


def _deduplicate_alarms(alarms: DataFrame, ancestor_chains: DataFrame) -> DataFrame:
    """Drop alarms dominated by a descendant's, then those subsumed by a remaining ancestor's."""
    excess = (F.col("observed") - F.col("expected")).alias("excess")
    alarm = F.struct(UNIT, "startdate", "enddate", "log_likelihood_ratio", excess)
    descendants = alarms.select(
        F.col(UNIT).alias(SITE), "organism", "profile", alarm.alias("lower")
    )
    nested_pairs = (
        explode_ancestors(descendants, ancestor_chains)
        .join(alarms.select(*_SERIES_KEY, alarm.alias("upper")), _SERIES_KEY)
        .filter(
            (F.col("steps_up") > 0) & _windows_overlap(F.col("lower"), F.col("upper"))
        )
    )

    def anti_join(
        left: DataFrame, left_col: str, right: DataFrame, right_col: str
    ) -> DataFrame:
        excluded_keys = right.select(
            "organism", "profile", F.col(right_col).alias(left_col)
        )
        return left.join(excluded_keys, excluded_keys.columns, "left_anti")

    dominated_pairs = nested_pairs.filter(
        (F.col("lower.excess") >= CHILD_DOMINANCE_THRESHOLD * F.col("upper.excess"))
        | (F.col("lower.log_likelihood_ratio") >= F.col("upper.log_likelihood_ratio"))
    )
    subsumed_pairs = anti_join(nested_pairs, "upper", dominated_pairs, "upper")
    remaining = anti_join(
        alarms.withColumn("alarm", alarm), "alarm", dominated_pairs, "upper"
    )
    return anti_join(remaining, "alarm", subsumed_pairs, "lower")
