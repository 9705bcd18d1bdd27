"""Impute missing susceptibility results from observed ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, EVENT
from labtally.functions.stats import logistic, logit
from labtally.operators.isolates import Susceptibility
from labtally.operators.lookups import SizedJoinSide
from labtally.operators.panel import WORD_BITS, Panel
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables

# Sample size at which a surrogate's observed effect is shrunk by half.
_SHRINKAGE = 20.0


def impute_untested_results(
    spark: SparkSession,
    source: Source,
    hide_one_in: int | None = 10,
    min_tested: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the resistance probability for each antibiotic missing from a tested isolate.

    The organism's baseline resistance rate is adjusted using the isolate's other results. Each is
    weighted by its strength as a surrogate for the target antibiotic, as with drugs of the same
    class. Antibiotics with fewer than ``min_tested`` results for the organism are excluded.

    For evaluation, a result whose event id plus field id is divisible by ``hide_one_in`` is held
    out from the model and returned as ``hidden_resistant``. Pass None to disable the holdout.
    """
    susceptibility = Susceptibility(open_tables(spark, source), settings)
    panel = susceptibility.panel
    visible = panel.intersection("tested_set", _visible_fields(panel, hide_one_in))
    tested_df = materialize(
        susceptibility.isolates.select(
            EVENT, "organism", "tested_set", "resistant_set", visible.alias("visible")
        ).filter(panel.size("visible") > 0),
        "isolates",
    )
    resistant = panel.intersection("resistant_set", F.col("visible")).alias(
        "resistant_set"
    )
    patterns_df = materialize(
        tested_df.groupBy("organism", "visible", resistant).count(), "patterns"
    )
    baselines_df = SizedJoinSide(_baseline_rates(patterns_df, panel, min_tested)).rows
    shifts = _log_odds_shifts(*_fit_surrogates(patterns_df, baselines_df, panel), panel)
    return (
        tested_df.select("*", F.posexplode(shifts).alias("position", "shift"))
        .filter(~panel.contains("visible"))
        .join(baselines_df, ["organism", "position"])
        .select(
            EVENT,
            "organism",
            ANTIBIOTIC,
            F.when(panel.contains("tested_set"), panel.contains("resistant_set")).alias(
                "hidden_resistant"
            ),
            logistic(F.col("log_odds") + F.col("shift")).alias("probability"),
        )
    )


def _visible_fields(panel: Panel, hide_one_in: int | None) -> Column:
    """Return the bitset of fields that are not held out for each row's event."""
    if hide_one_in is None:
        return panel.set_of(panel.ids)
    masks_by_remainder = [
        panel.set_of(
            field_id for field_id in panel.ids if (field_id + remainder) % hide_one_in
        )
        for remainder in range(hide_one_in)
    ]
    return F.array(*masks_by_remainder)[F.pmod(EVENT, F.lit(hide_one_in))]


def _resistant_count(panel: Panel) -> Column:
    return F.sum(panel.contains("resistant_set").cast("int") * F.col("count"))


def _baseline_rates(patterns_df: DataFrame, panel: Panel, min_tested: int) -> DataFrame:
    smoothed_rate = (_resistant_count(panel) + 1) / (F.sum("count") + 2)
    return (
        panel.each_member(patterns_df, "visible")
        .groupBy("organism", "position", ANTIBIOTIC)
        .agg(F.sum("count").alias("tested"), smoothed_rate.alias("share"))
        .filter(F.col("tested") >= min_tested)
        .withColumn("log_odds", logit(F.col("share")))
    )


def _fit_surrogates(
    patterns_df: DataFrame, baselines_df: DataFrame, panel: Panel
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the log-odds shift and weight of each feature for each antibiotic.

    Both matrices have one column per antibiotic and one row per feature: a non-resistant indicator
    for each field, followed by a resistant indicator for each. A feature's weight is the squared
    difference between the conditional and baseline resistance rates. The matrix size depends only
    on the panel.
    """
    num_fields = len(panel.ids)
    feature_idx = F.col("other") + num_fields * panel.contains(
        "resistant_set", "other"
    ).cast("int")
    num_tested = F.sum("count")
    baseline = F.sum(F.col("share") * F.col("count")) / num_tested
    conditional = (_resistant_count(panel) + _SHRINKAGE * baseline) / (
        num_tested + _SHRINKAGE
    )
    observed_df = patterns_df.join(baselines_df, "organism").filter(
        panel.contains("visible")
    )
    estimates = (
        panel.each_member(observed_df, "visible", "other", "other_field")
        .groupBy(feature_idx.alias("finding"), "position")
        .agg(
            (logit(conditional) - logit(baseline)).alias("shift"),
            F.pow(conditional - baseline, 2).alias("weight"),
        )
        .toArrow()
    )
    shifts, weights = np.zeros((2, 2 * num_fields, num_fields))
    indices = (estimates["finding"].to_numpy(), estimates["position"].to_numpy())
    shifts[indices], weights[indices] = estimates["shift"], estimates["weight"]
    return shifts, weights


def _log_odds_shifts(shifts: np.ndarray, weights: np.ndarray, panel: Panel) -> Column:
    """Compute each antibiotic's weighted mean log-odds shift over a row's visible results.

    Uses two matrix products per batch of isolates, which is much faster than array expressions.
    """
    word_idx, bit_idx = np.divmod(np.arange(len(panel.ids)), WORD_BITS)
    num_words = len(panel.words)

    @F.arrow_udf("array<double>")
    def mean_shifts(visible_sets: pa.Array, resistant_sets: pa.Array) -> pa.Array:
        visible, resistant = (
            bitsets.flatten().to_numpy().reshape(-1, num_words)[:, word_idx] >> bit_idx
            & 1
            for bitsets in (visible_sets, resistant_sets)
        )
        features = np.hstack([visible & ~resistant, visible & resistant]).astype(float)
        means = (
            features
            @ (shifts * weights)
            / np.maximum(features @ weights, np.finfo(float).tiny)
        )
        return pa.ListArray.from_arrays(
            np.arange(len(means) + 1) * len(bit_idx), means.ravel()
        )

    return mean_shifts("visible", "resistant_set")
