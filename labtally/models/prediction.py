"""Predict the probability of resistance before any test result is known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ANTIBIOTIC, EVENT, SITE
from labtally.functions.stats import logistic, logit
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.isolates import (
    RESULT_SETS,
    Susceptibility,
    EventFeature,
    count_results,
)
from labtally.operators.lookups import SizedJoinSide, prepare_lookup
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables

# Categorical features of an isolate besides its organism. Each adds an effect to the log odds.
_CONTEXT_COLUMNS = (SITE, "ward", "sample", "era")

# Prior strength: the number of results needed to move an estimate halfway from its prior.
_SHRINKAGE = 20.0


def predict_resistance(
    spark: SparkSession,
    source: Source,
    from_year: int = 2023,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score results from ``from_year`` onwards with a model trained on earlier years.

    The model is additive in log odds. The baseline is the organism's resistance rate for the
    antibiotic, shrunk towards the antibiotic's overall rate when data is sparse. Effects for site,
    ward, sample type and year are added to it. Scored years use the effect of the last training
    year. Fitting takes two aggregations, regardless of the size of the training set.
    """
    features = {
        "ward": EventFeature(settings.ward_fields, F.xxhash64("value")),
        "sample": EventFeature(settings.sample_fields, F.xxhash64("value")),
    }
    susceptibility = Susceptibility(open_tables(spark, source), settings, features)
    isolates_df = materialize(
        susceptibility.isolates.dropna(subset="year")
        .withColumn("era", F.least("year", F.lit(from_year - 1)).cast("bigint"))
        .select(EVENT, "organism", "year", *_CONTEXT_COLUMNS, *RESULT_SETS),
        "isolates",
    )
    training_df = susceptibility.results(isolates_df.filter(F.col("year") < from_year))
    rates = _ResistanceRates(training_df)
    effects_df = _fit_context_effects(rates.attach(training_df))

    scored_df = rates.attach(
        susceptibility.results(isolates_df.filter(F.col("year") >= from_year))
    )
    log_odds = logit(F.col("share"))
    for index, name in enumerate(_CONTEXT_COLUMNS):
        levels_df = effects_df.filter(F.col("term") == index).select("level", "effect")
        scored_df = scored_df.join(levels_df.toDF(name, f"{name}_effect"), name, "left")
        log_odds += F.coalesce(f"{name}_effect", F.lit(0.0))
    return scored_df.select(
        EVENT,
        "organism",
        ANTIBIOTIC,
        F.col("is_resistant").alias("resistant"),
        logistic(log_odds).alias("probability"),
    )


class _ResistanceRates:
    """Resistance rates per organism and antibiotic, shrunk towards the per-antibiotic rate."""

    def __init__(self, training_df: DataFrame) -> None:
        self._by_organism = SizedJoinSide(
            count_results(training_df, "organism", ANTIBIOTIC)
        )
        overall_rate = (F.sum("resistant") + 1) / (F.sum("tested") + 2)
        by_antibiotic = self._by_organism.rows.groupBy(ANTIBIOTIC)
        self._overall = prepare_lookup(by_antibiotic.agg(overall_rate.alias("overall")))

    def attach(self, results_df: DataFrame) -> DataFrame:
        """Add the smoothed rate as ``share``, strictly between 0 and 1 even for unseen keys."""

        def col_or_default(name: str, default: float) -> Column:
            return F.coalesce(name, F.lit(default))

        numerator = col_or_default("resistant", 0) + _SHRINKAGE * col_or_default(
            "overall", 0.5
        )
        return (
            broadcast_or_salted_join(
                results_df, self._by_organism, ["organism", ANTIBIOTIC], "left"
            )
            .join(self._overall, ANTIBIOTIC, "left")
            .withColumn("share", numerator / (col_or_default("tested", 0) + _SHRINKAGE))
        )


def _fit_context_effects(training_df: DataFrame) -> DataFrame:
    """Estimate the ``effect`` per ``term`` and ``level`` with one ridge-penalised Newton step."""
    base_rate = F.col("share")
    gradient = F.sum(F.col("is_resistant").cast("int") - base_rate)
    hessian = F.sum(base_rate * (1 - base_rate)) + _SHRINKAGE
    return prepare_lookup(
        training_df.select(
            "*", F.posexplode(F.array(*_CONTEXT_COLUMNS)).alias("term", "level")
        )
        .groupBy("term", "level")
        .agg((gradient / hessian).alias("effect"))
    )
