"""Cluster lab records into resistance phenotypes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import EVENT
from labtally.operators.fields import resolve_field_ids, filter_non_blank_values
from labtally.operators.hot_keys import even_join
from labtally.operators.isolates import (
    RESULT_SETS,
    pack_result_sets,
    encode_result_bits,
)
from labtally.operators.lookups import prepare_lookup
from labtally.operators.panel import Panel
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize, materialize_with_metrics
from labtally.sources.tables import LabTables, Source, open_tables


def resistance_phenotypes(
    spark: SparkSession,
    source: Source,
    clusters: int = 8,
    seed: int = 42,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster events by their susceptibility results using k-means.

    A field scores 1 if resistant, 0.5 if intermediate and 0 if susceptible; untested fields are
    imputed with the field's mean. Events with identical results are aggregated into one weighted
    point, so iteration cost scales with the number of distinct patterns rather than events.
    ``squared_distance`` is measured to the exact centroid of the event's cluster.
    """
    tables = open_tables(spark, source)
    panel = Panel(*resolve_field_ids(tables, settings.antibiotic_fields))
    events_df = materialize(_tested_events(tables, panel, settings), "results")
    patterns_df, metrics = materialize_with_metrics(
        events_df.groupBy(*RESULT_SETS).count(), "patterns", patterns=F.count("*")
    )
    num_tested = panel.size("tested_set").alias("tested")
    if metrics["patterns"] < 2:
        return events_df.select(
            EVENT,
            num_tested,
            F.lit(0).alias("phenotype"),
            F.lit(0.0).alias("squared_distance"),
        )

    scored_df = materialize(
        patterns_df.withColumn("scores", _scores(patterns_df, panel)), "scores"
    )
    features_df = scored_df.withColumn("features", array_to_vector("scores"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=200, tol=1e-3, weightCol="count", solver="row"
    )
    clustered_df = (
        kmeans.fit(features_df).setPredictionCol("phenotype").transform(features_df)
    )
    centroid = vector_to_array(
        Summarizer.mean(F.col("features"), F.col("count").cast("double"))
    )
    centroids_df = prepare_lookup(
        clustered_df.groupBy("phenotype").agg(centroid.alias("mean"))
    )
    squared_diffs = F.zip_with(
        "scores", "mean", lambda score, mean: (score - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    phenotypes_df = clustered_df.join(centroids_df, "phenotype").select(
        *RESULT_SETS, "phenotype", squared_distance.alias("squared_distance")
    )
    return even_join(events_df, phenotypes_df, list(RESULT_SETS)).select(
        EVENT, num_tested, "phenotype", "squared_distance"
    )


def _tested_events(tables: LabTables, panel: Panel, settings: Settings) -> DataFrame:
    """Return result bitsets for each existing event with a result, even if it has no organism."""
    result_bits_df = (
        filter_non_blank_values(tables.values, panel.ids)
        .groupBy(EVENT)
        .agg(
            *(
                F.bit_or(bits).alias(name)
                for name, bits in encode_result_bits(panel, settings).items()
            )
        )
        .join(tables.events, EVENT, "left_semi")
    )
    return pack_result_sets(result_bits_df, panel).filter(panel.size("tested_set") > 0)


def _scores(patterns_df: DataFrame, panel: Panel) -> Column:
    """Return each pattern's field scores, imputing gaps with the field mean (0 if never tested)."""

    def score_field(position: Column | str) -> Column:
        indicators = (
            panel.contains(name, position).cast("int") for name in RESULT_SETS[1:]
        )
        return sum(indicators) / 2

    # Safe to collect: at most one row per panel field.
    field_means = dict(
        panel.each_member(patterns_df, "tested_set")
        .groupBy("position")
        .agg(F.sum(score_field("position") * F.col("count")) / F.sum("count"))
        .collect()
    )
    return F.transform(
        F.lit([field_means.get(position, 0.0) for position in range(len(panel.ids))]),
        lambda mean, i: F.when(
            panel.contains("tested_set", i), score_field(i)
        ).otherwise(mean),
    )
