"""Detection of possible transmission clusters among highly resistant isolates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import EVENT, PATIENT, SITE
from labtally.operators.components import connected_components
from labtally.operators.hot_keys import HotKeys, even_join, with_group_aggregates
from labtally.operators.isolates import Susceptibility
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import Source, open_tables


def resistance_clusters(
    spark: SparkSession,
    source: Source,
    min_resistances: int = 3,
    max_days: int = 14,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster highly resistant isolates that are linked by site or patient.

    Two isolates of an organism, at most ``max_days`` apart, are linked if they share a patient,
    or a site and their whole resistance profile. Clusters are the connected components.

    Pairwise links are never materialized. Isolates are sessionized per patient, and per site and
    profile, into runs with no gap longer than ``max_days``. Each run is already connected, so the
    graph needs only one edge per isolate, between its two runs.
    """
    susceptibility = Susceptibility(open_tables(spark, source), settings)
    resistant_df = susceptibility.isolates.filter(
        susceptibility.panel.size("resistant_set") >= min_resistances
    )
    candidates_df = materialize(
        resistant_df.dropna(subset="day").select(
            EVENT, "organism", "day", PATIENT, SITE, "resistant_set"
        ),
        "resistant",
    )
    edges_df = materialize(_assign_isolates_to_runs(candidates_df, max_days), "runs")
    components_df = connected_components(edges_df, ["organism"])
    clustered_df = even_join(
        edges_df, components_df, ["organism", "node"], "left"
    ).select(EVENT, "organism", SITE, F.coalesce("root", "node").alias("cluster_id"))
    with_stats_df = with_group_aggregates(
        clustered_df,
        ["organism", "cluster_id"],
        cluster_size=F.count("*"),
        cluster_sites=F.count_distinct(SITE),
    )
    return with_stats_df.select(
        EVENT, "organism", "cluster_id", "cluster_size", "cluster_sites"
    )


def _assign_isolates_to_runs(isolates_df: DataFrame, max_days: int) -> DataFrame:
    """Add patient (``a``) and site (``b``) run IDs, dropping isolates that have neither.

    ``node`` is the smallest non-null run ID.
    """
    session_keys = {
        "a": ["organism", PATIENT],
        "b": ["organism", SITE, "resistant_set"],
    }
    joined_df = isolates_df
    for run_col, key_cols in session_keys.items():
        runs_df = _sessionize(isolates_df, key_cols, max_days).withColumnRenamed(
            "run", run_col
        )
        joined_df = HotKeys(isolates_df, [*key_cols, "day"]).salted_join(
            joined_df, runs_df, "left"
        )
    edges_df = joined_df.select(
        EVENT, "organism", SITE, *session_keys, F.least(*session_keys).alias("node")
    )
    return edges_df.dropna(subset="node")


def _sessionize(
    isolates_df: DataFrame, key_cols: list[str], max_days: int
) -> DataFrame:
    """Assign each key and day to a ``run``, identified by its minimum event ID.

    Single-isolate runs are dropped. Rows are pre-aggregated by day, so each window partition has
    one row per day regardless of key skew.
    """
    day_window = Window.partitionBy(*key_cols).orderBy("day")
    run_window = Window.partitionBy(*key_cols, "gaps_before")
    return (
        isolates_df.dropna(subset=key_cols)
        .groupBy(*key_cols, "day")
        .agg(F.min(EVENT).alias("least"), F.count("*").alias("isolates"))
        .withColumn(
            "after_gap", F.datediff("day", F.lag("day").over(day_window)) > max_days
        )
        .withColumn("gaps_before", F.count_if("after_gap").over(day_window))
        .withColumns(
            {
                "run": F.min("least").over(run_window),
                "size": F.sum("isolates").over(run_window),
            }
        )
        .filter(F.col("size") > 1)
        .select(*key_cols, "day", "run")
    )
