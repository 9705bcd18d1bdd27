"""Resolve ancestors in the organisation hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import SITE, UNIT
from labtally.operators.lookups import prepare_lookup
from labtally.sources.storage import materialize_with_metrics


def build_ancestor_chains(units_df: DataFrame) -> DataFrame:
    """Return each unit with its ``chain``: its own id and its ancestors' ids, nearest first.

    A chain ends at a null parent, after an unregistered parent, or before a cycle repeats an id.
    Each step appends the next ancestor's chain (pointer jumping), so the number of steps is
    logarithmic in the depth.
    """
    chains_df = units_df.select(
        UNIT, F.array(UNIT).alias("chain"), F.col("parentid").alias("next")
    )
    while True:
        extended_df = _extend_chains(_extend_chains(chains_df))
        chains_df, metrics = materialize_with_metrics(
            extended_df, "chains", open=F.count("next")
        )
        if not metrics["open"]:
            return chains_df.drop("next")


def _extend_chains(chains_df: DataFrame) -> DataFrame:
    ancestors_df = chains_df.toDF("next", "chain_above", "next_above")
    suffix = F.coalesce("chain_above", F.array_compact(F.array("next")))
    extended_df = chains_df.join(ancestors_df, "next", "left").withColumn(
        "chain", F.array_union("chain", suffix)
    )
    is_unvisited = ~F.array_contains("chain", F.col("next_above"))
    return extended_df.select(
        UNIT, "chain", F.when(is_unvisited, F.col("next_above")).alias("next")
    )


def explode_ancestors(df: DataFrame, chains_df: DataFrame) -> DataFrame:
    """Explode each row to its site and every ancestor, with the distance in ``steps_up``."""
    chain = F.coalesce("chain", F.array(SITE))
    return (
        df.join(prepare_lookup(chains_df.withColumnRenamed(UNIT, SITE)), SITE, "left")
        .select("*", F.posexplode(chain).alias("steps_up", UNIT))
        .drop("chain")
    )
