"""Frequent itemset mining over field sets, with a minimum support that can vary by group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.lookups import SizedJoinSide
from labtally.operators.panel import WORD_BITS, Panel
from labtally.sources.storage import materialize

# Fields processed per pass. Must divide WORD_BITS so that a pass stays within one word.
_FIELDS_PER_PASS = 8


def find_frequent_itemsets(
    baskets_df: DataFrame, panel: Panel, group_cols: Sequence[str], is_frequent: Column
) -> DataFrame:
    """Return each frequent set of ``fields``, including the empty set, with support as ``weight``.

    ``baskets_df`` has ``group_cols``, ``fields`` and ``weight``. ``is_frequent`` is a predicate on
    ``weight`` and the group columns. If it holds for a weight, it must hold for all larger ones.

    Each pass processes a batch of fields: a row is exploded to one row per subset of its fields in
    the batch, and duplicates are merged. The fields processed so far form a candidate prefix. Rows
    with an infrequent prefix are pruned, since none of its supersets can be frequent. The number
    of passes depends on the panel width, not on the itemset size.
    """
    df = baskets_df
    for start in range(0, len(panel.ids), _FIELDS_PER_PASS):
        df = _sum_weights(_explode_subsets(df, panel, start), [*group_cols, "fields"])
        if start + _FIELDS_PER_PASS < len(panel.ids):
            prefix = panel.intersection(
                "fields", panel.set_of(panel.ids[: start + _FIELDS_PER_PASS])
            )
            df = materialize(df, "subsets").withColumn("decided", prefix)
            candidates_df = (
                _sum_weights(df, [*group_cols, "decided"])
                .filter(is_frequent)
                .drop("weight")
            )
            df = broadcast_or_salted_join(
                df, SizedJoinSide(candidates_df), [*group_cols, "decided"]
            )
    return df.filter(is_frequent)


def _sum_weights(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.sum("weight").alias("weight"))


def _explode_subsets(df: DataFrame, panel: Panel, start: int) -> DataFrame:
    """Explode each row to one per subset of its fields in this pass, keeping its other fields."""
    word_index, shift = divmod(start, WORD_BITS)
    words = [F.col("fields")[index] for index in range(len(panel.words))]
    mask = F.shiftright(words[word_index], shift).bitwiseAND(
        (1 << _FIELDS_PER_PASS) - 1
    )
    words[word_index] = words[word_index] - F.shiftleft("dropped", shift)
    return (
        df.withColumn("dropped", F.explode(F.sequence(F.lit(0).cast("bigint"), mask)))
        .filter(F.col("dropped").bitwiseAND(mask) == F.col("dropped"))
        .withColumn("fields", F.array(*words))
    )
