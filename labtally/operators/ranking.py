"""Ranking and row numbering that avoid shuffling large inputs into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.operators.lookups import prepare_lookup
from labtally.session import get_shuffle_partitions
from labtally.sources.storage import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group under a total order, with the rank in ``place``.

    Each task limits its part of a group to ``n`` rows before the shuffle, so a skewed group
    never lands whole in one task. Spark does this itself up to the window group limit
    threshold; above it, salting is used to the same effect.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return input_df.withColumn("place", rank).filter(F.col("place") <= n)

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salt = F.pmod(F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df)))
        df = rank_and_limit(df, *group_cols, salt)
    return rank_and_limit(df, *group_cols)


def with_global_row_number(
    df: DataFrame, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, a 1-based global row number under a total order.

    Rows are numbered within each sorted partition and then shifted by a cumulative offset. The
    only window computes those offsets and processes one row per partition.
    """
    id_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_cols).withColumns(id_cols), "sorted")
    partition_stats_df = sorted_df.groupBy("range").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("range")) - F.col("last")
    joined_df = sorted_df.join(
        prepare_lookup(partition_stats_df.select("range", offset.alias("shift"))),
        "range",
    )
    return joined_df.select(
        (F.col("serial") + F.col("shift")).alias("position"), *df.columns
    )
