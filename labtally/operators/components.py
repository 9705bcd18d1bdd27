"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, long chains converge in a roughly logarithmic number of iterations,
and a node's neighbours are only aggregated, never collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.operators.hot_keys import with_group_aggregates
from labtally.sources.storage import ScratchTable


def connected_components(
    edges_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has endpoint columns ``a`` and ``b``. Each group of ``group_cols`` is a separate
    graph. Root nodes have no row of their own.
    """
    links_df = edges_df.select(
        *group_cols, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).filter("node != root")
    current = ScratchTable(links_df.distinct(), "links")
    while not _has_converged(current.rows, group_cols):
        links_df = _small_star(
            _large_star(current.rows, group_cols).distinct(), group_cols
        )
        previous = current
        current = ScratchTable(links_df.distinct(), "links")
        previous.release()
    return current.rows


def _large_star(links_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    symmetric_df = links_df.union(links_df.select(*group_cols, "root", "node")).toDF(
        *group_cols, "centre", "node"
    )
    return (
        with_group_aggregates(
            symmetric_df, [*group_cols, "centre"], root=F.min(F.least("centre", "node"))
        )
        .filter("node > centre")
        .select(*group_cols, "node", "root")
    )


def _small_star(links_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    with_min_df = with_group_aggregates(
        links_df, [*group_cols, "node"], least=F.min("root")
    )
    return with_min_df.select(
        *group_cols, node.alias("node"), F.col("least").alias("root")
    )


def _has_converged(links_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = links_df.select(
        *group_cols, F.posexplode(F.array("node", "root")).alias("end", "id")
    )
    degrees_df = endpoints_df.groupBy(*group_cols, "id").agg(
        F.min("end").alias("end"), F.count("*").alias("links")
    )
    return degrees_df.filter("end = 0 AND links > 1").isEmpty()
