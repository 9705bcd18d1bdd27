"""Group linked documents into connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.corpus import materialize_step
from labtally.llm.tasks import ship_code
from labtally.operators.components import connected_components
from labtally.sources.storage import scratch_scope

LOT_LINKS = 2**19


@scratch_scope(keep_last=True)
def linked_groups(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its component's smallest node, ``root``.

    Roots are omitted from the output. Edges are hashed into buckets of bounded size, and each
    bucket is contracted in memory, so the distributed contraction that merges the buckets needs
    only a few iterations.
    """
    ship_code(links.sparkSession)
    links, metrics = materialize_step(links.select("a", "b").filter("a != b"), "links")
    bucket = F.pmod(F.xxhash64("a", "b"), F.lit(metrics["rows"] // LOT_LINKS + 1))
    star_edges = (
        links.withColumn("lot", bucket)
        .groupBy("lot")
        .applyInArrow(_connected_components, "a bigint, b bigint")
    )
    return connected_components(star_edges)


def _connected_components(links: pa.Table) -> pa.Table:
    """Map each node to its component's smallest node, using union-find with path compression."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"a": nodes, "b": nodes[root]})
