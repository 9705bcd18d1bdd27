"""Broadcast joins based on measured size.

The planner overestimates the size of anything derived from a join. Without a hint, it would
shuffle the value table on a few skewed text keys before finding that the other side has only a
few hundred rows. Such sides are therefore measured first, and all of the package's broadcast
hints are applied here. Above the threshold, joins fall back to a shuffle with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from labtally.sources.storage import materialize, materialize_with_metrics

# Session config: the maximum size, in uncompressed bytes, of a join side hinted for broadcast.
BROADCAST_MAX_BYTES_KEY = "spark.labtally.broadcastMaxBytes"
_DEFAULT_BROADCAST_MAX_BYTES = 32 * 1024 * 1024

# Lookups with more rows than this are materialized instead of being kept on the driver.
_MAX_INLINE_ROWS = 100_000
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, MapType, StringType, StructType)
ID_BYTES = 8


class Lookup:
    """A snapshot of metadata or other narrow rows, so that every use sees the same data.

    At most ``_MAX_INLINE_ROWS + 1`` rows are collected. ``local`` holds the table if it fits the
    row and broadcast limits. Otherwise it is None and ``rows`` reads from shared storage.
    """

    def __init__(self, df: DataFrame) -> None:
        head = df.limit(_MAX_INLINE_ROWS + 1).toArrow()
        self.local: pa.Table | None = None
        if head.num_rows <= _MAX_INLINE_ROWS and can_broadcast(df, head.nbytes):
            self.local = head
            self.rows = df.sparkSession.createDataFrame(head, df.schema)
        else:
            self.rows = materialize(df, "lookup")


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Snapshot a lookup table and broadcast it if it is small enough.

    Rows with free text can be arbitrarily large; use :class:`SizedJoinSide` for those.
    """
    lookup = Lookup(df)
    return lookup.rows if lookup.local is None else F.broadcast(lookup.rows)


class SizedJoinSide:
    """A join side derived from fact data, with unbounded row count and row size.

    The executors measure its size while writing it to shared storage. If it turns out to fit the
    broadcast threshold, ``is_small`` is true and ``rows`` has a broadcast hint.
    """

    def __init__(self, df: DataFrame) -> None:
        materialized_df, metrics = materialize_with_metrics(
            df, "side", size=F.sum(_estimate_row_bytes(df))
        )
        self.is_small = can_broadcast(df, metrics["size"] or 0)
        self.rows = F.broadcast(materialized_df) if self.is_small else materialized_df


def has_fixed_width(df: DataFrame) -> bool:
    """Return whether all columns are fixed-width, so that the row count bounds the total size."""
    return not any(
        isinstance(column.dataType, _VARIABLE_WIDTH_TYPES) for column in df.schema
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_cols = [
        column.name
        for column in df.schema
        if isinstance(column.dataType, _VARIABLE_WIDTH_TYPES)
    ]
    sizes = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in variable_cols
    )
    return sum(sizes, F.lit(len(df.columns) * ID_BYTES).cast("bigint"))


def broadcast_or_materialize(df: DataFrame, size_bound: int | None) -> DataFrame:
    """Broadcast a DataFrame if its size in bytes has a known upper bound within the threshold.

    Otherwise materialize it, so that the planner uses its actual size instead of an estimate.
    """
    if size_bound is not None and can_broadcast(df, size_bound):
        return F.broadcast(df)
    return materialize(df, "lookup")


class CandidateSet:
    """Candidate rows selected by a first pass over the data, with no known bound on their count.

    ``rows`` reads them from shared storage. ``keys`` holds their id or date columns and is
    broadcast if the row count is low enough.
    """

    def __init__(self, df: DataFrame, *key: str) -> None:
        self.rows, metrics = materialize_with_metrics(
            df, "shortlist", size=F.count("*")
        )
        self.size: int = metrics["size"]
        self._is_small = can_broadcast(df, self.size * len(key) * ID_BYTES)
        keys_df = self.rows.select(*key)
        self.keys = F.broadcast(keys_df) if self._is_small else keys_df

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the candidate set."""
        return df.join(self.keys, self.keys.columns, "left_semi")

    def thin(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`filter` if it needs no shuffle; otherwise return ``df`` unchanged.

        A pre-filter for callers that join to ``rows`` anyway, but only after aggregating.
        """
        return self.filter(df) if self._is_small else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def can_broadcast(df: DataFrame, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast threshold of the DataFrame's session."""
    return size_bytes <= int(
        df.sparkSession.conf.get(
            BROADCAST_MAX_BYTES_KEY, str(_DEFAULT_BROADCAST_MAX_BYTES)
        )
    )
