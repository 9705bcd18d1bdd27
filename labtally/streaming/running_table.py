"""A Parquet-backed aggregate table, updated incrementally from streaming micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtally.operators.lookups import union_all
from labtally.sources.storage import Location, unique_name

Transform = Callable[[DataFrame], DataFrame]

_MERGE_FACTOR = 4


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Prepend a ``batch`` column containing the batch ID."""
    return df.select(F.lit(batch_id).cast("bigint").alias("batch"), "*")


def sum_by_key(*key_cols: str) -> Transform:
    """Return a transform that sums all non-key columns per key."""
    return lambda df: df.groupBy(*key_cols).agg(
        *(F.sum(name).alias(name) for name in df.columns if name not in key_cols)
    )


def min_by_key(*key_cols: str) -> Transform:
    """Return a transform that keeps the minimum row per key, ordered by the non-key columns."""
    return lambda df: _select_extreme_by_key(df, key_cols, F.min)


def max_by_key(*key_cols: str) -> Transform:
    """Return a transform that keeps the maximum row per key, ordered by the non-key columns."""
    return lambda df: _select_extreme_by_key(df, key_cols, F.max)


def _select_extreme_by_key(
    df: DataFrame, key_cols: tuple[str, ...], agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in key_cols]
    if len(value_cols) == 1:
        # A scalar column can use hash aggregation, whereas a struct requires sort aggregation.
        return df.groupBy(*key_cols).agg(
            agg_func(F.col(value_cols[0])).alias(value_cols[0])
        )
    return (
        df.groupBy(*key_cols)
        .agg(agg_func(F.struct(*value_cols)).alias("picked"))
        .select(*key_cols, "picked.*")
    )


class RunningAggregateTable:
    """A running aggregate of all batches, computed by ``combine`` and kept on shared storage.

    ``combine`` must preserve the columns and support partial aggregation: aggregating in stages
    must give the same result as aggregating all rows at once, as with per-key sum, min and max.

    Rewriting the whole table on every batch gets more expensive as it grows, so tiered compaction
    is used instead. Each folder covers a range of batches: every 4th batch is compacted with the
    previous 3, every 16th with the previous 15, and so on. After n batches, a row has been
    rewritten O(log n) times and a read merges O(log n) folders. Incomplete writes and duplicate
    batches are ignored.

    If ``split_by`` is set, each folder is partitioned by that column, so reads that filter on it
    benefit from partition pruning.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        combine: Transform,
        split_by: str | None = None,
    ) -> None:
        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._split_by = split_by

    def merge(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table. Batch IDs start at 0, and retries are idempotent."""
        num_batches = 1
        while (batch_id + 1) % (num_batches * _MERGE_FACTOR) == 0:
            num_batches *= _MERGE_FACTOR
        first_batch_id = batch_id + 1 - num_batches
        if folders_to_compact := _find_covering_folders(
            self._folder, first_batch_id, batch_id - 1
        ):
            df = self._open(folders_to_compact).unionByName(df)
        df = self._combine(df)
        if self._split_by:
            df = df.hint("rebalance", self._split_by)
        (self._folder / unique_name(f"{first_batch_id}-{batch_id}")).write(
            df, self._split_by
        )

    def read(self, key_filter: Transform | None = None) -> DataFrame:
        """Return the current aggregate. ``key_filter`` may drop entire keys before aggregation."""
        df = self._open(_find_covering_folders(self._folder))
        return self._combine(df if key_filter is None else key_filter(df))

    def _open(self, folder_names: list[str]) -> DataFrame:
        reader = self._folder.spark.read.schema(self._schema)
        paths = [(self._folder / name).uri for name in folder_names]
        if self._split_by and paths:
            return union_all(map(reader.parquet, paths)).select(self._schema.names)
        return reader.parquet(*paths)


def unused_folders(table_dir: Location) -> list[str]:
    """List the table's obsolete folders, which are safe to delete while its job is stopped."""
    active_folders = set(_find_covering_folders(table_dir))
    return [
        (table_dir / name).uri
        for name in table_dir.names()
        if name not in active_folders
    ]


def _find_covering_folders(
    table_dir: Location, first_batch_id: int = 0, last_batch_id: int | None = None
) -> list[str]:
    """Return committed folders that cover each batch in the inclusive range exactly once."""
    folders_by_end = {}
    for name in table_dir.finished_tables():
        start, end, _ = name.split("-")
        folders_by_end[int(end)] = (int(start), name)
    covering_folders = []
    for end, (start, name) in sorted(folders_by_end.items(), reverse=True):
        if first_batch_id <= start and (last_batch_id is None or end <= last_batch_id):
            covering_folders.append(name)
            last_batch_id = start - 1
    return covering_folders
