"""Skew-tolerant lag: find the previous row in a group, even one too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.operators.hot_keys import HotKeys
from labtally.session import get_shuffle_partitions
from labtally.sources.storage import materialize


@dataclass(frozen=True)
class SequenceSpec:
    """The group columns, a total order within each group, and the extra columns to lag."""

    group: Sequence[str]
    order: Sequence[str]
    carried: Sequence[str]

    def with_previous(
        self,
        df: DataFrame,
        hot_keys: HotKeys,
        expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Add ``previous``, a struct of the previous row's ``order`` and ``carried`` columns.

        ``hot_keys`` must be values of one of the group columns. Their rows are range-partitioned
        into slices and sorted in parallel, which does not affect the result. ``expand`` may
        explode rows and add group columns; it is deferred until the slices are materialized.
        """
        if not hot_keys:
            return self._lagged(expand(df), self.group)
        regular_df, hot_df = hot_keys.split(materialize(df, "sequences"))
        sliced_df = assign_range_slices(
            hot_df, [*(name for name in self.group if name in df.columns), *self.order]
        )
        regular_lagged_df = self._lagged(expand(regular_df), self.group)
        return regular_lagged_df.unionByName(self._stitched(expand(sliced_df)))

    @property
    def _handed_on(self) -> Column:
        return F.struct(*self.order, *self.carried)

    def _lagged(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return df.withColumn("previous", F.lag(self._handed_on).over(window))

    def _stitched(self, sliced_df: DataFrame) -> DataFrame:
        """Lag within slices; each first row uses the last row of its group's previous slice."""
        slice_key = [*self.group, "slice"]
        previous_slice_last = F.lag("last").over(
            Window.partitionBy(*self.group).orderBy("slice")
        )
        boundaries_df = (
            sliced_df.groupBy(*slice_key)
            .agg(F.max(self._handed_on).alias("last"))
            .select(*slice_key, previous_slice_last.alias("seam"))
        )
        return (
            self._lagged(sliced_df, slice_key)
            .join(boundaries_df, slice_key)
            .withColumn("previous", F.coalesce("previous", "seam"))
            .drop("slice", "seam")
        )


def assign_range_slices(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition rows into roughly equal slices and add the partition id as ``slice``.

    Boundaries are sampled, so they adapt to skewed data. The result is materialized because
    recomputing it could produce different boundaries.
    """
    partitioned_df = df.repartitionByRange(get_shuffle_partitions(df), *order_cols)
    return materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id()), "slices"
    )
