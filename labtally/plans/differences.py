"""Compute count deltas between two database snapshots without fully aggregating either."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import COUNT_KEY, ELEMENT, EVENT, MONTH, SITE
from labtally.operators.changes import diff_row_counts
from labtally.operators.lookups import prepare_lookup, union_all
from labtally.plans.tally import Tally
from labtally.sources.storage import materialize


class MappingDiff:
    """The metadata changes that can affect counts between two tallies of the same plan.

    A hit is changed if it exists on only one side or maps to an option of a changed cell. Every
    contribution to a cell has a hit on each axis, so flagging one axis is enough. The last axis
    is used because it has the most options.
    """

    def __init__(self, old: Tally, new: Tally) -> None:
        self._new = new
        changed_cells_df = diff_row_counts(old.cells.sets, new.cells.sets)
        affected_options_df = changed_cells_df.select(
            F.explode("options").alias("target"), F.lit(True).alias("is_moved")
        )
        entries_by_side = {
            "old_hit": old.hit_map.entries,
            "new_hit": new.hit_map.entries,
        }
        paired_df = (
            union_all(
                df.withColumnRenamed("hit", name)
                for name, df in entries_by_side.items()
            )
            .groupBy(new.hit_map.entries.drop("hit").columns)
            .agg(*(F.max(name).alias(name) for name in entries_by_side))
            .join(affected_options_df.distinct(), "target", "left")
        )
        in_changed_cell = F.col("is_moved").isNotNull() & new.hit_map.on_axis(
            new.plan.axes[-1]
        )
        is_changed = (
            F.col("old_hit").isNull() | F.col("new_hit").isNull() | in_changed_cell
        )
        self._paired = prepare_lookup(paired_df.withColumn("is_changed", is_changed))

    def texts(self) -> DataFrame:
        """Return the distinct field id, ``value`` and ``by_initial`` of the changed hits."""
        return (
            self._paired.filter("is_changed")
            .select(ELEMENT, "value", "by_initial")
            .distinct()
        )

    def comparable(self) -> Tally:
        """Return the new tally, renumbered so that only unchanged hits reuse their old ids."""
        hit_id = F.when(F.col("is_changed"), -1 - F.col("new_hit")).otherwise(
            F.col("old_hit")
        )
        entries_df = self._paired.dropna(subset="new_hit").withColumn("hit", hit_id)
        return replace(self._new, hit_map=self._new.hit_map.renumbered(entries_df))


def find_changed_events(old: Tally, new: Tally) -> DataFrame:
    """Return events whose site, month or hits changed, with their ``old`` and ``new`` state.

    Hit ids must be aligned as in :meth:`MappingDiff.comparable`. A side is null if the event is
    missing or has no hits. Duplicate and unmatched rows do not affect the result, and both sides
    are already partitioned by event before the join.
    """
    state = F.struct(SITE, MONTH, F.sort_array("hits").alias("hits"))
    old_df = old.resolved_events().select(EVENT, state.alias("old"))
    new_df = new.resolved_events().select(EVENT, state.alias("new"))
    return old_df.join(new_df, EVENT, "full_outer").filter(
        ~F.col("old").eqNullSafe(F.col("new"))
    )


def compute_count_deltas(old: Tally, new: Tally) -> DataFrame:
    """Return the signed ``delta`` of each changed count, treating missing counts as 0.

    Each side's values are scanned once. Only changed events are expanded into combinations: their
    old contributions are subtracted and their new ones added.
    """
    new = MappingDiff(old, new).comparable()
    changed_df = materialize(find_changed_events(old, new), "changes")
    old_counts_df = old.over_hits(changed_df.select(EVENT, "old.*")).counts()
    new_counts_df = new.over_hits(changed_df.select(EVENT, "new.*")).counts()
    return diff_row_counts(old_counts_df, new_counts_df, weight="value").select(
        *COUNT_KEY, "delta"
    )
