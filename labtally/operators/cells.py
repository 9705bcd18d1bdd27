"""Match combinations of options to reporting cells.

A cell matches if its options are a superset of the combination. If a combo has more axes
than the report, an event is therefore counted in every cell along the extra axes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import OPTION_COMBO, COMBO, OPTION
from labtally.operators.containment import InvertedIndex
from labtally.operators.hits import Axis, HitMap
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.lookups import (
    ID_BYTES,
    Lookup,
    SizedJoinSide,
    broadcast_or_materialize,
)
from labtally.sources.tables import LabTables

# Above this many cells per combination, the input row count is a poor estimate of join output.
_FAN_OUT_THRESHOLD = 16


@dataclass(frozen=True)
class MeasureComboScope:
    """Scope covering the cells of each measure's own combo, if it exists and is not excluded."""

    excluded: int | None = None

    def links(self, tables: LabTables, measures_df: DataFrame) -> DataFrame:
        """Return the (combo, cell) pairs in scope for at least one of the measures."""
        links_df = tables.combo_cells.join(tables.combos, COMBO, "left_semi")
        links_df = links_df.join(measures_df, COMBO, "left_semi")
        return (
            links_df
            if self.excluded is None
            else links_df.filter(F.col(COMBO) != self.excluded)
        )

    def combo(self) -> Column:
        """Return the combo id used to look up cells for a measure hit."""
        return F.col(COMBO)


@dataclass(frozen=True)
class FixedComboScope:
    """Scope covering the registered cells of one combo, regardless of the measure's own combo."""

    combo_id: int

    def links(self, tables: LabTables, measures_df: DataFrame) -> DataFrame:
        """Return the (combo, cell) pairs shared by all measures."""
        links_df = tables.combo_cells.filter(F.col(COMBO) == self.combo_id)
        return links_df.join(tables.cells, OPTION_COMBO, "left_semi")

    def combo(self) -> Column:
        """Return the combo id used to look up cells for a measure hit."""
        return F.lit(self.combo_id).cast("bigint")


CellScope = MeasureComboScope | FixedComboScope


def build_option_sets(tables: LabTables, links_df: DataFrame) -> DataFrame:
    """Return each linked (combo, cell) pair with the cell's sorted, distinct ``options``."""
    return (
        links_df.join(tables.cell_options, OPTION_COMBO)
        .groupBy(COMBO, OPTION_COMBO)
        .agg(F.sort_array(F.collect_set(OPTION)).alias("options"))
    )


def cells_in_scope(tables: LabTables, scope: CellScope, measure: Axis) -> Lookup:
    """Return a lookup of :func:`build_option_sets` for the cells in a report's scope."""
    return Lookup(
        build_option_sets(tables, scope.links(tables, measure.rule.vocabulary(tables)))
    )


class CellIndex:
    """Index over ``option_sets`` for finding the cells that contain a combination.

    By default, each cell is indexed under every combination of one of its options per axis, so a
    containment check is a single hash probe. That index grows polynomially with cell size. When
    cells have many options on an axis, an inverted index is used instead (``is_inverted``): one
    row per link, probed by the rarest option first. Both sizes are known before building.

    ``fans_out`` indicates whether a combination typically matches several cells or candidates.
    """

    def __init__(
        self, option_sets: Lookup, hit_map: HitMap, axes: Sequence[Axis]
    ) -> None:
        self.sets = option_sets.rows
        self.key = [COMBO, *(axis.option_column for axis in axes)]
        size_counts = _count_cells_by_size(option_sets)
        num_axes = len(axes)
        num_combinations = sum(
            size**num_axes * count for size, count in size_counts.items()
        )
        num_wide_cells = sum(
            count for size, count in size_counts.items() if size > num_axes
        )
        # The threshold is twice the index size for cells with one more axis than the report.
        self.is_inverted = (
            num_combinations > 2 * (num_axes + 1) ** num_axes * size_counts.total()
        )
        self.fans_out = self.is_inverted or num_wide_cells > size_counts.total() / 2

        if self.is_inverted:
            links_df = self.sets.select(
                COMBO, OPTION_COMBO, F.explode("options").alias(OPTION)
            )
            self._inverted = InvertedIndex(
                links_df, sum(size * count for size, count in size_counts.items())
            )
        else:
            index_df = _explode_option_combinations(self.sets, hit_map, axes)
            self._listed = broadcast_or_materialize(
                index_df, num_combinations * (num_axes + 2) * ID_BYTES
            )

    def fans_out_widely(self) -> bool:
        """Return whether any combination may match more cells than the fan-out threshold."""
        if self.is_inverted:
            return True
        cell_counts_df = self._listed.groupBy(self.key).count()
        return not cell_counts_df.filter(F.col("count") > _FAN_OUT_THRESHOLD).isEmpty()

    def join(self, combinations_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows to their cells on the ``key`` columns. Supports inner, left and anti joins."""
        if not self.is_inverted:
            return combinations_df.join(self._listed, self.key, how)
        if how == "inner":
            return self._inverted.containing(combinations_df, self.key[1:])
        matches = SizedJoinSide(self.join(combinations_df.select(self.key).distinct()))
        return broadcast_or_salted_join(combinations_df, matches, self.key, how)


def _count_cells_by_size(option_sets: Lookup) -> Counter[int]:
    if option_sets.local is not None:
        return Counter(pc.list_value_length(option_sets.local["options"]).to_pylist())
    return Counter(dict(option_sets.rows.groupBy(F.size("options")).count().collect()))


def _explode_option_combinations(
    sets_df: DataFrame, hit_map: HitMap, axes: Sequence[Axis]
) -> DataFrame:
    for axis in axes:
        targets_df = hit_map.entries.filter(hit_map.on_axis(axis)).select("target")
        sets_df = sets_df.withColumn(axis.option_column, F.explode("options"))
        sets_df = sets_df.join(
            targets_df.toDF(axis.option_column), axis.option_column, "left_semi"
        )
    return sets_df.drop("options")
