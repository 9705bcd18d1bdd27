"""Resolve value rows to hits and aggregate them per event.

A hit is a (field, text, target) triple, with one hit per target the text maps to. All axes of a
report are resolved in one scan of the value table and aggregated in one shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from copy import copy
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import COMBO, ELEMENT, EVENT, MEASURE
from labtally.functions.text import is_non_empty
from labtally.operators.fields import (
    resolve_field_ids,
    in_fields,
    placed_events,
    filter_non_blank_values,
)
from labtally.operators.lookups import prepare_lookup, union_all
from labtally.operators.matching import Rule
from labtally.settings import Fields
from labtally.sources.tables import LabTables


@dataclass(frozen=True)
class Axis:
    """A report dimension, defined by its source fields and the rule that maps their text."""

    name: str
    fields: Fields
    rule: Rule

    @property
    def option_column(self) -> str:
        """The name of the column holding the matched option id for this axis."""
        return f"{self.name}_optionid"


class HitMap:
    """Lookup of every hit the metadata allows on the given axes, each with a unique id."""

    def __init__(self, tables: LabTables, axes: Iterable[Axis]) -> None:
        self._axes = list(dict.fromkeys(axes))
        id_lists = resolve_field_ids(tables, *(axis.fields for axis in self._axes))
        self.fields = dict(zip(self._axes, id_lists))
        matches_df = union_all(
            axis.rule.matches(tables, self.fields[axis]).withColumns(
                {"axis": F.lit(index), "by_initial": F.lit(axis.rule.by_initial)}
            )
            for index, axis in enumerate(self._axes)
        )
        entries_df = matches_df.filter(is_non_empty("value")).distinct()
        self.entries = prepare_lookup(
            entries_df.withColumn("hit", F.monotonically_increasing_id())
        )

    def renumbered(self, entries_df: DataFrame) -> HitMap:
        """Return a copy that uses the ids ``entries_df`` assigns to the same hits."""
        hit_map = copy(self)
        hit_map.entries = prepare_lookup(entries_df.select(self.entries.columns))
        return hit_map

    def on_axis(self, axis: Axis) -> Column:
        """Build a predicate matching the rows of ``entries`` that belong to the axis."""
        return F.col("axis") == self._axes.index(axis)

    def candidates(self, values_df: DataFrame) -> DataFrame:
        """Return the non-blank value rows for the axes' fields, including unmapped ones."""
        return filter_non_blank_values(values_df, *self.fields.values())

    def matched(self, values_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the :meth:`candidates` to their ``entries``.

        For entries that match on the first character, ``spelling`` holds the full text.
        """
        candidates_df = self.candidates(values_df)
        exact_id_lists, initial_id_lists = (
            [
                ids
                for axis, ids in self.fields.items()
                if axis.rule.by_initial == by_initial
            ]
            for by_initial in (False, True)
        )
        if not initial_id_lists:
            return candidates_df.join(self.entries, [ELEMENT, "value"], how)
        match_modes = (
            F.when(~in_fields(*initial_id_lists), F.lit([False]))
            .when(~in_fields(*exact_id_lists), F.lit([True]))
            .otherwise(F.lit([False, True]))
        )
        join_value = F.when(F.col("by_initial"), F.substring("value", 1, 1)).otherwise(
            F.col("value")
        )
        return (
            candidates_df.withColumn("by_initial", F.explode(match_modes))
            .withColumn("spelling", F.when(F.col("by_initial"), F.col("value")))
            .withColumn("value", join_value)
            .join(self.entries, [ELEMENT, "value", "by_initial"], how)
        )

    def per_event(self, tables: LabTables) -> DataFrame:
        """Return existing events with their hit ids in ``hits``.

        Rows are deduplicated before the shuffle, so each id appears once per event. The exception
        is different spellings with the same initial, which count as separate hits and repeat the id.
        """
        matched_df = self.matched(tables.values)
        hits = F.collect_set("hit")
        if "spelling" in matched_df.columns:
            # Including the spelling makes a hit much larger, so only do it where needed.
            exact_hits = F.collect_set(F.when(~F.col("by_initial"), F.col("hit")))
            initial_hits = F.collect_set(
                F.when(F.col("by_initial"), F.struct("hit", "spelling"))
            )
            hits = F.concat(exact_hits, initial_hits["hit"])
        return (
            matched_df.groupBy(EVENT)
            .agg(hits.alias("hits"))
            .join(placed_events(tables), EVENT)
        )

    def each_hit(
        self, events_df: DataFrame, axis: Axis, *entry_cols: Column | str
    ) -> DataFrame:
        """Explode to one row per hit on the axis, adding ``entry_cols`` from ``entries``."""
        entries_df = self.entries.filter(self.on_axis(axis)).select("hit", *entry_cols)
        return (
            events_df.withColumn("hit", F.explode("hits"))
            .join(entries_df, "hit")
            .drop("hit")
        )

    def with_measures(self, events_df: DataFrame, measure: Axis) -> DataFrame:
        """Explode to one row per measure hit, adding the measure and its combo."""
        return self.each_hit(events_df, measure, F.col("target").alias(MEASURE), COMBO)

    def with_options(self, events_df: DataFrame, axes: Iterable[Axis]) -> DataFrame:
        """Return one row per combination of hits across the axes, with an option column per axis.

        An event is dropped if any axis has no hits, and fans out if an axis has several.
        """
        for axis in axes:
            events_df = self.each_hit(
                events_df, axis, F.col("target").alias(axis.option_column)
            )
        return events_df
