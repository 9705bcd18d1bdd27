"""Isolates and their antibiotic results, the grain of all resistance analyses.

An isolate is a distinct pair of an existing event and an organism text. Isolates from the same
event share its results. If a field has several results, the most resistant one is used.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labtally.columns import EVENT, PATIENT
from labtally.operators.fields import (
    get_distinct_texts,
    resolve_field_ids,
    in_fields,
    placed_events,
    filter_non_blank_values,
)
from labtally.operators.panel import Panel
from labtally.settings import Fields, Settings
from labtally.sources.tables import LabTables

# Nested bitsets of antibiotic fields: those with any result, those with an intermediate or
# resistant result, and those with a resistant result.
RESULT_SETS = ("tested_set", "nonsusceptible_set", "resistant_set")

# Chronological sort key for events. Ties are broken by ascending id.
TIME_ORDER = ("executiondate", EVENT)


@dataclass(frozen=True)
class EventFeature:
    """A numeric, date or boolean event feature: the maximum ``reading`` over the given fields.

    ``reading`` is an expression over the non-blank ``value`` column. The feature is null if the
    expression is null for all of the event's values.
    """

    fields: Fields
    reading: Column


def isolates(tables: LabTables, settings: Settings) -> DataFrame:
    """Return one row per event and recorded ``organism``, with site and date columns."""
    organisms_df = get_distinct_texts(tables, settings.organism_fields, "organism")
    return organisms_df.join(placed_events(tables), EVENT)


def get_first_isolates(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the earliest isolate and ``isolates`` count per non-null patient, organism and year.

    Uses an aggregation instead of a window, so even patients with many rows are reduced in parallel.
    """
    group_cols = [PATIENT, "organism", "year"]
    return (
        df.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(
            F.min(F.struct(*TIME_ORDER, *extra_cols)).alias("first"),
            F.count("*").alias("isolates"),
        )
        .select(*group_cols, "first.*", "isolates")
    )


def encode_result_bits(panel: Panel, settings: Settings) -> dict[str, Column]:
    """Return expressions for the bits a value row sets in each word of the ``RESULT_SETS``."""
    categories = [settings.susceptible, settings.intermediate, settings.resistant]
    return {
        f"{name}_{word}": F.when(
            F.col("value").isin(categories[min_level:]), bit
        ).otherwise(0)
        for min_level, name in enumerate(RESULT_SETS)
        for word, bit in enumerate(panel.field_bits())
    }


def pack_result_sets(df: DataFrame, panel: Panel) -> DataFrame:
    """Pack the word columns from :func:`encode_result_bits` into one array column per bitset."""
    word_cols = {
        name: [f"{name}_{word}" for word in range(len(panel.words))]
        for name in RESULT_SETS
    }
    packed_df = df.withColumns(
        {name: F.array(*columns) for name, columns in word_cols.items()}
    )
    return packed_df.drop(
        *(column for columns in word_cols.values() for column in columns)
    )


class Susceptibility:
    """Isolates with their event's ``RESULT_SETS`` and features, computed in a single scan.

    Partial aggregation reduces each event to one row per organism plus one fixed-width row before
    any shuffle. No values are collected, so a skewed event needs no extra memory.
    """

    def __init__(
        self,
        tables: LabTables,
        settings: Settings,
        features: Mapping[str, EventFeature] | None = None,
    ) -> None:
        features = features or {}
        organism_ids, antibiotic_ids, *feature_ids = resolve_field_ids(
            tables,
            settings.organism_fields,
            settings.antibiotic_fields,
            *(feature.fields for feature in features.values()),
        )
        self.panel = Panel(antibiotic_ids)
        agg_specs = {
            name: (F.bit_or, bits)
            for name, bits in encode_result_bits(self.panel, settings).items()
        }
        for (name, feature), ids in zip(features.items(), feature_ids):
            agg_specs[name] = (F.max, F.when(in_fields(ids), feature.reading))

        event_window = Window.partitionBy(EVENT)
        isolates_df = (
            filter_non_blank_values(
                tables.values, organism_ids, antibiotic_ids, *feature_ids
            )
            .groupBy(
                EVENT, F.when(in_fields(organism_ids), F.col("value")).alias("organism")
            )
            .agg(
                *(
                    agg_fn(expr).alias(name)
                    for name, (agg_fn, expr) in agg_specs.items()
                )
            )
            .withColumns(
                {
                    name: agg_fn(name).over(event_window)
                    for name, (agg_fn, _) in agg_specs.items()
                }
            )
            .filter(F.col("organism").isNotNull())
        )
        self.isolates = pack_result_sets(isolates_df, self.panel).join(
            placed_events(tables), EVENT
        )

    def results(self, isolates_df: DataFrame | None = None) -> DataFrame:
        """Return one row per isolate and tested field, with ``is_resistant`` and ``is_susceptible``.

        Pass a filtered copy of ``self.isolates`` to restrict the output.
        """
        df = self.isolates if isolates_df is None else isolates_df
        return self.panel.each_member(df, "tested_set").withColumns(
            {
                "is_resistant": self.panel.contains("resistant_set"),
                "is_susceptible": ~self.panel.contains("nonsusceptible_set"),
            }
        )


def count_results(results_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``tested`` and ``resistant`` results per key."""
    return results_df.groupBy(*keys).agg(
        F.count("*").alias("tested"), F.count_if("is_resistant").alias("resistant")
    )
