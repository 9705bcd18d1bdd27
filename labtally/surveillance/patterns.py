"""Multidrug resistance and co-resistance patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, SITE
from labtally.functions.stats import phi_coefficient
from labtally.functions.text import join_with_commas
from labtally.operators.fields import in_fields, explode_attribute_tags
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.isolates import Susceptibility
from labtally.operators.itemsets import find_frequent_itemsets
from labtally.operators.lookups import SizedJoinSide
from labtally.operators.panel import Panel
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize
from labtally.sources.tables import LabTables, Source, open_tables


def multidrug_resistance(
    spark: SparkSession,
    source: Source,
    min_classes: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count multidrug-resistant isolates per site, year and organism.

    An isolate is multidrug-resistant if it is resistant or intermediate in at least
    ``min_classes`` drug classes. Isolates tested in fewer cannot be assessed and are excluded.
    """
    tables = open_tables(spark, source)
    susceptibility = Susceptibility(tables, settings)
    panel = susceptibility.panel
    class_masks = _get_drug_class_masks(tables, panel, settings)

    def has_min_classes(set_col: str) -> Column:
        class_matches = (
            panel.size(panel.intersection(set_col, mask)) > 0 for mask in class_masks
        )
        return (
            sum((is_match.cast("int") for is_match in class_matches), F.lit(0))
            >= min_classes
        )

    return (
        susceptibility.isolates.groupBy(SITE, "year", "organism")
        .agg(
            F.count_if(has_min_classes("tested_set")).alias("assessable"),
            F.count_if(has_min_classes("nonsusceptible_set")).alias("multidrug"),
        )
        .filter(F.col("assessable") > 0)
        .withColumn("multidrug_share", F.try_divide("multidrug", "assessable"))
    )


def _get_drug_class_masks(
    tables: LabTables, panel: Panel, settings: Settings
) -> list[Column]:
    """Return a literal mask of the antibiotic fields in each drug class. Only metadata is read."""
    antibiotics_df = tables.elements.filter(in_fields(panel.ids))
    grouped_by_class = explode_attribute_tags(
        antibiotics_df, settings.drug_class_attribute_id
    ).groupBy("value")
    return [
        panel.set_of(field_ids)
        for _, field_ids in grouped_by_class.agg(F.collect_set(ELEMENT)).collect()
    ]


def co_resistance(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the resistance correlation (phi coefficient) per organism and antibiotic pair.

    Isolates with identical results are pre-aggregated. Each distinct pattern then adds its count
    to the 2x2 contingency tables of its tested antibiotic pairs, so the work per pattern is
    bounded only by the panel size.
    """
    susceptibility = Susceptibility(open_tables(spark, source), settings)
    panel = susceptibility.panel
    patterns_df = susceptibility.isolates.groupBy(
        "organism", "tested_set", "resistant_set"
    ).count()
    exploded_df = panel.each_member(patterns_df, "tested_set", "at_a", "antibiotic_a")
    pairs_df = panel.each_member(
        exploded_df, "tested_set", "at_b", "antibiotic_b"
    ).filter("at_a < at_b")
    a = panel.contains("resistant_set", "at_a")
    b = panel.contains("resistant_set", "at_b")
    contingency_cells = {
        "both_resistant": a & b,
        "only_a": a & ~b,
        "only_b": ~a & b,
        "neither": ~a & ~b,
    }
    return (
        pairs_df.groupBy("organism", "antibiotic_a", "antibiotic_b")
        .agg(
            *(
                F.sum(condition.cast("int") * F.col("count")).alias(name)
                for name, condition in contingency_cells.items()
            )
        )
        .withColumn("phi", phi_coefficient(*map(F.col, contingency_cells)))
    )


def frequent_resistance_sets(
    spark: SparkSession,
    source: Source,
    min_isolates: int = 10,
    min_percent: float = 1,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Mine frequent antibiotic itemsets of any size from each organism's resistance profiles.

    A set is frequent if at least ``min_isolates`` isolates, and at least ``min_percent`` percent
    of the organism's isolates, are resistant to every antibiotic in it.
    """
    susceptibility = Susceptibility(open_tables(spark, source), settings)
    panel = susceptibility.panel
    grouped_by_profile = susceptibility.isolates.groupBy(
        "organism", F.col("resistant_set").alias("fields")
    )
    baskets_df = materialize(
        grouped_by_profile.agg(F.count("*").alias("weight")), "profiles"
    )
    organism_totals = SizedJoinSide(
        baskets_df.groupBy("organism").agg(F.sum("weight").alias("total"))
    )
    weight, total = F.col("weight"), F.col("total")
    is_frequent = (weight >= min_isolates) & (weight * 100 >= total * min_percent)
    itemsets_df = find_frequent_itemsets(
        broadcast_or_salted_join(baskets_df, organism_totals, ["organism"]),
        panel,
        ["organism", "total"],
        is_frequent,
    )
    return itemsets_df.select(
        "organism",
        join_with_commas(panel.members("fields")).alias("antibiotic_ids"),
        panel.size("fields").alias("set_size"),
        weight.alias("isolates"),
        (weight / total).alias("support"),
    ).filter(F.col("set_size") > 0)
