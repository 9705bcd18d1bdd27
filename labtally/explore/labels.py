"""Human-readable index of raw labels, sorted with locale-aware collation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.explore.mappings import organism_sample_labels
from labtally.functions.collation import Collation
from labtally.operators.hot_keys import with_group_aggregates
from labtally.operators.ranking import with_global_row_number
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import Source


def label_index(
    spark: SparkSession,
    source: Source,
    locale: str | None = "en",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List each ``organism:sample`` label with its event count and locale sort ``position``.

    Labels that differ only in case, width or accents sort together. They share a ``heading``: the
    most frequent variant, which is likely the correct spelling. ``position`` preserves the sort
    order for formats without collation support, such as Parquet.
    """
    collation = Collation(spark, locale)
    counts = organism_sample_labels(spark, source, settings)
    labels = counts.groupBy(F.col("so").alias("label")).agg(
        F.sum("count").alias("events")
    )
    ranked = with_global_row_number(labels, collation.order("label"))
    most_frequent_label = F.min_by("label", F.struct(-F.col("events"), "position"))
    with_headings = with_group_aggregates(
        ranked.withColumn("letters", collation.letters("label")),
        ["letters"],
        heading=most_frequent_label,
    )
    return with_headings.select("position", "label", "events", "heading").orderBy(
        "position"
    )
