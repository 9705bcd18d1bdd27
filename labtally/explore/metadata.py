"""Queries for inspecting and maintaining the mapping metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import OPTION_COMBO, COMBO, ELEMENT, OPTION
from labtally.functions.text import join_with_commas
from labtally.operators.cells import build_option_sets
from labtally.operators.lookups import union_all
from labtally.settings import DEFAULTS
from labtally.sources.tables import LabTables, Source, open_tables

# Default filters: the blood sample option, the sample-only category combo, and the
# sample-and-result category combo.
DEFAULT_OPTION_ID = 101676
DEFAULT_COMBO_ID = DEFAULTS.sample_only_combo_id
DEFAULT_COMBO_UID = "vgZPpD2yUly"

_OPTION_COMBO_COLUMNS = ["coc_name", "coc_uid", "option_uid", "option_name"]


def combo_options(
    spark: SparkSession, source: Source, combo_id: int = DEFAULT_COMBO_ID
) -> DataFrame:
    """List a category combo's option combos and their options, preserving duplicate links."""
    tables = open_tables(spark, source)
    joined = _option_combos_with_options(tables).join(
        _option_combos_with_combo_name(tables, combo_id), OPTION_COMBO
    )
    return joined.select("coc_name", "coc_uid", "combo_name", "option_name")


def combos_with_option(
    spark: SparkSession,
    source: Source,
    option_id: int = DEFAULT_OPTION_ID,
    combo_id: int = DEFAULT_COMBO_ID,
) -> DataFrame:
    """List a category combo's option combos that contain an option, preserving duplicate links."""
    tables = open_tables(spark, source)
    matching = _option_combos_with_options(tables).filter(F.col(OPTION) == option_id)
    joined = matching.join(
        _option_combos_with_combo_name(tables, combo_id), OPTION_COMBO
    )
    return joined.select(*_OPTION_COMBO_COLUMNS, "combo_name")


def combo_cross_listing(
    spark: SparkSession,
    source: Source,
    option_id: int = DEFAULT_OPTION_ID,
    combo_id: int = DEFAULT_COMBO_ID,
) -> DataFrame:
    """List all option combos containing an option, once per link of the given category combo.

    The option combos can belong to any category combo. The links contribute only their count and
    the combo name, so they are aggregated instead of cross joined.
    """
    tables = open_tables(spark, source)
    link_summary = F.struct(
        F.max("combo_name").alias("name"), F.count("*").cast("int").alias("links")
    )
    return (
        _option_combos_with_options(tables)
        .filter(F.col(OPTION) == option_id)
        .withColumn(
            "combo",
            _option_combos_with_combo_name(tables, combo_id).agg(link_summary).scalar(),
        )
        .withColumn(
            "combo_name", F.explode(F.array_repeat("combo.name", F.col("combo.links")))
        )
        .select(*_OPTION_COMBO_COLUMNS, "combo_name")
    )


def combo_option_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the option set of each option combo, per category combo."""
    tables = open_tables(spark, source)
    option_sets = build_option_sets(tables, tables.combo_cells)
    return option_sets.join(tables.combos, COMBO).select(
        COMBO,
        OPTION_COMBO,
        join_with_commas(F.col("options")).alias("option_ids"),
        F.size("options").cast("bigint").alias("option_count"),
        F.col("name").alias("combo_name"),
    )


def list_metadata(
    spark: SparkSession,
    source: Source,
    kinds: Sequence[str] | None = None,
    element_uid: str | None = None,
    option_uid: str | None = None,
    combo_uid: str | None = DEFAULT_COMBO_UID,
) -> DataFrame:
    """List the stored elements, options, combos and their links in a single DataFrame.

    ``kinds`` selects a subset of the seven listings. Each uid filters the corresponding listing.
    """
    tables = open_tables(spark, source)

    def select_entities(
        table: DataFrame, id_col: str, uid: str | None, *columns: str
    ) -> DataFrame:
        filtered = table if uid is None else table.filter(F.col("uid") == uid)
        return filtered.select(F.col(id_col).alias("id"), "uid", *columns)

    def explode_categories(table: DataFrame, id_col: str) -> DataFrame:
        return table.select(
            F.col(id_col).alias("id"), F.explode("categories").alias("name")
        )

    listings = {
        "element": select_entities(
            tables.elements, ELEMENT, element_uid, "code", "name"
        ),
        "option": select_entities(tables.options, OPTION, option_uid, "code", "name"),
        "combo": select_entities(tables.combos, COMBO, combo_uid, "name"),
        "combo_category": explode_categories(tables.combos, COMBO),
        "option_category": explode_categories(tables.options, OPTION),
        "combo_cell": tables.combo_cells.select(COMBO, OPTION_COMBO).toDF(
            "id", "linked_id"
        ),
        "cell_option": tables.cell_options.select(OPTION_COMBO, OPTION).toDF(
            "id", "linked_id"
        ),
    }
    selected_kinds = list(listings if kinds is None else kinds)
    if unknown := set(selected_kinds) - set(listings):
        raise ValueError(
            f"unknown kinds {sorted(unknown)}; choose from {', '.join(listings)}"
        )
    combined = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in listings.items()
    )
    return combined.filter(F.col("kind").isin(selected_kinds)).select(
        "kind", "id", "linked_id", "uid", "code", "name"
    )


def _option_combos_with_options(tables: LabTables) -> DataFrame:
    option_combos = tables.cells.select(OPTION_COMBO, "name", "uid").toDF(
        OPTION_COMBO, "coc_name", "coc_uid"
    )
    options = tables.options.select(OPTION, "name", "uid").toDF(
        OPTION, "option_name", "option_uid"
    )
    return tables.cell_options.join(option_combos, OPTION_COMBO).join(options, OPTION)


def _option_combos_with_combo_name(tables: LabTables, combo_id: int) -> DataFrame:
    combo = tables.combos.filter(F.col(COMBO) == combo_id)
    return tables.combo_cells.join(combo, COMBO).select(
        OPTION_COMBO, F.col("name").alias("combo_name")
    )
