"""Table-level quality checks: schema validation, referential integrity and ambiguous metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    ATTRIBUTE_COMBO,
    OPTION_COMBO,
    COMBO,
    ELEMENT,
    EVENT,
    OPTION,
    PERIOD,
    PERIOD_TYPE,
    SITE,
    STORED_KEY,
    UNIT,
)
from labtally.functions.text import join_with_commas, is_non_empty
from labtally.operators.cells import build_option_sets
from labtally.operators.lookups import union_all
from labtally.sources.schemas import SCHEMAS, TEXT
from labtally.sources.tables import Source, open_tables

# Foreign key columns by table.
_FOREIGN_KEYS = {
    "trackedentitydatavalue": [EVENT, ELEMENT],
    "programstageinstance": [UNIT],
    "datavalue": STORED_KEY,
    "dataelement": [COMBO],
    "categoryoptioncombos_categoryoptions": [OPTION_COMBO, OPTION],
    "categorycombos_optioncombos": [COMBO, OPTION_COMBO],
    "reportperiod": [PERIOD_TYPE],
    "organisationunit": ["parentid"],
}

# Parent table of each foreign key. The referenced key is the parent's first column.
_REFERENCED_TABLES = {
    EVENT: "programstageinstance",
    ELEMENT: "dataelement",
    UNIT: "organisationunit",
    SITE: "organisationunit",
    "parentid": "organisationunit",
    PERIOD: "reportperiod",
    PERIOD_TYPE: "periodtype",
    OPTION_COMBO: "categoryoptioncombo",
    ATTRIBUTE_COMBO: "categoryoptioncombo",
    COMBO: "categorycombo",
    OPTION: "dataelementcategoryoption",
}


def load_source_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Validate all tables against their declared schemas and count rows, nulls and empty strings.

    Run this before any other job. A missing table or column, or an incompatible type,
    raises a :class:`~labtally.errors.SourceError` that names it.
    """
    tables = open_tables(spark, source)
    return union_all(_profile_columns(tables.table(name), name) for name in SCHEMAS)


def _profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    profile_sql = ", ".join(
        f"named_struct('column_name', '{column.name}', 'row_count', count(*),"
        f" 'null_count', count(*) - count({column.name}), 'empty_count', "
        + (f"count_if({column.name} = ''))" if column.dataType == TEXT else "0L)")
        for column in SCHEMAS[table_name]
    )
    profiles = df.selectExpr(f"array({profile_sql}) AS profiles")
    return profiles.select(F.lit(table_name).alias("table_name"), F.inline("profiles"))


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count orphaned rows per foreign key, which inner joins would silently drop.

    Rows are aggregated by id before the join, so each distinct id is looked up once.
    """
    tables = open_tables(spark, source)
    checks = [
        (table, column)
        for table, columns in _FOREIGN_KEYS.items()
        for column in columns
    ]
    parent_tables = sorted(set(_REFERENCED_TABLES.values()))

    def lookup_by_check(entries: list) -> Column:
        return F.get(F.lit(entries), F.col("check"))

    references = union_all(
        tables.table(table)
        .select(F.posexplode(F.array(*columns)).alias("check", "id"))
        .withColumn("check", F.col("check") + checks.index((table, columns[0])))
        for table, columns in _FOREIGN_KEYS.items()
    )
    # Add a null id per check so that empty tables still appear in the output.
    placeholders = spark.range(len(checks)).select(
        F.col("id").cast("int").alias("check")
    )
    parent_keys = union_all(
        tables.table(parent_table).select(
            F.lit(i).alias("owner"),
            F.col(SCHEMAS[parent_table].names[0]).alias("id"),
            F.lit(True).alias("is_known"),
        )
        for i, parent_table in enumerate(parent_tables)
    )
    is_dangling = F.col("is_known").isNull()
    return (
        union_all([references, placeholders])
        .groupBy("check", "id")
        .agg(F.count("id").alias("rows"))
        .withColumn(
            "owner",
            lookup_by_check(
                [
                    parent_tables.index(_REFERENCED_TABLES[column])
                    for _, column in checks
                ]
            ),
        )
        .join(parent_keys, ["owner", "id"], "left")
        .groupBy("check")
        .agg(
            lookup_by_check([table for table, _ in checks]).alias("table_name"),
            lookup_by_check([column for _, column in checks]).alias("column_name"),
            F.sum("rows").alias("checked_rows"),
            F.sum(F.when(is_dangling, F.col("rows")).otherwise(0)).alias(
                "dangling_rows"
            ),
            F.count(F.when(is_dangling, F.col("id"))).alias("dangling_ids"),
            F.min(F.when(is_dangling, F.col("id"))).alias("smallest_id"),
        )
        .drop("check")
    )


def ambiguous_metadata(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate codes and duplicate option sets within a combo; both cause double counting."""
    tables = open_tables(spark, source)
    option_set_key = F.concat_ws(
        ":", F.col(COMBO).cast("string"), join_with_commas(F.col("options"))
    )
    metadata_by_kind = {
        "element_code": tables.elements.select("code", ELEMENT),
        "option_code": tables.options.select("code", OPTION),
        "cell_options": build_option_sets(tables, tables.combo_cells).select(
            option_set_key, OPTION_COMBO
        ),
    }
    metadata = union_all(
        df.toDF("shared", "id").withColumn("kind", F.lit(kind))
        for kind, df in metadata_by_kind.items()
    )
    return (
        metadata.filter(is_non_empty("shared"))
        .groupBy("kind", "shared")
        .agg(
            join_with_commas(F.sort_array(F.collect_set("id"))).alias("ids"),
            F.count("*").alias("members"),
        )
        .filter(F.col("members") > 1)
    )
