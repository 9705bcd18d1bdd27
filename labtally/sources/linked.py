"""Read a database that stores groups, tags and categories in link tables.

The jobs expect these as array columns on the element, option and combo tables. The live database
normalizes them into separate tables, and names its period table ``period``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import COMBO, ELEMENT, OPTION, PATIENT
from labtally.sources.schemas import conform_to_schema
from labtally.sources.tables import LabTables, Reader

# Columns that neither the count reports nor a full publish need. If the database lacks one, it is
# omitted, so a job that does need it fails at analysis time with an error naming the column.
_OPTIONAL_COLUMNS = {
    "programstageinstance": (PATIENT, "status", "deleted", "created"),
    "trackedentitydatavalue": ("lastupdated",),
    "dataelement": ("valuetype",),
}


def load_linked_tables(
    spark: SparkSession, read: Reader, category_names: Mapping[int, str] | None = None
) -> LabTables:
    """Load tables by name with ``read`` and denormalize the link tables into the jobs' schemas.

    Categories are named from ``category_names``, falling back to the id as a string.
    """
    names_by_id = {
        str(category_id): name for category_id, name in (category_names or {}).items()
    }

    def with_groups(elements: DataFrame) -> DataFrame:
        members = read("dataelementgroupmembers").join(
            read("dataelementgroup"), "dataelementgroupid"
        )
        return _with_link_array(elements, members, ELEMENT, "groupuids", F.col("uid"))

    def with_tags(df: DataFrame, link_table: str, join_key: str) -> DataFrame:
        attributes = read("attribute").select(
            "attributeid", F.col("attributeid").alias("existing")
        )
        tags = read(link_table).join(read("attributevalue"), "attributevalueid")
        tag = F.struct(F.col("existing").alias("attributeid"), "value")
        return _with_link_array(
            df,
            tags.join(attributes, "attributeid", "left"),
            join_key,
            "attributevalues",
            tag,
        )

    def with_categories(df: DataFrame, link_table: str, join_key: str) -> DataFrame:
        links = read(link_table).withColumn(
            "category", F.col("categoryid").cast("string")
        )
        links = links.replace(names_by_id, subset=["category"])
        return _with_link_array(df, links, join_key, "categories", F.col("category"))

    def read_denormalized(name: str) -> DataFrame:
        df = read("period" if name == "reportperiod" else name)
        if name == "dataelement":
            return with_tags(with_groups(df), "dataelementattributevalues", ELEMENT)
        if name == "dataelementcategoryoption":
            df = with_tags(df, "dataelementcategoryoptionattributevalues", OPTION)
            return with_categories(df, "categories_categoryoptions", OPTION)
        if name == "categorycombo":
            return with_categories(df, "categorycombos_categories", COMBO)
        return df

    return LabTables(
        spark,
        lambda name: conform_to_schema(
            read_denormalized(name), name, _OPTIONAL_COLUMNS.get(name, ())
        ),
    )


def _with_link_array(
    df: DataFrame, links: DataFrame, join_key: str, output_col: str, item_expr: Column
) -> DataFrame:
    arrays = links.groupBy(join_key).agg(
        F.sort_array(F.collect_list(item_expr)).alias(output_col)
    )
    return df.drop(output_col).join(arrays, join_key, "left")
