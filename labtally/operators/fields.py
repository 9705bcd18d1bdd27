"""Select fields from the value table and add site and date columns to events."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, MONTH, SITE, UNIT
from labtally.errors import SourceError
from labtally.functions.dates import day_of, month_start
from labtally.functions.text import is_non_empty
from labtally.settings import Fields
from labtally.sources.tables import LabTables

# Far more than any data-entry form has; a larger selection indicates a configuration error.
MAX_FIELDS = 100_000


def is_selected(fields: Fields) -> Column:
    """Build a predicate matching the element table rows selected by ``fields``."""
    if fields.code is not None:
        return F.col("code") == fields.code
    if fields.uid is not None:
        return F.col("uid") == fields.uid
    return F.array_contains("groupuids", fields.group)


def resolve_field_ids(tables: LabTables, *selections: Fields) -> list[list[int]]:
    """Return the sorted element ids for each selection.

    Unlike a join, a filter on literal ids is pushed down to the value table's Parquet scan.
    """
    match_flags = F.array(*map(is_selected, selections))
    matched_rows = (
        tables.elements.filter(F.array_contains(match_flags, True))
        .select(ELEMENT, match_flags)
        .take(MAX_FIELDS + 1)
    )
    if len(matched_rows) > MAX_FIELDS:
        raise SourceError(f"more than {MAX_FIELDS} fields match {selections}")
    return [
        sorted(element_id for element_id, flags in matched_rows if flags[index])
        for index in range(len(selections))
    ]


def resolve_named_field_ids(
    tables: LabTables, selections: Mapping[str, Fields]
) -> dict[str, list[int]]:
    """Return the result of :func:`resolve_field_ids` keyed by selection name."""
    return dict(zip(selections, resolve_field_ids(tables, *selections.values())))


def in_fields(*id_lists: Iterable[int]) -> Column:
    """Build a predicate matching value rows whose field id is in any of the lists."""
    ids = sorted({element_id for id_list in id_lists for element_id in id_list})
    return F.expr(f"{ELEMENT} IN ({_format_id_literals(ids)})") if ids else F.lit(False)


def id_array(ids: Iterable[int]) -> Column:
    """Return the ids as an array literal."""
    return F.expr(f"array({_format_id_literals(ids)})").cast("array<bigint>")


def _format_id_literals(ids: Iterable[int]) -> str:
    return ", ".join(f"{value:d}L" for value in ids)


def filter_non_blank_values(
    values_df: DataFrame, *id_lists: Iterable[int]
) -> DataFrame:
    """Return the non-blank value rows for the given fields."""
    return values_df.filter(in_fields(*id_lists) & is_non_empty("value"))


def with_axis(values_df: DataFrame, axes: Mapping[str, list[int]]) -> DataFrame:
    """Return each non-blank value row once per axis that lists its field, labelled in ``axis``."""
    axis_names = F.array(*(F.when(in_fields(ids), name) for name, ids in axes.items()))
    non_blank_df = filter_non_blank_values(values_df, *axes.values())
    return non_blank_df.withColumn("axis", F.explode(axis_names)).dropna(subset="axis")


def get_distinct_texts(tables: LabTables, fields: Fields, output_col: str) -> DataFrame:
    """Return distinct (event id, non-blank text) pairs, with the text in ``output_col``."""
    texts_df = filter_non_blank_values(
        tables.values, *resolve_field_ids(tables, fields)
    )
    return texts_df.select(EVENT, F.col("value").alias(output_col)).distinct()


def get_texts_by_role(
    values_df: DataFrame, roles: Mapping[str, list[int]]
) -> list[DataFrame]:
    """Return the equivalent of :func:`get_distinct_texts` for each named list of field ids.

    The DataFrames share one upstream aggregation, so a query that joins them scans the
    value table only once.
    """
    id_lists = roles.values()
    role_mask = sum(
        in_fields(ids).cast("int") * (1 << bit) for bit, ids in enumerate(id_lists)
    )
    texts_df = (
        filter_non_blank_values(values_df, *id_lists)
        .groupBy(EVENT, "value")
        .agg(F.bit_or(role_mask).alias("roles"))
    )
    return [
        texts_df.filter(F.bit_get("roles", F.lit(bit)) == 1).select(
            EVENT, F.col("value").alias(role)
        )
        for bit, role in enumerate(roles)
    ]


def placed_events(tables: LabTables) -> DataFrame:
    """Return events with their site as ``sourceid`` and their sample day, month and year."""
    return tables.events.withColumns(
        {
            SITE: F.col(UNIT),
            "day": day_of("executiondate"),
            MONTH: month_start("executiondate"),
            "year": F.year("executiondate"),
        }
    )


def explode_tags(metadata_df: DataFrame) -> DataFrame:
    """Explode elements or options to one row per tag, adding ``attributeid`` and ``value``."""
    return metadata_df.select("*", F.inline("attributevalues"))


def explode_attribute_tags(metadata_df: DataFrame, attribute_id: int) -> DataFrame:
    """Return one row per non-blank tag of the given attribute, with the tag in ``value``."""
    return explode_tags(metadata_df).filter(
        (F.col("attributeid") == attribute_id) & is_non_empty("value")
    )
