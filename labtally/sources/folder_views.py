"""Register a folder's tables as catalog views without copying the data.

Each view queries the files directly. Unlike a table, such a view has its files listed again on
every query, so any session reads the current files and never needs a refresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql.types import ArrayType, DataType, StructType, TimestampType

from labtally.session import run_concurrently
from labtally.sources.catalog import Database
from labtally.sources.schemas import resolve_read_schema
from labtally.sources.storage import Location
from labtally.sources.tables import read_parquet_table, table_path


def attach_tables(database: Database, folder: str, table_names: Sequence[str]) -> None:
    """Create a view for each given table in a folder, using its name and declared schema.

    The views return the same data as a job that reads the folder directly. No view is changed if
    any table is missing, has an incompatible type, or has a name used by an object we do not own.
    """
    database.refuse_foreign(*table_names)
    root = Location(database.spark, folder).in_full()
    queries = run_concurrently(
        database.spark, *(partial(_build_read_sql, root, name) for name in table_names)
    )
    for name, query in zip(table_names, queries):
        database.point(name, query)


def _build_read_sql(folder: Location, name: str) -> str:
    stored_schema = read_parquet_table(folder.spark, folder.uri, name).schema
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    select_list = ", ".join(
        f"{_build_cast_sql(field.name, stored_types[field.name], field.dataType)} AS {field.name}"
        for field in resolve_read_schema(stored_schema, name, zones_matter=False)
    )
    path = table_path(folder.uri, name).replace("`", "``")
    return f"SELECT {select_list} FROM parquet.`{path}`"


def _build_cast_sql(expr: str, from_type: DataType, to_type: DataType) -> str:
    """Build a SQL cast that matches struct fields by name and ignores the session time zone."""
    if from_type == to_type:
        return expr
    if isinstance(to_type, ArrayType):
        element_cast = _build_cast_sql(
            "entry", from_type.elementType, to_type.elementType
        )
        return f"transform({expr}, entry -> {element_cast})"
    if isinstance(to_type, StructType):
        field_casts = ", ".join(
            _build_cast_sql(f"{expr}.{name}", from_type[name].dataType, field.dataType)
            + f" AS {name}"
            for name, field in zip(to_type.names, to_type)
        )
        return f"if({expr} IS NULL, NULL, struct({field_casts}))"
    if from_type == TimestampType():
        return f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01')"
    if to_type == TimestampType():
        return f"CAST(CAST({expr} AS STRING) || 'Z' AS TIMESTAMP_LTZ)"
    return f"CAST({expr} AS {to_type.simpleString()})"
