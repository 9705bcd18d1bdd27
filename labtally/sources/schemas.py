"""Declared schemas for the twelve tables, and schema validation for stored data."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from labtally.errors import SourceError


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ID = LongType()
TEXT = StringType()
_BOOLEAN = BooleanType()
_TIMESTAMP_NTZ = TimestampNTZType()
_TEXT_ARRAY = ArrayType(TEXT)
_TAG_ARRAY = ArrayType(struct_of(attributeid=ID, value=TEXT))

STORED_VALUES = "datavalue"

SCHEMAS: dict[str, StructType] = {
    "programstageinstance": struct_of(
        programstageinstanceid=ID,
        executiondate=_TIMESTAMP_NTZ,
        organisationunitid=ID,
        programinstanceid=ID,
        status=TEXT,
        deleted=_BOOLEAN,
        created=_TIMESTAMP_NTZ,
    ),
    "trackedentitydatavalue": struct_of(
        programstageinstanceid=ID,
        dataelementid=ID,
        value=TEXT,
        lastupdated=_TIMESTAMP_NTZ,
    ),
    STORED_VALUES: struct_of(
        dataelementid=ID,
        periodid=ID,
        sourceid=ID,
        categoryoptioncomboid=ID,
        attributeoptioncomboid=ID,
        value=LongType(),
        storedby=TEXT,
        created=TimestampType(),
        lastupdated=TimestampType(),
        comment=TEXT,
        followup=_BOOLEAN,
        deleted=_BOOLEAN,
    ),
    "dataelement": struct_of(
        dataelementid=ID,
        uid=TEXT,
        code=TEXT,
        name=TEXT,
        categorycomboid=ID,
        valuetype=TEXT,
        groupuids=_TEXT_ARRAY,
        attributevalues=_TAG_ARRAY,
    ),
    "dataelementcategoryoption": struct_of(
        categoryoptionid=ID,
        uid=TEXT,
        code=TEXT,
        name=TEXT,
        categories=_TEXT_ARRAY,
        attributevalues=_TAG_ARRAY,
    ),
    "categoryoptioncombo": struct_of(categoryoptioncomboid=ID, uid=TEXT, name=TEXT),
    "categoryoptioncombos_categoryoptions": struct_of(
        categoryoptioncomboid=ID, categoryoptionid=ID
    ),
    "categorycombos_optioncombos": struct_of(
        categorycomboid=ID, categoryoptioncomboid=ID
    ),
    "categorycombo": struct_of(
        categorycomboid=ID, uid=TEXT, name=TEXT, categories=_TEXT_ARRAY
    ),
    "periodtype": struct_of(periodtypeid=ID, name=TEXT),
    "reportperiod": struct_of(
        periodid=ID, periodtypeid=ID, startdate=DateType(), enddate=DateType()
    ),
    "organisationunit": struct_of(organisationunitid=ID, parentid=ID, name=TEXT),
}


def resolve_read_schema(
    stored_schema: StructType,
    table: str,
    zones_matter: bool = True,
    optional: Collection[str] = (),
) -> StructType:
    """Return the read schema for a stored table, or raise :class:`SourceError` if incompatible.

    Narrower integer types and extra columns are allowed. A missing column is an error unless it is
    ``optional``, in which case it is omitted. Ambiguous conversions, such as between timestamps
    with and without a time zone, are also errors. A string ``datavalue.value`` stays a string.
    """
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    read_types = {}
    for field in SCHEMAS[table]:
        stored_type = stored_types.get(field.name)
        tz_mismatch = {stored_type, field.dataType} == {TimestampType(), _TIMESTAMP_NTZ}
        if stored_type is None:
            if field.name not in optional:
                raise SourceError(f"table {table} has no column {field.name}")
        elif (table, field.name, stored_type) == (STORED_VALUES, "value", TEXT):
            read_types[field.name] = TEXT
        elif _is_compatible_type(stored_type, field.dataType) or (
            tz_mismatch and not zones_matter
        ):
            read_types[field.name] = field.dataType
        else:
            raise SourceError(
                f"column {table}.{field.name} is {stored_type.simpleString()},"
                f" expected {field.dataType.simpleString()}"
            )
    return struct_of(**read_types)


def conform_to_schema(
    df: DataFrame, table: str, optional: Collection[str] = ()
) -> DataFrame:
    """Validate a table's schema, then select and cast its declared columns."""
    return df.to(resolve_read_schema(df.schema, table, optional=optional))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return all(
            field.name in actual.names
            and _is_compatible_type(actual[field.name].dataType, field.dataType)
            for field in expected
        )
    return actual == expected or (expected == ID and isinstance(actual, IntegralType))
