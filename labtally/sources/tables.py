"""The input tables shared by all jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException, PySparkTypeError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from labtally.errors import SourceError
from labtally.session import run_concurrently
from labtally.sources.schemas import (
    SCHEMAS,
    STORED_VALUES,
    TEXT,
    resolve_read_schema,
    conform_to_schema,
)
from labtally.sources.storage import Location

Reader = Callable[[str], DataFrame]

_FOOTER_BYTES = 2**15


class _TableDescriptor:
    """Descriptor that exposes a stored table as a :class:`LabTables` attribute."""

    def __init__(self, stored_name: str) -> None:
        self.stored_name = stored_name

    def __get__(self, tables: LabTables | None, owner: type) -> DataFrame:
        return self if tables is None else tables.table(self.stored_name)


class LabTables:
    """The surveillance tables with their declared schemas, each loaded lazily on first use."""

    events = _TableDescriptor("programstageinstance")
    values = _TableDescriptor("trackedentitydatavalue")
    stored_values = _TableDescriptor(STORED_VALUES)
    elements = _TableDescriptor("dataelement")
    options = _TableDescriptor("dataelementcategoryoption")
    cells = _TableDescriptor("categoryoptioncombo")
    cell_options = _TableDescriptor("categoryoptioncombos_categoryoptions")
    combo_cells = _TableDescriptor("categorycombos_optioncombos")
    combos = _TableDescriptor("categorycombo")
    period_types = _TableDescriptor("periodtype")
    periods = _TableDescriptor("reportperiod")
    units = _TableDescriptor("organisationunit")

    def __init__(self, spark: SparkSession, read: Reader) -> None:
        self.spark = spark
        self._read = cache(read)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, verify: bool = True
    ) -> LabTables:
        """Load tables stored as ``<folder>/<table>.parquet``, each a file or a folder.

        Files are read with the declared schemas, so timestamps are read as written, whether or
        not the writer marked them as UTC. With ``verify``, each stored schema is validated
        first. Without it, a missing column is read as nulls.
        """

        def read(name: str) -> DataFrame:
            declared_df = read_parquet_table(spark, folder, name, SCHEMAS[name])
            if not verify or _footer_matches_schema(
                Location(spark, table_path(folder, name)), name
            ):
                return declared_df
            inferred_df = read_parquet_table(spark, folder, name)
            schema = resolve_read_schema(inferred_df.schema, name, zones_matter=False)
            if inferred_df.schema == schema:
                return inferred_df
            return read_parquet_table(spark, folder, name, schema)

        return cls(spark, read)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> LabTables:
        """Load tables named ``<namespace>.<table>`` from any Spark catalog."""
        return cls.from_reader(
            spark, lambda name: read_catalog_table(spark, namespace, name)
        )

    @classmethod
    def from_frames(
        cls, spark: SparkSession, frames: Mapping[str, DataFrame]
    ) -> LabTables:
        """Wrap DataFrames keyed by table name. Only the tables that a job reads are required."""

        def read(name: str) -> DataFrame:
            if name not in frames:
                raise SourceError(f"table {name} was not given")
            return frames[name]

        return cls.from_reader(spark, read)

    @classmethod
    def from_reader(cls, spark: SparkSession, read: Reader) -> LabTables:
        """Load tables by name with ``read`` and validate them against the declared schemas."""
        return cls(spark, lambda name: conform_to_schema(read(name), name))

    def table(self, name: str) -> DataFrame:
        """Return a table by its stored name."""
        df = self._read(name)
        if name == STORED_VALUES and df.schema["value"].dataType == TEXT:
            raise SourceError(f"column {name}.value is string, expected bigint")
        return df

    @property
    def stored_figures(self) -> DataFrame:
        """The stored values, for jobs that do no arithmetic on them. ``value`` may be a string."""
        return self._read(STORED_VALUES)

    def opened(self, *table_attrs: str) -> LabTables:
        """Open the given tables concurrently, since validation is I/O-bound, and return self."""
        run_concurrently(
            self.spark, *(partial(getattr, self, attr) for attr in table_attrs)
        )
        return self

    def replace(self, **frames: DataFrame) -> LabTables:
        """Return a copy with some tables overridden, e.g. ``tables.replace(events=completed)``."""
        overrides = {
            getattr(LabTables, attr).stored_name: df for attr, df in frames.items()
        }
        return LabTables(
            self.spark,
            lambda name: overrides[name] if name in overrides else self._read(name),
        )


Source = str | LabTables


def open_tables(spark: SparkSession, source: Source) -> LabTables:
    """Resolve a job's ``source`` to its tables. Tables in a folder are validated when opened."""
    if isinstance(source, LabTables):
        return source
    return LabTables.from_folder(spark, str(source))


def read_parquet_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table from a folder, using ``schema`` if given and inferring it otherwise."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(table_path(folder, name))
    except AnalysisException as error:
        raise SourceError(f"table {name} cannot be read from {folder}") from error


def _footer_matches_schema(location: Location, name: str) -> bool:
    """Check one Parquet footer against the declared schema, to avoid a schema inference job."""
    try:
        arrow_schema = pq.read_schema(pa.BufferReader(location.read_end(_FOOTER_BYTES)))
        stored_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
        return (
            resolve_read_schema(stored_schema, name, zones_matter=False)
            == SCHEMAS[name]
        )
    except (pa.ArrowException, PySparkTypeError, SourceError):
        return False


def read_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a table from a catalog namespace with its stored schema."""
    try:
        return spark.table(f"{namespace}.{name}")
    except AnalysisException as error:
        raise SourceError(f"table {name} cannot be read from {namespace}") from error


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table within a folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"
