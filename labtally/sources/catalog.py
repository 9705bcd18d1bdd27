"""Stable catalog names that any Spark session can query while the underlying data changes.

A session caches the file listing of each table it reads, so overwriting a table causes failures or
stale reads in other sessions. Views, however, are resolved on every query. Data is therefore written
to immutable, uniquely named tables and exposed through views that are repointed on each update.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from labtally.errors import PublishRefused
from labtally.functions.text import sql_literal
from labtally.session import small_tasks
from labtally.sources.storage import Location, get_shared_folder, unique_name, writing

# The comment that marks a view as owned by this package and safe to alter.
_OWNERSHIP_MARKER = "Maintained by labtally"
_UNIQUE_NAME_PATTERN = re.compile(r"(\w+)_[0-9a-f]{32}")


class Database:
    """A database in the session catalog, created lazily on first write."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = validate_identifier(name, "database")

    @classmethod
    def named_or_new(
        cls, spark: SparkSession, name: str | None, prefix: str
    ) -> Database:
        """Return the named database, or create one in the shared folder if ``name`` is None."""
        database = cls(spark, name or _unique_identifier(prefix))
        if name is None:
            folder = get_shared_folder(spark) / database.name
            spark.sql(
                f"CREATE DATABASE `{database.name}` LOCATION {sql_literal(folder.uri)}"
            )
        return database

    def __truediv__(self, name: str) -> str:
        """Return the quoted, fully qualified name of a table, view or function."""
        return f"`{self.name}`.`{name}`"

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self / name)

    def refuse_foreign(self, *names: str) -> None:
        """Raise :class:`PublishRefused` if any name is a table or view not owned by this package."""
        for name in names:
            if (
                self.has(name)
                and self.spark.catalog.getTable(self / name).description
                != _OWNERSHIP_MARKER
            ):
                raise PublishRefused(
                    f"{self.name}.{name} exists, and was not made by this package"
                )

    def write(self, df: DataFrame, prefix: str, split_by: str | None = None) -> str:
        """Write a new table, not yet referenced by any view, and return its unique name."""
        self._create()
        name = _unique_identifier(prefix)
        with writing(df, split_by) as writer:
            writer.format("parquet").saveAsTable(self / name)
        return name

    def register(
        self, name: str, location: Location, schema: str, split_by: str | None
    ) -> None:
        """Register fully written Parquet files as an external table. Dropping it keeps the files."""
        self._create()
        partition_clause = "" if split_by is None else f"PARTITIONED BY ({split_by})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self / name} ({schema})"
            f" USING parquet {partition_clause} LOCATION {sql_literal(location.in_full().uri)}"
        )
        if split_by is not None:
            self.spark.catalog.recoverPartitions(self / name)

    def point(self, view: str, query: str) -> None:
        """Create a view for the query, or atomically update the view if it already exists."""
        self.refuse_foreign(view)
        if self.has(view):
            # Replacing a view would drop it first, whereas ALTER VIEW is a single catalog operation.
            self.spark.sql(f"ALTER VIEW {self / view} AS {query}")
        else:
            self._create()
            self.spark.sql(
                f"CREATE VIEW {self / view} COMMENT '{_OWNERSHIP_MARKER}' AS {query}"
            )

    def store(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a new table and point view ``name`` at it. ``df`` may read from that view."""
        self.refuse_foreign(name)
        self.point(name, f"SELECT * FROM {self / self.write(df, name)}")

    def written(self, *prefixes: str) -> list[str]:
        """Return the sorted names of the tables created by :meth:`write` with the given prefixes."""
        if not self.spark.catalog.databaseExists(self.name):
            return []
        table_rows = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        matches = (
            _UNIQUE_NAME_PATTERN.fullmatch(row["tableName"]) for row in table_rows
        )
        return sorted(match[0] for match in matches if match and match[1] in prefixes)

    def _create(self) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}`")


class IsolatedSession:
    """A separate session on a database. It inherits config, but no temporary views or functions."""

    def __init__(self, database: Database) -> None:
        self._database = database
        self._session = database.spark.newSession()
        for key, value in database.spark.conf.getAll.items():
            if database.spark.conf.isModifiable(key):
                self._session.conf.set(key, value)

    def sql(self, query: str) -> DataFrame:
        self._session.catalog.setCurrentDatabase(self._database.name)
        return self._session.sql(query)

    def read(self, query: str) -> DataFrame:
        """Run a query in this session and return the materialized result in the original session."""
        folder = get_shared_folder(self._database.spark).new_scratch_folder("seen")
        with small_tasks(self._session):
            return (folder / "rows").write_table(self.sql(query))


def validate_identifier(name: str, object_type: str) -> str:
    """Validate that a database or function name is safe for any catalog or query, and return it."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"{name!r} is no {object_type} name: use letters, digits and underscores"
        )
    return name


def _unique_identifier(prefix: str) -> str:
    return unique_name(prefix).replace("-", "_")
