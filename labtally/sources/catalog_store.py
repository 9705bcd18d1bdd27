"""A publishing target that SQL users can query through the ``period`` and ``datavalue`` views.

The catalog updates one object at a time, but a run must appear in both views atomically. Both are
therefore fixed views over a third, which unions the current periods, values and run record::

    <database>.period, <database>.datavalue     public views; their definitions never change
    <database>.published_run                    the number, time and reports of the published run
    <database>.published_rows                   repointed once per commit
    <database>.periods_<id>, values_<id>        immutable tables, each written by one run

The optimiser prunes the union branches that a query does not need, and a filter on ``periodid``
still benefits from partition pruning.

A :class:`CatalogStore` keeps all its state in the catalog, so the next run starts from exactly what
the views expose. An :class:`AttachedFolder` keeps its state in a folder, which outlives the catalog.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labtally.columns import PERIOD
from labtally.errors import PublishRefused, SourceError
from labtally.functions.text import sql_literal
from labtally.sources.catalog import Database
from labtally.sources.schemas import SCHEMAS, STORED_VALUES
from labtally.sources.storage import Location, resolve_output_folder
from labtally.sources.tables import LabTables
from labtally.sources.value_store import Store, ValueStore, get_visible_parts

# A target with this prefix refers to a database instead of a folder.
CATALOG_PREFIX = "catalog:"

_PUBLISHED_VIEW = "published_rows"
_VIEW_COLUMNS = {
    "period": SCHEMAS["reportperiod"].names,
    "datavalue": SCHEMAS[STORED_VALUES].names,
    "published_run": ["record"],
}
_RUN_SCHEMA = "number BIGINT, run_time TIMESTAMP, reports ARRAY<STRING>"
_RUN_EXPR = f"inline(array(from_json(record, '{_RUN_SCHEMA}')))"


class _PublishedViews:
    """Manages a database's published views, backed by ``folder`` or by the database's own tables."""

    def __init__(self, database: Database, folder: str | None = None) -> None:
        database.refuse_foreign(_PUBLISHED_VIEW, *_VIEW_COLUMNS)
        self._database, self._folder = database, folder

    def record(self) -> dict | None:
        """Return the published run record, if any. Raise if it belongs to another target."""
        published = _read_published_record(self._database)
        if published and published.get("folder") != self._folder:
            other_target = published.get("folder") or "figures of its own"
            raise PublishRefused(
                f"database {self._database.name} already shows {other_target}"
            )
        return published

    def show(self, record: dict, is_first: bool) -> None:
        """Atomically switch all views to the given run."""
        union_sql = self._stack(record | {"folder": self._folder})
        if is_first:
            # Create the views empty so that the first run is also published atomically.
            self._database.point(
                _PUBLISHED_VIEW, f"SELECT * FROM ({union_sql}) WHERE false"
            )
            for name, columns in _VIEW_COLUMNS.items():
                select_list = _RUN_EXPR if columns == ["record"] else ", ".join(columns)
                source_sql = f"{self._database / _PUBLISHED_VIEW} WHERE kind = '{name}'"
                self._database.point(name, f"SELECT {select_list} FROM {source_sql}")
        self._database.point(_PUBLISHED_VIEW, union_sql)

    def _stack(self, record: dict) -> str:
        queries = [
            _select_kind_sql(
                "published_run", f"(SELECT {sql_literal(json.dumps(record))} AS record)"
            ),
            _select_kind_sql("period", self._database / _table_name(record["periods"])),
        ]
        for folder, replaced_ids in get_visible_parts(record):
            where_clause = (
                f" WHERE {PERIOD} NOT IN ({', '.join(map(str, replaced_ids))})"
                if replaced_ids
                else ""
            )
            queries.append(
                _select_kind_sql(
                    "datavalue",
                    self._database / _table_name(folder.path) + where_clause,
                )
            )
        return "\nUNION ALL ".join(queries)


class CatalogStore(Store):
    """A store in a catalog database. Rejects name conflicts with tables this package does not own."""

    def __init__(
        self,
        database: Database,
        seed: LabTables | None = None,
        between_writes: Callable[[], None] | None = None,
    ) -> None:
        super().__init__(CATALOG_PREFIX + database.name, seed, between_writes)
        self.database = database
        self._names = _PublishedViews(database)

    def unused_tables(self) -> list[str]:
        """Return the data tables that the current version does not reference.

        Tables are never dropped automatically. They are safe to drop once no run is in progress
        and all queries that started before the last commit have finished.
        """
        used_tables = self._paths_in_use()
        return [
            name
            for name in self.database.written("periods", "values")
            if name not in used_tables
        ]

    def _write(self, rows: DataFrame, label: str, split_by: str | None = None) -> str:
        return self.database.write(rows, label, split_by)

    def _read(self, path: str, schema: StructType | str) -> DataFrame:
        return self.database.spark.table(self.database / path)

    def _latest_record(self) -> dict | None:
        return self._names.record()

    def _show(self, record: dict) -> bool:
        published = self._latest_record()
        if record["number"] != (published["number"] if published else 0) + 1:
            return False
        self._names.show(record, is_first=published is None)
        return True


class AttachedFolder(ValueStore):
    """A folder-backed store whose files are exposed through catalog views without being copied.

    A run is committed to the folder before the views are updated. If it fails in between, the views
    keep serving the complete previous run until the next commit or :meth:`follow`. A database that
    already exposes another target is rejected.
    """

    def __init__(
        self,
        location: Location,
        database: Database,
        seed: LabTables | None = None,
        between_writes: Callable[[], None] | None = None,
    ) -> None:
        super().__init__(location.in_full(), seed, between_writes)
        self.target = CATALOG_PREFIX + database.name
        self.database, self._names = database, _PublishedViews(
            database, self.location.uri
        )
        self._names.record()

    def follow(self) -> None:
        """Sync the views to the folder's latest commit without modifying the folder."""
        latest = self._latest_record()
        published = self._names.record()
        if latest is None:
            raise SourceError(f"nothing has been published to {self.location.uri}")
        for path, schema, split_by in _get_table_specs(latest) - (
            _get_table_specs(published) if published else set()
        ):
            self.database.register(
                _table_name(path), self.location / path, schema, split_by
            )
        self._names.show(latest, is_first=published is None)

    def _show(self, record: dict) -> bool:
        is_committed = super()._show(record)
        if is_committed:
            self.follow()
        return is_committed


def open_store(
    spark: SparkSession,
    target: str | None,
    seed: LabTables | None = None,
    between_writes: Callable[[], None] | None = None,
) -> Store:
    """Open the store at ``target``: ``catalog:<database>``, a folder, or None for a new folder.

    A database with an attached folder resolves to that folder's store.
    """
    if not str(target).startswith(CATALOG_PREFIX):
        return ValueStore(
            resolve_output_folder(spark, target, "published"), seed, between_writes
        )
    database = Database(spark, target.removeprefix(CATALOG_PREFIX))
    database.refuse_foreign(_PUBLISHED_VIEW)
    if folder := (_read_published_record(database) or {}).get("folder"):
        return AttachedFolder(Location(spark, folder), database, seed, between_writes)
    return CatalogStore(database, seed, between_writes)


def _read_published_record(database: Database) -> dict | None:
    if not database.has(_PUBLISHED_VIEW):
        return None
    published_df = database.spark.table(database / _PUBLISHED_VIEW)
    run_row = published_df.filter("kind = 'published_run'").select("record").first()
    return run_row and json.loads(run_row["record"])


def _get_table_specs(record: dict) -> set[tuple[str, str, str | None]]:
    """Return the path, schema and partition column of each table in a version."""
    value_specs = {
        (folder["path"], record["value_schema"], PERIOD) for folder in record["values"]
    }
    return {(record["periods"], SCHEMAS["reportperiod"].toDDL(), None), *value_specs}


def _table_name(path: str) -> str:
    return path.rpartition("/")[2].replace("-", "_")


def _select_kind_sql(kind: str, rows: str) -> str:
    """Build the union branch for one row kind, filling the other kinds' columns with nulls."""
    columns = dict.fromkeys(name for names in _VIEW_COLUMNS.values() for name in names)
    select_list = ", ".join(
        name if name in _VIEW_COLUMNS[kind] else f"NULL AS {name}" for name in columns
    )
    return f"SELECT '{kind}' AS kind, {select_list} FROM {rows}"
