"""The target of publishing: a period table and a value table that change together.

Plain Parquet has no transactions, and overwriting a table that is being read loses it. So
every write goes to a new folder, and a small numbered record, written last, says which
folders make up the tables::

    <target>/data/periods-<id>/      the whole period table
    <target>/data/values-<id>/       all rows of the periods that one run touched, by period
    <target>/versions/00000001.json

Readers follow the highest record. A run that stops early leaves only folders that no record
names, so it needs no clean-up. One writer at a time is assumed; a writer that finds itself
overtaken is refused.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtally.columns import PERIOD
from labtally.errors import PublishRefused, SourceError
from labtally.session import small_tasks
from labtally.sources.schemas import SCHEMAS, STORED_VALUES
from labtally.sources.storage import Location, unique_name
from labtally.sources.tables import LabTables


@dataclass(frozen=True)
class ValueFolder:
    """A folder that holds all value rows of some periods, or of every period if None."""

    path: str
    period_ids: list[int] | None


@dataclass(frozen=True)
class Version:
    """Both tables as of one commit. Number 0 stands for the seed, before any commit.

    ``reports`` names all that have been published so far, and ``run_time`` is that of this commit.
    """

    number: int
    periods: DataFrame
    values: DataFrame
    value_folders: tuple[ValueFolder, ...] = ()
    reports: frozenset[str] = frozenset()
    run_time: datetime | None = None

    @property
    def is_seed(self) -> bool:
        return self.number == 0


class Store(ABC):
    """A publishing target. Until its first commit it shows the tables of ``seed``.

    ``target`` is the name by which jobs know it. A rehearsal can pass ``between_writes``, which is
    called when a commit has written its periods but not yet its values.
    """

    def __init__(
        self,
        target: str,
        seed: LabTables | None,
        between_writes: Callable[[], None] | None,
    ) -> None:
        self.target = target
        self._seed = seed
        self._between_writes = between_writes

    def current(self) -> Version:
        """The latest complete version."""
        if record := self._latest_record():
            return self._open(record)
        if self._seed is None:
            raise SourceError(f"nothing has been published to {self.target}")
        return Version(0, self._seed.periods, self._seed.stored_figures)

    def start(self) -> Version:
        """Commit the seed as it is, unless there is a commit, so that readers find the tables."""
        base = self.current()
        return (
            self.commit(base, base.periods, repartition_by_period(base.values))
            if base.is_seed
            else base
        )

    def overlay(self, tables: LabTables) -> LabTables:
        """The tables with this store's current periods and values, for jobs that read those."""
        version = self.current()
        return tables.replace(periods=version.periods, stored_values=version.values)

    def commit(
        self,
        base: Version,
        periods: DataFrame,
        values: DataFrame,
        period_ids: list[int] | None = None,
        reports: Iterable[str] = (),
        run_time: datetime | None = None,
    ) -> Version:
        """Write the version that follows ``base``, and note which ``reports`` it publishes.

        ``values`` replaces the rows of ``period_ids``, or all rows if none are named. The
        first commit copies the seed's other rows; later ones leave them where they are. Pass
        the rows through :func:`by_period` first.
        """
        values = values.select(*base.values.columns)
        if base.is_seed and period_ids is not None:
            untouched = base.values.filter(~F.col(PERIOD).isin(period_ids))
            values, period_ids = (
                values.unionByName(repartition_by_period(untouched)),
                None,
            )
        periods_path = self._write(periods.hint("rebalance"), "periods")
        if self._between_writes is not None:
            self._between_writes()
        with small_tasks(values.sparkSession):
            newest = ValueFolder(self._write(values, "values", PERIOD), period_ids)
        record = {
            "number": base.number + 1,
            "periods": periods_path,
            "values": [
                asdict(folder)
                for folder, _ in _iter_visible_folders([newest, *base.value_folders])
            ],
            "value_schema": ", ".join(f"{name} {kind}" for name, kind in values.dtypes),
            "reports": sorted(base.reports.union(reports)),
            "run_time": run_time and run_time.isoformat(),
        }
        if not self._show(record):
            raise PublishRefused(f"another run has published to {self.target}")
        return self._open(record)

    @abstractmethod
    def _write(self, rows: DataFrame, label: str, split_by: str | None = None) -> str:
        """Write rows that no reader sees yet, and return the path by which records name them."""

    @abstractmethod
    def _read(self, path: str, schema: StructType | str) -> DataFrame:
        """Open what :meth:`_write` wrote."""

    @abstractmethod
    def _latest_record(self) -> dict | None:
        """The record of the version that readers see, if there is one."""

    @abstractmethod
    def _show(self, record: dict) -> bool:
        """Make a version the one that readers see, unless another has taken its number."""

    def _paths_in_use(self) -> set[str]:
        if record := self._latest_record():
            return {record["periods"], *(folder["path"] for folder in record["values"])}
        return set()

    def _open(self, record: dict) -> Version:
        visible = get_visible_parts(record)
        parts = [
            self._read(folder.path, record["value_schema"]).filter(
                ~F.col(PERIOD).isin(replaced)
            )
            for folder, replaced in visible
        ]
        run_time = record.get("run_time")
        return Version(
            record["number"],
            self._read(record["periods"], SCHEMAS["reportperiod"]),
            reduce(DataFrame.unionByName, parts).select(SCHEMAS[STORED_VALUES].names),
            tuple(folder for folder, _ in visible),
            frozenset(record.get("reports", ())),
            run_time and datetime.fromisoformat(run_time),
        )


class ValueStore(Store):
    """A target in a folder."""

    def __init__(
        self,
        location: Location,
        seed: LabTables | None = None,
        between_writes: Callable[[], None] | None = None,
    ) -> None:
        super().__init__(location.uri, seed, between_writes)
        self.location = location
        self._records = location / "versions"
        # A folder never changes, so it need be listed only once.
        self._listed = lru_cache(
            lambda path, schema: (location / path).read_table(schema)
        )

    def unused_folders(self) -> list[str]:
        """The data folders that the current version does not need.

        Nothing is ever removed here. An operator may remove these once no run is under way and
        no reader still has an older version open.
        """
        used = self._paths_in_use()
        data = self.location / "data"
        return [
            (data / name).uri for name in data.names() if f"data/{name}" not in used
        ]

    def _write(self, rows: DataFrame, label: str, split_by: str | None = None) -> str:
        path = f"data/{unique_name(label)}"
        (self.location / path).write(rows, split_by)
        return path

    def _read(self, path: str, schema: StructType | str) -> DataFrame:
        return self._listed(path, schema)

    def _latest_record(self) -> dict | None:
        names = [name for name in self._records.names() if name.endswith(".json")]
        return json.loads((self._records / names[-1]).read_text()) if names else None

    def _show(self, record: dict) -> bool:
        try:
            self._records.create_file(
                f"{record['number']:08d}.json", json.dumps(record)
            )
        except FileExistsError:
            return False
        return True


def get_visible_parts(record: dict) -> list[tuple[ValueFolder, list[int]]]:
    """The parts of a version's values, each with the periods that later runs have rewritten."""
    return list(
        _iter_visible_folders([ValueFolder(**folder) for folder in record["values"]])
    )


def repartition_by_period(values: DataFrame) -> DataFrame:
    """Bring the rows of a period together, as far as one task should write them."""
    return values.hint("rebalance", PERIOD)


def _iter_visible_folders(
    newest_first: list[ValueFolder],
) -> Iterator[tuple[ValueFolder, list[int]]]:
    """The folders that still hold current rows, each with the periods rewritten since."""
    replaced: set[int] = set()
    for folder in newest_first:
        if folder.period_ids is None:
            yield folder, sorted(replaced)
            return
        if not replaced.issuperset(folder.period_ids):
            yield folder, sorted(replaced.intersection(folder.period_ids))
        replaced.update(folder.period_ids)
