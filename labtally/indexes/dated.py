"""Base class for snapshot indexes, which cover the value rows written before a cutoff time."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from datetime import datetime
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.errors import SourceError
from labtally.functions.dates import timestamp_ntz_literal
from labtally.sources.storage import Location, scratch_scope
from labtally.sources.tables import LabTables

# Filtering on this expression prunes whole files without opening them.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


class DatedIndex(ABC):
    """An immutable index of the value rows whose ``lastupdated`` is null or before ``as_of``.

    Readers load newer rows from the source, skipping unchanged files that the snapshot fully
    covers. The index stays valid as long as the source is append-only and new rows are not
    backdated. Build it from the same, unfiltered source it will be used with. Rebuild it when many
    newer rows have accumulated, or when indexed rows have been updated or deleted.
    """

    def __init__(self, folder: Location) -> None:
        if not (folder / self._record_name()).exists():
            raise SourceError(f"{folder.uri} holds no finished {type(self).__name__}")
        self.folder = folder
        self.record: dict = json.loads((folder / self._record_name()).read_text())
        self.as_of = datetime.fromisoformat(self.record["as_of"])

    @classmethod
    def build(
        cls, tables: LabTables, folder: Location, as_of: datetime, **options: int
    ) -> Self:
        """Build an index as of a local timestamp. It cannot be opened until fully written."""
        snapshot_values = tables.values.filter(
            F.col("lastupdated").isNull() | ~_is_updated_since(as_of)
        )
        with scratch_scope():
            manifest = cls._write(
                tables.replace(values=snapshot_values), folder, **options
            )
        manifest |= {
            "as_of": as_of.isoformat(),
            "covered_files": _covered_file_hashes(tables.values, as_of),
        }
        folder.create_file(cls._record_name(), json.dumps(manifest))
        return cls(folder)

    def later_values(
        self, tables: LabTables, since: datetime | None = None
    ) -> DataFrame:
        """Return source values updated at or after the local time ``since`` (default ``as_of``)."""
        values, since = tables.values, since or self.as_of
        covered_hashes = ", ".join(map(str, self.record["covered_files"]))
        can_skip_files = since.replace(tzinfo=None) >= self.as_of.replace(tzinfo=None)
        if covered_hashes and can_skip_files and _has_file_metadata(values):
            values = values.filter(f"{_FILE_HASH_EXPR} NOT IN ({covered_hashes})")
        return values.filter(_is_updated_since(since))

    @classmethod
    @abstractmethod
    def _write(cls, tables: LabTables, folder: Location, **options: int) -> dict:
        """Write the index tables and return additional metadata for the manifest."""

    @classmethod
    def _record_name(cls) -> str:
        return f"{cls.__name__.lower()}.json"


def _is_updated_since(as_of: datetime) -> Column:
    return F.col("lastupdated") >= timestamp_ntz_literal(as_of)


def _covered_file_hashes(values: DataFrame, as_of: datetime) -> list[int]:
    """Return the hashes of files with no rows updated at or after ``as_of``.

    Collecting them is safe because the driver already holds the file listing.
    """
    if not _has_file_metadata(values):
        return []
    file_stats = values.groupBy(F.expr(_FILE_HASH_EXPR)).agg(
        F.count_if(_is_updated_since(as_of)).alias("later")
    )
    return sorted(
        file_hash for file_hash, _ in file_stats.filter("later = 0").collect()
    )


def _has_file_metadata(df: DataFrame) -> bool:
    try:
        df.selectExpr(_FILE_HASH_EXPR)
    except AnalysisException:
        return False
    return True
