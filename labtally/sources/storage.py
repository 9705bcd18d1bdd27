"""Shared storage paths, and scratch tables that truncate lineage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.types import StructType

from labtally.errors import LabTallyError
from labtally.session import overridden

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[list[ScratchTable] | None] = ContextVar(
    "scratch tables", default=None
)


class Location:
    """A file or folder on any file system that the cluster can access."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def in_full(self) -> Location:
        """Return the fully qualified location, with a file system scheme and an absolute path."""
        return Location(
            self.spark, self._file_system.makeQualified(self._path).toString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return sorted(entry.getPath().getName() for entry in entries)

    def finished_tables(self) -> list[str]:
        """Return the sorted names of the subfolders that contain a ``_SUCCESS`` marker."""
        markers = self._file_system.globStatus((self / "*" / "_SUCCESS")._path) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def read_text(self) -> str:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_end(self, num_bytes: int) -> bytes:
        """Read the tail of this file, or of the folder's first visible entry if that is a file."""
        glob_status = self._file_system.globStatus
        entries = glob_status((self / "[^_.]*")._path) or glob_status(self._path)
        if not entries or not entries[0].isFile():
            return b""
        with closing(self._file_system.open(entries[0].getPath())) as stream:
            stream.seek(max(entries[0].getLen() - num_bytes, 0))
            return bytes(stream.readAllBytes())

    def create_file(self, name: str, content: str | bytes) -> None:
        """Create a file in this folder atomically by writing a temporary file and renaming it."""
        temp_file = self / f"_{unique_name(name)}"
        dest_file = self / name
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if dest_file.exists() or not self._file_system.rename(
            temp_file._path, dest_file._path
        ):
            raise FileExistsError(dest_file.uri)

    def write(
        self, rows: DataFrame, split_by: str | None = None, **options: object
    ) -> None:
        """Write a new Parquet table to this location, always with a ``_SUCCESS`` marker.

        ``split_by`` partitions the output by that column, which enables partition pruning.
        Rebalance the rows by it first, or every task writes a file to every partition.
        """
        with writing(rows, split_by) as writer:
            writer.options(**options).parquet(self.uri)

    def write_table(self, rows: DataFrame) -> DataFrame:
        """Write a table with :meth:`write` and read it back. Never overwrites existing data."""
        self.write(rows)
        return self.read_table(rows.schema)

    def read_table(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.uri)

    def new_scratch_folder(self, prefix: str) -> Location:
        """Create a subfolder that is deleted when the application exits."""
        folder = self / unique_name(prefix)
        self._file_system.mkdirs(folder._path)
        self._file_system.deleteOnExit(folder._path)
        return folder


class ScratchTable:
    """A DataFrame materialized to a new folder on shared storage and read back as ``rows``."""

    def __init__(self, rows: DataFrame, prefix: str) -> None:
        self._folder = get_shared_folder(rows.sparkSession).new_scratch_folder(prefix)
        if (scope := _scope.get()) is not None:
            scope.append(self)
        self.rows = (self._folder / "rows").write_table(rows)

    def release(self) -> None:
        """Delete this table's folder now instead of at application exit."""
        file_system = self._folder._file_system
        path = self._folder._path
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def writing(rows: DataFrame, split_by: str | None = None) -> Iterator[DataFrameWriter]:
    """Yield a writer configured as in :meth:`Location.write` for the duration of the block."""
    writer, conf_overrides = rows.write, {}
    if split_by is not None:
        writer = writer.partitionBy(split_by)
        # Each file has a fixed overhead, so spread even small writes across all cores.
        conf_overrides = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with overridden(rows.sparkSession, conf_overrides):
        yield writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Release the scratch tables created in a block or function when it exits.

    With ``keep_last``, the most recently created table is treated as the result and retained.
    """
    tables: list[ScratchTable] = []
    parent_scope = _scope.get()
    token = _scope.set(tables)
    try:
        yield
        if keep_last:
            result = tables.pop()
            if parent_scope is not None:
                parent_scope.append(result)
    finally:
        _scope.reset(token)
        for table in tables:
            table.release()


def unique_name(prefix: str) -> str:
    """Return a file name that is unique across runs and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> Location:
    """This package's corner of the folder named by ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder, which goes when the
    process ends. A cluster is refused one, because its executors could not all reach it.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise LabTallyError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = f"file:{_get_temp_folder().name}"
    return Location(spark, root) / "labtally"


@cache
def _get_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="labtally-", ignore_cleanup_errors=True)


def resolve_output_folder(
    spark: SparkSession, target: str | None, prefix: str
) -> Location:
    """Return ``target`` if given, otherwise a unique location in the shared folder."""
    return (
        get_shared_folder(spark) / unique_name(prefix)
        if target is None
        else Location(spark, target)
    )


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to a scratch table on shared storage and read it back.

    Unlike a cache, the table survives executor loss, truncates the lineage and gives the
    optimizer accurate size statistics.
    """
    return ScratchTable(rows, prefix).rows


def materialize_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and also return the given metrics, observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols), prefix), observation.get
