"""Input sources and query execution for streaming jobs."""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.errors import SourceError
from labtally.session import overridden, small_tasks
from labtally.sources.schemas import SCHEMAS
from labtally.sources.storage import (
    Location,
    resolve_output_folder,
    scratch_scope,
    unique_name,
)
from labtally.sources.tables import LabTables, Source, open_tables, table_path

# Session config: approximate input bytes per micro-batch when replaying a table.
BATCH_BYTES_KEY = "spark.labtally.replayBatchBytes"
_DEFAULT_BATCH_BYTES = 64 * 2**30

# Split even small tables on replay, so that a trial run exercises the job across batches.
_MIN_BATCHES = 3

# Late data is never dropped, so state is never evicted and must be able to spill to disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class StreamJob:
    """A streaming job's static tables and the folder that holds its checkpoint and output.

    Rerunning a job with the same folder resumes it. Replayed tables are read incrementally, picking
    up files added since the last run. Resuming fails if a previously seen file was modified or
    deleted, or if the source is not a folder of tables, because the new rows cannot be
    identified.
    """

    def __init__(
        self, spark: SparkSession, source: Source, target: str | None, prefix: str
    ) -> None:
        self.tables = open_tables(spark, source)
        self.folder = resolve_output_folder(spark, target, prefix)
        self._spark = spark
        self._source = source

    def events(self, stream: DataFrame | None) -> DataFrame:
        """Return the given event stream, or replay the source's events if it is None."""
        return self._replay("programstageinstance") if stream is None else stream

    def values(self, stream: DataFrame | None) -> DataFrame:
        """Return the given value stream, or replay the source's value rows if it is None."""
        return self._replay("trackedentitydatavalue") if stream is None else stream

    def hold_to(self, parameter: str, value: str | None) -> None:
        """Persist a parameter's value on the first run, and raise if it differs on resume."""
        params_folder = self.folder / "choices"
        if not (params_folder / parameter).exists():
            params_folder.create_file(parameter, json.dumps(value))
        if (
            saved_value := json.loads((params_folder / parameter).read_text())
        ) != value:
            raise ValueError(
                f"cannot resume, as the job began with {parameter}={saved_value!r}"
            )

    def run(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Process all available input, passing each batch's new or updated rows to the callback.

        After a restart, the last batch may be redelivered with the same batch id.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .option("checkpointLocation", (self.folder / "checkpoint").uri)
            .trigger(availableNow=True)
        )
        state_conf = {
            key: self._spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        with small_tasks(self._spark):
            with overridden(self._spark, state_conf):
                query = writer.start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _replay(self, table: str) -> DataFrame:
        """Replay a stored table as a stream of several micro-batches, to backfill a job."""
        df = self.tables.table(table).select(SCHEMAS[table].names)
        replay_folder = self.folder / "replay" / table
        if isinstance(self._source, LabTables):
            if replay_folder.finished_tables():
                raise SourceError(
                    f"cannot tell which rows of {table} are new; resume with a feed"
                )
            location = _split_into_files(df, replay_folder, _MIN_BATCHES)
            num_batches = self._batches_for(_list_files(location))
        else:
            location = Location(self._spark, table_path(str(self._source), table))
            num_batches = self._batches_for(
                self._followed(table, _list_files(location))
            )
            if location.is_file():
                location = _split_into_files(df, replay_folder, num_batches)
        num_files = len(location.read_table(SCHEMAS[table]).inputFiles())
        return read_file_stream(
            self._spark, location.uri, table, max(1, math.ceil(num_files / num_batches))
        )

    def _followed(self, table: str, listing: DataFrame) -> DataFrame:
        """Save a table's file listing after checking that previously seen files are unchanged."""
        listings_folder = self.folder / "sources" / table
        snapshots = listings_folder.finished_tables()
        if snapshots:
            changed_file = (
                (listings_folder / snapshots[-1])
                .read_table(listing.schema)
                .subtract(listing)
                .first()
            )
            if changed_file:
                raise SourceError(
                    f"cannot resume, as {changed_file['path']} has changed or is gone"
                )
        return (listings_folder / unique_name(f"{len(snapshots):08d}")).write_table(
            listing
        )

    def _batches_for(self, listing: DataFrame) -> int:
        (total_bytes,) = listing.agg(F.sum("length")).first()
        bytes_per_batch = int(
            self._spark.conf.get(BATCH_BYTES_KEY, str(_DEFAULT_BATCH_BYTES))
        )
        return max(_MIN_BATCHES, math.ceil((total_bytes or 0) / bytes_per_batch))


def _list_files(location: Location) -> DataFrame:
    """List the path, size and modification time of a table's files without opening them."""
    return location.spark.read.format("binaryFile").load(location.uri).drop("content")


def _split_into_files(
    df: DataFrame, replay_folder: Location, num_files: int
) -> Location:
    """Copy rows into roughly ``num_files`` files or more, as a file stream reads whole files."""
    if existing_copies := replay_folder.finished_tables():
        return replay_folder / existing_copies[0]
    output_folder = replay_folder / unique_name("files")
    output_folder.write(df, maxRecordsPerFile=max(1, math.ceil(df.count() / num_files)))
    return output_folder
