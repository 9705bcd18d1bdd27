"""Change data capture (CDC) logs, and reconstruction of a source's prior state from them.

A log is a folder with two tables that have the same names and columns as the events and values
tables. Each row also has a ``_change_type`` (``insert``, ``delete``, ``update_preimage`` or
``update_postimage``) and an optional ``copies`` count of the identical rows it represents.

Changes are summed as signed counts, so their order does not matter and an insert and a delete of
the same row cancel out. Subtracting the net changes from the source gives its prior state, so no
earlier snapshot needs to be stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labtally.columns import EVENT
from labtally.errors import SourceError
from labtally.operators.changes import event_range_filter, diff_row_counts
from labtally.operators.lookups import CandidateSet
from labtally.session import run_concurrently, small_tasks
from labtally.sources.storage import Location, materialize
from labtally.sources.tables import LabTables, read_parquet_table

CHANGE_TYPE = "_change_type"
LOGGED_TABLES = EVENTS, VALUES = (
    LabTables.events.stored_name,
    LabTables.values.stored_name,
)

_GAINS = ("insert", "update_postimage")
_LOSSES = ("delete", "update_preimage")


@dataclass(frozen=True)
class ChangeLog:
    """Net changes to events and values: each distinct changed row with a signed ``copies`` count."""

    events: DataFrame
    values: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> ChangeLog:
        """Read a stored log and aggregate it into net changes. Raise on an unknown change type."""
        return cls(
            *run_concurrently(
                spark,
                *(
                    partial(_read_net_changes, spark, folder, name)
                    for name in LOGGED_TABLES
                ),
            )
        )

    @classmethod
    def between(cls, before: LabTables, after: LabTables) -> ChangeLog:
        """Compute the minimal change log between two snapshots."""
        diffs = (
            diff_row_counts(before.table(name), after.table(name))
            for name in LOGGED_TABLES
        )
        return cls(
            *(df.drop("after").withColumnRenamed("delta", "copies") for df in diffs)
        )

    def write(self, folder: Location) -> dict[str, DataFrame]:
        """Write the log to a new folder and return its tables, keyed by name."""
        change_type = F.when(F.col("copies") > 0, "insert").otherwise("delete")
        cdc_columns = {"copies": F.abs("copies"), CHANGE_TYPE: change_type}
        with small_tasks(folder.spark):
            return {
                name: (folder / f"{name}.parquet").write_table(
                    df.withColumns(cdc_columns)
                )
                for name, df in zip(LOGGED_TABLES, (self.events, self.values))
            }

    def states(self, tables: LabTables) -> tuple[LabTables, LabTables]:
        """Return the prior and current snapshots, limited to changed events and all their values.

        The log must end at the current state of the tables. Raises :class:`SourceError` if reverting
        it would remove a row that does not exist or produce duplicate rows for an event.
        """
        event_ids_df = self.events.select(EVENT).union(self.values.select(EVENT))
        changed_events = CandidateSet(event_ids_df.distinct(), EVENT)
        range_filter = event_range_filter(changed_events.rows)

        def build_snapshots(
            name: str, changes_df: DataFrame
        ) -> tuple[DataFrame, DataFrame]:
            current_df = materialize(
                changed_events.filter(tables.table(name).filter(range_filter)), "logged"
            )
            weighted_df = current_df.withColumn("copies", F.lit(1))
            prior_df = materialize(
                diff_row_counts(changes_df, weighted_df, weight="copies"), "undone"
            )
            _validate_prior_counts(name, prior_df)
            return prior_df.select(current_df.columns), current_df

        event_snapshots, value_snapshots = run_concurrently(
            tables.spark,
            partial(build_snapshots, EVENTS, self.events),
            partial(build_snapshots, VALUES, self.values),
        )
        prior, current = (
            tables.replace(events=e, values=v)
            for e, v in zip(event_snapshots, value_snapshots)
        )
        return prior, current


def _read_net_changes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table_schema = LabTables.from_folder(spark, folder).table(name).schema
    log_schema = StructType.fromDDL(
        f"{table_schema.toDDL()}, {CHANGE_TYPE} string, copies bigint"
    )
    changes_df = read_parquet_table(spark, folder, name, log_schema).dropna(
        subset=EVENT
    )
    sign = F.when(F.col(CHANGE_TYPE).isin(*_GAINS), 1).when(
        F.col(CHANGE_TYPE).isin(*_LOSSES), -1
    )
    if invalid_row := changes_df.filter(sign.isNull()).select(CHANGE_TYPE).first():
        raise SourceError(
            f"the log of {name} has the unknown {CHANGE_TYPE} {invalid_row[0]!r}"
        )
    net_copies = F.sum(sign * F.coalesce("copies", F.lit(1))).alias("copies")
    return materialize(
        changes_df.groupBy(table_schema.names).agg(net_copies).filter("copies <> 0"),
        "log",
    )


def _validate_prior_counts(name: str, prior_df: DataFrame) -> None:
    """Raise on negative row counts or duplicate events. ``delta`` holds each row's prior count."""
    invalid_df = prior_df.filter("delta < 0").select(EVENT)
    if name == EVENTS:
        event_counts_df = prior_df.groupBy(EVENT).agg(F.sum("delta").alias("rows"))
        invalid_df = invalid_df.union(
            event_counts_df.filter(F.col("rows") > 1).select(EVENT)
        )
    if invalid_row := invalid_df.first():
        raise SourceError(
            f"the log of {name} does not lead to the source, at event {invalid_row[0]}"
        )
