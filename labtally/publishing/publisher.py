"""Publish staged counts: create missing monthly periods, upsert the values and commit."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from labtally.columns import (
    ATTRIBUTE_COMBO,
    ELEMENT,
    MEASURE,
    MONTH,
    PERIOD,
    PERIOD_TYPE,
    STORED_KEY,
)
from labtally.errors import PublishRefused
from labtally.operators.lookups import prepare_lookup
from labtally.operators.periods import PERIOD_BOUND_COLUMNS, assign_periods
from labtally.operators.upsert import upsert_values
from labtally.operators.workload import repartition_for_join
from labtally.publishing.staging import StagedCounts, refuse_doubled
from labtally.session import run_concurrently
from labtally.settings import DEFAULTS, Settings
from labtally.sources.tables import LabTables
from labtally.sources.value_store import Store, repartition_by_period

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishSummary:
    """Metrics for one published report. Matched keys count as updated even if the value is unchanged."""

    report: str
    months_created: int
    inserted: int
    updated: int
    skipped: int


class MonthPeriods:
    """Lookup from months to their existing or newly assigned periods.

    Holds one row per calendar month, so it stays small regardless of data volume.
    """

    def __init__(
        self,
        df: DataFrame,
        periods: DataFrame,
        type_id: int,
        ids_above: int | None = None,
    ) -> None:
        months = df.select(MONTH).distinct()
        self.rows = prepare_lookup(assign_periods(months, periods, type_id, ids_above))
        self.extended = periods.unionByName(self.rows.filter("is_new").drop("is_new"))
        period_rows = sorted(
            self.rows.select(PERIOD, F.col(MONTH).cast("string"), "is_new").collect()
        )
        self.ids = [period_id for period_id, _, _ in period_rows]
        self.created = {
            period_id: month for period_id, month, is_new in period_rows if is_new
        }

    def announce(self) -> None:
        """Log each newly created monthly period."""
        for period_id, month in self.created.items():
            log.info("New month %s is period %d", month, period_id)


class Publisher:
    """Publishes counts to a store with a fixed author and run time (default: the current time)."""

    def __init__(
        self,
        tables: LabTables,
        store: Store,
        run_time: datetime | None = None,
        settings: Settings = DEFAULTS,
        period_ids_above: int | None = None,
    ) -> None:
        """Validate the target and fail fast if counts cannot be published to it."""
        self.store = store
        self._run_time = resolve_run_time(run_time)
        self._settings = settings
        self._period_ids_above = period_ids_above
        self._type_id, _ = run_concurrently(
            tables.spark, partial(self._check_periods, tables), self._check_seed_values
        )

    def _check_periods(self, tables: LabTables) -> int:
        type_id = get_period_type_id(tables, self._settings.period_type)
        months = self.store.current().periods.filter(F.col(PERIOD_TYPE) == type_id)
        refuse_doubled(months, PERIOD_BOUND_COLUMNS, "month")
        return type_id

    def _check_seed_values(self) -> None:
        """Check for duplicate keys in seed values only, since upserts preserve key uniqueness."""
        base_version = self.store.current()
        if base_version.is_seed:
            refuse_doubled(base_version.values, STORED_KEY, "stored key")

    def publish(self, staged: StagedCounts) -> PublishSummary:
        """Create any missing monthly periods and upsert the counts in a single commit."""
        counts = staged.rows.withColumns(
            {
                ELEMENT: F.col(MEASURE),
                ATTRIBUTE_COMBO: F.lit(self._settings.attribute_option_combo_id).cast(
                    "bigint"
                ),
            }
        )
        upsert = partial(upsert_values, author=self._settings.stored_by)
        return self.merge(
            replace(staged, rows=counts), upsert, constant=ATTRIBUTE_COMBO
        )

    def merge(
        self,
        staged: StagedCounts,
        upsert: Callable[..., DataFrame],
        constant: str | None = None,
    ) -> PublishSummary:
        """Merge staged rows into the store like :meth:`publish`, using the given ``upsert``.

        Rows must have a month and the remaining key columns. ``constant`` names a key column that
        is a literal in those rows, which Spark does not use as a join key.
        """
        log.info("Publishing %s to %s", staged.report, self.store.target)
        base_version = self.store.current()
        months = MonthPeriods(
            staged.rows, base_version.periods, self._type_id, self._period_ids_above
        )
        existing = base_version.values.filter(F.col(PERIOD).isin(months.ids))
        join_keys = [name for name in STORED_KEY if name != constant]
        existing, incoming = repartition_for_join(
            existing, staged.rows.join(months.rows, MONTH), join_keys
        )
        merged = upsert(existing, incoming, run_time=self._run_time)
        # Observe after the last shuffle so task retries do not double-count rows.
        observation = Observation()
        merged = repartition_by_period(merged).observe(
            observation,
            F.count_if("is_inserted").alias("inserted"),
            F.count_if("is_updated").alias("updated"),
        )
        reports = staged.parts or [staged.report]
        self.store.commit(
            base_version, months.extended, merged, months.ids, reports, self._run_time
        )

        summary = PublishSummary(
            staged.report,
            len(months.created),
            skipped=staged.skipped,
            **observation.get,
        )
        months.announce()
        log.info(
            "Published %s: %d inserted, %d updated, %d skipped for lack of a site or month",
            summary.report,
            summary.inserted,
            summary.updated,
            summary.skipped,
        )
        return summary


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return ``run_time`` or the current UTC time. Naive datetimes are rejected as ambiguous."""
    if run_time is None:
        return datetime.now(UTC)
    if run_time.tzinfo is None:
        raise ValueError(f"run time {run_time} has no time zone")
    return run_time


def get_period_type_id(tables: LabTables, name: str) -> int:
    """Return the id of the named period type, raising if it is missing or duplicated."""
    matches = (
        tables.period_types.filter(F.col("name") == name).select(PERIOD_TYPE).take(2)
    )
    if len(matches) != 1:
        raise PublishRefused(
            f"period type {name!r} is {'doubled' if matches else 'missing'}"
        )
    return matches[0][PERIOD_TYPE]
