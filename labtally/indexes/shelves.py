"""A bucketed copy of the values table that minimizes the data scanned to recompute site-months.

Value rows do not carry their event's site or date, so they cannot be filtered by site-month
directly. This index partitions them by their event's bucket, stored in the ``shelf`` column::

    <folder>/values/shelf=<n>/      value rows
    <folder>/homes/                 event-to-bucket mapping, sorted by event id

A site-month never spans buckets, and small site-months in the same month share one. Queries join
their events to the mapping, and Spark's dynamic partition pruning reads only the matching buckets.
The mapping is keyed by event id, so values are also found for events that moved or arrived after
the index was built.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, MONTH, SITE
from labtally.functions.dates import month_number
from labtally.indexes.dated import DatedIndex
from labtally.operators.changes import SiteMonths, event_range_filter
from labtally.operators.fields import placed_events
from labtally.operators.hot_keys import even_join
from labtally.operators.lookups import ID_BYTES, CandidateSet, broadcast_or_materialize
from labtally.sources.schemas import SCHEMAS
from labtally.sources.storage import (
    Location,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)
from labtally.sources.tables import LabTables, Source, open_tables

EVENTS_PER_BUCKET = 100


class BucketedValueIndex(DatedIndex):
    """A snapshot of the value rows, partitioned into site-month buckets."""

    @cached_property
    def values(self) -> DataFrame:
        schema_ddl = SCHEMAS["trackedentitydatavalue"].toDDL()
        return (self.folder / "values").read_table(f"{schema_ddl}, shelf bigint")

    @cached_property
    def homes(self) -> DataFrame:
        return (self.folder / "homes").read_table(f"{EVENT} bigint, shelf bigint")

    def values_near(self, tables: LabTables, events: CandidateSet) -> DataFrame:
        """Return a superset of the given events' value rows, including all rows in their buckets."""
        in_event_range = event_range_filter(events.rows)
        bucket_ids = (
            events.filter(self.homes.filter(in_event_range)).select("shelf").distinct()
        )
        bucket_lookup = broadcast_or_materialize(
            bucket_ids, self.record["site_months"] * ID_BYTES
        )
        indexed_values = self.values.join(bucket_lookup, "shelf", "left_semi").drop(
            "shelf"
        )
        return indexed_values.unionByName(
            self.later_values(tables).filter(in_event_range)
        )

    @classmethod
    def _write(
        cls, tables: LabTables, folder: Location, shelf_events: int = EVENTS_PER_BUCKET
    ) -> dict:
        if shelf_events < 1:
            raise ValueError("shelf_events must be positive")
        # Null sites and months default to 0. A collision is harmless: the rows just share a bucket.
        site = F.zeroifnull(SITE).alias(SITE)
        month = F.zeroifnull(month_number(MONTH))
        events = (
            tables.values.select(EVENT)
            .distinct()
            .join(placed_events(tables), EVENT, "left")
        )
        events = materialize(events.select(EVENT, site, month.alias("month")), "places")

        month_window = Window.partitionBy("month").orderBy(SITE)
        event_offset = F.sum("count").over(month_window) - F.col("count")
        bucket_id = F.shiftleft(F.col("month").cast("bigint"), 40) + F.floor(
            event_offset / shelf_events
        )
        bucket_lookup, metrics = materialize_with_metrics(
            events.groupBy(SITE, "month")
            .count()
            .select(SITE, "month", bucket_id.alias("shelf")),
            "shelves",
            site_months=F.count("*"),
        )
        bucket_lookup = broadcast_or_materialize(
            bucket_lookup, metrics["site_months"] * 3 * ID_BYTES
        )
        event_buckets = (
            events.join(bucket_lookup, [SITE, "month"])
            .select(EVENT, "shelf")
            .orderBy(EVENT)
        )
        bucketed_values = even_join(
            tables.values, (folder / "homes").write_table(event_buckets), [EVENT]
        )
        sorted_values = bucketed_values.hint("rebalance", "shelf").sortWithinPartitions(
            "shelf", ELEMENT, EVENT
        )
        (folder / "values").write(sorted_values, split_by="shelf")
        return metrics


def shelve_values(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    as_of: datetime,
    shelf_events: int = EVENTS_PER_BUCKET,
) -> DataFrame:
    """Bucket the values by site-month so a refresh scans little more than the data it recomputes.

    Pass ``target`` as the refresh job's ``shelves`` parameter. Site-months with fewer than
    ``shelf_events`` events share buckets. Returns the ``events`` and ``value_rows`` counts for each
    written bucket (``shelf``).
    """
    folder = resolve_output_folder(spark, target, "shelves")
    index = BucketedValueIndex.build(
        open_tables(spark, source), folder, as_of, shelf_events=shelf_events
    )
    rows_per_event = index.values.groupBy("shelf", EVENT).count()
    return rows_per_event.groupBy("shelf").agg(
        F.count("*").alias("events"), F.sum("count").alias("value_rows")
    )


def read_site_month_records(
    tables: LabTables, site_months: SiteMonths, index_path: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the events in the given site-months and a superset of their value rows.

    Without a bucketed index at ``index_path``, the values scan is pruned only by event id ranges.
    """
    events = site_months.filter_events(placed_events(tables)).select(
        *tables.events.columns
    )
    affected_events = CandidateSet(events, EVENT)
    if index_path is None:
        values = tables.values.filter(event_range_filter(affected_events.rows))
    else:
        values = BucketedValueIndex(Location(tables.spark, index_path)).values_near(
            tables, affected_events
        )
    return affected_events.rows, affected_events.thin(values)
