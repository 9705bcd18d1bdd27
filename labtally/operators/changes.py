"""Predicate pushdown filters that restrict scans to changed data.

Joining to a list of keys returns the right rows but requires a full scan. These predicates use
literals, so they are pushed down and can prune partitions, files and row groups.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import EVENT, MONTH, SITE
from labtally.operators.lookups import CandidateSet

# Beyond this many ranges, evaluating the predicate costs more than the pruning saves.
_MAX_RANGES = 32


class SiteMonths:
    """The distinct non-null (site, month) pairs in a DataFrame. Falsy when empty."""

    def __init__(self, rows: DataFrame) -> None:
        self._pairs = CandidateSet(
            rows.select(SITE, MONTH).dropna().distinct(), SITE, MONTH
        )
        self.months = collect_months(self._pairs.rows)

    def __bool__(self) -> bool:
        return bool(self.months)

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows whose site and month match one of the pairs."""
        return self._pairs.filter(df.filter(F.col(MONTH).isin(self.months)))

    def filter_events(self, events_df: DataFrame) -> DataFrame:
        """Like :meth:`filter`, but prune on the sample timestamp, as event files store no month."""
        return self._pairs.filter(events_df.filter(_month_range_filter(self.months)))


def diff_row_counts(
    before_df: DataFrame, after_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Return rows whose counts differ between two tables, with ``delta`` and new count ``after``.

    ``weight`` optionally names a column of pre-aggregated row counts. Comparison is null-safe.
    """
    key = [name for name in after_df.columns if name != weight]
    row_count = F.lit(1) if weight is None else F.col(weight)
    removed_df = before_df.select(
        *key, (-row_count).alias("delta"), F.lit(0).alias("after")
    )
    added_df = after_df.select(*key, row_count.alias("delta"), row_count.alias("after"))
    diff_df = (
        removed_df.union(added_df)
        .groupBy(key)
        .agg(*(F.sum(x).alias(x) for x in ("delta", "after")))
    )
    return diff_df.filter(F.col("delta") != 0)


def collect_months(rows: DataFrame) -> list[date]:
    """Collect the sorted, distinct non-null months. Their low cardinality makes this safe."""
    return sorted(
        month for (month,) in rows.select(MONTH).dropna().distinct().collect()
    )


def event_range_filter(events_df: DataFrame) -> Column:
    """Build a predicate of a few id ranges covering the given events. It may also match others."""
    min_id, max_id = events_df.agg(F.min(EVENT), F.max(EVENT)).first()
    if min_id is None:
        return F.lit(False)
    bucket = F.shiftright(EVENT, ((max_id - min_id) // _MAX_RANGES).bit_length())
    ranges = events_df.groupBy(bucket).agg(F.min(EVENT), F.max(EVENT)).collect()
    return _any_of(
        F.col(EVENT).between(first, last) for _, first, last in sorted(ranges)
    )


def _month_range_filter(months: list[date]) -> Column:
    """Build a predicate of a few timestamp ranges covering the months, split at the widest gaps."""
    gap_indices = sorted(range(1, len(months)), key=lambda i: months[i - 1] - months[i])
    splits = sorted(
        i
        for i in gap_indices[: _MAX_RANGES - 1]
        if (months[i] - months[i - 1]).days > 31
    )
    sampled_at = F.col("executiondate")
    return _any_of(
        (sampled_at >= F.lit(months[start]).cast("timestamp_ntz"))
        & (sampled_at < F.add_months(F.lit(months[end - 1]), 1).cast("timestamp_ntz"))
        for start, end in zip([0, *splits], [*splits, len(months)])
        if months
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
