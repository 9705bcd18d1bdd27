"""Size tasks by event count rather than by shuffle bytes.

Adaptive query execution (AQE) coalesces partitions based on their compressed size. An event is a
few dozen bytes in a shuffle, but kilobytes once it is expanded into combinations and cells. The
shuffle before an expansion therefore uses an explicit partition count that scales with the events.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import EVENT, MEASURE, MONTH, SITE
from labtally.session import get_shuffle_partitions

# Spark config key for the target number of events that each task expands.
EVENTS_PER_TASK_KEY = "spark.labtally.eventsPerTask"
_DEFAULT_EVENTS_PER_TASK = 50_000

# Minimum number of events that justifies the overhead of a task, even on an idle core.
_MIN_EVENTS = 5_000

# A site-month with more than this many tasks' worth of events would cause a straggler.
_SKEW_THRESHOLD_TASKS = 20

# Approximate number of plain rows that use as much memory as one expanded event.
_ROWS_PER_EVENT = 20

# Grouping key shared by all cells of a report line.
REPORT_LINE_KEY = (MEASURE, SITE, MONTH)


@dataclass(frozen=True)
class Workload:
    """The task count for a set of events, and whether any site-month is too large for one task."""

    tasks: int
    is_crowded: bool

    @classmethod
    def of(cls, events_df: DataFrame) -> Workload:
        """Estimate the workload of the events, reading only their site and month columns."""
        counts_df = events_df.groupBy(SITE, MONTH).count()
        num_events, max_group_size = counts_df.agg(
            F.sum("count"), F.max("count")
        ).first()
        return cls(
            estimate_num_tasks(events_df, num_events or 0),
            (max_group_size or 0)
            > _SKEW_THRESHOLD_TASKS * _get_events_per_task(events_df),
        )

    @property
    def key(self) -> tuple[str, ...]:
        """The partition key for events. A co-located report line aggregates without a shuffle."""
        return (*REPORT_LINE_KEY, EVENT) if self.is_crowded else REPORT_LINE_KEY


def estimate_num_tasks(df: DataFrame, num_events: int) -> int:
    """Estimate the task count for ``num_events`` events, using the session settings of ``df``."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        2,
        math.ceil(num_events / _get_events_per_task(df)),
        min(num_cores, num_events // _MIN_EVENTS),
    )
    # Spark would drop a shuffle identical to the previous one and coalesce that one's partitions.
    return num_tasks + 1 if num_tasks == get_shuffle_partitions(df) else num_tasks


def repartition_for_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> list[DataFrame]:
    """Repartition two materialized join inputs if they need more partitions than the default.

    AQE does not split the partitions of a full outer join, however large they are.
    """
    num_rows = left_df.select().union(right_df.select()).count()
    num_tasks = estimate_num_tasks(left_df, num_rows // _ROWS_PER_EVENT)
    if num_tasks <= get_shuffle_partitions(left_df):
        return [left_df, right_df]
    return [df.repartition(num_tasks, *join_keys) for df in (left_df, right_df)]


def _get_events_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(EVENTS_PER_TASK_KEY, str(_DEFAULT_EVENTS_PER_TASK))
    )
