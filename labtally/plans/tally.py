"""Count events by measure, site, month and reporting cell.

Regardless of its axes, a report scans the value table once and shuffles twice: by event to collect
the hits of all axes, then by measure, site and month to aggregate. The first shuffle uses partial
aggregation, so a hot event contributes only a few rows per task. The second happens while each
event is still one compact row, and bounds the number of events each task expands and counts.

If a site-month is too large for one task, its events are spread across partitions and the partial
counts are merged in an extra shuffle. If combinations fan out to many cells, or the output must be
sorted, combinations are aggregated and partitioned before the cell join. If some fan out to dozens
of cells, the final counts are range-partitioned instead, which keeps the partitions balanced.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import (
    OPTION_COMBO,
    COMBO,
    COUNT_KEY,
    EVENT,
    MEASURE,
    PERIOD,
    SITE,
)
from labtally.operators.cells import (
    CellIndex,
    CellScope,
    MeasureComboScope,
    cells_in_scope,
)
from labtally.operators.fields import placed_events
from labtally.operators.hits import Axis, HitMap
from labtally.operators.matching import MeasureRule
from labtally.operators.periods import PERIOD_BOUND_COLUMNS, attach_period
from labtally.operators.workload import REPORT_LINE_KEY, Workload
from labtally.session import run_concurrently
from labtally.sources.tables import LabTables

# The input tables that every tally reads.
TALLY_INPUT_TABLES = (
    "values",
    "events",
    "elements",
    "options",
    "combo_cells",
    "cell_options",
    "periods",
)


@dataclass(frozen=True)
class ReportPlan:
    """The definition of a report's measure, axes and cell scope.

    ``measure`` maps values to the elements that counts are stored under, ``axes`` map values
    to options, and ``cells`` is the scope in which option combinations are looked up. Axis order
    does not affect the counts, but it is cheapest to put axes with many hits per event last.
    """

    measure: Axis
    axes: tuple[Axis, ...]
    cells: CellScope = MeasureComboScope()
    ordered: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.measure.rule, MeasureRule):
            raise ValueError(f"{self.measure.rule} does not map texts to measures")
        axis_names = [axis.name for axis in self.axes]
        if not axis_names or len(set(axis_names)) < len(axis_names):
            raise ValueError(
                f"a report needs one or more differently named axes, got {axis_names}"
            )


@dataclass(frozen=True)
class Tally:
    """A report plan resolved against the metadata, exposing each counting step as a DataFrame."""

    tables: LabTables
    plan: ReportPlan
    hit_map: HitMap
    cells: CellIndex
    given_hits: DataFrame | None = None

    @classmethod
    def of(cls, tables: LabTables, plan: ReportPlan) -> Tally:
        """Resolve a single plan."""
        return cls.sharing_scan(tables, [plan])[0]

    @classmethod
    def sharing_scan(
        cls, tables: LabTables, plans: Sequence[ReportPlan]
    ) -> list[Tally]:
        """Resolve several plans so that a query combining them scans the values only once."""
        axes = [axis for plan in plans for axis in (plan.measure, *plan.axes)]
        hit_map, *cell_set_dfs = run_concurrently(
            tables.spark,
            partial(HitMap, tables, axes),
            *(
                partial(cells_in_scope, tables, plan.cells, plan.measure)
                for plan in plans
            ),
        )
        return [
            cls(tables, plan, hit_map, CellIndex(cells_df, hit_map, plan.axes))
            for plan, cells_df in zip(plans, cell_set_dfs)
        ]

    def over(self, events_df: DataFrame, values_df: DataFrame) -> Tally:
        """Return a copy that counts only the given events and value rows."""
        return replace(
            self, tables=self.tables.replace(events=events_df, values=values_df)
        )

    def over_hits(self, events_df: DataFrame) -> Tally:
        """Return a copy that counts the given rows, which have the :meth:`resolved_events` schema."""
        return replace(self, given_hits=events_df)

    @property
    def cell_key(self) -> list[str]:
        """The join key between combinations and the cell index."""
        return self.cells.key

    def resolved_events(self) -> DataFrame:
        """Return the events with their site, month and array of hit ids (``hits``)."""
        return (
            self.hit_map.per_event(self.tables)
            if self.given_hits is None
            else self.given_hits
        )

    def combinations(self) -> DataFrame:
        """Return one row per event and combination of one measure hit and one hit per axis."""
        workload = self._workload
        return self._combined(
            self._measured().repartition(workload.tasks, *workload.key)
        )

    def contributions(self) -> DataFrame:
        """Return one row per combination and matching cell."""
        return self.cells.join(self.combinations())

    def event_contributions(self) -> DataFrame:
        """Return :meth:`contributions` partitioned for jobs that aggregate per event.

        Their group count scales with a report line's events rather than its cells, so report
        lines are not co-located.
        """
        partitioned_df = self._measured().repartition(
            self._workload.tasks, MEASURE, EVENT
        )
        return self.cells.join(self._combined(partitioned_df))

    def lost_combinations(self) -> DataFrame:
        """Return the combinations that match no cell."""
        return self.cells.join(self._combined(self._measured()), "left_anti")

    def counts(self) -> DataFrame:
        """Return the count (``value``) per measure, site, month and cell, omitting zero counts."""
        if not self.cells.fans_out:
            return (
                self.contributions()
                .groupBy(*COUNT_KEY)
                .agg(F.count("*").alias("value"))
            )
        combination_counts_df = self._counted_combinations()
        if self._workload.is_crowded:
            combination_counts_df = combination_counts_df.repartition(
                self._workload.tasks, *REPORT_LINE_KEY
            )
        return self._into_cells(combination_counts_df)

    def report(self) -> DataFrame:
        """Return the counts with their month's bounds and every period matching those bounds."""
        if not self.plan.ordered:
            return self._with_periods(self.counts())
        # Including site and month in the range key spreads a skewed measure across partitions.
        order_cols = [F.asc_nulls_last(name) for name in REPORT_LINE_KEY]
        num_tasks = self._workload.tasks
        if self.cells.fans_out_widely():
            # Partition after the cell join: a range holds whole measures, so a measure with
            # many cells would otherwise skew its partition.
            counts_df = self.counts().repartitionByRange(num_tasks, *order_cols)
        else:
            combination_counts_df = self._counted_combinations().repartitionByRange(
                num_tasks, *order_cols
            )
            counts_df = self._into_cells(combination_counts_df)
        return self._with_periods(counts_df).orderBy(*order_cols)

    @cached_property
    def _workload(self) -> Workload:
        events_df = (
            placed_events(self.tables) if self.given_hits is None else self.given_hits
        )
        return Workload.of(events_df)

    def _measured(self) -> DataFrame:
        return self.hit_map.with_measures(self.resolved_events(), self.plan.measure)

    def _combined(self, event_measures_df: DataFrame) -> DataFrame:
        combinations_df = self.hit_map.with_options(event_measures_df, self.plan.axes)
        return combinations_df.withColumn(COMBO, self.plan.cells.combo())

    def _counted_combinations(self) -> DataFrame:
        return self.combinations().groupBy(*REPORT_LINE_KEY, *self.cell_key).count()

    def _into_cells(self, combination_counts_df: DataFrame) -> DataFrame:
        """Sum combination counts per cell. Input partitioned by report line needs no shuffle."""
        return (
            self.cells.join(combination_counts_df)
            .groupBy(*COUNT_KEY)
            .agg(F.sum("count").alias("value"))
        )

    def _with_periods(self, counts_df: DataFrame) -> DataFrame:
        report_df = attach_period(counts_df, self.tables.periods)
        return report_df.select(
            MEASURE, SITE, *PERIOD_BOUND_COLUMNS, PERIOD, OPTION_COMBO, "value"
        )
