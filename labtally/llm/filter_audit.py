"""Audit filter overlap by counting what each filter removes at every step of every ordering.

A row's outcome under any ordering is determined by the bitmask of the filters it fails. Each mask
is mapped to a big integer that packs one counter per outcome and step. Adding two such integers
adds all their counters at once, so a single sum per ``part`` group holds the whole audit.

Spark counts the rows per group and mask with map-side partial aggregation. Each group's task then
does one multiply-add per distinct mask, regardless of the group's size.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from labtally.llm.arrays import list_array
from labtally.llm.tasks import ship_code

# Eight filters already produce 322,560 output rows per group, one per ordering and step.
MAX_FILTERS = 8

_STEP_SCHEMA = "part string, filter_order array<string>, step int"
_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_COUNTER_DTYPE = np.dtype("<i8")


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count outcomes per ``part``, ``filter_order`` and 1-based ``step``, including zero counts.

    ``failures`` maps each filter's name to its failure condition. Within each ``part`` group:

    - ``kept`` counts the rows remaining after the step, and ``removed`` those dropped by it.
    - ``redundant`` counts the rows that fail the step's filter but were dropped earlier, and
      ``unique_fails`` those that fail only this filter.
    - Each entry of ``losses`` counts the removed rows that match its condition.
    - ``shapley`` is the filter's removals summed over all orderings. Dividing it by the number of
      orderings gives the filter's Shapley value.

    A null condition is treated as false, and a null ``part`` as the empty string. Rows are not
    deduplicated. An empty input has no groups and produces an empty result.
    """
    names, losses = list(failures), dict(losses or {})
    metric_cols = [*_OUTCOMES, *losses, "shapley"]
    schema = StructType.fromDDL(_STEP_SCHEMA)
    for name in metric_cols:
        schema.add(name, LongType())
    if not 1 <= len(names) <= MAX_FILTERS or len(set(schema.names)) < len(schema):
        raise ValueError(
            f"give 1 to {MAX_FILTERS} filters, and losses with names of their own"
        )
    ship_code(df.sparkSession)

    def audit_group(mask_counts: pa.Table) -> pa.Table:
        counters = PackedCounters(len(names), n_losses)
        totals = counters.totals(
            zip(mask_counts["mask"].to_pylist(), mask_counts["count"].to_pylist())
        )
        steps = np.arange(counters.orders.size + 1)
        ordered_names = pa.array(names).take(
            np.repeat(counters.orders, len(names), axis=0).ravel()
        )
        key_arrays = {
            "part": pa.repeat(mask_counts["part"][0], len(steps) - 1),
            "filter_order": list_array(ordered_names, steps * len(names)),
            "step": pa.array(steps[:-1] % len(names) + 1, pa.int32()),
        }
        return pa.table(key_arrays | dict(zip(metric_cols, totals)))

    n_losses = len(losses)
    flags = [*failures.values(), *losses.values()]
    mask = sum(
        F.when(flag, 1 << bit).otherwise(0).cast("bigint")
        for bit, flag in enumerate(flags)
    )
    group_key = F.coalesce(F.lit(part).cast("string"), F.lit(""))
    mask_counts = (
        df.select(group_key.alias("part"), mask.alias("mask"))
        .groupBy("part", "mask")
        .count()
    )
    return mask_counts.groupBy("part").applyInArrow(audit_group, schema)


def find_cheapest_orders(audit_df: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the lowest-cost ``filter_order`` for each ``part`` of an audit.

    All orderings keep the same rows, but a filter only incurs cost for the rows that reach it.
    ``costs`` gives each filter's cost per row, defaulting to 1. The result includes that ordering's
    ``cost`` and the ``highest_cost`` of any ordering. Ties are broken lexicographically by name.
    """
    cost_map = F.create_map(
        *(F.lit(x) for name, cost in costs.items() for x in (name, float(cost)))
    )
    row_cost = F.try_element_at(
        cost_map.cast("map<string,double>"), F.expr("filter_order[step - 1]")
    )
    step_cost = F.coalesce(row_cost, F.lit(1.0)) * (F.col("kept") + F.col("removed"))
    # Sum in ascending order so the floating-point result does not depend on partitioning.
    total_cost = F.aggregate(
        F.sort_array(F.collect_list(step_cost)), F.lit(0.0), lambda acc, x: acc + x
    )
    return (
        audit_df.groupBy("part", "filter_order")
        .agg(total_cost.alias("cost"))
        .groupBy("part")
        .agg(
            F.min(F.struct("cost", "filter_order")).alias("best"),
            F.max("cost").alias("worst"),
        )
        .select(
            "part",
            "best.filter_order",
            "best.cost",
            F.col("worst").alias("highest_cost"),
        )
    )


class PackedCounters:
    """Packs counters into a big integer, with a 64-bit field per outcome, ordering and step.

    A mask's low ``filters`` bits flag failed filters; the next ``marks`` bits flag loss conditions.
    """

    def __init__(self, filters: int, marks: int) -> None:
        self.orders = np.array(list(permutations(range(filters))))
        bits = 1 << self.orders
        self._own = bits.ravel()
        self._earlier = (np.cumsum(bits, axis=1) - bits).ravel()
        self._all = (1 << filters) - 1
        self._marks = range(filters, filters + marks)

    def packed(self, mask: int) -> int:
        """Return the packed counter increments for a single row with this mask."""
        fails = mask & self._own != 0
        failed_earlier = mask & self._earlier != 0
        removed = fails & ~failed_earlier
        filter_ids = self.orders.ravel()
        fields = [
            ~fails & ~failed_earlier,
            removed,
            fails & failed_earlier,
            mask & self._all == self._own,
            *(removed * (mask >> loss_bit & 1) for loss_bit in self._marks),
            np.bincount(filter_ids[removed], minlength=self.orders.shape[1])[
                filter_ids
            ],
        ]
        return int.from_bytes(np.array(fields, _COUNTER_DTYPE).tobytes(), "little")

    def totals(self, mask_counts: Iterable[tuple[int, int]]) -> np.ndarray:
        """Aggregate ``(mask, count)`` pairs into an array of counters by outcome and step.

        A row adds at most the number of orderings to a field, so a single overflow check rules out
        carries between fields.
        """
        total = n_rows = 0
        for mask, count in mask_counts:
            total += self.packed(mask) * count
            n_rows += count
        if n_rows * len(self.orders) > np.iinfo(_COUNTER_DTYPE).max:
            raise OverflowError(f"the counts of {n_rows} rows do not fit into 64 bits")
        shape = (len(_OUTCOMES) + len(self._marks) + 1, self.orders.size)
        buffer = total.to_bytes(shape[0] * shape[1] * _COUNTER_DTYPE.itemsize, "little")
        return np.frombuffer(buffer, _COUNTER_DTYPE).reshape(shape)
