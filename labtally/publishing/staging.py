"""Materialize counts once so that period creation and the upsert read the same rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import COUNT_KEY, MEASURE, MONTH, SITE
from labtally.errors import PublishRefused
from labtally.operators.lookups import prepare_lookup, union_all
from labtally.plans import Tally, preset
from labtally.session import small_tasks
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize_with_metrics
from labtally.sources.tables import LabTables


@dataclass(frozen=True)
class StagedCounts:
    """A report's counts, materialized on shared storage with one row per key.

    ``skipped`` is the number of rows excluded for a null site or month. ``parts`` lists the
    source reports if the counts were built by :func:`combine_staged_counts`.
    """

    report: str
    rows: DataFrame
    skipped: int
    parts: tuple[str, ...] = ()


def stage_reports(
    tables: LabTables, reports: Sequence[str], settings: Settings = DEFAULTS
) -> list[StagedCounts]:
    """Compute and stage the named preset reports in a single scan of the value table."""
    tallies = Tally.sharing_scan(tables, [preset(name, settings) for name in reports])
    return _materialize_counts(
        {name: tally.counts() for name, tally in zip(reports, tallies)}
    )


def stage_tally(report: str, tally: Tally) -> StagedCounts:
    """Compute and stage the counts for a resolved plan."""
    return stage_unique_counts(report, tally.counts())


def stage_unique_counts(report: str, counts: DataFrame) -> StagedCounts:
    """Stage counts whose keys are already known to be unique."""
    return _materialize_counts({report: counts.select(*COUNT_KEY, "value")})[0]


def stage_counts(report: str, counts: DataFrame) -> StagedCounts:
    """Stage externally computed counts that use the report column names.

    Exact duplicates are dropped, since a report repeats its rows when periods share the same
    bounds. Raises :class:`PublishRefused` if a key has conflicting values.
    """
    (staged,) = _materialize_counts(
        {report: counts.select(*COUNT_KEY, "value").distinct()}
    )
    refuse_doubled(staged.rows, COUNT_KEY, "count key")
    return staged


def combine_staged_counts(reports: Sequence[StagedCounts]) -> StagedCounts:
    """Union staged reports to publish them in one commit, rejecting duplicate keys."""
    names = tuple(staged.report for staged in reports)
    combined = union_all(staged.rows for staged in reports)
    if len(reports) > 1:
        # Keys are unique within a report, so only measures shared by reports can have duplicates.
        measures = union_all(
            staged.rows.select(MEASURE).distinct() for staged in reports
        )
        shared_measures = prepare_lookup(
            measures.groupBy(F.col(MEASURE).alias("shared")).count().filter("count > 1")
        )
        candidates = combined.join(
            shared_measures, F.col(MEASURE).eqNullSafe(F.col("shared")), "left_semi"
        )
        refuse_doubled(candidates, COUNT_KEY, f"among {' and '.join(names)}, count key")
    return StagedCounts(
        ", ".join(names), combined, sum(staged.skipped for staged in reports), names
    )


def _materialize_counts(counts: Mapping[str, DataFrame]) -> list[StagedCounts]:
    has_site_and_month = F.col(SITE).isNotNull() & F.col(MONTH).isNotNull()
    report_filters = {name: F.col("report") == i for i, name in enumerate(counts)}
    combined = union_all(
        df.withColumn("report", F.lit(i)) for i, df in enumerate(counts.values())
    )
    skipped_exprs = {
        f"skipped_{name}": F.count_if(report_filters[name] & ~has_site_and_month)
        for name in counts
    }
    with small_tasks(combined.sparkSession):
        materialized, metrics = materialize_with_metrics(
            combined, "counts", **skipped_exprs
        )
    return [
        StagedCounts(
            name,
            materialized.filter(report_filters[name] & has_site_and_month),
            metrics[f"skipped_{name}"],
        )
        for name in counts
    ]


def refuse_doubled(df: DataFrame, key_columns: list[str], key_label: str) -> None:
    """Raise :class:`PublishRefused` with an example key if ``df`` has duplicate keys."""
    duplicate_keys = (
        df.groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(F.to_json(F.struct(*key_columns)))
    )
    with small_tasks(df.sparkSession):
        example = duplicate_keys.first()
    if example:
        raise PublishRefused(f"{key_label} {example[0]} is doubled")
