"""Incrementally update published counts from a stream of value rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, MONTH, PERIOD, PERIOD_TYPE, SITE
from labtally.operators.changes import SiteMonths, event_range_filter
from labtally.operators.fields import placed_events
from labtally.operators.hot_keys import HOT_KEY_THRESHOLD, HotKeys
from labtally.operators.lookups import prepare_lookup
from labtally.operators.periods import PERIOD_BOUND_COLUMNS
from labtally.plans import Tally, preset
from labtally.plans.presets import MAIN_REPORT
from labtally.publishing.publisher import Publisher
from labtally.publishing.staging import stage_tally
from labtally.settings import DEFAULTS, Settings
from labtally.sources.catalog_store import open_store
from labtally.sources.storage import materialize, materialize_with_metrics
from labtally.sources.tables import Source
from labtally.streaming.feeds import StreamJob
from labtally.streaming.running_table import RunningAggregateTable


def stream_publish_susceptibility(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    values: DataFrame | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
    published: str | None = None,
) -> DataFrame:
    """Update the main report's counts in ``<target>/published`` after each micro-batch.

    Received rows are stored partitioned by month. Each batch reads only the affected months, then
    recomputes and replaces the counts for its sites, so duplicate rows and redelivered batches
    are not double-counted. Rerunning the job with the same target resumes it.

    ``published`` overrides where the counts are written, and must not change when the job resumes.
    With ``catalog:<database>``, SQL users see each batch's periods and values appear atomically.

    Months are assigned period ids in arrival order, above every id used by the stored values. The
    returned value table therefore identifies periods by type and bounds.
    """
    job = StreamJob(spark, source, target, "live-counts")
    tables = job.tables
    store = open_store(spark, published or (job.folder / "published").uri, seed=tables)
    job.hold_to("published", published)
    (max_period_id,) = tables.stored_figures.agg(F.max(PERIOD)).first()
    publisher = Publisher(
        tables, store, run_time, settings, period_ids_above=max_period_id
    )
    tally = Tally.of(tables, preset(MAIN_REPORT, settings))

    events = placed_events(tables).dropna(subset=[SITE, MONTH])
    event_lookup = events.select(EVENT, SITE, MONTH)
    stream = tally.hit_map.candidates(job.values(values)).select(
        EVENT, ELEMENT, "value"
    )
    schema = stream.join(event_lookup, EVENT).schema
    received = RunningAggregateTable(
        job.folder / "received", schema, lambda df: df, split_by=MONTH
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Each use of a batch decodes all of it, so steps that only need event ids use these counts.
        counts_df = batch_df.groupBy(EVENT).count()
        event_counts, metrics = materialize_with_metrics(
            counts_df, "sizes", most=F.max("count")
        )
        events_in_range = event_lookup.filter(event_range_filter(event_counts))
        batch_events = materialize(
            events_in_range.join(event_counts, EVENT, "left_semi"), "homes"
        )
        if (metrics["most"] or 0) > HOT_KEY_THRESHOLD:
            batch_df = HotKeys(event_counts, EVENT, weight="count").without_repeats(
                batch_df
            )
        received.merge(batch_df.join(batch_events, EVENT), batch_id)
        if affected := SiteMonths(batch_events):
            batch_tally = tally.over(
                affected.filter_events(events), received.read(affected.filter)
            )
            publisher.publish(stage_tally(MAIN_REPORT, batch_tally))

    job.run(stream, process_batch)
    final_version = store.current()
    other_cols = [
        name for name in final_version.values.columns if name not in (ELEMENT, PERIOD)
    ]
    with_bounds = final_version.values.join(
        prepare_lookup(final_version.periods), PERIOD
    )
    return with_bounds.select(ELEMENT, PERIOD_TYPE, *PERIOD_BOUND_COLUMNS, *other_cols)
