"""Inverted index from each recorded text value to the site-months that contain it."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, MONTH, SITE
from labtally.functions.text import is_non_empty
from labtally.indexes.dated import DatedIndex
from labtally.operators.changes import SiteMonths, event_range_filter
from labtally.operators.fields import in_fields, placed_events
from labtally.operators.hot_keys import HotKeys
from labtally.operators.lookups import CandidateSet, prepare_lookup, union_all
from labtally.session import small_tasks
from labtally.sources.storage import Location, materialize, resolve_output_folder
from labtally.sources.tables import LabTables, Source, open_tables

# Longer texts are keyed by their first character plus a SHA-256 digest. That key exceeds this
# length, so it cannot collide with an inline text.
_MAX_INLINE_LITERALS = 64


class TextIndex(DatedIndex):
    """A stored index, sorted by field and text so that lookups benefit from data skipping.

    If an event, its site or its month is not known yet, the entry stores the event id instead and
    is resolved at lookup time. The index must be rebuilt after events change site or month.
    """

    @cached_property
    def entries(self) -> DataFrame:
        schema = f"{ELEMENT} bigint, text string, {SITE} bigint, {MONTH} date, {EVENT} bigint"
        return (self.folder / "entries").read_table(schema)

    @classmethod
    def _write(cls, tables: LabTables, folder: Location) -> dict:
        event_site_months = placed_events(tables).select(EVENT, SITE, MONTH).dropna()
        unresolved_event = F.when(F.col(SITE).isNull(), F.col(EVENT)).alias(EVENT)
        occurrences = HotKeys(tables.values, EVENT).without_repeats(
            _uses(tables.values)
        )
        joined = occurrences.join(event_site_months, EVENT, "left")
        entries = joined.select(
            ELEMENT, "text", SITE, MONTH, unresolved_event
        ).distinct()
        with small_tasks(tables.spark):
            (folder / "entries").write(entries.orderBy(*entries.columns))
        return {}


def index_texts(
    spark: SparkSession, source: Source, target: str | None = None, *, as_of: datetime
) -> DataFrame:
    """Build an index of each field's text values, so that a metadata edit needs no full scan.

    Pass ``target`` as the ``index`` of ``refresh_after_metadata_edit``. All fields are indexed,
    since an edit can add any of them to a report. Returns the stored entries.
    """
    folder = resolve_output_folder(spark, target, "text-index")
    return TextIndex.build(open_tables(spark, source), folder, as_of).entries


def find_site_months_with_texts(
    tables: LabTables, texts: DataFrame, index: str | None = None
) -> SiteMonths:
    """Return the site-months that contain any of ``texts``.

    Each row matches a field's ``value`` exactly, or by first character if ``by_initial`` is set.
    Without an ``index`` folder, the value rows of those fields are scanned instead.
    """
    lookup = prepare_lookup(
        texts.select(F.col(ELEMENT).alias("field"), _key().alias("key"), "by_initial")
    )
    fields, min_key, max_key = lookup.agg(
        F.collect_set("field"), F.min("key"), F.max("key")
    ).first()
    if index is None:
        occurrences = _uses(tables.values).withColumns(
            {SITE: F.lit(None).cast("bigint"), MONTH: F.lit(None).cast("date")}
        )
    else:
        text_index = TextIndex(Location(tables.spark, index))
        occurrences = union_all(
            [text_index.entries, _uses(text_index.later_values(tables))]
        )

    text, key = F.col("text"), F.col("key")
    in_range = (text >= min_key) & ((text <= max_key) | text.startswith(F.lit(max_key)))
    join_condition = (
        (F.col(ELEMENT) == F.col("field"))
        & (F.substring(text, 1, 1) == F.substring(key, 1, 1))
        & (F.col("by_initial") | (text == key))
    )
    matched = occurrences.filter(in_fields(fields) & in_range).join(
        lookup, join_condition, "left_semi"
    )
    matched = materialize(matched.select(SITE, MONTH, EVENT).distinct(), "uses")
    unresolved = CandidateSet(matched.select(EVENT).dropna(), EVENT)
    resolved = unresolved.filter(
        placed_events(tables).filter(event_range_filter(unresolved.rows))
    )
    return SiteMonths(matched.select(SITE, MONTH).union(resolved.select(SITE, MONTH)))


def _uses(values: DataFrame) -> DataFrame:
    return values.filter(is_non_empty("value")).select(
        EVENT, ELEMENT, _key().alias("text")
    )


def _key() -> Column:
    hashed_key = F.concat(F.substring("value", 1, 1), F.sha2("value", 256))
    return F.when(F.length("value") <= _MAX_INLINE_LITERALS, F.col("value")).otherwise(
        hashed_key
    )
