"""Import data values exported by another database."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    ATTRIBUTE_COMBO,
    OPTION_COMBO,
    ELEMENT,
    MONTH,
    SITE,
    STORED_KEY,
    UNIT,
)
from labtally.functions.text import is_non_empty, parse_strict_date, full_match
from labtally.operators.lookups import prepare_lookup
from labtally.operators.upsert import replace_values
from labtally.publishing.exchange import JSON_OPTIONS
from labtally.publishing.publisher import Publisher
from labtally.publishing.runs import open_target
from labtally.publishing.staging import StagedCounts, refuse_doubled
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import (
    Location,
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)
from labtally.sources.tables import LabTables, Source, open_tables
from labtally.sources.text_dumps import read_lines

log = logging.getLogger(__name__)

# Recorded in the target's report list so imported values are not retired as stale counts.
IMPORT_REPORT_NAME = "imported figures"

_DOCUMENT_SCHEMA = f"""
    {SITE} bigint, period string, corrupt string, figures array<struct<
        element_uid: string, cell_uid: string, attribute_uid: string, value: bigint,
        storedby: string, lastupdated: timestamp, comment: string, followup: boolean,
        deleted: boolean>>
"""


@scratch_scope()
def import_value_sets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    documents: str,
    quarantine: str | None = None,
    run_time: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Map exported data values to local ids and upsert them, creating any missing monthly periods.

    ``documents`` is a file or folder of JSON lines written by ``export_value_sets``. An imported
    value overwrites every column for its key except ``created``, which is set to the run time for
    new keys, so the import is idempotent. Duplicate keys fail the import before anything is written.

    Invalid records are written to a new table at ``quarantine`` with their ``file`` and ``reason``.
    Malformed documents are marked ``unreadable`` and keep their ``line``. Individual values are
    rejected for a ``bad_period``, an ``unknown_`` or ``ambiguous_`` ``element``, ``cell`` or
    ``attribute``, or an ``unknown_site``. Returns the full value table after the write.
    """
    tables = open_tables(spark, source)
    publisher = Publisher(tables, open_target(tables, target), run_time, settings)
    parsed_values = _parse_data_values(read_lines(Location(spark, documents)))
    resolved_values, metrics = materialize_with_metrics(
        _resolve_local_ids(parsed_values, tables), "figures", rejected=F.count("reason")
    )
    valid_values = resolved_values.filter(F.col("reason").isNull())
    refuse_doubled(valid_values, [ELEMENT, MONTH, *STORED_KEY[2:]], "imported key")

    folder = resolve_output_folder(spark, quarantine, "quarantine")
    folder.write(
        resolved_values.dropna(subset="reason").select("reason", *parsed_values.columns)
    )
    log.info(
        "Quarantined %d documents and figures in %s", metrics["rejected"], folder.uri
    )
    publisher.merge(
        StagedCounts(IMPORT_REPORT_NAME, valid_values, skipped=0), replace_values
    )
    return publisher.store.current().values


def _parse_data_values(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into one row per data value.

    A malformed document yields a single row with only ``file`` and ``line`` set. Spark's parser
    returns partial results for corrupt records; these are discarded.
    """
    options = JSON_OPTIONS | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "corrupt",
    }
    document = F.inline(F.array(F.from_json("line", _DOCUMENT_SCHEMA, options)))
    parsed = lines.filter(F.trim("line") != "").select("file", "line", document)
    is_valid = F.is_valid_utf8("line") & F.expr(
        f"corrupt IS NULL AND {SITE} IS NOT NULL AND period IS NOT NULL AND figures IS NOT NULL"
    )
    documents = parsed.select(
        "file",
        F.when(~is_valid, F.make_valid_utf8("line")).alias("line"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in (SITE, "period", "figures")
        ),
    ).filter("figures IS NULL OR size(figures) > 0")
    return documents.select("file", "line", SITE, "period", F.inline_outer("figures"))


def _resolve_local_ids(data_values: DataFrame, tables: LabTables) -> DataFrame:
    """Add the month and local ids, recording the first validation failure in ``reason``."""
    first_day = F.regexp_replace("period", "(....)(..)", "$1-$2-01")
    month = F.when(
        full_match(F.col("period"), "[0-9]{6}"), parse_strict_date(first_day)
    )
    reason = F.when(F.col("line").isNotNull(), "unreadable").when(
        month.isNull(), "bad_period"
    )
    df = data_values.withColumn(MONTH, month)

    option_combos = _build_uid_lookup(tables.cells, OPTION_COMBO)
    for dimension, id_column, lookup in (
        ("element", ELEMENT, _build_uid_lookup(tables.elements, ELEMENT)),
        ("cell", OPTION_COMBO, option_combos),
        ("attribute", ATTRIBUTE_COMBO, option_combos),
    ):
        df = df.join(
            lookup.toDF(f"{dimension}_uid", id_column, f"{dimension}s"),
            f"{dimension}_uid",
            "left",
        )
        reason = reason.when(F.col(id_column).isNull(), f"unknown_{dimension}")
        reason = reason.when(F.col(f"{dimension}s") > 1, f"ambiguous_{dimension}")
    df = df.join(
        prepare_lookup(tables.units.select(F.col(UNIT).alias(SITE), UNIT)), SITE, "left"
    )
    return df.withColumn("reason", reason.when(F.col(UNIT).isNull(), "unknown_site"))


def _build_uid_lookup(df: DataFrame, id_column: str) -> DataFrame:
    """Build a lookup from each non-blank uid to its minimum id and row count."""
    return prepare_lookup(
        df.filter(is_non_empty("uid"))
        .groupBy("uid")
        .agg(F.min(id_column), F.count("*"))
    )
