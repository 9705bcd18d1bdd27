"""Denormalized extracts of the lab records for downstream jobs and analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT, MONTH, SITE
from labtally.functions.dates import month_end, month_key
from labtally.functions.text import is_non_empty
from labtally.operators.fields import (
    in_fields,
    resolve_named_field_ids,
    placed_events,
    filter_non_blank_values,
)
from labtally.operators.hot_keys import even_join
from labtally.operators.lookups import prepare_lookup
from labtally.settings import DEFAULTS, Fields, Settings
from labtally.sources.csv_files import read_csv, write_csv
from labtally.sources.storage import resolve_output_folder
from labtally.sources.tables import LabTables, Source, open_tables

EXTRACT_SCHEMA = (
    "programstageinstanceid bigint, dataelementid bigint, code string, value string,"
    " sourceid bigint, period string, startdate date, enddate date"
)
LINE_LIST_SCHEMA = (
    "programstageinstanceid bigint, executiondate timestamp_ntz, sourceid bigint,"
    " organism string, sample string, ward string, age string, sex string, notes string,"
    " resistant_to string"
)

_PARTITIONS_PER_MONTH = 4


def event_values(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export all values with a known event and field, enriched with field code, site and month.

    The output is partitioned by month, with a separate partition for undated rows, so downstream
    jobs can prune partitions. Returns the extract read back from storage.
    """
    tables = open_tables(spark, source)
    events = placed_events(tables).select(
        EVENT,
        SITE,
        month_key(MONTH).alias("period"),
        MONTH,
        month_end(MONTH).alias("enddate"),
    )
    enriched = (
        even_join(tables.values, events, [EVENT])
        .join(prepare_lookup(tables.elements.select(ELEMENT, "code")), ELEMENT)
        .select(EVENT, ELEMENT, "code", "value", SITE, "period", MONTH, "enddate")
    )
    folder = resolve_output_folder(spark, target, "event-values")
    # Rebalance to avoid writing one file per task and month, and to split oversized partitions.
    salted = enriched.withColumn("part", F.spark_partition_id() % _PARTITIONS_PER_MONTH)
    rebalanced = salted.hint("rebalance", "period", "part").drop("part")
    rebalanced.write.partitionBy("period").parquet(folder.uri)
    return folder.read_table(EXTRACT_SCHEMA).select(*enriched.columns)


def export_line_list(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the :func:`line_list` to CSV for epidemiologists and return the data read back."""
    folder = resolve_output_folder(spark, target, "line-list")
    write_csv(line_list(open_tables(spark, source), settings), folder)
    return read_csv(folder, LINE_LIST_SCHEMA)


def line_list(tables: LabTables, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per event with each main field's latest value and the resistance profile.

    Null timestamps are treated as oldest, and ties are broken by taking the greatest value.
    """
    field_ids = resolve_named_field_ids(
        tables,
        settings.reporting_fields
        | {
            "age": Fields(code=settings.age_code),
            "sex": Fields(code=settings.sex_code),
            "notes": Fields(code=settings.notes_code),
        },
    )
    antibiotic_ids = field_ids.pop("result")
    resistance_lookup = tables.elements.filter(
        in_fields(antibiotic_ids) & is_non_empty("code")
    ).select(ELEMENT, F.lit(settings.resistant).alias("value"), "code")
    version_cols = {
        name: F.when(in_fields(ids), F.struct("lastupdated", "value"))
        for name, ids in field_ids.items()
    }
    latest_values = [F.max(name)["value"].alias(name) for name in version_cols]
    resistant_codes = F.array_join(F.sort_array(F.collect_set("code")), ",")
    event_summaries = (
        filter_non_blank_values(tables.values, antibiotic_ids, *field_ids.values())
        .join(prepare_lookup(resistance_lookup), [ELEMENT, "value"], "left")
        .filter(in_fields(*field_ids.values()) | F.col("code").isNotNull())
        .withColumns(version_cols)
        .groupBy(EVENT)
        .agg(*latest_values, F.nullif(resistant_codes, F.lit("")).alias("resistant_to"))
    )
    return (
        placed_events(tables)
        .select(EVENT, "executiondate", SITE)
        .join(event_summaries, EVENT, "left")
    )
