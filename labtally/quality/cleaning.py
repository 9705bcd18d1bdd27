"""Write cleaned copies of the event and value tables, with an audit log of each value's outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import ELEMENT, EVENT
from labtally.functions.text import normalize_ascii
from labtally.operators.fields import id_array, in_fields
from labtally.operators.hot_keys import HotKeys
from labtally.operators.lookups import CandidateSet, prepare_lookup, union_all
from labtally.operators.workload import estimate_num_tasks
from labtally.quality.events import duplicate_events
from labtally.quality.values import get_coded_fields, add_verdict, get_allowed_values
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize, resolve_output_folder, scratch_scope
from labtally.sources.tables import LabTables, Source, open_tables

# Approximate number of value rows that use as much task memory as one expanded event.
_ROWS_PER_EVENT = 10


def clean_lab_records(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write event and value tables without invalid, deleted, superseded or duplicate records.

    Both tables are written to ``target`` with their source names and schemas, along with the
    cleaning log, which is returned. The log has one row per distinct event, field and value, with
    the first ``outcome`` that applies:

    - the verdict from ``validate_values``, unless it is ``ok``;
    - ``deleted``, if the event is soft-deleted;
    - ``superseded``, if the event has a later value for the field. Organisms are exempt, since a
      culture may grow several;
    - ``duplicate``, if the event's remaining values duplicate an event with a smaller id;
    - ``kept``. A value that differs from an allowed value only in padding or ASCII case is
      corrected in ``clean_value``.
    """
    tables = open_tables(spark, source)
    folder = resolve_output_folder(spark, target, "cleaned")
    with scratch_scope():
        flagged_values = materialize(_flag_faults(tables, settings), "texts")
        is_valid = F.col("fault").isNull()
        valid_values = flagged_values.filter(is_valid).select(
            EVENT, ELEMENT, F.col("repair").alias("value")
        )
        duplicate_ids = CandidateSet(
            duplicate_events(spark, tables.replace(values=valid_values)), EVENT
        ).keys
        classified = flagged_values.join(
            duplicate_ids.withColumn("copy", F.lit("duplicate")), EVENT, "left"
        )
        classified = classified.withColumn(
            "outcome", F.coalesce("fault", "copy", F.lit("kept"))
        )
        is_kept = F.col("outcome") == "kept"

        clean_events = tables.events.filter("deleted IS NOT TRUE").join(
            duplicate_ids, EVENT, "left_anti"
        )
        (folder / "programstageinstance.parquet").write(clean_events)
        (folder / "trackedentitydatavalue.parquet").write(
            _deduplicate_repairs(classified.filter(is_kept))
        )
        clean_value = F.when(is_kept, F.col("repair")).alias("clean_value")
        cleaning_log = classified.select(
            EVENT, ELEMENT, "value", "value_rows", "outcome", clean_value
        )
        return (folder / "cleaning_log.parquet").write_table(cleaning_log)


def _flag_faults(tables: LabTables, settings: Settings) -> DataFrame:
    """Return distinct values per event and field, with their ``repair`` and any ``fault``."""
    coded_fields = get_coded_fields(tables, settings)
    events = tables.events.select(EVENT, F.expr("deleted IS TRUE").alias("is_deleted"))
    distinct_values = _deduplicate_texts(tables.values, events)
    is_latest = F.col("latest").eqNullSafe(F.col("lastupdated"))
    fault = (
        F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("is_deleted"), "deleted")
        .when(~in_fields(coded_fields["organism"]) & ~is_latest, "superseded")
    )
    validated = add_verdict(
        distinct_values, tables, F.col("is_deleted").isNull()
    ).withColumn("fault", fault)
    columns = [
        EVENT,
        ELEMENT,
        "value",
        "value_rows",
        "lastupdated",
        "is_alone",
        "fault",
    ]
    return _with_repair(validated.select(columns), tables, settings, coded_fields)


def _deduplicate_texts(values: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate values, join their event columns, and add ``latest`` and ``is_alone``.

    ``latest`` is the last update time of the event's field. ``is_alone`` marks a value as the
    only distinct one in that field.

    All three steps share one shuffle by event. Hot events, which have too many rows for one task,
    are instead pre-aggregated and partitioned by value, and always have ``is_alone`` set to false.
    """
    field_key = [EVENT, ELEMENT]

    def count_by_value(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*field_key, "value")
        return grouped.agg(
            F.count("*").alias("value_rows"), _max_last_updated("lastupdated")
        )

    hot_keys = HotKeys(values, EVENT)
    regular_values, hot_values = hot_keys.split(values)
    num_partitions = estimate_num_tasks(values, values.count() // _ROWS_PER_EVENT)
    field_window = Window.partitionBy(field_key)
    distinct_values = (
        count_by_value(regular_values.repartition(num_partitions, EVENT))
        .join(events.repartition(num_partitions, EVENT), EVENT, "left")
        .withColumn("latest", F.max("lastupdated").over(field_window))
        .withColumn("is_alone", F.count("*").over(field_window) == 1)
    )
    if not hot_keys:
        return distinct_values
    _, hot_events = hot_keys.split(events)
    return distinct_values.unionByName(
        count_by_value(hot_values)
        .join(prepare_lookup(hot_events), EVENT, "left")
        .join(
            prepare_lookup(
                hot_values.groupBy(field_key).agg(_max_last_updated("latest"))
            ),
            field_key,
            "left",
        )
        .withColumn("is_alone", F.lit(False))
    )


def _deduplicate_repairs(values: DataFrame) -> DataFrame:
    """Deduplicate corrected values, shuffling only multi-value fields, where they can collide."""
    columns = [EVENT, ELEMENT, F.col("repair").alias("value")]
    deduplicated = (
        values.filter(~F.col("is_alone"))
        .groupBy(columns)
        .agg(_max_last_updated("lastupdated"))
    )
    return values.filter("is_alone").select(*columns, "lastupdated").union(deduplicated)


def _with_repair(
    values: DataFrame,
    tables: LabTables,
    settings: Settings,
    coded_fields: dict[str, list[int]],
) -> DataFrame:
    """Add ``repair``: the lowest-sorting allowed spelling for a variant, else the value itself."""
    allowed_values = get_allowed_values(tables, settings)
    spelling_lookup = prepare_lookup(
        union_all(
            allowed_values.filter(F.col("axis") == axis).withColumn(
                ELEMENT, F.explode(id_array(ids))
            )
            for axis, ids in coded_fields.items()
        )
        .groupBy(ELEMENT, normalize_ascii("value").alias("folded"), "axis")
        .agg(F.collect_set("value").alias("of_axis"))
        .groupBy(ELEMENT, "folded")
        .agg(F.collect_list("of_axis").alias("spellings"))
    )
    candidates = F.filter(
        "spellings",
        lambda axis_spellings: ~F.array_contains(axis_spellings, F.col("value")),
    )
    return (
        values.withColumn(
            "folded",
            F.when(in_fields(*coded_fields.values()), normalize_ascii("value")),
        )
        .join(spelling_lookup, [ELEMENT, "folded"], "left")
        .select(
            *values.columns,
            F.coalesce(F.array_min(F.flatten(candidates)), "value").alias("repair"),
        )
    )


def _max_last_updated(alias: str) -> Column:
    return F.max("lastupdated").alias(alias)
