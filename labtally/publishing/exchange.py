"""Export stored data values with portable identifiers for use in another database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import (
    ATTRIBUTE_COMBO,
    OPTION_COMBO,
    ELEMENT,
    MONTH,
    PERIOD,
    SITE,
    UNIT,
)
from labtally.functions.dates import month_end, month_key, month_start
from labtally.functions.text import is_non_empty
from labtally.operators.lookups import prepare_lookup
from labtally.operators.periods import get_periods_by_type
from labtally.settings import DEFAULTS, Settings
from labtally.sources.storage import materialize, resolve_output_folder, scratch_scope
from labtally.sources.tables import LabTables, Source, open_tables

_UID_COLUMNS = ["element_uid", "cell_uid", "attribute_uid"]
_DATA_VALUE_COLUMNS = [
    *_UID_COLUMNS,
    "value",
    "storedby",
    "lastupdated",
    "comment",
    "followup",
    "deleted",
]
JSON_OPTIONS = {
    "encoding": "UTF-8",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@scratch_scope()
def export_value_sets(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export stored monthly values as JSON, using uids and month codes instead of local ids.

    ``<target>/value_sets`` holds one JSON line per site and month, with a ``figures`` array.
    ``<target>/rejects`` holds the rows that cannot be mapped, with their stored keys. A row is
    rejected if its period is not a calendar month, its element, option combo or attribute combo has
    no unique uid, or its site is not registered. Returns both outputs as read back from storage,
    with an ``outcome`` per row.
    """
    mapped_values = materialize(
        _get_values_with_uids(open_tables(spark, source), settings), "named"
    )
    folder = resolve_output_folder(spark, target, "value-sets")
    is_exported = F.col("outcome") == "exported"
    # Metadata bounds the array size: each element and option combo occurs only once per site-month.
    data_values = F.sort_array(F.collect_list(F.struct(*_DATA_VALUE_COLUMNS))).alias(
        "figures"
    )
    value_sets = (
        mapped_values.filter(is_exported).groupBy(SITE, "period").agg(data_values)
    )
    value_sets.write.options(**JSON_OPTIONS).json((folder / "value_sets").uri)
    rejects = (folder / "rejects").write_table(mapped_values.filter(~is_exported))

    reader = spark.read.schema(value_sets.schema).options(
        mode="FAILFAST", **JSON_OPTIONS
    )
    exported = reader.json((folder / "value_sets").uri).select(
        SITE, "period", F.inline("figures"), F.lit("exported").alias("outcome")
    )
    return exported.union(rejects.select(exported.columns))


def _get_values_with_uids(tables: LabTables, settings: Settings) -> DataFrame:
    """Add portable identifiers to stored values, recording the first failed lookup in ``outcome``."""
    is_calendar_month = (F.col(MONTH) == month_start(MONTH)) & (
        F.col("enddate") == month_end(MONTH)
    )
    months = get_periods_by_type(tables, settings.period_type).filter(is_calendar_month)
    option_combos = prepare_lookup(_get_unique_uids(tables.cells, OPTION_COMBO))
    lookups = {
        "no_period": prepare_lookup(
            months.select(PERIOD, month_key(MONTH).alias("period"))
        ),
        "no_element": prepare_lookup(_get_unique_uids(tables.elements, ELEMENT)).toDF(
            ELEMENT, "element_uid"
        ),
        "no_cell": option_combos.toDF(OPTION_COMBO, "cell_uid"),
        "no_attribute": option_combos.toDF(ATTRIBUTE_COMBO, "attribute_uid"),
        "no_site": prepare_lookup(tables.units.select(F.col(UNIT).alias(SITE), UNIT)),
    }
    df, reject_reasons = tables.stored_values, []
    for outcome, lookup in lookups.items():
        join_key, mapped_column = lookup.columns
        df = df.join(lookup, join_key, "left")
        reject_reasons.append(F.when(F.col(mapped_column).isNull(), outcome))
    outcome = F.coalesce(*reject_reasons, F.lit("exported")).alias("outcome")
    return df.select(*tables.stored_values.columns, "period", *_UID_COLUMNS, outcome)


def _get_unique_uids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the id and uid of rows whose uid is non-blank and unique."""
    by_uid = df.filter(is_non_empty("uid")).groupBy("uid")
    uid_counts = by_uid.agg(
        F.min(id_column).alias(id_column), F.count("*").alias("rows")
    )
    return uid_counts.filter("rows = 1").select(id_column, "uid")
