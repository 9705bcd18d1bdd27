"""Look up reporting periods by start and end date, and assign ids to new months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.columns import MONTH, PERIOD, PERIOD_TYPE
from labtally.functions.dates import month_end
from labtally.operators.lookups import prepare_lookup
from labtally.sources.tables import LabTables

PERIOD_BOUND_COLUMNS = ["startdate", "enddate"]


def get_periods_with_type(tables: LabTables) -> DataFrame:
    """Return all periods with their type name as ``period_type`` (null if unknown)."""
    type_names_df = tables.period_types.select(
        PERIOD_TYPE, F.col("name").alias("period_type")
    )
    return tables.periods.join(type_names_df, PERIOD_TYPE, "left")


def get_periods_by_type(tables: LabTables, *type_names: str) -> DataFrame:
    """Return the periods whose type name is in ``type_names``."""
    return get_periods_with_type(tables).filter(F.col("period_type").isin(*type_names))


def attach_period(monthly_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Add the month's end date and left join all periods, of any type, with the same bounds."""
    bounded_df = monthly_df.withColumn("enddate", month_end(MONTH))
    return bounded_df.join(
        prepare_lookup(periods_df.select(*PERIOD_BOUND_COLUMNS, PERIOD)),
        PERIOD_BOUND_COLUMNS,
        "left",
    )


def assign_periods(
    months_df: DataFrame,
    periods_df: DataFrame,
    type_id: int,
    max_reserved_id: int | None = None,
) -> DataFrame:
    """Return one period of the given type per distinct month, with an ``is_new`` flag.

    New ids are assigned chronologically, starting after the maximum id in ``periods_df`` or
    ``max_reserved_id``, whichever is larger. The numbering window has only one row per month.
    """
    existing_df = periods_df.filter(F.col(PERIOD_TYPE) == type_id).select(
        *PERIOD_BOUND_COLUMNS, PERIOD
    )
    max_used_id = F.greatest(F.max(PERIOD), F.lit(max_reserved_id))
    id_offset = periods_df.agg(F.coalesce(max_used_id, F.lit(0))).scalar()
    is_new = F.col(PERIOD).isNull()
    next_id = id_offset + F.row_number().over(Window.partitionBy(is_new).orderBy(MONTH))
    return (
        months_df.select(MONTH, month_end(MONTH).alias("enddate"))
        .join(existing_df, PERIOD_BOUND_COLUMNS, "left")
        .select(
            F.coalesce(PERIOD, next_id).alias(PERIOD),
            F.lit(type_id).cast("bigint").alias(PERIOD_TYPE),
            *PERIOD_BOUND_COLUMNS,
            is_new.alias("is_new"),
        )
    )
