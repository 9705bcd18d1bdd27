"""Date arithmetic on local timestamps. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, preserving its wall-clock time."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def month_start(timestamp_col: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(timestamp_col, "month")


def month_end(timestamp_col: Column | str) -> Column:
    """Return the last day of the month."""
    return F.last_day(timestamp_col)


def month_key(timestamp_col: Column | str) -> Column:
    """Format the month as ``yyyyMM``, such as ``202002``."""
    return F.date_format(month_start(timestamp_col), "yyyyMM")


def month_number(timestamp_col: Column | str) -> Column:
    """Return the number of months since year 0, for range windows over calendar months."""
    return F.year(timestamp_col) * 12 + F.month(timestamp_col) - 1


def day_of(timestamp_col: str) -> Column:
    """Cast a local timestamp to a date."""
    return F.col(timestamp_col).cast("date")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed between two local timestamps, rounded down."""
    return F.floor((F.col(end_col) - F.col(start_col)).cast("decimal(20,6)")).cast(
        "bigint"
    )
