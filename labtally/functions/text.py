"""Predicates and parsers for free-text values, which are never implicitly trimmed or normalized."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(col_name: str) -> Column:
    """Return whether the column is neither null nor empty. Whitespace counts as non-empty."""
    return F.col(col_name).isNotNull() & (F.col(col_name) != "")


def full_match(text: Column, pattern: str) -> Column:
    """Return whether the regex matches the entire string, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strict_integer(text: Column, max_digits: int, signed: bool = False) -> Column:
    """Parse the entire string as an integer in ASCII digits, returning null if it is invalid."""
    sign = "-?" if signed else ""
    return F.when(
        full_match(text, f"{sign}[0-9]{{1,{max_digits}}}"), text.try_cast("bigint")
    )


def parse_strict_date(text: Column) -> Column:
    """Parse the entire string as a yyyy-mm-dd date in years 1-9999, returning null if invalid."""
    return F.when(
        full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def normalize_ascii(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def join_with_commas(ids: Column) -> Column:
    """Format an array of ids as a comma-separated string."""
    return F.array_join(ids.cast("array<string>"), ",")


def sql_literal(text: str) -> str:
    """Quote and escape a Spark SQL string literal, also preventing variable substitution."""
    return "'{}'".format(
        text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    )
