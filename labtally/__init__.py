"""Antimicrobial-resistance surveillance on Spark.

Lab records arrive as one row per event, field and free-text value. This package maps those
values to reporting metadata, aggregates counts by site and month, publishes the counts, and
analyses the underlying records.

Every job takes ``(spark, source)`` and returns a DataFrame. ``source`` is either a directory of
Parquet tables or a :class:`LabTables`.
"""

from labtally.errors import LabTallyError, PublishRefused, SourceError
from labtally.settings import Fields, Settings
from labtally.sources.tables import LabTables

__all__ = [
    "Fields",
    "LabTables",
    "LabTallyError",
    "PublishRefused",
    "Settings",
    "SourceError",
]
