"""Data quality checks that assess how reliable the counts are and identify what to fix."""

from labtally.quality.cleaning import clean_lab_records
from labtally.quality.events import audit_sample, duplicate_events, field_completeness
from labtally.quality.integrity import (
    ambiguous_metadata,
    dangling_references,
    load_source_tables,
)
from labtally.quality.timeliness import (
    approx_reporting_delay,
    late_arrival_profile,
    site_reporting_gaps,
)
from labtally.quality.values import (
    approx_frequent_values,
    conflicting_values,
    suggest_value_mappings,
    unresolved_values,
    validate_values,
)

__all__ = [
    "ambiguous_metadata",
    "approx_frequent_values",
    "approx_reporting_delay",
    "audit_sample",
    "clean_lab_records",
    "conflicting_values",
    "dangling_references",
    "duplicate_events",
    "field_completeness",
    "late_arrival_profile",
    "load_source_tables",
    "site_reporting_gaps",
    "suggest_value_mappings",
    "unresolved_values",
    "validate_values",
]
