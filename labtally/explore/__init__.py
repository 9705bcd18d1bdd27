"""Exploratory queries over the metadata and raw lab records."""

from labtally.explore.extracts import event_values, export_line_list
from labtally.explore.labels import label_index
from labtally.explore.mappings import (
    event_option_arrays,
    events_with_known_organism,
    events_with_known_sample,
    organism_mappings,
    organism_sample_labels,
    resolved_results,
)
from labtally.explore.metadata import (
    combo_cross_listing,
    combo_option_sets,
    combo_options,
    combos_with_option,
    list_metadata,
)

__all__ = [
    "combo_cross_listing",
    "combo_option_sets",
    "combo_options",
    "combos_with_option",
    "event_option_arrays",
    "event_values",
    "events_with_known_organism",
    "events_with_known_sample",
    "export_line_list",
    "label_index",
    "list_metadata",
    "organism_mappings",
    "organism_sample_labels",
    "resolved_results",
]
