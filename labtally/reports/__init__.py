"""Monthly count reports, their diagnostic jobs, and reports over published counts."""

from labtally.reports.counts import (
    completed_event_counts,
    organism_by_sample,
    organism_by_sample_ward,
    organism_by_sample_ward_sex,
    susceptibility_by_attribute,
    susceptibility_by_code,
    susceptibility_by_sample_ward,
)
from labtally.reports.groups import drug_class_counts
from labtally.reports.routines import catalog_report_functions
from labtally.reports.sql_access import sql_report_functions
from labtally.reports.stored import (
    published_period_totals,
    published_resistance_rates,
    published_values_labelled,
    site_hierarchy_rollup,
)
from labtally.reports.tracing import (
    cell_drilldown,
    count_inflation,
    event_drop_reasons,
    missing_cells,
    report_version_diff,
)

__all__ = [
    "catalog_report_functions",
    "cell_drilldown",
    "completed_event_counts",
    "count_inflation",
    "drug_class_counts",
    "event_drop_reasons",
    "missing_cells",
    "organism_by_sample",
    "organism_by_sample_ward",
    "organism_by_sample_ward_sex",
    "published_period_totals",
    "published_resistance_rates",
    "published_values_labelled",
    "report_version_diff",
    "site_hierarchy_rollup",
    "sql_report_functions",
    "susceptibility_by_attribute",
    "susceptibility_by_code",
    "susceptibility_by_sample_ward",
]
