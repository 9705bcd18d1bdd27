"""Epidemiological analyses of isolates: rates, patterns, patients, clusters and outbreaks."""

from labtally.surveillance.clusters import resistance_clusters
from labtally.surveillance.organisms import organism_subtotals, top_organisms
from labtally.surveillance.outbreaks import outbreak_signals
from labtally.surveillance.patients import (
    acquired_resistance,
    approx_distinct_patients,
    first_isolates,
    infection_episodes,
    patient_transfers,
)
from labtally.surveillance.patterns import (
    co_resistance,
    frequent_resistance_sets,
    multidrug_resistance,
)
from labtally.surveillance.resistance import (
    antibiogram,
    first_isolate_antibiogram,
    icu_resistance_odds,
    resistance_by_patient_group,
    resistance_trend,
    site_resistance_ratio,
)
from labtally.surveillance.treatment import empiric_coverage, selective_testing
from labtally.surveillance.tree_scan import outbreak_scan

__all__ = [
    "acquired_resistance",
    "antibiogram",
    "approx_distinct_patients",
    "co_resistance",
    "empiric_coverage",
    "first_isolate_antibiogram",
    "first_isolates",
    "frequent_resistance_sets",
    "icu_resistance_odds",
    "infection_episodes",
    "multidrug_resistance",
    "organism_subtotals",
    "outbreak_scan",
    "outbreak_signals",
    "patient_transfers",
    "resistance_by_patient_group",
    "resistance_clusters",
    "resistance_trend",
    "selective_testing",
    "site_resistance_ratio",
    "top_organisms",
]
