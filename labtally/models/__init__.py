"""Statistical models of resistance and workload, fitted by Spark aggregations."""

from labtally.models.forecasting import forecast_organism_counts
from labtally.models.imputation import impute_untested_results
from labtally.models.phenotypes import resistance_phenotypes
from labtally.models.prediction import predict_resistance

__all__ = [
    "forecast_organism_counts",
    "impute_untested_results",
    "predict_resistance",
    "resistance_phenotypes",
]
