"""Report definitions and the shared aggregation job that runs them."""

from labtally.operators.hits import Axis
from labtally.plans.presets import REPORT_NAMES, preset
from labtally.plans.tally import ReportPlan, Tally

__all__ = ["REPORT_NAMES", "Axis", "ReportPlan", "Tally", "preset"]
