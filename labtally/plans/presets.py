"""The standard axes and the plans for the five standard reports."""

from __future__ import annotations

from collections.abc import Sequence

from labtally.operators.cells import FixedComboScope, MeasureComboScope
from labtally.operators.hits import Axis
from labtally.operators.matching import (
    ElementByCode,
    ElementByPrefix,
    ElementByTag,
    MeasureRule,
    OptionByCode,
    OptionByInitial,
    OptionByTagPair,
)
from labtally.plans.tally import ReportPlan
from labtally.settings import DEFAULTS, Fields, Settings

MAIN_REPORT = "susceptibility_by_sample_ward"
ORGANISM_REPORT = "organism_by_sample_ward"

# The reports in a scheduled run, in publishing order.
SCHEDULED_REPORTS = (ORGANISM_REPORT, MAIN_REPORT)


def organism_rules(settings: Settings) -> dict[str, MeasureRule]:
    """Return the four rules for matching an organism value to a measure, keyed by name."""
    suffix = settings.antibiotic_suffix
    return {
        "code": ElementByCode(),
        # The suffix's underscore is a single-character wildcard in LIKE, so codes
        # such as "ecoXAW" match this rule but not the next.
        "prefix": ElementByPrefix(settings.organism_prefix_length, f"%{suffix}"),
        "tag_aw": ElementByTag(suffix, has_suffix=True),
        "tag": ElementByTag(suffix, has_suffix=False),
    }


def sample_axis(settings: Settings = DEFAULTS) -> Axis:
    """Return the sample type axis, matched by option code."""
    return Axis("sample", settings.sample_fields, OptionByCode())


def ward_axis(settings: Settings = DEFAULTS) -> Axis:
    """Return the ward type axis, matched by option code."""
    return Axis("ward", settings.ward_fields, OptionByCode())


def sex_axis(settings: Settings = DEFAULTS) -> Axis:
    """Return the patient sex axis, matched by option code."""
    return Axis("sex", Fields(code=settings.sex_code), OptionByCode())


def result_axis(settings: Settings = DEFAULTS) -> Axis:
    """Return the antibiotic result axis, matched by the result options' tags."""
    return Axis("result", settings.antibiotic_fields, OptionByTagPair())


def _build_presets(settings: Settings) -> dict[str, ReportPlan]:
    organism_axes = {
        name: Axis("organism", settings.organism_fields, rule)
        for name, rule in organism_rules(settings).items()
    }
    sample = sample_axis(settings)
    ward = ward_axis(settings)
    result = result_axis(settings)
    coded_result = Axis("result", settings.antibiotic_fields, OptionByInitial())
    sample_scope = FixedComboScope(settings.sample_only_combo_id)
    result_scope = MeasureComboScope(excluded=settings.sample_only_combo_id)
    return {
        "organism_by_sample": ReportPlan(
            organism_axes["code"], (sample,), sample_scope, ordered=True
        ),
        ORGANISM_REPORT: ReportPlan(organism_axes["tag"], (sample, ward), ordered=True),
        "susceptibility_by_code": ReportPlan(
            organism_axes["prefix"], (sample, coded_result), result_scope, ordered=True
        ),
        "susceptibility_by_attribute": ReportPlan(
            organism_axes["tag_aw"], (sample, result), result_scope
        ),
        MAIN_REPORT: ReportPlan(
            organism_axes["tag_aw"], (sample, ward, result), result_scope
        ),
    }


REPORT_NAMES = tuple(_build_presets(DEFAULTS))


def validate_report_names(report_names: Sequence[str]) -> None:
    """Raise ``ValueError`` if the list is empty or contains duplicate or unknown names."""
    for name in report_names:
        if name not in REPORT_NAMES:
            raise ValueError(
                f"unknown report {name!r}; choose from {', '.join(REPORT_NAMES)}"
            )
    if not report_names or len(set(report_names)) < len(report_names):
        raise ValueError(
            f"name one or more reports, each once; got {list(report_names)}"
        )


def preset(name: str, settings: Settings = DEFAULTS) -> ReportPlan:
    """Return the plan for the named standard report."""
    validate_report_names([name])
    return _build_presets(settings)[name]
