"""Codes and ids that configure the jobs for a specific surveillance database."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Fields:
    """Selects data-entry fields by code, by uid or by the uid of a group they belong to."""

    code: str | None = None
    uid: str | None = None
    group: str | None = None

    def __post_init__(self) -> None:
        if (
            sum(selector is not None for selector in (self.code, self.uid, self.group))
            != 1
        ):
            raise ValueError("give exactly one of code, uid and group")


@dataclass(frozen=True)
class Settings:
    """Database-specific codes and ids. Override the defaults to run against another database."""

    # The fields that hold each kind of observation.
    organism_code: str = "organism"
    sample_uid: str = "mp5MeJ2dFQz"
    ward_code: str = "WARD_TYPE"
    antibiotic_group_uid: str = "UqaPXt3CGcz"
    age_code: str = "AGE"
    sex_code: str = "SEX"
    admitted_code: str = "ADMITTED"
    notes_code: str = "NOTES"

    # Naming conventions for measures and reporting cells.
    antibiotic_suffix: str = "_AW"
    organism_prefix_length: int = 3
    sample_only_combo_id: int = 102161

    # Metadata stored with published counts.
    attribute_option_combo_id: int = 20
    stored_by: str = "lab_counts"
    period_type: str = "Monthly"

    # Attribute ids that identify each tag type.
    organism_attribute_id: int = 1
    antibiotic_attribute_id: int = 2
    drug_class_attribute_id: int = 4

    # Placeholder ids used for records of unknown patients.
    placeholder_patients: tuple[int, ...] = (999999,)

    # Recorded text values with a clinical meaning.
    resistant: str = "Resistant"
    intermediate: str = "Intermediate"
    susceptible: str = "Susceptible"
    intensive_care: str = "ICU"

    @property
    def organism_fields(self) -> Fields:
        return Fields(code=self.organism_code)

    @property
    def sample_fields(self) -> Fields:
        return Fields(uid=self.sample_uid)

    @property
    def ward_fields(self) -> Fields:
        return Fields(code=self.ward_code)

    @property
    def antibiotic_fields(self) -> Fields:
        return Fields(group=self.antibiotic_group_uid)

    @property
    def reporting_fields(self) -> dict[str, Fields]:
        """The four fields required for an event to be counted, in the order they are checked."""
        return {
            "organism": self.organism_fields,
            "sample": self.sample_fields,
            "ward": self.ward_fields,
            "result": self.antibiotic_fields,
        }


DEFAULTS = Settings()
