"""Matching rules that map free-text values to measures or options.

Each rule precomputes a lookup of ``(dataelementid, value, target)`` rows, so all rules of a
report are applied to the value table in a single equi-join. Codes and tags are not assumed
to be unique: a value may match any number of targets.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import COMBO, ELEMENT, OPTION
from labtally.operators.fields import id_array, in_fields, explode_tags
from labtally.sources.tables import LabTables


class Rule(ABC):
    """Base class for rules that map field values to target ids.

    If ``by_initial`` is set, values are matched on their first character only.
    """

    by_initial = False

    @abstractmethod
    def matches(self, tables: LabTables, field_ids: list[int]) -> DataFrame:
        """Return the lookup rows of field id, ``value`` and ``target``."""


class VocabularyRule(Rule):
    """A rule that uses the same value-to-target mapping for every field."""

    @abstractmethod
    def vocabulary(self, tables: LabTables) -> DataFrame:
        """Return the lookup rows without the field id column."""

    def matches(self, tables: LabTables, field_ids: list[int]) -> DataFrame:
        return self.vocabulary(tables).withColumn(
            ELEMENT, F.explode(id_array(field_ids))
        )


class MeasureRule(VocabularyRule):
    """A rule that targets measures. Its lookup rows include each measure's category combo."""


def _select_measure_matches(elements_df: DataFrame, value_col: Column) -> DataFrame:
    return elements_df.select(
        value_col.alias("value"), F.col(ELEMENT).alias("target"), COMBO
    )


@dataclass(frozen=True)
class ElementByCode(MeasureRule):
    """Matches a value against a measure's code."""

    def vocabulary(self, tables: LabTables) -> DataFrame:
        return _select_measure_matches(tables.elements, F.col("code"))


@dataclass(frozen=True)
class ElementByPrefix(MeasureRule):
    """Matches a value against the first ``length`` characters of codes LIKE ``pattern``."""

    length: int
    pattern: str

    def vocabulary(self, tables: LabTables) -> DataFrame:
        elements_df = tables.elements.filter(F.col("code").like(self.pattern))
        return _select_measure_matches(elements_df, F.substring("code", 1, self.length))


@dataclass(frozen=True)
class ElementByTag(MeasureRule):
    """Matches a value against any tag of a measure whose code has, or lacks, a literal suffix.

    Elements with a null code are excluded either way. Every non-null code has the empty suffix.
    """

    suffix: str = ""
    has_suffix: bool = True

    def vocabulary(self, tables: LabTables) -> DataFrame:
        elements_df = tables.elements.filter(
            F.col("code").endswith(self.suffix) == self.has_suffix
        )
        return _select_measure_matches(explode_tags(elements_df), F.col("value"))


@dataclass(frozen=True)
class OptionByCode(VocabularyRule):
    """Matches a value against an option's code, regardless of category."""

    def vocabulary(self, tables: LabTables) -> DataFrame:
        return tables.options.select(
            F.col("code").alias("value"), F.col(OPTION).alias("target")
        )


@dataclass(frozen=True)
class OptionByTagPair(Rule):
    """Matches options tagged with both the field's code and the value.

    Only the field-code tag must belong to an existing attribute.
    """

    def matches(self, tables: LabTables, field_ids: list[int]) -> DataFrame:
        option_tags_df = (
            explode_tags(tables.options)
            .filter(F.col("attributeid").isNotNull())
            .select(
                F.col("value").alias("code"),
                F.col(OPTION).alias("target"),
                "attributevalues",
            )
        )
        codes_df = tables.elements.filter(in_fields(field_ids)).select(ELEMENT, "code")
        return (
            explode_tags(option_tags_df)
            .join(codes_df, "code")
            .select(ELEMENT, "value", "target")
        )


@dataclass(frozen=True)
class OptionByInitial(Rule):
    """Matches options whose code is ``<field code>_<first character of the value>``."""

    by_initial = True

    def matches(self, tables: LabTables, field_ids: list[int]) -> DataFrame:
        prefixes_df = tables.elements.filter(in_fields(field_ids)).select(
            ELEMENT, F.concat_ws("", "code", F.lit("_")).alias("stem")
        )
        options_df = tables.options.select(
            F.left("code", F.length("code") - 1).alias("stem"),
            F.right("code", F.lit(1)).alias("value"),
            F.col(OPTION).alias("target"),
        )
        return prefixes_df.join(options_df, "stem").select(ELEMENT, "value", "target")
