"""Locale-aware string sorting and comparison using Spark's ICU collations."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class Collation:
    """Collation for a locale such as ``de``, ``sv`` or ``fr_CAN``; ``UNICODE`` is locale-neutral.

    Without a locale, strings sort by code point, so ``Z`` precedes ``a`` and accented letters.
    """

    def __init__(self, spark: SparkSession, locale: str | None = None) -> None:
        self._locale = locale
        if locale is not None:
            matches = spark.tvf.collations().filter(
                F.upper("NAME") == f"{locale}_CI_AI".upper()
            )
            if matches.isEmpty():
                raise ValueError(
                    f"unknown locale {locale!r}; try one like de, sv or fr_CAN"
                )

    def order(self, col_name: str) -> list[Column]:
        """Return ascending sort keys with nulls last, breaking collation ties by code point."""
        binary_order = [F.asc_nulls_last(col_name)]
        if self._locale is None:
            return binary_order
        return [F.collate(col_name, self._locale).asc_nulls_last(), *binary_order]

    def letters(self, col_name: str) -> Column:
        """Return a comparison key that ignores case, width and accents as defined by the locale.

        Without a locale, only case is ignored.
        """
        return F.collate(
            col_name, "UTF8_LCASE" if self._locale is None else f"{self._locale}_CI_AI"
        )
