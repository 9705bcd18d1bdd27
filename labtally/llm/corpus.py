"""Input normalisation and shared helpers for operators on document tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.session import overridden
from labtally.sources.storage import materialize_with_metrics

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Corpus:
    """Documents with unique ids, for operators that work across documents.

    Rows with a null ``doc_id`` are dropped, since they cannot be referenced. Rows that share an id
    are deduplicated, keeping the one whose text sorts last. ``documents`` has all input columns, and
    ``texts`` has ``doc_id`` and ``text``, with null text replaced by an empty string.
    """

    def __init__(self, documents: DataFrame) -> None:
        valid_documents = documents.filter(F.col("doc_id").isNotNull())
        num_rows, num_distinct_ids = valid_documents.agg(
            F.count("*"), F.count_distinct("doc_id")
        ).first()
        if num_rows > num_distinct_ids:
            max_text_row = F.max_by(F.struct("*"), F.struct("text")).alias("row")
            valid_documents = (
                valid_documents.groupBy("doc_id").agg(max_text_row).select("row.*")
            )
        self.documents = valid_documents
        self.texts = valid_documents.select(
            document_id(), sanitized_text().alias("text")
        )

    @cached_property
    def text_bytes(self) -> int:
        """Total size of all texts in bytes. Computing it requires a full scan."""
        return self.documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def column_named(name: str) -> Column:
    """Return a caller-specified column, quoting its name as it may contain dots and backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def sanitized_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def is_held_out() -> Column:
    """Flag the holdout set: a deterministic third of the documents, used only for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def materialize_step(
    result: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write a step's result to shared storage and clean up its upstream shuffle files.

    Returns the stored DataFrame and a dict of its row count (``rows``) and the requested metrics.
    """
    with overridden(result.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_with_metrics(result, label, rows=F.count("*"), **metrics)
