"""Five common document filters, evaluated independently as input to a filter audit."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import parent_indices, run_offsets
from labtally.llm.corpus import (
    column_named,
    document_id,
    materialize_step,
    sanitized_text,
)
from labtally.llm.tasks import make_text_udf
from labtally.llm.texts import Texts, Words

FILTERS = ("too_short", "repetitive", "shouting", "has_symbols", "is_copy")

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 3
SYMBOLS = "[#$%&*|]"

_METRICS_SCHEMA = "words bigint, kinds bigint, capitals bigint, characters bigint, has_symbols boolean"


def flag_filter_failures(
    documents: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, the ``carried`` passthrough columns and a flag for each of ``FILTERS``.

    A text is ``too_short`` with under 200 words, ``repetitive`` if under half of them are distinct,
    and ``shouting`` if over 3% of its characters are A to Z. It ``has_symbols`` if it contains any
    of ``#$%&*|``, and ``is_copy`` if a row with a smaller id has the same text, even if that row
    fails other filters. Words are split on ASCII whitespace and compared exactly.

    A null text is treated as empty, so it is too short and can be a duplicate. Rows that share an
    id are evaluated independently and are not duplicates of each other. Rows with a null id are
    excluded from duplicate detection. Texts are read once and never shuffled. Memory use per task
    is tens of times the size of its longest text.
    """
    metrics_udf = make_text_udf(
        documents.sparkSession, _compute_metrics, _METRICS_SCHEMA
    )
    digest = F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))
    passthrough = F.struct(document_id(), *map(column_named, carried))
    with_metrics, _ = materialize_step(
        documents.select(
            passthrough.alias("kept"),
            digest.alias("digest"),
            metrics_udf(sanitized_text()).alias("text"),
        ),
        "measures",
    )
    # Include the id in the join key to avoid skew when one text has many duplicates.
    df = with_metrics.withColumn("id", F.col("kept.doc_id"))
    first_ids = df.groupBy("digest").agg(
        F.min("id").alias("id"), F.lit(True).alias("is_first")
    )
    metrics = F.col("text")
    failures = [
        metrics["words"] < MIN_WORDS,
        100 * metrics["kinds"] < MIN_DISTINCT_PERCENT * metrics["words"],
        100 * metrics["capitals"] > MAX_CAPITALS_PERCENT * metrics["characters"],
        metrics["has_symbols"],
        F.col("is_first").isNull() & F.col("id").isNotNull(),
    ]
    return df.join(first_ids, ["digest", "id"], "left").select(
        "kept.*", *(failure.alias(name) for name, failure in zip(FILTERS, failures))
    )


def with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``is_good`` and ``is_toxic``: true if any label for the id is 1, null if unlabelled."""
    label_flags = labels.groupBy(document_id()).agg(
        F.bool_or(F.col("quality").cast("int") == 1).alias("is_good"),
        F.bool_or(F.col("toxic").cast("int") == 1).alias("is_toxic"),
    )
    return df.drop("is_good", "is_toxic").join(label_flags, "doc_id", "left")


def _compute_metrics(column: pa.Array) -> pa.StructArray:
    texts = Texts.of(column)
    words = Words(texts)
    doc_word_keys = (
        parent_indices(words.counts) << 32
        | words.spellings().dictionary_encode().indices.to_numpy()
    )
    doc_word_keys.sort()
    uppercase_positions = np.flatnonzero(texts.data - np.uint8(ord("A")) < 26)
    fields = {
        "words": words.counts,
        "kinds": np.diff(np.searchsorted(run_offsets(doc_word_keys), words.offsets)),
        "capitals": np.diff(np.searchsorted(uppercase_positions, texts.offsets)),
        "characters": pc.utf8_length(column).cast(pa.int64()),
        "has_symbols": pc.match_substring_regex(column, SYMBOLS),
    }
    return pa.record_batch(fields).to_struct_array()
