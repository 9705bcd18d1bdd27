"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, at the cost of an escape from each longer one. Escapes
follow method C with exclusion (Moffat, "Implementing the PPM data compression scheme", 1990). The
counts stay frozen while scoring, and the language with the shortest code length is predicted.

An n-gram of up to seven bytes is packed into one integer: a sentinel 1, followed by its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.arrays import run_offsets, segment_sums
from labtally.llm.corpus import materialize_step, sanitized_text
from labtally.llm.tasks import ship_code, make_text_udf, chunk_text_batches
from labtally.llm.texts import Texts
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.lookups import SizedJoinSide
from labtally.sources.storage import scratch_scope

UNDETERMINED = "und"

# A task flushes its buffered counts once it holds more rows than this.
_MAX_PENDING_COUNTS = 1_000_000


class ContextTree:
    """One language's frozen model, built from the ``counts`` of ``grams`` (context plus next byte).

    Every suffix of a gram must also be present in ``grams``.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        sort_idx = np.argsort(grams)
        grams, counts = grams[sort_idx], counts[sort_idx]
        offsets = run_offsets(grams >> 8)
        self._order = order
        self._grams = pd.Index(grams)
        self._contexts = pd.Index(grams[offsets[:-1]] >> 8)

        parent_counts = np.zeros_like(counts)
        for size in range(1, order + 1):
            level = np.flatnonzero(grams >> 8 * (size + 1) == 1)
            parent_counts[level] = counts[
                self._grams.get_indexer(_gram_suffix(grams[level], size))
            ]
        # Each table ends with a default entry for missing keys, whose lookup index is -1.
        self._count = np.append(counts, 0)
        self._total = np.append(segment_sums(counts, offsets), 0)
        self._kinds = np.append(np.diff(offsets), 0)
        self._ruled_out = np.append(segment_sums(parent_counts, offsets), 0)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each gram's last byte given the preceding bytes."""
        probs = np.ones(len(grams))
        excluded = np.zeros(len(grams), np.int64)
        uncoded = np.ones(len(grams), bool)
        for size in range(self._order + 1, 0, -1):
            idx = np.flatnonzero(uncoded & (grams >> 8 * size > 0))
            context = self._contexts.get_indexer(_gram_suffix(grams[idx], size) >> 8)
            idx = idx[context >= 0]
            context = context[context >= 0]
            count = self._count[self._grams.get_indexer(_gram_suffix(grams[idx], size))]
            escapes = self._kinds[context]
            denominator = self._total[context] - excluded[idx] + escapes
            probs[idx] *= np.where(count > 0, count, escapes) / denominator
            excluded[idx] = self._ruled_out[context]
            uncoded[idx] = count == 0
        probs[uncoded] /= 256 - self._kinds[0]
        return -np.log2(probs)


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of the trained languages, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: Texts) -> np.ndarray:
        """Return the code length in bits for each language (row) and text (column)."""
        inverse, grams = pd.factorize(_grams(texts, self.order))
        return np.array(
            [
                segment_sums(tree.bits(grams)[inverse], texts.offsets)
                for tree in self.trees.values()
            ]
        )


@scratch_scope()
def learn_languages(
    examples: DataFrame, order: int = 3, max_bytes: int = 2**24
) -> LanguageModel:
    """Train on whole ``text`` rows labelled with a ``lang``, using contexts up to ``order`` bytes.

    ``max_bytes`` bounds the training sample, and therefore the model broadcast to executors. A
    language with more than an equal share of that budget is downsampled to about that share, taking
    rows in hash order. Every gram of the sample is kept, and duplicate rows count each time.
    Languages without any text are omitted.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be between 0 and 6")
    ship_code(examples.sparkSession)
    labelled = examples.dropna(subset="lang").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    gram_counts = _sample_per_language(
        labelled.where(F.col("text") != ""), max_bytes
    ).mapInArrow(
        lambda batches: _count_grams(batches, order),
        "lang string, gram bigint, count bigint",
    )
    suffixes = [
        F.when(F.col("gram") >= 256**size, F.col("gram") % 256**size + 256**size)
        for size in range(1, order + 2)
    ]
    suffix_counts = (
        _sum_gram_counts(gram_counts)
        .withColumn("gram", F.explode(F.array(*suffixes)))
        .dropna(subset="gram")
    )
    nodes = _sum_gram_counts(suffix_counts).groupBy("lang")
    collected = nodes.agg(
        F.collect_list(F.struct("gram", "count")).alias("nodes")
    ).toArrow()
    trees = {
        lang.as_py(): ContextTree(
            *(field.to_numpy() for field in nodes.values.flatten()), order
        )
        for lang, nodes in zip(collected["lang"], collected["nodes"])
    }
    return LanguageModel(order, dict(sorted(trees.items())))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred``, ``score`` and code length in ``bits``.

    The score is the language's posterior probability under a uniform prior; ties go to the first
    language by name. A text that is null or has no letters gets ``und``, a score of 0 and null
    bits, as does every text if the model has no languages. Ids may be null or duplicated. A task
    needs tens of times the size of its longest text in memory.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(column: pa.Array) -> pa.Array:
        labels = pa.array([*broadcast_model.value.trees, UNDETERMINED])
        bits = broadcast_model.value.code_lengths(Texts.of(column))
        is_scorable = pc.match_substring_regex(column, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not len(bits):
            bits = np.zeros((1, len(column)))
            is_scorable = np.zeros_like(is_scorable)
        min_bits = bits.min(axis=0)
        fields = {
            "lang_pred": labels.take(
                np.where(is_scorable, bits.argmin(axis=0), len(labels) - 1)
            ),
            "score": pa.array(is_scorable / np.exp2(min_bits - bits).sum(axis=0)),
            "bits": pa.array(min_bits, mask=~is_scorable),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    predict_udf = make_text_udf(
        spark, predict, "lang_pred string, score double, bits double"
    )
    return documents.select(
        "doc_id", predict_udf(sanitized_text()).alias("verdict")
    ).select("doc_id", "verdict.*")


def _grams(texts: Texts, order: int) -> np.ndarray:
    """Pack every byte with up to ``order`` preceding bytes from the same text."""
    padded = np.concatenate([np.zeros(7, np.uint8), texts.data])
    windows = np.ndarray(len(texts.data), ">i8", padded, strides=(1,)).astype(np.int64)
    grams = _gram_suffix(windows, order + 1)
    for position in range(order):
        idx = texts.offsets[:-1][texts.lengths > position] + position
        grams[idx] = _gram_suffix(grams[idx], position + 1)
    return grams


def _gram_suffix(grams: np.ndarray, size: int) -> np.ndarray:
    suffix = grams & (256**size - 1)
    suffix |= 256**size
    return suffix


def _count_grams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate gram counts within each task to reduce shuffle size."""

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
        totals = groups.aggregate([("count", "sum")])
        return totals.rename_columns({"count_sum": "count"}).to_batches()

    pending: list[pa.Table] = []
    for batch in chunk_text_batches(batches):
        for lang in batch["lang"].unique():
            texts = Texts.of(batch["text"].filter(pc.equal(batch["lang"], lang)))
            grams, counts = pc.value_counts(_grams(texts, order)).flatten()
            langs = pa.repeat(lang, len(grams))
            pending.append(pa.table({"lang": langs, "gram": grams, "count": counts}))
        if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _sum_gram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _sample_per_language(labelled: DataFrame, max_bytes: int) -> DataFrame:
    """Sample each language's rows up to the first hash bucket that fills its byte quota.

    Each bucket is a few percent wider than the previous one, so a small histogram finds the cutoff
    for a language of any size.
    """
    bucket = F.floor(16 * F.log1p(F.shiftrightunsigned(F.xxhash64("text"), 1)))
    sizes = labelled.groupBy("lang", bucket.alias("band")).agg(
        F.sum(F.octet_length("text"))
    )
    sizes, _ = materialize_step(sizes.toDF("lang", "band", "size"), "sizes")
    quota = max_bytes / max(sizes.select("lang").distinct().count(), 1)
    bytes_before = F.sum("size").over(
        Window.partitionBy("lang").orderBy("band")
    ) - F.col("size")
    selected_buckets = sizes.withColumn("before", bytes_before).where(
        F.col("before") < quota
    )
    cutoffs = SizedJoinSide(
        selected_buckets.groupBy("lang").agg(F.max("band").alias("last"))
    )
    return (
        broadcast_or_salted_join(labelled, cutoffs, ["lang"])
        .where(bucket <= F.col("last"))
        .drop("last")
    )
