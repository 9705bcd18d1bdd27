"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lowercased word, or a word prefix that approximates its stem. The model weights both
individual terms and pairwise interactions, so it can learn that a word is harmless alone but an
insult when the text also mentions a group.

Terms are hashed into 2**32 buckets, each starting with a weight and latent factors. A few words can
make a text of any length toxic, so features are not normalised by length. Instead, regularization
shrinks the buckets of the thousands of irrelevant words to zero so they do not accumulate as noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import (
    list_array,
    lengths_to_offsets,
    parent_indices,
    seeded_hash,
)
from labtally.llm.corpus import Corpus, document_id, materialize_step, sanitized_text
from labtally.llm.factorization_machine import FactorizationMachine, SparseRows
from labtally.llm.tasks import map_texts, make_text_udf
from labtally.llm.texts import DIGIT, LETTER, Texts, Words
from labtally.operators.lookups import prepare_lookup
from labtally.sources.storage import scratch_scope

THRESHOLD = 0.7
STEM_BYTES = (4, 5)

_FILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The model is fitted on at most ``max_examples`` untruncated labelled documents, sampled by id
    hash, or fewer if their total size exceeds ``max_bytes``. ``rank`` is the number of latent
    factors per hash bucket.
    """

    max_examples: int = 40_000
    max_bytes: int = 2**25
    rank: int = 4
    steps: int = 200


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and the sorted hash buckets of its active ``terms``."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.machine.probabilities(_extract_features(texts, self.terms))


@scratch_scope()
def learn_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null labels and ids are ignored, and conflicting labels resolve to toxic. Duplicate ids are
    handled as in :class:`Corpus`, and examples are deduplicated by text and label. Unless both
    classes are present, no terms are learned and every text gets the same score, which is 0.5 for
    an empty training set.
    """
    examples_df, _ = materialize_step(
        _sample_examples(documents, labels, training.max_examples), "examples"
    )

    def featurize(batch: pa.RecordBatch) -> dict:
        text_idx, term_hashes = _hash_terms(batch["text"])
        rows = _count_features(
            [text_idx << 32 | hashes for hashes in term_hashes], len(batch)
        )
        return {
            "draw": batch["draw"],
            "toxic": batch["toxic"],
            "slots": list_array(rows.features.astype(np.int32), rows.offsets),
            "values": list_array(rows.values.astype(np.float32), rows.offsets),
        }

    schema = "draw bigint, toxic boolean, slots array<int>, values array<float>"
    features_df = map_texts(
        _limit_by_bytes(examples_df, training.max_bytes), featurize, schema
    )
    buckets, rows, is_toxic = _collect_training_data(
        materialize_step(features_df, "features")[0]
    )
    machine, active = FactorizationMachine.fit(
        rows, is_toxic, len(buckets), training.rank, training.steps
    )
    return ToxicityModel(buckets[active], machine)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= threshold).

    Null and empty texts score the same as texts with no known terms. Ids may be null or duplicated.
    Each task needs memory of tens of times the size of its longest text.
    """
    scored_df = documents.select("doc_id", _score(documents, model).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return documents.filter(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: ToxicityModel) -> Column:
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        spark, lambda texts: pa.array(model_bc.value.scores(texts)), "double"
    )
    return score_udf(sanitized_text())


def _hash_terms(column: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's text index, and 32-bit hashes for full words and each prefix length."""
    texts = Texts.of(pc.utf8_lower(column))
    classes = texts.classes()
    words = Words(texts, (classes == LETTER) | (classes == DIGIT))
    term_hashes = [
        words.hashes(),
        *(seeded_hash(words.heads(size), size << 32) for size in STEM_BYTES),
    ]
    return parent_indices(words.counts), [
        (hashes >> 32).view(np.int64) for hashes in term_hashes
    ]


def _extract_features(column: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return log-scaled term frequencies for the known terms in each text."""
    text_idx, term_hashes = _hash_terms(column)
    prefilter = np.zeros(2**_FILTER_BITS, bool)
    prefilter[terms >> 32 - _FILTER_BITS] = True
    packed_keys = []
    for hashes in term_hashes:
        candidates = np.flatnonzero(prefilter[hashes >> 32 - _FILTER_BITS])
        features = np.searchsorted(terms, hashes[candidates], "right") - 1
        packed_keys.append(
            (text_idx[candidates] << 32 | features)[
                terms[features] == hashes[candidates]
            ]
        )
    return _count_features(packed_keys, len(column))


def _count_features(packed_keys: list[np.ndarray], num_texts: int) -> SparseRows:
    """Build sparse rows of log-scaled counts from keys packed as ``text_idx << 32 | feature``."""
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    offsets = np.searchsorted(unique_keys >> 32, np.arange(num_texts + 1))
    return SparseRows(unique_keys & 0xFFFFFFFF, np.log2(1 + counts), offsets)


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled documents by lowest id hash and return the hash (``draw``), label and text."""
    labels_df = labels.select(
        document_id(), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sampled_df = prepare_lookup(
        labels_df.groupBy("doc_id")
        .agg(F.bool_or("toxic").alias("toxic"))
        .join(documents.select(document_id()), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limit)
    )
    return (
        Corpus(documents)
        .texts.join(sampled_df, "doc_id")
        .select("draw", "toxic", "text")
    )


def _limit_by_bytes(examples_df: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate examples in ``draw`` order, keeping those that fit the remaining byte budget."""
    sizes_df = examples_df.select(
        "draw", F.xxhash64("toxic", "text"), F.octet_length("text")
    )
    selected: dict[int, int] = {}
    for sample_key, content_hash, size in sorted(sizes_df.collect()):
        if content_hash not in selected and size <= max_bytes:
            selected[content_hash] = sample_key
            max_bytes -= size
    sample_keys = pa.table({"draw": pa.array(selected.values(), pa.int64())})
    return examples_df.join(
        prepare_lookup(examples_df.sparkSession.createDataFrame(sample_keys)),
        "draw",
        "left_semi",
    )


def _collect_training_data(
    features_df: DataFrame,
) -> tuple[np.ndarray, SparseRows, np.ndarray]:
    """Collect the sample's sorted hash buckets, and its feature rows and labels in ``draw`` order."""
    sample = features_df.orderBy("draw").toArrow()
    offsets = lengths_to_offsets(pc.list_value_length(sample["slots"]).to_numpy())
    flat_buckets = pc.list_flatten(sample["slots"])
    buckets = np.sort(flat_buckets.unique().to_numpy().view(np.uint32))
    features = pc.index_in(flat_buckets, pa.array(buckets.view(np.int32))).to_numpy()
    rows = SparseRows(features, pc.list_flatten(sample["values"]).to_numpy(), offsets)
    return buckets.astype(np.int64), rows, sample["toxic"].to_numpy().astype(bool)
