"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve their input columns.

The first two stages filter individual rows. From the third stage on, rows with a null id are
dropped and rows that share an id are treated as one document. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.corpus import is_held_out, materialize_step
from labtally.llm.jaccard_join import JaccardJoin
from labtally.llm.packing import chunk_documents, pack_pieces
from labtally.llm.quality_rules import keep_good_documents
from labtally.llm.queries import read_table, tokenizer_file
from labtally.llm.suffix_dedup import strip_repeated_text
from labtally.llm.toxicity import drop_toxic, learn_toxicity
from labtally.llm.vocabulary import Vocabulary
from labtally.sources.storage import scratch_scope


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``labels``. Null text is scored as empty."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, learn_toxicity(docs, train_labels))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail.

    Null and empty texts always fail.
    """
    return keep_good_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest id in each cluster.

    Documents are matched on five-word shingles with a Jaccard similarity threshold of 0.8. Null
    and empty texts never match, so they are all retained.
    """
    return JaccardJoin(docs, width=5, threshold=0.8).survivors()


def without_repeated_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and recompute ``n_chars``.

    Null text stays null, and a document is retained even if all of its text is removed.
    """
    deduplicated = strip_repeated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and return each chunk's ``ids`` and position in a 2048-token sequence.

    Null or empty text, including text emptied by the previous stage, yields a chunk with only id 0.
    """
    vocabulary = Vocabulary.from_tokenizer_json(tokenizer_file("byte_bpe_50k.json"))
    return pack_pieces(
        chunk_documents(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", without_low_quality),
    ("jaccard_join", without_near_copies),
    ("suffix_array_dedup", without_repeated_text),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output to shared storage."""
    return _run_stages(STAGES, spark, sf_dir)


@scratch_scope(keep_last=True)
def _run_stages(stages: list, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages recursively, releasing each intermediate output once the next is written."""
    *upstream_stages, (name, stage) = stages
    docs = (
        _run_stages(upstream_stages, spark, sf_dir)
        if upstream_stages
        else read_table(spark, sf_dir, "documents")
    )
    return materialize_step(stage(spark, docs, sf_dir), name)[0]
