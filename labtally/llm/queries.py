"""Entry points that run the operators on a folder of tables with default settings.

Each query takes a SparkSession and the folder containing ``documents.parquet`` and the other input
tables. Texts and token ids are returned as digests, which makes two runs cheap to compare.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.llm.bpe import encode_documents
from labtally.llm.chat_windows import parse_windows, build_window_tables
from labtally.llm.corpus import is_held_out
from labtally.llm.exact_search import top_k_inner_products
from labtally.llm.filter_audit import audit_filters
from labtally.llm.jaccard_join import JaccardJoin
from labtally.llm.language_id import identify_languages, learn_languages
from labtally.llm.lexical_search import search_documents
from labtally.llm.neighbours import nearest_neighbours
from labtally.llm.packing import chunk_documents, pack_pieces
from labtally.llm.quality_rules import judge_documents
from labtally.llm.substring_dedup import remove_repeated_passages
from labtally.llm.suffix_dedup import remove_repeated_bytes
from labtally.llm.text_filters import FILTERS, flag_filter_failures, with_labels
from labtally.llm.toxicity import learn_toxicity, score_toxicity
from labtally.llm.vocabulary import Vocabulary
from labtally.operators.lookups import union_all
from labtally.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    ).components()


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed 2048-token training sequences."""
    vocabulary = Vocabulary.from_tokenizer_json(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    chunks = chunk_documents(read_table(spark, folder, "documents"), vocabulary)
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, excluding held-out documents from training."""
    documents = read_table(spark, folder, "documents")
    model = learn_languages(documents.filter(~is_held_out()))
    return _with_held_out_flag(identify_languages(documents, model))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed from each document as repeats of earlier 20-word passages."""
    deduplicated = remove_repeated_passages(read_table(spark, folder, "documents"))
    return deduplicated.withColumn("kept_sha256", _sha256("text")).drop("text")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes removed from each document as duplicated 200-byte substrings."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        _sha256("kept").alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule and source checks."""
    return judge_documents(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding among all embeddings."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), count=20
    )


def conversation_digests(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations into windows, parse them back and summarise each conversation.

    A digest needs the full text, so unlike the formatting step, this audit collects each
    conversation into a single row.
    """
    vocabulary = Vocabulary.from_tokenizer_json(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return union_all(
        map(_window_digests, build_window_tables(turns, tokens=vocabulary))
    )


def _window_digests(windows: DataFrame) -> DataFrame:
    turn_texts = F.transform(
        "new_turns",
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    part = F.struct(
        "first_turn",
        F.array_join(turn_texts, "").alias("spoken"),
        F.array_join("loss_texts", "").alias("learned"),
    )
    loss_text = F.array_join("parts.learned", "")
    return (
        parse_windows(windows)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new_turns")).alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.count("*").alias("n_windows"),
        )
        .select(
            "conv_id",
            "n_turns",
            _sha256(F.array_join("parts.spoken", "")).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            _sha256(loss_text).alias("loss_sha256"),
            "formatted_chars",
            "n_windows",
        )
    )


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_ranks(
        tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    documents = read_table(spark, folder, "documents")
    return encode_documents(documents, vocabulary, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        _sha256("ids").alias("ids_sha256"),
        _sha256("decoded").alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document, excluding held-out labels from training."""
    documents = read_table(spark, folder, "documents")
    model = learn_toxicity(
        documents, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    return _with_held_out_flag(score_toxicity(documents, model))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what the five filters, labelled A to E, remove by language, filter order and step."""
    flagged = flag_filter_failures(
        read_table(spark, folder, "documents"), carried=["lang"]
    )
    audit = audit_filters(
        with_labels(flagged, read_table(spark, folder, "labels")),
        failures={letter: F.col(name) for letter, name in zip("ABCDE", FILTERS)},
        part=F.col("lang"),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )
    return audit.withColumn("filter_order", F.array_join("filter_order", ""))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, to detect test set contamination."""
    items = read_table(spark, folder, "benchmark").select("item_id", "text")
    documents = read_table(spark, folder, "documents")
    matches = search_documents(documents, items.toDF("query_id", "text"), count=20)
    return matches.withColumnRenamed("query_id", "item_id")


def exact_embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner products of every 50th embedding with the others, at scale 256."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), count=5, scale=256
    )


def _with_held_out_flag(df: DataFrame) -> DataFrame:
    return df.select("doc_id", is_held_out().alias("held_out"), *df.columns[1:])


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)
