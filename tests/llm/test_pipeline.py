"""End-to-end tests that each pipeline stage is applied to the previous stage's output."""

import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from tests.llm.brute_force import tiktoken_encoding
from tests.llm.samples import LONG_TEXT, random_text, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, folder, texts, labels) -> str:
    rows = [
        (doc_id, text, None, "host", text and len(text) or None)
        for doc_id, text in texts
    ]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_removes_bad_content_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(15)
    clean = {doc_id: random_text(rng, 150) for doc_id in range(60)} | {60: LONG_TEXT}
    # "snargle" is a synthetic toxic term.
    toxic = {doc_id: f"{random_text(rng, 80)} snargle" for doc_id in range(100, 130)}
    low_quality = {200: None, 201: "", 202: "too short", 203: "spam " * 90}
    duplicates = {300: clean[1], 301: f"{clean[2]} and more"}
    passage = random_text(rng, 60)
    unique_prefixes = {400: f"{random_text(rng, 90)}.", 401: f"{random_text(rng, 90)}!"}
    overlapping = {doc_id: text + passage for doc_id, text in unique_prefixes.items()}
    texts = [
        *(clean | toxic | low_quality | duplicates | overlapping).items(),
        (5, clean[5]),
        (None, clean[6]),
    ]
    labels = [(doc_id, int(doc_id in toxic)) for doc_id in clean | toxic]

    tokens_by_doc = defaultdict(list)
    pieces_df = corpus_pipeline.run(spark, stored(spark, tmp_path, texts, labels))
    for piece in pieces_df.orderBy("doc_id", "piece").collect():
        assert piece.offset + piece.length <= 2048
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    decode = tiktoken_encoding("byte_bpe_50k.tiktoken").decode
    assert {
        doc_id: decode(tokens[:-1]) for doc_id, tokens in tokens_by_doc.items()
    } == clean | unique_prefixes


def test_stages_preserve_schema_on_empty_input(spark, tmp_path):
    folder = stored(spark, tmp_path, [], [])
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filtered_dfs, packed_df = (
        stage(spark, documents_df, folder) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == documents_df.dtypes and df.isEmpty() for df in filtered_dfs)
    assert packed_df.isEmpty()
