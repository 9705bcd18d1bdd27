"""A persistent lexical index, updated incrementally with each batch of documents.

Segments contain no corpus-level statistics, so new documents only append segments, and existing
ones are not read or rewritten. Each batch has its own folder and becomes visible once its commit
record is written::

    <folder>/data/delivery-<id>/lists/      posting lists for all terms
    <folder>/data/delivery-<id>/ids/        document ids, including documents without terms
    <folder>/deliveries/00000001.json       commit record with the batch's name and statistics
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from labtally.llm.corpus import Corpus, materialize_step
from labtally.llm.lexical_search import POSTING_LIST_SCHEMA, LexicalIndex, PostingLists
from labtally.sources.storage import Location, scratch_scope, unique_name


class StoredIndex:
    """A lexical index stored in a folder. A missing folder is treated as an empty index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._data = Location(spark, folder) / "data"
        self._records = Location(spark, folder) / "deliveries"

    def current(self) -> PostingLists:
        """Load all committed batches as one index, with the same ranking as a full rebuild."""
        commits = self._deliveries()
        return PostingLists(
            self._read(commits, "lists", POSTING_LIST_SCHEMA),
            sum(commit["documents"] for commit in commits),
            sum(commit["total_length"] for commit in commits),
        )

    @scratch_scope()
    def add(self, documents: DataFrame) -> int:
        """Index the documents with new ids and return the number added.

        An existing id keeps its original text, so replaying an interrupted or duplicate batch is
        idempotent. Rows within a batch are handled as described in :class:`LexicalIndex`. If two
        calls run concurrently, the last to finish raises ``FileExistsError`` and adds nothing.
        """
        commits = self._deliveries()
        texts = Corpus(documents).texts
        indexed_ids = self._read(commits, "ids", "doc_id bigint")
        # Join on ids alone first, so the texts are only joined if there are duplicates to drop.
        ids = texts.select("doc_id")
        duplicates, stats = materialize_step(
            ids.join(indexed_ids, "doc_id", "left_semi"), "repeated"
        )
        if stats["rows"]:
            texts = texts.join(duplicates, "doc_id", "left_anti")
        ids, stats = materialize_step(texts.select("doc_id"), "ids")
        if stats["rows"]:
            name = unique_name("delivery")
            index = LexicalIndex(texts)
            (self._data / name / "ids").write(ids)
            (self._data / name / "lists").write(
                index.lists.sortWithinPartitions("term")
            )
            record = dict(
                name=name, documents=index.documents, total_length=index.total_length
            )
            self._records.create_file(
                f"{len(commits) + 1:08d}.json", json.dumps(record)
            )
        return stats["rows"]

    def _deliveries(self) -> list[dict]:
        names = [name for name in self._records.names() if name.endswith(".json")]
        return [json.loads((self._records / name).read_text()) for name in names]

    def _read(self, commits: list[dict], table: str, schema: str) -> DataFrame:
        paths = [(self._data / commit["name"] / table).uri for commit in commits]
        return self._data.spark.read.schema(schema).parquet(*paths)
