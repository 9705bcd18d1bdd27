"""Exact BM25 ranking of all documents for many text queries, using integer arithmetic.

The index is partitioned by document. Each batch of text becomes a *segment* with its own posting
lists, built map-side, so a very common term creates no oversized row or hot key. For a search,
segments are hashed into bounded *shards* (the ``rack`` column) and queries into *blocks*. A task
merges the lists one block needs from one shard, and ranks with :mod:`labtally.llm.hybrid_ranking`.
Term weights and mean document length are corpus-wide, so scores are comparable across shards.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import lengths_to_offsets, parent_indices, run_offsets
from labtally.llm.corpus import Corpus, materialize_step
from labtally.llm.hybrid_ranking import PostingCursor, top_k_documents
from labtally.llm.tasks import map_texts
from labtally.llm.texts import Texts, Words, translate_bytes
from labtally.operators.hot_keys import broadcast_or_salted_join
from labtally.operators.lookups import SizedJoinSide
from labtally.operators.ranking import top_n_per_group

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
POSTING_LIST_SCHEMA = (
    "segment bigint, term string, documents bigint, uses bigint, packed binary"
)

RACK_BYTES = 2**24
BLOCK_TERMS = 2**16

# If the distinct query terms fit in this many bytes, only those terms are indexed.
VOCABULARY_BYTES = 2**20

# A posting list is short if it contains at most 1 / _SHORT_SHARE of a shard's documents.
_SHORT_SHARE = 16

_IS_TERM_BYTE = np.array(
    [octet >= 0x80 or chr(octet).isalnum() for octet in range(256)]
)
_POSTING_DTYPE = np.dtype([("place", "<u4"), ("uses", "<u4")])
_MEMBER_DTYPE = np.dtype([("doc_id", "<i8"), ("length", "<i8")])
_TILE_KEY = ("rack", "block")


@dataclass(frozen=True)
class BM25Params:
    """The BM25 parameters: ``k1`` in tenths, and ``b`` in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25


def search_documents(
    documents: DataFrame,
    queries: DataFrame,
    count: int = 20,
    weighting: BM25Params = BM25Params(),
) -> DataFrame:
    """Run :meth:`LexicalIndex.search` on an index built only for these queries."""
    query_terms, size = _query_terms(queries)
    vocabulary, metrics = materialize_step(
        query_terms.select("term").distinct(),
        "vocabulary",
        size=F.sum(F.octet_length("term") + 4),
    )
    is_small = (metrics["size"] or 0) <= VOCABULARY_BYTES
    terms = vocabulary.toArrow()["term"].combine_chunks() if is_small else None
    return LexicalIndex(documents, terms).rank(query_terms, size, count, weighting)


class PostingLists:
    """Searchable segments, with the number of ``documents`` and their ``total_length`` in terms.

    ``lists`` has a row per segment and term, plus a null-term header row listing its documents.
    """

    def __init__(self, lists: DataFrame, documents: int, total_length: int) -> None:
        self.lists = lists
        self.documents = documents
        self.total_length = total_length

    def search(
        self, queries: DataFrame, count: int = 20, weighting: BM25Params = BM25Params()
    ) -> DataFrame:
        """Find the top ``count`` positive-scoring documents for each ``query_id`` and ``text``.

        Returns ``query_id``, 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by id. A
        repeated query term counts each time, and a query without indexed terms returns no rows.
        Query ids are handled like document ids.
        """
        return self.rank(*_query_terms(queries), count, weighting)

    def rank(
        self, terms: DataFrame, size: int, count: int, weighting: BM25Params
    ) -> DataFrame:
        """Run :meth:`search` on ``size`` distinct (``query_id``, ``term``, ``repeats``) rows."""
        if count < 1:
            raise ValueError("count must be positive")
        spark = terms.sparkSession
        n_blocks = size // BLOCK_TERMS + 1
        terms = terms.withColumn("block", _hash_bucket(n_blocks, "query_id"))
        term_blocks = SizedJoinSide(
            terms.groupBy("term").agg(F.collect_set("block").alias("blocks"))
        )
        matched_lists = broadcast_or_salted_join(self.lists, term_blocks, ["term"])
        weights, metrics = self._weights(matched_lists)
        n_bytes = (metrics["size"] or 0) + self.documents * _MEMBER_DTYPE.itemsize
        n_shards = max(
            n_bytes // RACK_BYTES + 1, spark.sparkContext.defaultParallelism // n_blocks
        )

        all_blocks = F.sequence(F.lit(0).cast("bigint"), F.lit(n_blocks - 1))
        headers = self.lists.filter(F.col("term").isNull()).withColumn(
            "blocks", all_blocks
        )
        tile_lists = matched_lists.unionByName(headers).select(
            _hash_bucket(n_shards, "segment").alias("rack"),
            F.explode("blocks").alias("block"),
            *("segment", "term", "documents", "packed"),
        )
        entry = F.struct(
            "query_id", "term", (F.col("weight") * F.col("repeats")).alias("weight")
        )
        weighted = broadcast_or_salted_join(terms, SizedJoinSide(weights), ["term"])
        blocks = SizedJoinSide(
            weighted.groupBy("block").agg(F.collect_list(entry).alias("terms"))
        )
        tiles = spark.range(n_shards).select(
            F.col("id").alias("rack"), F.explode(all_blocks)
        )
        queries = broadcast_or_salted_join(tiles.toDF(*_TILE_KEY), blocks, ["block"])

        scorer = _Scorer(self.documents, self.total_length, weighting, count)
        hits = (
            tile_lists.groupBy(*_TILE_KEY)
            .cogroup(queries.groupBy(*_TILE_KEY))
            .applyInArrow(
                lambda lists, block: scorer.best(lists, block),
                "query_id bigint, doc_id bigint, score bigint",
            )
        )
        ranked = top_n_per_group(hits, ["query_id"], [F.desc("score"), "doc_id"], count)
        return ranked.select(
            "query_id", F.col("place").alias("rank"), "doc_id", "score"
        )

    def _weights(self, lists: DataFrame) -> tuple[DataFrame, dict]:
        """Return each term's IDF in thousandths, and the total byte ``size`` of the lists."""
        idf_ratio = F.lit(2.0 * self.documents + 2) / (2 * F.sum("documents") + 1)
        weights = lists.groupBy("term").agg(
            F.floor(1000 * F.ln(idf_ratio)).alias("weight"),
            (F.sum("documents") * _POSTING_DTYPE.itemsize).alias("size"),
        )
        return materialize_step(weights, "weights", size=F.sum("size"))


class LexicalIndex(PostingLists):
    """An inverted index of all documents on shared storage, optionally limited to a ``vocabulary``.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A to Z
    lowercased. A text that is null or has no terms is excluded from results and statistics.
    Null and duplicate ids are handled as described in :class:`Corpus`. A task needs tens of times
    the size of its longest text in memory.
    """

    def __init__(
        self, documents: DataFrame, vocabulary: pa.Array | None = None
    ) -> None:
        vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)
        lists = map_texts(
            Corpus(documents).texts,
            lambda batch: _build_segment(batch, vocab_bc.value),
            POSTING_LIST_SCHEMA,
        )
        is_header = F.col("term").isNull()
        lists, metrics = materialize_step(
            lists,
            "index",
            documents=F.sum(F.when(is_header, F.col("documents"))),
            uses=F.sum(F.when(is_header, F.col("uses"))),
        )
        super().__init__(lists, metrics["documents"] or 0, metrics["uses"] or 0)


@dataclass(frozen=True)
class _Scorer:
    """Ranks documents within one tile (a shard and a query block) using corpus-wide statistics."""

    documents: int
    total_length: int
    weighting: BM25Params
    count: int

    def best(self, lists: pa.Table, block: pa.Table) -> pa.Table:
        hits = [(np.zeros(0, np.int64),) * 3]
        if len(block) and lists["term"].null_count < len(lists):
            shard = _MergedIndex(lists, self)
            queries = pa.table(pc.list_flatten(block["terms"])).sort_by("query_id")
            query_ids = queries["query_id"].to_numpy()
            weights = queries["weight"].to_pylist()
            term_ids = pc.index_in(queries["term"], shard.terms).to_pylist()
            for start, end in pairwise(run_offsets(query_ids)):
                query = zip(term_ids[start:end], weights[start:end])
                cursors = [
                    shard.cursor(term, weight)
                    for term, weight in query
                    if term is not None
                ]
                doc_idx, scores = top_k_documents(
                    cursors, self.count, len(shard.ids) // _SHORT_SHARE
                )
                hits.append(
                    (
                        np.full(len(doc_idx), query_ids[start]),
                        shard.ids[doc_idx],
                        scores,
                    )
                )
        return pa.table(
            list(map(np.concatenate, zip(*hits))), ["query_id", "doc_id", "score"]
        )

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the length-normalized ``k1`` (half-saturation term frequency) in thousandths."""
        k1 = self.weighting.k1_tenths
        b = self.weighting.b_percent
        # The product can overflow 64 bits in a huge corpus, although the quotient cannot.
        relative_lengths = (
            lengths.astype(object) * (b * self.documents) // self.total_length
        )
        return k1 * (100 - b + relative_lengths.astype(np.int64))


class _MergedIndex:
    """The posting lists of many segments as one index, with documents numbered in id order."""

    def __init__(self, rows: pa.Table, scorer: _Scorer) -> None:
        is_header = pc.is_null(rows["term"])
        segments = rows.filter(is_header)
        lists = rows.filter(pc.invert(is_header))
        docs = Texts.of(segments["packed"]).data.view(_MEMBER_DTYPE)
        self.ids, id_order, doc_idx = np.unique(docs["doc_id"], True, True)
        segment = pc.index_in(
            lists["segment"], segments["segment"].combine_chunks()
        ).to_numpy()
        segment_starts = lengths_to_offsets(segments["documents"].to_numpy())[segment]

        terms = lists["term"].combine_chunks().dictionary_encode()
        sizes = lists["documents"].to_numpy()
        postings = Texts.of(lists["packed"]).data.view(_POSTING_DTYPE)
        keys = np.repeat(terms.indices.to_numpy().astype(np.int64) << 32, sizes)
        keys |= doc_idx[np.repeat(segment_starts, sizes) + postings["place"]]
        order = np.argsort(keys)
        keys = keys[order]
        term_freqs = postings["uses"][order].astype(np.int64)

        self.terms = terms.dictionary
        self._offsets = run_offsets(keys >> 32)
        self._places = keys & 0xFFFFFFFF
        length_norms = scorer.damping(docs["length"][id_order])
        self._impacts = (
            10**9 * term_freqs // (1000 * term_freqs + length_norms[self._places])
        )
        self._tops = np.maximum.reduceat(self._impacts, self._offsets[:-1])

    def cursor(self, term: int, weight: int) -> PostingCursor:
        span = slice(*self._offsets[term : term + 2])
        return PostingCursor(
            self._places[span], self._impacts[span], self._tops[term], weight
        )


def _build_segment(batch: pa.RecordBatch, vocabulary: pa.Array | None) -> dict:
    """Build a segment from one batch: a header row of documents, then a posting list per term."""
    texts = Texts.of(batch["text"]).lower_ascii()
    words = Words(texts, translate_bytes(texts.data, _IS_TERM_BYTE))
    if vocabulary is None:
        encoded = words.spellings().dictionary_encode()
        vocabulary = encoded.dictionary
        term_ids = encoded.indices
    else:
        term_ids = pc.index_in(
            words.spellings(), vocabulary.cast(pa.binary())
        ).fill_null(-1)
    ids = batch["doc_id"].to_numpy()
    lengths = words.counts[words.counts > 0]
    occurrences = term_ids.to_numpy().astype(np.int64) << 32 | parent_indices(lengths)
    occurrences = np.sort(occurrences[occurrences >= 0])
    runs = run_offsets(occurrences)
    keys = occurrences[runs[:-1]]
    list_offsets = run_offsets(keys >> 32)

    header = np.rec.fromarrays(
        [ids[words.counts > 0], lengths], _MEMBER_DTYPE
    ).tobytes()
    postings = np.rec.fromarrays(
        [keys & 0xFFFFFFFF, np.diff(runs)], _POSTING_DTYPE
    ).tobytes()
    byte_offsets = np.append(0, len(header) + list_offsets * _POSTING_DTYPE.itemsize)
    terms = vocabulary.take(keys[list_offsets[:-1]] >> 32).cast(pa.string())
    return {
        "segment": np.full(len(list_offsets), ids[0]),
        "term": pa.concat_arrays([pa.nulls(1, pa.string()), terms]),
        "documents": np.append(len(lengths), np.diff(list_offsets)),
        "uses": np.append(len(words.starts), np.diff(runs[list_offsets])),
        "packed": Texts(
            np.frombuffer(header + postings, np.uint8), byte_offsets
        ).to_binary(),
    }


def _query_terms(queries: DataFrame) -> tuple[DataFrame, int]:
    """Tokenize queries into (``query_id``, ``term``, ``repeats``) rows, and count the rows."""
    texts = Corpus(queries.select(F.col("query_id").alias("doc_id"), "text")).texts
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    term = F.explode(F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0))
    occurrences = texts.select(F.col("doc_id").alias("query_id"), term.alias("term"))
    term_counts = occurrences.groupBy("query_id", "term").agg(
        F.count("*").alias("repeats")
    )
    query_terms, metrics = materialize_step(term_counts, "queries")
    return query_terms, metrics["rows"]


def _hash_bucket(n_buckets: int, key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))
