"""An exact Jaccard self-join of documents by their word n-grams, with adaptive prefix filtering.

With all shingles ordered from rare to frequent, two similar sets must share a prefix shingle.
If both prefixes are extended by ``m - 1``, they must share ``m``. Longer prefixes cost more to join
but leave fewer pairs to verify, so each document picks the cheapest ``m`` for its posting lists
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).

A shingle's position in its set bounds the size of any set it can match. The smaller set of a pair
is therefore *indexed* (``is_home``) only under a much shorter prefix, and the larger one *probes*
only the size bands that it could match. Pages that share a template but differ too much are not
indexed in any of the template's posting lists, and so are never compared.

Identical sets are deduplicated before the join. Finding connected components also avoids comparing
all pairs in a cluster of near-duplicates: its members are first verified against the most central
one, and after that only pairs from different groups are compared. The components are still exact.

The filters use secretly keyed 64-bit fingerprints, and identical sets are detected with two
independent ones. Every other match is verified on the words themselves.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from labtally.llm.blocks import Block, BlockedCorpus
from labtally.llm.corpus import Corpus, materialize_step
from labtally.llm.count_min import estimate_frequencies, sketch_keys
from labtally.llm.fingerprints import Fingerprinter, ExactEncoder
from labtally.llm.linking import linked_groups
from labtally.llm.texts import Texts, Words
from labtally.operators.hot_keys import with_group_aggregates
from labtally.operators.lookups import CandidateSet
from labtally.session import get_shuffle_partitions
from labtally.sources.storage import scratch_scope

MAX_MATCHES = 6

# Documents in a posting list longer than this are first verified against its central document.
LARGE_GROUP_SIZE = 16

# Documents per slice when joining a posting list, and shingles per batch (lot) when verifying it.
SLICE_DOCUMENTS = 1024
LOT_SHINGLES = 2**17

# Approximate number of size bands that one set can match in a large posting list.
_BANDS = 2
_TASK_MEETINGS, _MAX_TASKS = 2**22, 2**16

# Probability that documents sharing one shingle by chance also share the next one. It is
# high because shingles overlap.
_NEXT_MATCH_PROBABILITY = 0.25
_BYTES_PER_WORD = 6
_PARITY_WORDS = 8
_SET_SCHEMA = (
    "doc_id bigint, size bigint, digest binary, parity array<bigint>,"
    " tokens array<bigint>, first_position bigint"
)
_TILE_KEY = ("token", "lot_a", "lot_b")


class JaccardJoin:
    """Matches documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words is a single shingle. A null text or one without words has no shingles and never matches.
    Null and duplicate ids are handled as described in :class:`Corpus`. A task needs tens of times
    the size of its longest text in memory.

    ``meetings`` is the number of posting pairs compared during the most recent join.
    """

    def __init__(
        self, documents: DataFrame, width: int = 5, threshold: float = 0.8
    ) -> None:
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self._corpus = Corpus(documents)
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._sets = _build_set_signatures(self._corpus, width, self._threshold)
        digests = self._sets.dropna(subset="digest").select("doc_id", "digest")
        duplicates = with_group_aggregates(
            digests, ["digest"], representative=F.min("doc_id")
        )
        self._copies, _ = materialize_step(duplicates.drop("digest"), "copies")
        self._postings, self._longest_list = self._index()
        self.meetings = 0

    def members(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative`` (min id of identical sets)."""
        return self._labelled(self._copies, "representative")

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives as ``a`` < ``b`` with ``similarity``."""
        return self._verified(self._remaining_candidates(groups=None))

    @scratch_scope(keep_last=True)
    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (min id in the component)."""
        edges, groups = self._copies, None
        if self._longest_list > LARGE_GROUP_SIZE:
            groups = linked_groups(self._verified(self._central_candidates()))
            edges = edges.union(groups)
        edges = edges.union(
            self._verified(self._remaining_candidates(groups)).select("a", "b")
        )
        return self._labelled(linked_groups(edges.toDF("a", "b")), "component_id")

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id per component."""
        duplicates = self.components().filter(F.col("doc_id") != F.col("component_id"))
        documents = self._corpus.documents
        drop_ids = CandidateSet(duplicates.select("doc_id"), "doc_id").keys
        return documents.join(
            drop_ids, documents["doc_id"] == drop_ids["doc_id"], "left_anti"
        )

    def required_matches(self) -> DataFrame:
        """Return the number of prefix ``matches`` required for each indexed ``doc_id``."""
        return self._postings.select("doc_id", "matches").distinct()

    def _labelled(self, labels: DataFrame, name: str) -> DataFrame:
        return self._sets.join(labels.toDF("doc_id", name), "doc_id", "left").select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce(name, "doc_id").alias(name),
        )

    @scratch_scope(keep_last=True)
    def _index(self) -> tuple[DataFrame, int]:
        """Build the inverted index: one row per prefix shingle that another prefix may share."""
        representatives = self._copies.filter("doc_id = representative").select(
            "doc_id"
        )
        sets = self._sets.dropna(subset="digest").join(representatives, "doc_id")
        position = F.col("first_position") + F.col("step")
        postings = sets.select(
            "*", F.posexplode("tokens").alias("step", "token")
        ).select("token", "doc_id", "size", position.alias("position"))
        # The minimum match counts at which a posting enters the probe prefix and the index prefix.
        min_overlap = _ceil_fraction_of_size(self._threshold)
        same_size_overlap = _ceil_fraction_of_size(
            2 * self._threshold / (1 + self._threshold)
        )
        remaining = F.col("size") - F.col("position")
        probe_from = min_overlap - remaining + 1
        index_from = same_size_overlap - remaining + 1
        with_stats = with_group_aggregates(
            postings,
            ["token"],
            listed=F.count("*"),
            homes=F.count_if(index_from <= 1),
            slices=F.ceil(F.count("*") / SLICE_DOCUMENTS),
            lots=F.ceil(F.sum("size") / LOT_SHINGLES),
        )
        with_stats, _ = materialize_step(with_stats.filter("listed > 1"), "lists")

        plans = with_stats.groupBy("doc_id", "size").agg(
            F.least(_optimal_match_count(probe_from, index_from), min_overlap).alias(
                "matches"
            ),
            F.max(remaining).alias("shareable"),
        )
        num, denom = self._threshold.as_integer_ratio()
        max_overlap = F.least(remaining + F.col("matches") - 1, "shareable")
        max_size = F.call_function(
            "div", max_overlap * (num + denom), F.lit(num)
        ) - F.col("size")
        planned = with_stats.join(plans.drop("size"), "doc_id").withColumn(
            "largest_partner", max_size
        )
        viable = planned.filter(F.col("largest_partner") >= min_overlap).drop(
            "homes", "shareable"
        )
        postings, metrics = materialize_step(
            viable.join(sets.select("doc_id", "parity"), "doc_id"),
            "postings",
            longest=F.max("listed"),
        )
        return postings, metrics["longest"] or 0

    def _central_candidates(self) -> DataFrame:
        """Pair each document with the centre of its longest eligible large posting list, if any.

        The centre has the lowest fraction of rarer shingles, so it is closest to the shared text.
        """
        hot_postings = self._postings.filter(F.col("listed") > LARGE_GROUP_SIZE)
        divergence = F.struct(
            F.col("position") / F.col("size"), -F.col("size"), "doc_id"
        )
        centres = (
            hot_postings.groupBy("token", "slices")
            .agg(F.min_by(_posting_struct(), divergence).alias("b"))
            .select("token", "b", _explode_slices("slices").alias("slice"))
        )
        members = hot_postings.select(
            "token",
            "listed",
            "lots",
            _posting_struct().alias("a"),
            _hash_slice("doc_id").alias("slice"),
        )
        posting_pairs = members.join(centres, ["token", "slice"]).filter(
            "a.doc_id != b.doc_id"
        )
        best = F.max(F.struct("listed", "token", "lots", "b")).alias("best")
        return (
            self._candidates(posting_pairs).groupBy("a").agg(best).select("a", "best.*")
        )

    def _remaining_candidates(self, groups: DataFrame | None) -> DataFrame:
        """Return candidate pairs that share a posting list and are not yet connected by ``groups``.

        A band's indexed entries are partitioned into columns and its probes into rows, so a tile
        has a bounded number of each. The indexed entries of its largest group take the last
        columns, which the probes from that group skip.
        """
        entries, metrics = materialize_step(
            _with_band_plans(self._banded(groups)),
            "open",
            meetings=F.sum(F.when(F.col("visited") > 0, F.col("hosts"))),
        )
        self.meetings = metrics["meetings"] or 0
        entry = _posting_struct().withField("group", F.col("group"))
        keys = ["token", "band", "column", "row"]
        probes = (
            entries.filter(F.col("visited") > 0)
            .withColumn("column", _explode_slices("visited"))
            .withColumn(
                "rows", F.expr("if(`column` < outer_columns, all_rows, outer_rows)")
            )
            .select(
                *keys[:3], _hash_slice("doc_id", "rows").alias("row"), entry.alias("a")
            )
        )
        column = F.when(
            F.col("inside"),
            F.col("outer_columns") + _hash_slice("doc_id", "inner_columns"),
        )
        indexed = (
            entries.filter("is_home")
            .withColumn(
                "column", column.otherwise(_hash_slice("doc_id", "outer_columns"))
            )
            .select(*keys[:3], "listed", "lots", entry.alias("b"))
            .join(probes.select(keys).distinct(), keys[:3])
        )
        # A tile has few bytes but many pairs, so set the partition count to prevent AQE coalescing.
        n_tasks = max(
            get_shuffle_partitions(entries),
            min(self.meetings // _TASK_MEETINGS, _MAX_TASKS),
        )
        pairs = probes.repartition(n_tasks, *keys).join(
            indexed.repartition(n_tasks, *keys), keys
        )
        pair_filter = (
            "a.group != b.group AND struct(b.size, b.doc_id) < struct(a.size, a.doc_id)"
        )
        return self._candidates(pairs.filter(pair_filter), ordered=True)

    def _banded(self, groups: DataFrame | None) -> DataFrame:
        """Add each posting's ``group`` and copy it to every matchable size ``band`` up to its own.

        It is indexed (``is_home``) in its own band if it could match a set of its own size.
        """
        postings = self._postings.withColumn("group", F.col("doc_id"))
        if groups is not None:
            postings = postings.join(groups.toDF("doc_id", "root"), "doc_id", "left")
            postings = postings.withColumn("group", F.coalesce("root", "group")).drop(
                "root"
            )
        band_width = max(-math.log(self._threshold) / _BANDS, 1e-3)

        def to_band(size: Column) -> Column:
            return F.when(
                F.col("listed") > LARGE_GROUP_SIZE, F.floor(F.ln(size) / band_width)
            ).otherwise(0)

        size = F.col("size")
        max_size = F.col("largest_partner")
        bands = F.sequence(
            to_band(_ceil_fraction_of_size(self._threshold)),
            to_band(F.least(size, max_size)),
        )
        is_indexed = (max_size >= size) & (F.col("band") == to_band(size))
        return postings.withColumn("band", F.explode(bands)).withColumn(
            "is_home", is_indexed
        )

    def _candidates(self, meetings: DataFrame, ordered: bool = False) -> DataFrame:
        """Return pairs whose postings ``a`` and ``b`` pass the positional filter in enough lists.

        Each pair includes the longest of those posting lists. Pairs that differ too much in size,
        or in the parity bitmaps of their hashed shingles, are dropped before aggregation.
        """
        num, denom = self._threshold.as_integer_ratio()
        a, b = F.col("a"), F.col("b")
        total_size = a["size"] + b["size"]
        matches = F.least(a["matches"], b["matches"])
        max_overlap = (
            F.least(a["size"] - a["position"], b["size"] - b["position"]) + matches - 1
        )
        hamming_distance = sum(
            F.bit_count(a["parity"][word].bitwiseXOR(b["parity"][word])).cast("bigint")
            for word in range(_PARITY_WORDS)
        )
        filtered = meetings.filter(
            (max_overlap * (num + denom) >= total_size * num)
            & (
                F.least(a["size"], b["size"]) * denom
                >= F.greatest(a["size"], b["size"]) * num
            )
            & (hamming_distance * (denom + num) <= total_size * (denom - num))
        )
        doc_ids = [a["doc_id"], b["doc_id"]]
        id_a, id_b = (F.least(*doc_ids), F.greatest(*doc_ids)) if ordered else doc_ids
        return (
            filtered.groupBy(id_a.alias("a"), id_b.alias("b"), matches.alias("matches"))
            .agg(
                F.count("*").alias("shared"),
                F.max(F.struct("listed", "token", "lots")).alias("home"),
            )
            .filter("shared >= matches")
            .select("a", "b", "home.*")
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Keep the true matches. Texts are shuffled once per pair of batches, not per candidate."""
        batch_cols = [_hash_slice(side, "lots").alias(f"lot_{side}") for side in "ab"]
        pairs, _ = materialize_step(
            candidates.select("token", *batch_cols, "a", "b"), "candidates"
        )
        tile_docs = pairs.select(
            *_TILE_KEY, F.explode(F.array("a", "b")).alias("doc_id")
        )
        needed_docs = CandidateSet(tile_docs.distinct(), "doc_id")
        texts = needed_docs.rows.join(needed_docs.thin(self._corpus.texts), "doc_id")
        width, threshold = self._width, self._threshold
        return (
            pairs.groupBy(*_TILE_KEY)
            .cogroup(texts.groupBy(*_TILE_KEY))
            .applyInArrow(
                lambda pairs, texts: _verify_pairs(pairs, texts, width, threshold),
                "a bigint, b bigint, similarity double",
            )
        )


def shingle_sets(
    texts: Texts, width: int, names: Fingerprinter | ExactEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids in ascending order, and the offsets between texts."""
    words = Words(texts.lower_ascii())
    # Pad each text with zeros so that one shorter than ``width`` still yields a shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = names.of_words(words)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = names.of_runs(padded, width)[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct = run_offsets(shingles, parent_indices(counts))[:-1]
    return shingles[distinct], np.searchsorted(distinct, offsets)


@scratch_scope(keep_last=True)
def _build_set_signatures(corpus: Corpus, width: int, threshold: Fraction) -> DataFrame:
    """Compute the size of every shingle set, and a join signature for those that can match.

    ``tokens`` is the longest prefix that may be chosen, excluding leading shingles that are unique
    to the document. A set whose shortest prefix has only unique shingles cannot match.
    """
    primary_hasher = Fingerprinter()
    secondary_hasher = Fingerprinter()

    def compute_signatures(block: Block) -> dict:
        shingles, offsets = shingle_sets(block.texts, width, primary_hasher)
        freq_levels = estimate_frequencies(block, shingles)
        sizes = np.diff(offsets)
        n_unique = segment_sums(freq_levels == 0, offsets)
        max_misses = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        matchable = np.flatnonzero((n_unique <= max_misses) & (sizes > 0))
        matchable_texts = Texts.of(block.texts.to_binary().take(matchable))
        check_hashes, check_offsets = shingle_sets(
            matchable_texts, width, secondary_hasher
        )
        digests, parities, prefixes = ([None] * len(sizes) for _ in range(3))
        for i, check_tokens in zip(
            matchable, np.split(check_hashes, check_offsets[1:-1])
        ):
            doc_slice = slice(offsets[i], offsets[i + 1])
            tokens = shingles[doc_slice].view(np.int64)
            rare_first = np.argsort(freq_levels[doc_slice], kind="stable")
            buckets = np.bincount(
                tokens & (64 * _PARITY_WORDS - 1), minlength=64 * _PARITY_WORDS
            )
            digests[i] = xxhash.xxh3_64_digest(tokens) + xxhash.xxh3_64_digest(
                check_tokens
            )
            parities[i] = np.packbits(buckets & 1).view(np.int64)
            prefixes[i] = tokens[rare_first[n_unique[i] : max_misses[i] + MAX_MATCHES]]
        return {
            "doc_id": block.ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "parity": pa.array(parities, pa.list_(pa.int64())),
            "tokens": pa.array(prefixes, pa.list_(pa.int64())),
            "first_position": n_unique,
        }

    blocks = BlockedCorpus(corpus.texts, corpus.text_bytes)
    estimates = sketch_keys(
        blocks,
        lambda texts: shingle_sets(texts, width, primary_hasher)[0],
        _BYTES_PER_WORD,
    )
    return materialize_step(
        blocks.apply(compute_signatures, _SET_SCHEMA, estimates), "sets"
    )[0]


def _optimal_match_count(probe_from: Column, index_from: Column) -> Column:
    """Return the match count that minimizes a document's combined join and verification cost.

    A posting is compared with its whole list at ``index_from`` matches or more, and with the list's
    indexed entries at ``probe_from`` or more. Verifying a candidate costs the size of the set.
    """

    def estimate_cost(matches: int) -> Column:
        indexed_cost = F.when(index_from <= matches, F.col("listed") - 1)
        join_cost = F.sum(
            indexed_cost.when(probe_from <= matches, F.col("homes")).otherwise(0)
        )
        candidates = join_cost * _NEXT_MATCH_PROBABILITY ** (matches - 1)
        return join_cost + candidates * F.col("size")

    choices = [
        F.struct(estimate_cost(matches).alias("cost"), F.lit(matches).alias("matches"))
        for matches in range(1, MAX_MATCHES + 1)
    ]
    return F.least(*choices)["matches"]


def _with_band_plans(entries: DataFrame) -> DataFrame:
    """Add each band's slice counts, and whether an entry is ``inside`` the band's largest group.

    ``visited`` is the number of columns an entry probes, and ``hosts`` the number of entries they
    index. Bands with no indexed entries or only one group yield no new pairs and are dropped.
    """
    band_keys = ["token", "band", "slices"]
    is_indexed = F.col("is_home")
    plans = (
        entries.groupBy(*band_keys, "group")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(is_indexed).alias("homes"),
            F.min(F.when(is_indexed, F.col("size"))).alias("least"),
            F.max(F.when(is_indexed, F.col("largest_partner"))).alias("most"),
        )
        .groupBy(band_keys)
        .agg(
            F.max(F.struct("entries", "homes", "group")).alias("main"),
            *(F.sum(name).alias(name) for name in ("entries", "homes")),
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
        .filter("homes > 0 AND entries > main.entries")
        .withColumn("slice", _explode_slices("slices"))
    )
    in_main_group = F.col("group") == F.col("main.group")
    n_outer_indexed = F.col("homes") - F.col("main.homes")
    n_comparisons = F.when(in_main_group, n_outer_indexed).otherwise(F.col("homes"))
    may_match = F.expr("size BETWEEN `least` AND most AND largest_partner >= `least`")
    entry_counts = {
        "all_rows": F.col("entries"),
        "outer_rows": F.col("entries") - F.col("main.entries"),
        "inner_columns": F.col("main.homes"),
        "outer_columns": n_outer_indexed,
    }
    slices = {
        name: F.ceil(count / SLICE_DOCUMENTS) for name, count in entry_counts.items()
    }
    columns = slices["outer_columns"] + F.when(in_main_group, 0).otherwise(
        slices["inner_columns"]
    )
    planned = entries.withColumn("slice", _hash_slice("doc_id")).join(
        plans, [*band_keys, "slice"]
    )
    return planned.filter(is_indexed | may_match).select(
        *entries.columns,
        in_main_group.alias("inside"),
        n_comparisons.alias("hosts"),
        F.when(may_match, columns).otherwise(0).alias("visited"),
        *(count.alias(name) for name, count in slices.items()),
    )


def _verify_pairs(
    pairs: pa.Table, texts: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    texts = texts.sort_by("doc_id")
    shingles, offsets = shingle_sets(Texts.of(texts["text"]), width, ExactEncoder())
    sets = np.split(shingles, offsets[1:-1])
    a, b = (
        np.searchsorted(texts["doc_id"].to_numpy(), pairs[side].to_numpy())
        for side in "ab"
    )
    overlap = np.array(
        [_intersection_size(sets[i], sets[j]) for i, j in zip(a, b)], np.int64
    )
    union = np.diff(offsets)[a] + np.diff(offsets)[b] - overlap
    scored_pairs = pa.table(
        {"a": pairs["a"], "b": pairs["b"], "similarity": overlap / union}
    )
    return scored_pairs.filter(
        overlap * threshold.denominator >= union * threshold.numerator
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return np.count_nonzero(merged[1:] == merged[:-1])


def _ceil_fraction_of_size(fraction: Fraction) -> Column:
    """Return ``fraction`` of the set's size, rounded up."""
    num, denom = fraction.as_integer_ratio()
    return F.call_function("div", F.col("size") * num + denom - 1, F.lit(denom))


def _posting_struct() -> Column:
    return F.struct("doc_id", "size", "position", "matches", "parity")


def _hash_slice(id_col: str, slices: str = "slices") -> Column:
    return F.pmod(F.xxhash64(id_col), F.col(slices))


def _explode_slices(slices: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(slices) - 1))
