"""Bin-pack tokenised documents into as few training sequences as possible.

A sequence holds at most two pieces longer than a third of its capacity, so those large pieces are
paired by greedy matching. The rest are then packed with best-fit decreasing. The result depends
only on the number of pieces of each length, so it is planned on a length histogram, whose size is
bounded by the capacity, and matches packing the whole corpus on a single machine. Each piece is
assigned a slot by its rank among the pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labtally.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from labtally.llm.bpe import Codec, pack_token_ids
from labtally.llm.corpus import Corpus, column_named, materialize_step
from labtally.llm.tasks import map_texts
from labtally.llm.texts import Texts
from labtally.llm.vocabulary import Vocabulary
from labtally.operators.lookups import ID_BYTES, broadcast_or_materialize

CAPACITY = 2048

# Approximate maximum bucket size when ranking pieces of the same length.
_PIECES_PER_BUCKET = 20_000


class SlotRange(NamedTuple):
    """Slots for ``pieces`` pieces of the same ``length``, starting at rank ``first_rank``.

    The slots span consecutive sequences, ``per_sequence`` in each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    first_offset: int
    per_sequence: int


def chunk_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, a 0-based ``piece``, ``start`` (the token offset in the document),
    ``length`` and ``ids``. All pieces but the first are full. A null or empty text yields one piece
    containing only ``end_id``. See :class:`Corpus` for how null and duplicate ids are handled.
    """
    codec = Codec(documents.sparkSession.sparkContext.broadcast(vocabulary))

    def chunk_batch(batch: pa.RecordBatch) -> dict:
        token_ids, offsets = codec.encode(Texts.of(batch["text"]))
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = parent_indices(piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        ends = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pack_token_ids(
                np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(lengths)
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(Corpus(documents).texts, chunk_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing any columns with those names.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``. Other columns are passed through, and
    duplicate rows each get their own slot. Raises ``ValueError`` if a length is null or not between
    1 and ``capacity``. Sequences are numbered from 0 and have no gaps. The result does not depend
    on how the input is partitioned.
    """
    passthrough_columns = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    row = F.struct(*map(column_named, passthrough_columns)).alias("row")
    keyed = pieces.select("doc_id", "piece", F.col("length").cast("bigint"), row)
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    keyed, metrics = materialize_step(
        keyed, "pieces", misfits=F.count_if(~has_valid_length)
    )
    if metrics["misfits"]:
        raise ValueError(
            f"{metrics['misfits']} pieces have no length between 1 and {capacity}"
        )

    histogram = dict(keyed.groupBy("length").count().collect())
    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slot_ranges = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), names=SlotRange._fields)
    )
    num_buckets = -(-max(histogram.values(), default=1) // _PIECES_PER_BUCKET)

    slot_idx = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_idx, "per_sequence"
    )
    offset = F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
    return (
        _rank_pieces(keyed, num_buckets)
        .join(broadcast_or_materialize(slot_ranges, plan.size * ID_BYTES), "length")
        .filter(slot_idx.between(0, F.col("pieces") - 1))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Allocate slots for all pieces from a histogram of their lengths.

    Sequences with the same layout are handled as one range. Each length splits off at most two
    ranges, and filling a range at least halves its free space. The plan therefore has
    ``O(capacity * log(capacity))`` entries, regardless of the number of pieces.
    """
    plan = _PackingPlan(histogram, capacity)
    plan.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        plan.fit(length)
    return plan.seats


class _PackingPlan:
    """Packing state. ``gaps`` is a sorted list of (free space, first sequence, sequence count)."""

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.waiting = Counter(histogram)
        self.seats: list[SlotRange] = []
        self.gaps: list[tuple[int, int, int]] = []
        self.sequences = 0

    def match(self, lengths: list[int]) -> None:
        """Repeatedly pair the longest remaining piece with the longest that still fits, if any."""
        while lengths:
            longest = lengths[-1]
            num_candidates = bisect_right(lengths, self.capacity - longest)
            if num_candidates == len(lengths) and self.waiting[longest] == 1:
                num_candidates -= 1
            matched_lengths = (
                [longest, lengths[num_candidates - 1]] if num_candidates else [longest]
            )
            num_sequences = min(
                self.waiting[length] // matched_lengths.count(length)
                for length in matched_lengths
            )
            free_space = self.capacity
            for length in matched_lengths:
                free_space = self._seat(
                    length, 1, free_space, self.sequences, num_sequences
                )
            insort(self.gaps, (free_space, self.sequences, num_sequences))
            self.sequences += num_sequences
            for length in set(matched_lengths):
                if not self.waiting[length]:
                    del lengths[bisect_left(lengths, length)]

    def fit(self, length: int) -> None:
        """Pack the remaining pieces of one length by best fit, opening new sequences as needed."""
        while remaining := self.waiting[length]:
            best_fit_idx = bisect_left(self.gaps, (length,))
            if best_fit_idx < len(self.gaps):
                free_space, first_sequence, num_sequences = self.gaps.pop(best_fit_idx)
            else:
                free_space = self.capacity
                first_sequence = self.sequences
                num_sequences = -(-remaining // (free_space // length))
                self.sequences += num_sequences
            per_sequence = min(free_space // length, remaining)
            num_used = min(num_sequences, remaining // per_sequence)
            insort(
                self.gaps,
                (
                    self._seat(
                        length, per_sequence, free_space, first_sequence, num_used
                    ),
                    first_sequence,
                    num_used,
                ),
            )
            if num_used < num_sequences:
                insort(
                    self.gaps,
                    (free_space, first_sequence + num_used, num_sequences - num_used),
                )

    def _seat(
        self,
        length: int,
        per_sequence: int,
        free_space: int,
        first_sequence: int,
        num_sequences: int,
    ) -> int:
        """Allocate ``per_sequence`` slots in each sequence of a range and return the space left."""
        first_rank = self.histogram[length] - self.waiting[length]
        self.seats.append(
            SlotRange(
                length,
                first_rank,
                per_sequence * num_sequences,
                first_sequence,
                self.capacity - free_space,
                per_sequence,
            )
        )
        self.waiting[length] -= per_sequence * num_sequences
        return free_space - per_sequence * length


def _rank_pieces(pieces: DataFrame, num_buckets: int) -> DataFrame:
    """Add each piece's 0-based ``rank`` among the pieces of the same length.

    Ranking is bucketed to avoid skew, as one length may account for a third of all pieces.
    """
    num_buckets = max(num_buckets, 64)
    pieces = pieces.withColumn(
        "lot", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_buckets))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        pieces.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lot").orderBy("doc_id", "piece")
    )
    return pieces.join(bucket_offsets, ["length", "lot"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )
