"""Exact deduplication of long byte substrings using suffix arrays.

A suffix array over the whole corpus would not fit in memory, but it is enough to co-locate
identical substrings in the same array:

1. Texts are split into ``segments`` so that identical windows fall in segments with the same
   anchor. Segments whose anchor is known to be unique are dropped, and the rest are deduplicated
   by anchor and a secret fingerprint of their contents.
2. The remaining segments are partitioned by anchor into chunks of bounded size. Each chunk gets a
   ``suffix_array``, in which identical windows are adjacent and are compared byte by byte.
3. A hot anchor with more text than fits in a chunk, such as a line found in a third of all
   documents, is split by recursing on its segments with longer anchors. The recursion terminates
   because the longest anchor is the window itself, which distinct windows do not share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import (
    list_array,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from labtally.llm.blocks import Block, BlockedCorpus
from labtally.llm.corpus import Corpus, materialize_step, sanitized_text
from labtally.llm.count_min import estimate_frequencies, sketch_keys
from labtally.llm.fingerprints import Fingerprinter
from labtally.llm.segments import Segments
from labtally.llm.suffix_array import suffix_array
from labtally.llm.texts import Texts
from labtally.operators.hot_keys import even_join
from labtally.operators.lookups import CandidateSet
from labtally.sources.storage import scratch_scope

# Building a suffix array uses about 100 bytes of memory per byte of text.
ARRAY_BYTES = 2**20

# Anchor lengths to try before falling back to the whole window, as fractions of the window size.
_ANCHOR_FRACTIONS = (1 / 3, 0.7, 0.92)
_ARRAYS_PER_TASK = 4
_COMPARED_BYTES = 2**20
_OCCURRENCE_SCHEMA = "anchor bigint, digest bigint, periodic boolean, doc_id bigint, start bigint, text binary"
_REPEAT_SCHEMA = "segment bigint, spans array<struct<start: bigint, end: bigint>>"


def remove_repeated_bytes(
    documents: DataFrame, window: int = 200, array_bytes: int = ARRAY_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive bytes that occurs more than once.

    Occurrences may be in the same document and may overlap, but no window spans two documents. All
    occurrences are removed, and duplicates are detected on the original input, before any removal.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed ranges, with
    zero-based ``start`` and ``end``) and ``kept`` (the remaining bytes, which may include partial
    characters). A null text is treated as empty. Null and duplicate ids are handled as described in
    :class:`Corpus`. Memory use per task is tens of times the size of its longest text.
    """
    corpus = Corpus(documents)
    text = F.col("text").cast("binary")
    kept_bytes = _remove_spans(text, lambda _: F.col("spans"))
    deduplicated = _with_repeated_spans(
        corpus.texts, corpus, window, array_bytes
    ).withColumns({"n_bytes": F.length(text).cast("bigint"), "kept": kept_bytes})
    n_removed = (F.col("n_bytes") - F.length("kept")).alias("n_removed")
    return deduplicated.select("doc_id", "n_bytes", n_removed, "spans", "kept")


def strip_repeated_text(
    documents: DataFrame, window: int = 200, array_bytes: int = ARRAY_BYTES
) -> DataFrame:
    """Apply :func:`remove_repeated_bytes` to ``text``, preserving all other columns.

    A character that is partly covered by a span is removed entirely. Documents are retained even
    if they become empty, and a null text stays null.
    """
    corpus = Corpus(documents)
    rows = corpus.documents.select("doc_id", F.struct("*").alias("row"))

    def align_spans(data: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: F.struct(
                _character_boundary(data, span["start"], -1).alias("start"),
                _character_boundary(data, span["end"], 1).alias("end"),
            ),
        )

    kept_text = _remove_spans(
        sanitized_text("row.text").cast("binary"), align_spans
    ).cast("string")
    stripped = F.col("row").withField(
        "text", F.when(F.col("row.text").isNotNull(), kept_text)
    )
    with_spans = _with_repeated_spans(rows, corpus, window, array_bytes)
    return with_spans.select(stripped.alias("stripped")).select("stripped.*")


def _with_repeated_spans(
    rows: DataFrame, corpus: Corpus, window: int, array_bytes: int
) -> DataFrame:
    """Add a ``spans`` column with each document's maximal ranges covered by repeated windows."""
    if window < 8:
        raise ValueError("window must be at least 8 bytes")
    sizes = {
        max(8, int(window * fraction) // 8 * 8) for fraction in _ANCHOR_FRACTIONS
    } | {window}
    repeats = _search(
        BlockedCorpus(corpus.texts, corpus.text_bytes),
        window,
        sorted(sizes),
        array_bytes,
    )
    merged = repeats.withColumn("spans", _merge_spans(F.col("spans"), 0))
    return rows.join(merged, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )


@scratch_scope(keep_last=True)
def _search(
    blocks: BlockedCorpus, window: int, anchor_sizes: Sequence[int], array_bytes: int
) -> DataFrame:
    """Return ``spans``, one per run of repeated windows, for each ``doc_id`` that has any.

    Runs are merged only if that introduces no additional window, so spans may overlap.
    """
    occurrences = _find_candidate_segments(blocks, window, anchor_sizes[0])
    distinct = occurrences.groupBy("anchor", "digest", "periodic").agg(
        (F.count("*") > 1).alias("copied"), F.any_value("text", True).alias("text")
    )
    segments, stats = materialize_step(
        distinct.withColumn("segment", F.monotonically_increasing_id()),
        "segments",
        size=F.sum(F.length("text")),
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length("text").alias("end"))
    )
    repeats = _find_repeated_spans(
        segments, stats["size"] or 0, window, anchor_sizes[1:], array_bytes
    )
    segment_spans = (
        segments.select(
            "segment",
            "anchor",
            "digest",
            F.when(F.col("copied"), full_span).alias("all"),
        )
        .join(repeats, "segment", "left")
        .select("anchor", "digest", F.coalesce("all", "spans").alias("spans"))
        .dropna(subset="spans")
    )
    matches = even_join(
        occurrences.drop("text"), segment_spans, ["anchor", "digest"]
    ).select("doc_id", F.col("start").alias("base"), F.inline("spans"))
    span = F.struct(
        *((F.col("base") + F.col(field)).alias(field) for field in ("start", "end"))
    )
    doc_spans = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    return materialize_step(
        doc_spans.withColumn("spans", _merge_spans(F.col("spans"), window - 1)), "spans"
    )[0]


def _find_candidate_segments(
    blocks: BlockedCorpus, window: int, anchor_bytes: int
) -> DataFrame:
    """Locate segments whose anchor may repeat. Each distinct text is emitted once per block."""
    fingerprinter = Fingerprinter()

    def find_candidates(block: Block) -> dict:
        segments = Segments(block.texts, window, anchor_bytes)
        candidate_anchors = segments.sightings[
            estimate_frequencies(block, segments.sightings) > 0
        ]
        indices = np.flatnonzero(np.isin(segments.anchor, candidate_anchors))
        starts = segments.start[indices]
        text_idx = segments.text[indices]
        data = block.texts.data.tobytes()
        bounds = zip(starts.tolist(), (starts + segments.length[indices]).tolist())
        contents = [data[start:end] for start, end in bounds]
        digests = fingerprinter.of_strings(np.array(contents, object)).view(np.int64)
        anchors = segments.anchor[indices].view(np.int64)
        order = np.lexsort((digests, anchors))
        is_duplicate = np.ones(len(indices), bool)
        is_duplicate[order[run_offsets(anchors[order], digests[order])[:-1]]] = False
        return {
            "anchor": anchors,
            "digest": digests,
            "periodic": segments.periodic[indices],
            "doc_id": block.ids[text_idx],
            "start": starts - block.texts.offsets[text_idx],
            "text": pa.array(contents, pa.binary(), mask=is_duplicate),
        }

    estimates = sketch_keys(
        blocks,
        lambda texts: Segments(texts, window, anchor_bytes).sightings,
        bytes_per_key=(window - anchor_bytes) // 2 + 1,
    )
    return materialize_step(
        blocks.apply(find_candidates, _OCCURRENCE_SCHEMA, estimates), "places"
    )[0]


def _find_repeated_spans(
    segments: DataFrame,
    size: int,
    window: int,
    longer_anchors: Sequence[int],
    array_bytes: int,
) -> DataFrame:
    """Return the ``spans`` of repeated windows for each distinct segment that has any."""
    anchor_totals = segments.groupBy("anchor").agg(
        F.sum(F.length("text")).alias("load")
    )
    hot_keys = CandidateSet(anchor_totals.filter(F.col("load") > array_bytes), "anchor")
    should_split = hot_keys.size and longer_anchors
    unsplit = (
        segments.join(hot_keys.keys, "anchor", "left_anti")
        if should_split
        else segments
    )
    n_partitions = max(
        size // (array_bytes * _ARRAYS_PER_TASK),
        segments.sparkSession.sparkContext.defaultParallelism,
    )
    repeats = (
        unsplit.select("anchor", "segment", "periodic", "copied", "text")
        .repartition(n_partitions, "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: _search_suffix_arrays(batches, window, array_bytes),
            _REPEAT_SCHEMA,
        )
    )
    if not should_split:
        return repeats
    (hot_bytes,) = hot_keys.rows.agg(F.sum("load")).first()
    hot_blocks = BlockedCorpus(
        hot_keys.filter(segments).withColumnRenamed("segment", "doc_id"), hot_bytes
    )
    return repeats.union(_search(hot_blocks, window, longer_anchors, array_bytes))


def _search_suffix_arrays(
    batches: Iterator[pa.RecordBatch], window: int, array_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Search anchor-sorted segments with one suffix array per chunk, never splitting an anchor."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        pending = _filter_unresolved_anchors(pending, complete=False)
        anchor_offsets = run_offsets(pending["anchor"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(pending["text"]).to_numpy())
        *full_chunks, last_chunk = chunk_slices(
            byte_offsets[anchor_offsets], array_bytes
        )
        for chunk in full_chunks:
            yield _find_repeated_windows(
                pending[anchor_offsets[chunk.start] : anchor_offsets[chunk.stop]],
                window,
            )
        pending = pending[anchor_offsets[last_chunk.start] :]
    if pending is not None and len(
        pending := _filter_unresolved_anchors(pending, complete=True)
    ):
        yield _find_repeated_windows(pending, window)


def _filter_unresolved_anchors(
    segments: pa.RecordBatch, complete: bool
) -> pa.RecordBatch:
    """Drop anchors that occur at only one position or whose segments all have exact duplicates."""
    offsets = run_offsets(segments["anchor"].to_numpy())
    all_periodic, all_duplicated = (
        np.logical_and.reduceat(
            segments[flag].to_numpy(zero_copy_only=False), offsets[:-1]
        )
        for flag in ("periodic", "copied")
    )
    sizes = np.diff(offsets)
    is_unresolved = ((sizes > 1) | all_periodic) & ~all_duplicated
    is_unresolved[-1] |= not complete
    return segments.filter(np.repeat(is_unresolved, sizes))


def _find_repeated_windows(segments: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find repeated windows by comparing adjacent entries in the segments' suffix array."""
    texts = Texts.of(segments["text"])
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[concat_ranges(texts.offsets[:-1], texts.lengths - window + 1)] = (
        True
    )
    suffixes = suffix_array(texts.data)
    suffixes = suffixes[is_window_start[suffixes]]

    is_repeated = np.zeros(len(texts.data), bool)
    windows = sliding_window_view(texts.data, window)
    step = max(1, _COMPARED_BYTES // window)
    for first in range(0, len(suffixes), step):
        chunk = suffixes[first : first + step + 1]
        content = windows[chunk]
        matches = np.flatnonzero((content[1:] == content[:-1]).all(axis=1))
        is_repeated[chunk[matches]] = is_repeated[chunk[matches + 1]] = True

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    segment_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    base = texts.offsets[segment_idx]
    offsets = run_offsets(segment_idx)
    spans = pa.StructArray.from_arrays(
        [starts - base, stops + window - 1 - base], ["start", "end"]
    )
    segment_ids = segments["segment"].take(segment_idx[offsets[:-1]])
    return pa.record_batch(
        {"segment": segment_ids, "spans": list_array(spans, offsets)}
    )


def _merge_spans(spans: Column, min_overlap: int) -> Column:
    """Merge sorted spans that overlap by at least ``min_overlap`` bytes."""

    def are_separate(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] - right["start"] < min_overlap, F.lit(True))

    return F.zip_with(
        F.filter(spans, lambda span, i: are_separate(F.get(spans, i - 1), span)),
        F.filter(spans, lambda span, i: are_separate(span, F.get(spans, i + 1))),
        lambda first, last: F.struct(
            first["start"].alias("start"), last["end"].alias("end")
        ),
    )


def _remove_spans(text: Column, get_spans: Callable[[Column], Column]) -> Column:
    """Return the bytes outside the spans. The string cast for joining does not alter the bytes."""

    def split_on_spans(data: Column) -> Column:
        spans = get_spans(data)
        return F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("bigint")),
            F.array_append(spans["start"], F.length(data).cast("bigint")),
            lambda start, end: F.substr(data, start + 1, end - start).cast("string"),
        )

    # Bind the text to a lambda argument to read it once. A column would be copied for every span.
    return F.array_join(F.transform(F.array(text), split_on_spans)[0], "").cast(
        "binary"
    )


def _character_boundary(text: Column, position: Column, direction: int) -> Column:
    """Return the offset of the nearest UTF-8 character boundary in the given direction."""

    def is_boundary(offset: Column) -> Column:
        return ~F.substr(text, offset + 1, F.lit(1)).between(
            F.lit(b"\x80"), F.lit(b"\xbf")
        )

    candidates = [position + direction * step for step in range(4)]
    return F.coalesce(*(F.when(is_boundary(offset), offset) for offset in candidates))
