"""A distributed count-min sketch whose size scales with the corpus.

See Cormode and Muthukrishnan, "An improved data stream summary" (2005). A sketch small enough to
broadcast would saturate and report every key as frequent, so this one is sharded by key. Each
block's local sketch is nearly empty, so it is shuffled in sparse form: one entry per key, holding
the seed that selects its counters and the count to add. A shard sums these entries and responds
with the minimum counter for each key. Collisions can only increase an estimate.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from labtally.llm.arrays import seeded_hash, run_offsets
from labtally.llm.blocks import REQUEST_SCHEMA, Block, BlockedCorpus, RequestType
from labtally.llm.corpus import materialize_step
from labtally.llm.texts import Texts

DEPTH = 3
COUNTERS_PER_KEY = 4

_ENTRY_DTYPE = np.dtype("<u4")
_COUNT_BITS = 5
_MAX_COUNT = 2**_COUNT_BITS - 1
_MAX_RELAYED = 32


def sketch_keys(
    blocks: BlockedCorpus,
    extract_keys: Callable[[Texts], np.ndarray],
    bytes_per_key: int,
) -> DataFrame:
    """Count the 64-bit keys of all blocks and return responses for :func:`estimate_frequencies`.

    ``bytes_per_key`` is the approximate amount of text per key, and is only used to size the shards.
    """
    lookup = blocks.inquiry(_FREQUENCY_REQUEST, bytes_per_key)

    def build_sparse_sketch(block: Block) -> dict:
        keys, counts = _count_keys(extract_keys(block.texts))
        entries = keys.astype(_ENTRY_DTYPE) << _COUNT_BITS | np.minimum(
            counts, _MAX_COUNT
        ).astype(_ENTRY_DTYPE)
        return lookup.ask(block, keys, entries)

    return materialize_step(
        lookup.answer(blocks.apply(build_sparse_sketch, REQUEST_SCHEMA)), "estimates"
    )[0]


def estimate_frequencies(block: Block, keys: np.ndarray) -> np.ndarray:
    """Estimate the corpus-wide frequency level of each key that the block was sketched with.

    The scale is logarithmic, and a key has the same level in every block. Level 0 guarantees that
    it occurs only once. Intermediate counts are capped, which flattens the levels of hot keys.
    """
    levels = block.answers(_FREQUENCY_REQUEST)
    repeated = np.flatnonzero(levels)
    positions = pd.Index(_count_keys(keys)[0][repeated]).get_indexer(keys)
    return np.append(levels[repeated], np.uint8(0))[positions]


def _count_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    return keys[offsets[:-1]], np.diff(offsets)


def _merge_and_estimate(entries: np.ndarray) -> np.ndarray:
    seeds = (entries >> _COUNT_BITS).astype(np.uint64)
    counts = (entries & _MAX_COUNT).view(np.uint32)
    width = COUNTERS_PER_KEY * len(entries)
    min_counts = np.full(len(entries), np.iinfo(np.uint32).max, np.uint32)
    for row in range(DEPTH):
        buckets = ((seeded_hash(seeds, row + 1) >> 32) * np.uint64(width) >> 32).view(
            np.int64
        )
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(min_counts, counters[buckets], out=min_counts)
    return np.ceil(7 * np.log2(min_counts, dtype=np.float32))


def _cap_relayed_entries(shards: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Forward at most ``_MAX_RELAYED`` entries per shard and seed.

    The remaining entries reuse the estimate of the first one.
    """
    counter_keys = shards << 32 | entries >> _COUNT_BITS
    order = np.argsort(counter_keys, kind="stable")
    offsets = run_offsets(counter_keys[order])
    run_starts = np.repeat(offsets[:-1], np.diff(offsets))
    representatives = np.empty_like(order)
    representatives[order] = np.where(
        np.arange(len(order)) - run_starts < _MAX_RELAYED, order, order[run_starts]
    )
    return representatives


_FREQUENCY_REQUEST = RequestType(
    "frequency", _ENTRY_DTYPE, _merge_and_estimate, _cap_relayed_entries
)
