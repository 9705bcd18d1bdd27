"""Batched, sharded lookups over billions of keys without creating one row per key.

Documents are hash-partitioned into blocks, and keys are sharded by their high bits. Blocks and
shards have a fixed target size, so their counts grow with the corpus. A block sends each shard one
request row of packed records, deduplicated by key, and the shard responds with one byte per record.
Even a hot key that appears in a third of all documents produces only one record per block.

With a very large number of shards, each request row would hold only a few records. Requests are
then routed through relays, each of which serves a range of blocks and a range of shards, and
further reduces duplicate keys.

Records carry no reference to their source. A block or relay recomputes them in the same order and
matches the responses by position. Every step is a pure function of its group, so failed tasks are
safe to retry.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.llm.arrays import lengths_to_offsets, run_offsets
from labtally.llm.tasks import ship_code
from labtally.llm.texts import Texts

BLOCK_BYTES = 2**22
SHARD_KEYS = 2**20
MAX_DIRECT_SHARDS = 2**14

REQUEST_SCHEMA = "address bigint, sender bigint, records binary, routes binary"
_RESPONSE_SCHEMA = "address bigint, sender bigint, topic string, answers binary"
_ROUTE_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class Block:
    """The documents of one block, sorted by id, and the responses to its requests."""

    number: int
    ids: np.ndarray
    texts: Texts
    mail: pa.Table | None

    def answers(self, request_type: RequestType) -> np.ndarray:
        """Return one response byte per requested record, in request order."""
        return _unpack_responses(
            self.mail.filter(pc.equal(self.mail["topic"], request_type.name))
        )


@dataclass(frozen=True)
class RequestType:
    """The record dtype and handlers for one type of lookup request.

    ``decide`` takes all records of a shard and returns one byte for each. ``stand_ins`` takes the
    shard ids and records in a relay, and returns for each record the index of the record whose
    response it can reuse: its own if it must be forwarded, or -1 if its response is known to be 1.
    """

    name: str
    record: np.dtype
    decide: Callable[[np.ndarray], np.ndarray]
    stand_ins: Callable[[np.ndarray, np.ndarray], np.ndarray]


class BlockedCorpus:
    """Documents hash-partitioned into blocks by id.

    Each row has a unique ``doc_id`` and a ``text``. ``text_bytes`` is the total size of the texts.
    """

    def __init__(self, texts: DataFrame, text_bytes: int) -> None:
        ship_code(texts.sparkSession)
        num_blocks = max(
            _ceil_div(text_bytes, BLOCK_BYTES), _default_parallelism(texts)
        )
        self._text_bytes = text_bytes
        self._rows = texts.select(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks)).alias("block"),
            "doc_id",
            "text",
        )

    def inquiry(self, request_type: RequestType, bytes_per_key: int) -> ShardedLookup:
        """Create a lookup with enough shards for about one key per ``bytes_per_key`` of text."""
        num_keys = self._text_bytes // bytes_per_key
        num_shards = max(
            _ceil_div(num_keys, SHARD_KEYS), _default_parallelism(self._rows)
        )
        return ShardedLookup(
            request_type,
            num_shards,
            1 if num_shards <= MAX_DIRECT_SHARDS else math.isqrt(num_shards) + 1,
        )

    def apply(
        self,
        func: Callable[[Block], dict],
        schema: str,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block, with its ``responses`` attached, and return the columns."""

        def process_block(rows: pa.Table, block_responses: pa.Table | None) -> pa.Table:
            rows = rows.sort_by("doc_id")
            ids = rows["doc_id"].to_numpy()
            texts = Texts.of(rows["text"])
            return pa.table(
                func(Block(rows["block"][0].as_py(), ids, texts, block_responses))
            )

        blocks = self._rows.groupBy("block")
        if responses is None:
            return blocks.applyInArrow(lambda rows: process_block(rows, None), schema)
        return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
            process_block, schema
        )


@dataclass(frozen=True)
class ShardedLookup:
    """Routes one type of request to ``shards`` shards, with ``bundle`` shards per address."""

    topic: RequestType
    shards: int
    bundle: int

    def ask(self, block: Block, keys: np.ndarray, records: np.ndarray) -> dict:
        """Build ``REQUEST_SCHEMA`` rows that route each record to the shard of its key.

        ``keys`` must be sorted in ascending order.
        """
        shard_ids = ((keys >> 32) * np.uint64(self.shards) >> 32).view(np.int64)
        if self.bundle == 1:
            return _pack_requests(block.number, shard_ids, records)
        addresses, routes = np.divmod(shard_ids, self.bundle)
        return _pack_requests(
            block.number, addresses, records, routes.astype(_ROUTE_DTYPE)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return the responses to all blocks' requests, for :meth:`BlockedCorpus.apply`."""
        if self.bundle == 1:
            return self._decided(requests)
        block_group = F.call_function("div", "sender", F.lit(self.bundle)).alias("team")
        relays = requests.select("*", block_group).groupBy("address", "team")
        forwarded = relays.applyInArrow(
            lambda rows: _Relay(self, rows).pass_on(), REQUEST_SCHEMA
        )
        relay_address = F.call_function("div", "address", F.lit(self.bundle)).alias(
            "relay"
        )
        shard_responses = (
            self._decided(forwarded)
            .select("*", relay_address)
            .groupBy("relay", "sender")
        )
        return relays.cogroup(shard_responses).applyInArrow(
            lambda rows, responses: _Relay(self, rows).pass_back(responses),
            _RESPONSE_SCHEMA,
        )

    def _decided(self, requests: DataFrame) -> DataFrame:
        def process_shard(rows: pa.Table) -> pa.Table:
            records = Texts.of(rows["records"]).data.view(self.topic.record)
            return _build_responses(rows, self.topic, self.topic.decide(records))

        return requests.groupBy("address").applyInArrow(process_shard, _RESPONSE_SCHEMA)


class _Relay:
    """Forwards requests from one group of blocks to one group of shards, and routes responses back."""

    def __init__(self, lookup: ShardedLookup, rows: pa.Table) -> None:
        self._topic = lookup.topic
        self._rows = rows.sort_by("sender")
        self._records = Texts.of(self._rows["records"]).data.view(self._topic.record)
        routes = Texts.of(self._rows["routes"]).data.view(_ROUTE_DTYPE).astype(np.int64)
        self._shards = routes + rows["address"][0].as_py() * lookup.bundle
        self._stand_ins = self._topic.stand_ins(self._shards, self._records)
        forwarded = np.flatnonzero(self._stand_ins == np.arange(len(routes)))
        self._sent = forwarded[np.argsort(routes[forwarded], kind="stable")]

    def pass_on(self) -> pa.Table:
        block_group = self._rows["team"][0].as_py()
        return pa.table(
            _pack_requests(
                block_group, self._shards[self._sent], self._records[self._sent]
            )
        )

    def pass_back(self, responses: pa.Table) -> pa.Table:
        results = np.ones(len(self._records) + 1, np.uint8)
        results[self._sent] = _unpack_responses(responses)
        return _build_responses(self._rows, self._topic, results[self._stand_ins])


def _pack_requests(
    sender: int,
    addresses: np.ndarray,
    records: np.ndarray,
    routes: np.ndarray | None = None,
) -> dict:
    offsets = run_offsets(addresses)

    def pack_by_address(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(offsets) - 1, pa.binary())
        return Texts(values.view(np.uint8), offsets * values.itemsize).to_binary()

    return {
        "address": addresses[offsets[:-1]],
        "sender": np.full(len(offsets) - 1, sender),
        "records": pack_by_address(records),
        "routes": pack_by_address(routes),
    }


def _build_responses(
    requests: pa.Table, request_type: RequestType, results: np.ndarray
) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(requests["records"]).to_numpy() // request_type.record.itemsize
    )
    return pa.table(
        {
            "address": requests["address"],
            "sender": requests["sender"],
            "topic": pa.repeat(request_type.name, len(requests)),
            "answers": Texts(results.astype(np.uint8), offsets).to_binary(),
        }
    )


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    return Texts.of(responses.sort_by("address")["answers"]).data


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)


def _default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
