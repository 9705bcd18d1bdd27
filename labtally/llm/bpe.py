"""Byte-level BPE encoding and decoding of whole tables, without a shuffle.

Each task splits a few megabytes of text at a time into pieces, at the boundaries that
``pretokenize`` finds. The pieces are looked up in a cache, and BPE merges run only on cache misses.
Token ids are serialised as little-endian 4-byte integers, the layout that training jobs read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from labtally.llm.arrays import list_array
from labtally.llm.corpus import document_id, sanitized_text
from labtally.llm.pretokenize import piece_offsets
from labtally.llm.tasks import map_texts
from labtally.llm.texts import Texts
from labtally.llm.vocabulary import Vocabulary

PIECE_CACHE_SIZE = 2**18
_TOKEN_ID_DTYPE = np.dtype("<u4")


class Codec:
    """Per-task BPE encoder and decoder with a least-frequently-used (LFU) cache of pieces."""

    def __init__(
        self, vocabulary: Broadcast, cache_size: int = PIECE_CACHE_SIZE
    ) -> None:
        self._vocabulary = vocabulary
        self._capacity = cache_size
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offsets into them."""
        boundaries = piece_offsets(texts)
        ids_by_piece = self._look_up(Texts(texts.data, boundaries).to_binary())
        offsets = ids_by_piece.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.offsets)
        ]
        return ids_by_piece.values.to_numpy(), offsets.astype(np.int64)

    def spell(self, ids: np.ndarray) -> Texts:
        """Decode each token id to bytes. The offsets are the tokens' positions in the source text."""
        tokens = self._vocabulary.value.tokens
        if (
            ids.max(initial=0) >= len(tokens)
            or (decoded := tokens.take(ids)).null_count
        ):
            raise ValueError("a token id is not in the vocabulary")
        return Texts.of(decoded)

    def _look_up(self, pieces: pa.BinaryArray) -> pa.ListArray:
        num_cached = len(self._pieces)
        dict_encoded = pa.concat_arrays([self._pieces, pieces]).dictionary_encode()
        cache_indices = dict_encoded.indices[num_cached:]
        new_ids = self._vocabulary.value.merge(dict_encoded.dictionary[num_cached:])
        self._pieces, self._ids = dict_encoded.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        ids_by_piece = self._ids.take(cache_indices)

        access_counts = np.bincount(
            cache_indices.to_numpy(), minlength=len(self._pieces)
        )
        access_counts[:num_cached] += self._uses
        self._uses = access_counts
        if len(access_counts) > self._capacity:
            most_frequent = np.argsort(-access_counts, kind="stable")[
                : self._capacity // 2
            ]
            self._pieces, self._ids = self._pieces.take(most_frequent), self._ids.take(
                most_frequent
            )
            self._uses = access_counts[most_frequent]
        return ids_by_piece


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialise each sequence of token ids as a binary value of little-endian 4-byte integers."""
    return Texts(
        ids.astype(_TOKEN_ID_DTYPE).view(np.uint8), offsets * _TOKEN_ID_DTYPE.itemsize
    ).to_binary()


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    with_offsets: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Encode each row's text and return its ``doc_id``, ``n_tokens`` and ``ids``.

    ``with_offsets`` adds ``offsets``, the byte offset of each token in the text, so that any span
    of tokens can be traced to its source. ``with_decoded`` adds ``decoded``, the ids decoded back
    to bytes, so that the round trip can be verified in the same pass.

    Special token strings are encoded as ordinary text. A null text is treated as empty and has no
    ids. Rows with a null or duplicate ``doc_id`` are encoded like any other.
    """
    codec = Codec(documents.sparkSession.sparkContext.broadcast(vocabulary))

    def encode_batch(batch: pa.RecordBatch) -> dict:
        texts = Texts.of(batch["text"])
        ids, offsets = codec.encode(texts)
        token_counts = np.diff(offsets)
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": token_counts,
            "ids": pack_token_ids(ids, offsets),
        }
        if with_offsets or with_decoded:
            tokens = codec.spell(ids)
        if with_offsets:
            starts = tokens.offsets[:-1] - np.repeat(texts.offsets[:-1], token_counts)
            columns["offsets"] = list_array(starts.astype(np.int32), offsets)
        if with_decoded:
            columns["decoded"] = Texts(tokens.data, tokens.offsets[offsets]).to_binary()
        return columns

    schema = "doc_id bigint, n_tokens bigint, ids binary"
    schema += ", offsets array<int>" * with_offsets + ", decoded binary" * with_decoded
    return map_texts(
        documents.select(document_id(), sanitized_text().alias("text")),
        encode_batch,
        schema,
    )


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` and return its ``doc_id`` and ``decoded`` bytes.

    The output is binary because a token sequence may end in the middle of a character. Null ids
    decode to empty bytes, and an out-of-vocabulary id raises an error.
    """
    codec = Codec(encoded.sparkSession.sparkContext.broadcast(vocabulary))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        ids = Texts.of(batch["ids"])
        if (ids.offsets % _TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("token ids take four bytes each")
        tokens = codec.spell(ids.data.view(_TOKEN_ID_DTYPE))
        decoded = Texts(
            tokens.data, tokens.offsets[ids.offsets // _TOKEN_ID_DTYPE.itemsize]
        )
        return {"doc_id": batch["doc_id"], "decoded": decoded.to_binary()}

    return map_texts(
        encoded.select(document_id(), "ids"),
        decode_batch,
        "doc_id bigint, decoded binary",
    )
