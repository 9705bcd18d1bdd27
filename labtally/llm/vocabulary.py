"""Byte-level BPE vocabulary and merge rules for encoding pre-tokenized pieces of text."""

from __future__ import annotations

import base64
import heapq
import json
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from labtally.llm.arrays import list_array, parent_indices, run_offsets
from labtally.llm.texts import Texts

# Vectorized merging needs one pass per merge, so pieces longer than this use a heap instead.
_LOCKSTEP_BYTES = 96
_NO_MERGE = 2**31 - 1


class Vocabulary:
    """BPE ``tokens`` indexed by id, and ``merges`` mapping an id pair to (priority, merged id).

    With ``whole_pieces``, a piece found in the vocabulary is encoded as that token even if no
    sequence of merges produces it.
    """

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: dict[tuple[int, int], tuple[int, int]],
        whole_pieces: bool,
    ) -> None:
        id_to_token = {token_id: token for token, token_id in tokens.items()}
        self.tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array([tokens[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(
            [left << 32 | right for left, right in merges], dtype=np.int64
        )
        self._priority, self._joined = np.array(
            [*merges.values(), (_NO_MERGE, -1)]
        ).T.copy()
        self._whole_pieces = whole_pieces

    @classmethod
    def from_ranks(cls, path: str | Path) -> Vocabulary:
        """Load a tiktoken rank file, which has a base64 token and its id on each line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {base64.b64decode(token): int(rank) for token, rank in lines}
        merges = {
            (tokens[token[:split]], tokens[token[split:]]): (rank, rank)
            for token, rank in tokens.items()
            for split in range(1, len(token))
            if token[:split] in tokens and token[split:] in tokens
        }
        return cls(tokens, merges, whole_pieces=True)

    @classmethod
    def from_tokenizer_json(cls, path: str | Path) -> Vocabulary:
        """Load a Hugging Face tokenizers file, rejecting anything but plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            config["normalizer"]
            or model["type"] != "BPE"
            or pre_tokenizer | required != pre_tokenizer
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (vocab[left], vocab[right]): (priority, vocab[left + right])
            for priority, (left, right) in enumerate(pairs)
        }
        # The file encodes bytes with no visible Latin-1 character as code points from U+0100 up.
        escaped_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
        byte_decoder = dict(enumerate(escaped_bytes, start=0x100))
        tokens = {
            token.translate(byte_decoder).encode("latin-1"): vocab[token]
            for token in vocab
        }
        return cls(tokens, merges, whole_pieces=model.get("ignore_merges", False))

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece's bytes as token ids, merging pairs by priority, then leftmost first."""
        whole_ids = pc.index_in(
            pieces, self.tokens if self._whole_pieces else self.tokens[:0]
        )
        is_whole = whole_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = pc.binary_length(pieces).to_numpy() > _LOCKSTEP_BYTES
        short_idx = np.flatnonzero(~is_whole & ~is_long)
        long_idx = np.flatnonzero(~is_whole & is_long)
        encoded = [
            list_array(whole_ids.drop_null(), np.arange(is_whole.sum() + 1)),
            self._merge_in_lockstep(Texts.of(pieces.take(short_idx))),
            pa.array(
                map(self._merge_by_heap, pieces.take(long_idx).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        order = np.concatenate([np.flatnonzero(is_whole), short_idx, long_idx])
        return pa.concat_arrays(encoded).take(np.argsort(order, kind="stable"))

    def _merge_in_lockstep(self, pieces: Texts) -> pa.ListArray:
        """Apply one merge per piece in each vectorized pass, removing pieces as they finish."""
        ids = self._byte_ids[pieces.data]
        piece_idx = parent_indices(pieces.lengths)
        rules = self._rules_at(np.arange(len(ids)), ids, piece_idx)
        finished = [(ids[:0], piece_idx[:0])]
        while len(ids):
            offsets = run_offsets(piece_idx)
            sort_keys = self._priority[rules] << 32 | np.arange(len(ids))
            min_keys = np.minimum.reduceat(sort_keys, offsets[:-1])
            can_merge = min_keys >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(offsets))
            finished_idx = np.flatnonzero(~is_active)
            finished.append((ids[finished_idx], piece_idx[finished_idx]))

            merge_idx = min_keys[can_merge] & 0xFFFFFFFF
            ids[merge_idx] = self._joined[rules[merge_idx]]
            is_active[merge_idx + 1] = False
            is_stale = np.zeros(len(ids), bool)
            is_stale[merge_idx] = is_stale[merge_idx - 1] = True
            active_idx = np.flatnonzero(is_active)
            ids = ids[active_idx]
            piece_idx = piece_idx[active_idx]
            rules = rules[active_idx]
            stale_idx = np.flatnonzero(is_stale[active_idx])
            rules[stale_idx] = self._rules_at(stale_idx, ids, piece_idx)
        ids, piece_idx = map(np.concatenate, zip(*finished))
        order = np.argsort(piece_idx, kind="stable")
        return list_array(ids[order].astype(np.int32), run_offsets(piece_idx[order]))

    def _rules_at(
        self, token_idx: np.ndarray, ids: np.ndarray, piece_idx: np.ndarray
    ) -> np.ndarray:
        """Return the merge rule index for each given token and its successor, or -1 if none."""
        next_idx = np.minimum(token_idx + 1, len(ids) - 1)
        rules = self._pairs.get_indexer(ids[token_idx] << 32 | ids[next_idx])
        rules[
            (next_idx == token_idx) | (piece_idx[next_idx] != piece_idx[token_idx])
        ] = -1
        return rules

    @cached_property
    def _merge_of_pair(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pairs.tolist(),
                zip(self._priority.tolist(), self._joined.tolist()),
            )
        )

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Encode one long piece using a heap and a linked list. Deleted tokens have the id -1."""
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(pos: int) -> None:
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            if merge := self._merge_of_pair.get(pair):
                heapq.heappush(heap, (merge[0], pos, pair, merge[1]))

        for pos in range(len(piece)):
            push_candidate(pos)
        while heap:
            _, pos, pair, merged_id = heapq.heappop(heap)
            if pair == ids[pos] << 32 | ids[next_pos[pos]]:
                ids[pos], ids[next_pos[pos]] = merged_id, -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(pos)
                if pos:
                    push_candidate(prev_pos[pos])
        return [token_id for token_id in ids if token_id >= 0]
