"""Naive reference implementations of the operators. Texts are passed as ``{doc_id: text}``."""

from __future__ import annotations

import base64
import math
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, permutations

import tiktoken

from labtally.llm.pretokenize import SPLIT_PATTERN
from labtally.llm.queries import tokenizer_file

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width: int) -> list:
    return [items[i : i + width] for i in range(len(items) - width + 1)]


def shingles(text: str | None, width: int) -> frozenset:
    tokens = tuple(words((text or "").translate(_LOWER)))
    return frozenset(sliding_windows(tokens, width) or [tokens] if tokens else [])


def links(texts: dict, width: int, threshold: str) -> dict[tuple[int, int], float]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    similarities = {}
    for a, b in combinations(sorted(shingle_sets), 2):
        intersection = len(shingle_sets[a] & shingle_sets[b])
        union = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection
        if intersection and intersection * denominator >= numerator * union:
            similarities[a, b] = intersection / union
    return similarities


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def remove_duplicate_windows(
    texts: dict, width: int
) -> dict[int, tuple[int, int, str]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = tuple(words(texts[doc_id])), set()
        for i, window in enumerate(sliding_windows(tokens, width)):
            if window in seen:
                removed.update(range(i, i + width))
            seen.add(window)
        deduplicated = " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )
        result[doc_id] = (len(tokens), len(removed), deduplicated)
    return result


def without_repeated_bytes(
    texts: dict, width: int
) -> dict[int, tuple[list, list[bytes]]]:
    """Return the removed duplicate spans and the remaining byte segments for each text."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        window for data in encoded.values() for window in sliding_windows(data, width)
    )
    result = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for i, window in enumerate(sliding_windows(data, width)):
            if counts[window] > 1:
                duplicate_mask[i : i + width] = b"\1" * width
        removed_spans, segments, start = [], [], 0
        for is_duplicate, run in groupby(duplicate_mask):
            end = start + len(list(run))
            if is_duplicate:
                removed_spans.append((start, end))
            else:
                segments.append(data[start:end])
            start = end
        result[doc_id] = (removed_spans, segments)
    return result


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = sliding_windows(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + j for i, gram in enumerate(trigrams) if counts[gram] > 1 for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        num_duplicate_lines,
        len(repeated),
    )


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    large = sorted(
        (length for length in lengths if 3 * length > capacity), reverse=True
    )
    bins = []
    while large:
        bins.append([large.pop(0)])
        if best_fit := next(
            (other for other in large if bins[-1][0] + other <= capacity), None
        ):
            large.remove(best_fit)
            bins[-1].append(best_fit)
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        candidate_bins = [items for items in bins if sum(items) + length <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


def ppm_probabilities(training: list[bytes], text: bytes, order: int) -> list[float]:
    """Return the PPM probability of each byte, using escape method C with exclusion."""
    context_counts = defaultdict(Counter)
    for example in training:
        for i, byte in enumerate(example):
            for context_len in range(min(i, order) + 1):
                context_counts[example[i - context_len : i]][byte] += 1
    probabilities = []
    for i, byte in enumerate(text):
        probability, excluded = 1.0, set()
        for context_len in range(min(i, order), -1, -1):
            if counts := context_counts.get(text[i - context_len : i]):
                total = len(counts) + sum(
                    counts[symbol] for symbol in counts.keys() - excluded
                )
                probability *= (counts[byte] or len(counts)) / total
                if counts[byte]:
                    break
                excluded |= counts.keys()
        else:
            probability /= 256 - len(excluded)
        probabilities.append(probability)
    return probabilities


def audited(
    rows: list[tuple[set, set]], filters: str, labels: str
) -> dict[tuple, tuple]:
    """Return audit counts per filter order and step, given ``(failed_filters, labels)`` rows."""
    step_counts, total_removed = {}, Counter()
    for order in permutations(filters):
        remaining, already_removed = rows, []
        for step, name in enumerate(order, 1):
            removed = [row for row in remaining if name in row[0]]
            remaining = [row for row in remaining if name not in row[0]]
            redundant = sum(name in failed for failed, _ in already_removed)
            unique = sum(failed == {name} for failed, _ in rows)
            by_label = [
                sum(label in row_labels for _, row_labels in removed)
                for label in labels
            ]
            step_counts[order, step] = (
                len(remaining),
                len(removed),
                redundant,
                unique,
                *by_label,
            )
            total_removed[name] += len(removed)
            already_removed = already_removed + removed
    return {
        key: (*counts, total_removed[key[0][key[1] - 1]])
        for key, counts in step_counts.items()
    }


def rank_by_bm25(
    texts: dict, queries: dict, top_k: int, k1: int = 12, b: int = 25
) -> list:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").translate(_LOWER))

    term_freqs = {
        doc_id: Counter(tokenize(text))
        for doc_id, text in texts.items()
        if tokenize(text)
    }
    lengths = {doc_id: counts.total() for doc_id, counts in term_freqs.items()}
    num_docs = len(term_freqs)
    total_length = sum(lengths.values())
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)

    def score(doc_id: int, term: str) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        tf = term_freqs[doc_id][term]
        norm = 100 - b + b * lengths[doc_id] * num_docs // total_length
        return tf and idf * (10**9 * tf // (1000 * tf + k1 * norm))

    rows = []
    for query_id, text in queries.items():
        scores = {
            doc_id: sum(score(doc_id, term) for term in tokenize(text))
            for doc_id in term_freqs
        }
        rows += _leaders(
            query_id, {key: score for key, score in scores.items() if score}, top_k
        )
    return sorted(rows)


def rank_by_dot_product(vectors: dict, queries: dict, top_k: int, scale: int) -> list:
    def quantize(embeddings: dict) -> dict:
        return {
            key: [math.floor(scale * x) for x in vector]
            for key, vector in embeddings.items()
            if vector is not None
            and None not in vector
            and all(map(math.isfinite, vector))
        }

    rows, quantized = [], quantize(vectors)
    for query_id, query in quantize(queries).items():
        candidate_ids = quantized.keys() - {query_id}
        scores = {
            key: sum(a * b for a, b in zip(query, quantized[key]))
            for key in candidate_ids
        }
        rows += _leaders(query_id, scores, top_k)
    return sorted(rows)


def _leaders(query_id: int, scores: dict, top_k: int) -> list[tuple]:
    top_ids = sorted(scores, key=lambda key: (-scores[key], key))[:top_k]
    return [(query_id, rank, key, scores[key]) for rank, key in enumerate(top_ids, 1)]


@cache
def tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = (line.split() for line in tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
