"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Iterable, Sequence

import xxhash

from tillwise.llm.texts import WORD_PATTERN


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def windows(items: Sequence, length: int) -> list:
    return [items[start : start + length] for start in range(len(items) - length + 1)]


def remove_repeated_words(rows: Sequence[tuple], length: int) -> list[tuple]:
    """Return (ID, deduplicated text, word count, removed word count) for each (ID, text) row."""
    tokenized = [tuple(words(text)) for _, text in rows]
    counts = Counter(
        window for tokens in tokenized for window in windows(tokens, length)
    )
    results = []
    for (doc_id, _), tokens in zip(rows, tokenized, strict=True):
        duplicate_starts = [
            i for i, window in enumerate(windows(tokens, length)) if counts[window] > 1
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        deduped = " ".join(
            word for position, word in enumerate(tokens) if position not in removed
        )
        results.append((doc_id, deduped, len(tokens), len(removed)))
    return results


def remove_previously_seen_bytes(rows: Sequence[tuple], length: int) -> list[tuple]:
    """Remove byte windows that also occur in a document with a lower ID (nulls last).

    Return (ID, deduplicated bytes, byte count, removed byte count, removed span count) for each
    (ID, text) row.
    """
    ranked = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank = {}
    for rank, data in sorted(ranked, reverse=True):
        min_rank.update(dict.fromkeys(windows(data, length), rank))
    results = []
    for (doc_id, _), (rank, data) in zip(rows, ranked, strict=True):
        duplicate_starts = [
            i
            for i, window in enumerate(windows(data, length))
            if min_rank[window] < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        deduped = bytes(
            byte for position, byte in enumerate(data) if position not in removed
        )
        results.append(
            (
                doc_id,
                deduped,
                len(data),
                len(removed),
                sum(p - 1 not in removed for p in removed),
            )
        )
    return results


def simhash(text: str | None, length: int = 3) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = windows(tokens, min(length, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def best_window_similarity(
    text: str | None, item: str | None, length: int = 5
) -> float:
    """Return the highest weighted Jaccard similarity of ``item`` to a same-length text window."""
    doc_tokens, item_tokens = (
        tuple(re.findall(r"[^\W_]+", (value or "").lower())) for value in (text, item)
    )
    if not doc_tokens or not item_tokens:
        return 0.0
    length = min(length, len(item_tokens))
    item_counts = Counter(windows(item_tokens, length))
    window_counts = (
        Counter(windows(window, length))
        for window in windows(doc_tokens, min(len(item_tokens), len(doc_tokens)))
    )
    return max(
        (counts & item_counts).total() / (counts | item_counts).total()
        for counts in window_counts
    )
