"""Byte-level substring deduplication against earlier documents, using a sharded suffix array."""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillwise.llm.count_min import CountMin
from tillwise.llm.difference_cover import build_suffix_array
from tillwise.llm.repeats import (
    BLOCK_BYTES,
    HOT_ANCHOR_THRESHOLD,
    RepeatSearch,
    count_corpus_bytes,
)
from tillwise.llm.texts import Spans, Texts, lengths_to_offsets, find_runs, segment_sums
from tillwise.llm.windows import Windows

# Sets the false positive rate: one in this many suffixes with a unique anchor is still sorted.
COUNTERS_PER_ANCHOR = 512


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    block_bytes: int = BLOCK_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller id.

    Suffixes are sharded by the anchor of their first ``min_bytes`` bytes, so suffixes that share
    this prefix are always co-located. A suffix with a unique anchor cannot match and is filtered
    out before the shuffle. Each shard sorts its sampled triples, recurses on their ranks, merges in
    the remaining suffixes and compares adjacent prefixes byte by byte. The keyword-only arguments
    affect performance but not the result.

    Returns one row per input row: ``doc_id``, ``kept`` (binary, since a removal may split a
    character), ``n_bytes``, ``n_removed`` and ``removed`` (the maximal byte ranges removed).

    Substrings are matched on the original input and never span documents. Rows with the same id,
    including duplicate rows, are not deduplicated against each other, and null ids sort last. Null
    texts are treated as empty, and long texts are not truncated. Other columns are ignored.
    """
    prefixes = SuffixPrefixes(min_bytes, anchor_length=math.ceil(min_bytes / 2))
    corpus_bytes = count_corpus_bytes(docs)
    sketch = CountMin.sized_for(
        corpus_bytes / prefixes.per_passage, 1, COUNTERS_PER_ANCHOR
    )
    search = RepeatSearch(prefixes, sketch, corpus_bytes, block_bytes, crowded_anchor)
    return search.cut_from(
        docs, _remove_masked_bytes, "kept binary, n_bytes long, n_removed long"
    )


class SuffixPrefixes(Windows):
    """Fixed-length prefixes of all suffixes, each kept only in its earliest document."""

    def units(self, texts: Texts) -> Spans:
        bounds = np.arange(len(texts.data) + 1)
        return Spans(bounds[:-1], bounds[1:], texts.offsets)

    def unit_values(self, texts: Texts, units: Spans) -> np.ndarray:
        return texts.data

    def classes(
        self, texts: Texts, units: Spans, window_starts: np.ndarray
    ) -> np.ndarray:
        is_window_start = np.zeros(len(texts.data), bool)
        is_window_start[window_starts] = True
        suffixes = build_suffix_array(texts.data, self.length)
        suffixes = suffixes[is_window_start[suffixes]]
        prefixes = sliding_window_view(texts.data, self.length)[suffixes].view(
            f"S{self.length}"
        )
        class_ids = np.zeros(len(texts.data), np.int64)
        class_ids[suffixes[1:]] = np.cumsum(prefixes[1:] != prefixes[:-1])
        return class_ids[window_starts]

    def repeats(self, class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        min_doc_ids = np.full(len(class_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, class_ids, doc_ids)
        return min_doc_ids[class_ids] < doc_ids


def _remove_masked_bytes(
    texts: Texts, is_removed: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    removed = find_runs(is_removed, texts.offsets)
    n_bytes = np.diff(texts.offsets)
    n_removed = segment_sums(removed.ends - removed.starts, removed.offsets).astype(
        np.int64
    )
    retained = Texts(texts.data[~is_removed], lengths_to_offsets(n_bytes - n_removed))
    return {"kept": retained.to_arrow(), "n_bytes": n_bytes, "n_removed": n_removed}
