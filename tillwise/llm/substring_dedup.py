"""Word-level exact substring deduplication with a count-min sketch prefilter."""

import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.count_min import CountMin
from tillwise.llm.hashing import span_hashes
from tillwise.llm.repeats import (
    BLOCK_BYTES,
    HOT_ANCHOR_THRESHOLD,
    RepeatSearch,
    count_corpus_bytes,
)
from tillwise.llm.texts import Spans, Texts
from tillwise.llm.windows import Windows

# Used only to size the sketch. With shorter words, more windows reach the exact pass.
TYPICAL_WORD_BYTES = 6


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 35,
    *,
    sketch_depth: int = 3,
    counters_per_key: int = 6,
    block_bytes: int = BLOCK_BYTES,
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every word covered by a window whose word sequence occurs more than once.

    The first pass builds a count-min sketch of the windows in each block of documents and merges
    the sketches. The second pass groups only the candidate duplicates, by their actual words. The
    sketch never underestimates, so no duplicates are missed. The keyword-only arguments affect
    performance but not the result.

    Returns one row per input row: ``doc_id``, ``text`` (the remaining words, joined by single
    spaces), ``n_words``, ``n_removed`` and ``removed`` (byte ranges removed from the input text).

    All occurrences are removed, including the first and those within a single document, so no
    tie-breaking is needed. Duplicate rows count as additional occurrences. Null texts are treated
    as empty, texts shorter than a window keep all their words, and long texts are not truncated.
    Ids may be null. Other columns are ignored.
    """
    windows = WordWindows(window_words, anchor_length=math.ceil(window_words / 4))
    corpus_bytes = count_corpus_bytes(docs)
    estimated_keys = corpus_bytes / TYPICAL_WORD_BYTES / windows.per_passage
    sketch = CountMin.sized_for(estimated_keys, sketch_depth, counters_per_key)
    search = RepeatSearch(windows, sketch, corpus_bytes, block_bytes, crowded_anchor)
    deduped = search.cut_from(
        docs, _remove_masked_words, "text binary, n_words long, n_removed long"
    )
    return deduped.withColumn("text", F.col("text").cast("string"))


class WordWindows(Windows):
    """Word-level windows. Every occurrence of a duplicated window is removed."""

    def units(self, texts: Texts) -> Spans:
        return texts.words()

    def unit_values(self, texts: Texts, units: Spans) -> np.ndarray:
        return span_hashes(texts.data, units.starts, units.ends)

    def classes(
        self, texts: Texts, units: Spans, window_starts: np.ndarray
    ) -> np.ndarray:
        words = texts.slices(units.starts, units.ends).to_arrow().dictionary_encode()
        word_ids = sliding_window_view(words.indices.to_numpy(), self.length)[
            window_starts
        ]
        offsets = np.arange(len(window_starts) + 1) * self.length * word_ids.itemsize
        sequences = Texts(word_ids.ravel().view(np.uint8), offsets).to_arrow()
        return sequences.dictionary_encode().indices.to_numpy()

    def repeats(self, class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return np.bincount(class_ids)[class_ids] > 1


def _remove_masked_words(
    texts: Texts, is_removed: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    words = texts.words()
    retained = words.where(~is_removed[words.starts])
    # Keep the whitespace byte after each word except a text's last, and normalise it to a space.
    has_separator = np.ones(len(retained.starts) + 1, bool)
    has_separator[retained.offsets] = False
    joined = texts.slices(retained.starts, retained.ends + has_separator[1:])
    joined.data[joined.offsets[has_separator] - 1] = ord(" ")
    return {
        "text": Texts(joined.data, joined.offsets[retained.offsets]).to_arrow(),
        "n_words": np.diff(words.offsets),
        "n_removed": np.diff(words.offsets) - np.diff(retained.offsets),
    }
