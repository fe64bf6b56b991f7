"""The Spark plan that finds and removes repeated windows across a corpus.

Documents are hash-partitioned into blocks of a few megabytes. Three passes reuse that shuffle:

1. Each block counts its windows by anchor in a count-min sketch, and the sketches are merged.
2. Each block routes candidate duplicate passages to a shard by anchor. The shard compares the
   windows by exact content and returns the ranges to remove.
3. Each block removes those ranges from its texts.

Blocks, sketch slices and shards grow in number with the corpus, not in size. To limit skew, each
block deduplicates its passages before sending them, and windows with a hot anchor are routed
individually by their full content. A shard that still receives the same passage from many blocks
responds to the duplicates as they stream in and retains only one copy.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm import parcels
from tillwise.llm.count_min import CountMin
from tillwise.llm.hashing import hash_bucket
from tillwise.llm.texts import (
    Texts,
    ranges_to_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tillwise.llm.windows import Passages, Windows

BLOCK_BYTES = 4 << 20
SHARDS_PER_BLOCK = 2
HOT_ANCHOR_THRESHOLD = 10_000

_REMOVED_SCHEMA = "removed array<struct<start: long, end: long>>"
_PASSAGE_DTYPE = np.dtype(
    [("doc_id", np.int64), ("start", np.int32), ("size", np.int32), ("open", bool)]
)
_RANGE_DTYPE = np.dtype([("start", np.int32), ("size", np.int32)])
_MAX_DOC_ID = np.iinfo(np.int64).max

RemovalFn = Callable[[Texts, np.ndarray], dict]


def count_corpus_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated ``windows`` in a corpus of ``total_bytes``."""

    windows: Windows
    sketch: CountMin
    total_bytes: int
    block_bytes: int = BLOCK_BYTES
    crowded_anchor: int = HOT_ANCHOR_THRESHOLD

    def cut_from(self, docs: DataFrame, remove_fn: RemovalFn, schema: str) -> DataFrame:
        """Return ``doc_id``, the ``schema`` columns and the ``removed`` byte ranges per document.

        ``remove_fn`` builds the ``schema`` columns from a batch of texts and a repeated-byte mask.
        """

        def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _find_shard_repeats(self.windows, batches)

        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self._blocks)).alias("block")
        rows = docs.select(
            block, F.col("doc_id").cast("long"), F.col("text").cast("binary")
        )
        blocks = rows.repartition("block").groupBy("block")

        sketches = blocks.applyInArrow(
            lambda table: self._sketch(table), parcels.SCHEMA
        )
        merged = sketches.groupBy("receiver").applyInArrow(
            CountMin.merge, parcels.SCHEMA
        )
        candidates = blocks.cogroup(merged.groupBy("receiver")).applyInArrow(
            lambda table, counters: self._candidates(table, counters), parcels.SCHEMA
        )
        repeats = candidates.groupBy("receiver").applyInArrow(
            find_repeats, parcels.SCHEMA
        )
        return blocks.cogroup(repeats.groupBy("receiver")).applyInArrow(
            lambda table, responses: _remove_block_repeats(table, responses, remove_fn),
            f"doc_id long, {schema}, {_REMOVED_SCHEMA}",
        )

    @property
    def _blocks(self) -> int:
        return max(math.ceil(self.total_bytes / self.block_bytes), 1)

    def _sketch(self, rows: pa.Table) -> pa.Table:
        passages = self.windows.passages(Texts.of(rows["text"]))
        return self.sketch.of_block(
            rows["block"][0].as_py(), passages.anchors, passages.counts
        )

    def _candidates(self, rows: pa.Table, counters: pa.Table) -> pa.Table:
        block = _Block(rows)
        passages = self.windows.passages(block.texts)
        estimates = self.sketch.estimates(passages.anchors, counters)
        is_hot = estimates >= self.crowded_anchor
        regular = block.without_copies(
            passages.take((estimates > 1) & ~is_hot), self.windows
        )
        hot = block.without_copies(passages.take(is_hot), self.windows)
        hot_windows = block.without_copies(
            self._one_by_one(block.texts, hot), self.windows
        )
        return block.parcels(
            Passages.joined(regular, hot_windows), SHARDS_PER_BLOCK * self._blocks
        )

    def _one_by_one(self, texts: Texts, passages: Passages) -> Passages:
        contents = texts.slices(passages.starts, passages.ends)
        per_window = replace(self.windows, anchor_length=self.windows.length).passages(
            contents
        )
        passage_ids = np.searchsorted(contents.offsets, per_window.starts, "right") - 1
        shift = passages.starts[passage_ids] - contents.offsets[passage_ids]
        return per_window._replace(
            starts=per_window.starts + shift, ends=per_window.ends + shift
        )


class _Block:
    """A block's documents, sorted so their order is deterministic across passes and retries."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.texts = Texts.of(rows["text"])
        self._copies: list[Passages] = []

    def without_copies(self, passages: Passages, windows: Windows) -> Passages:
        """Deduplicate passages within the block and record the duplicates for removal."""
        contents = self.texts.slices(passages.starts, passages.ends)
        is_duplicate, keep_mask = _find_duplicate_passages(
            windows, contents, self._doc_ids_at(passages.starts)
        )
        self._copies.append(passages.take(is_duplicate))
        return passages.take(keep_mask)

    def parcels(self, passages: Passages, num_shards: int) -> pa.Table:
        """Pack ``passages`` for comparison, plus known duplicate ranges without their content."""
        duplicates = Passages.joined(*self._copies)
        confirmed = find_runs(
            ranges_to_mask(len(self.texts.data), duplicates.starts, duplicates.ends),
            self.texts.offsets,
        )
        starts = np.concatenate([passages.starts, confirmed.starts])
        sizes = np.concatenate([passages.ends, confirmed.ends]) - starts
        is_candidate = np.arange(len(starts)) < len(passages.starts)
        shard_keys = np.concatenate(
            [passages.anchors, confirmed.starts.astype(np.uint64)]
        )
        receivers = hash_bucket(shard_keys, num_shards)
        order = np.argsort(receivers, kind="stable")
        records = np.rec.fromarrays(
            [self._doc_ids_at(starts), starts, sizes, is_candidate], _PASSAGE_DTYPE
        )
        contents = self.texts.slices(
            starts[order], (starts + sizes * is_candidate)[order]
        )
        return parcels.pack(self.number, receivers[order], records[order], contents)

    def _doc_ids_at(self, positions: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.texts.offsets, positions, "right") - 1
        return self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()[rows]


class _Received(NamedTuple):
    """Passages received by a shard: their source blocks, records and concatenated bytes."""

    blocks: np.ndarray
    records: np.ndarray
    data: np.ndarray

    @property
    def contents(self) -> Texts:
        return Texts(self.data, lengths_to_offsets(self.records["size"]))

    def take(self, mask: np.ndarray) -> "_Received":
        data = self.data[np.repeat(mask, self.records["size"])]
        return _Received(self.blocks[mask], self.records[mask], data)


def _find_shard_repeats(
    windows: Windows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges in a shard's passages, keyed by source block."""
    buffered = None
    for chunk in parcels.iter_chunks(batches):
        shard_id = chunk["receiver"][0].as_py()
        blocks, records, data = parcels.unpack(chunk, _PASSAGE_DTYPE)
        is_candidate = records["open"]
        yield from _pack_responses(
            shard_id, blocks[~is_candidate], records[~is_candidate]
        )
        candidates = _Received(blocks[is_candidate], records[is_candidate], data)
        if buffered is not None:
            is_duplicate, keep_mask = _find_duplicate_passages(
                windows, buffered.contents, buffered.records["doc_id"]
            )
            yield from _pack_responses(
                shard_id, buffered.blocks[is_duplicate], buffered.records[is_duplicate]
            )
            candidates = _Received(
                *map(
                    np.concatenate,
                    zip(buffered.take(keep_mask), candidates, strict=True),
                )
            )
        buffered = candidates
    if len(buffered.records):
        yield from _pack_responses(shard_id, *_find_repeated_ranges(windows, buffered))


def _pack_responses(
    shard_id: int, blocks: np.ndarray, ranges: np.ndarray
) -> list[pa.RecordBatch]:
    order = np.argsort(blocks, kind="stable")
    sorted_ranges = ranges[["start", "size"]].astype(_RANGE_DTYPE)[order]
    return parcels.pack(shard_id, blocks[order], sorted_ranges).to_batches()


def _find_duplicate_passages(
    windows: Windows, passages: Texts, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of exact duplicate passages and of passages to retain for comparison."""
    group_ids = passages.to_arrow().dictionary_encode().indices.to_numpy()
    is_duplicate = windows.repeats(group_ids, doc_ids)
    keep_mask, (_, first_indices) = ~is_duplicate, np.unique(
        group_ids, return_index=True
    )
    keep_mask[first_indices[np.bincount(group_ids, keep_mask) == 0]] = True
    return is_duplicate, keep_mask


def _find_repeated_ranges(
    windows: Windows, passages: _Received
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source blocks and byte ranges of repeated windows."""
    encoded = passages.contents.to_arrow().dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    spans, group_ids = windows.classified(distinct)

    window_ids = concat_ranges(spans.offsets[codes], spans.offsets[codes + 1])
    window_counts = np.diff(spans.offsets)[codes]
    doc_ids = np.repeat(passages.records["doc_id"], window_counts)
    runs = find_runs(
        windows.repeats(group_ids[window_ids], doc_ids),
        lengths_to_offsets(window_counts),
    )

    passage_ids = offsets_to_segment_ids(runs.offsets)
    starts = spans.starts[window_ids[runs.starts]]
    ends = spans.ends[window_ids[runs.ends - 1]]
    shift = (
        passages.records["start"][passage_ids] - distinct.offsets[codes[passage_ids]]
    )
    return passages.blocks[passage_ids], np.rec.fromarrays(
        [starts + shift, ends - starts], _RANGE_DTYPE
    )


def _remove_block_repeats(
    rows: pa.Table, responses: pa.Table, remove_fn: RemovalFn
) -> pa.Table:
    block = _Block(rows)
    ranges = parcels.unpack(responses, _RANGE_DTYPE).records
    mask = ranges_to_mask(
        len(block.texts.data), ranges["start"], ranges["start"] + ranges["size"]
    )
    spans = find_runs(mask, block.texts.offsets)
    doc_offsets = block.texts.offsets[offsets_to_segment_ids(spans.offsets)]
    bounds = [spans.starts - doc_offsets, spans.ends - doc_offsets]
    removed = pa.ListArray.from_arrays(
        spans.offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
    )
    return pa.table(
        {"doc_id": block.doc_ids, **remove_fn(block.texts, mask), "removed": removed}
    )
