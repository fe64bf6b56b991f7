"""A distributed count-min sketch whose width scales with the corpus.

Each block of the corpus builds its own sparse sketch. The counters are partitioned into slices, and
one Spark group per slice sums the counts from all blocks. Each block then receives only the merged
counters that it updated, so the full sketch is never broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.llm import parcels
from tillwise.llm.hashing import hash_bucket

ENTRIES_PER_SLICE = 1_000_000

_COUNT = np.dtype(np.uint16)
_ENTRY = np.dtype([("cell", np.uint32), ("count", _COUNT)])
MAX_COUNT = np.iinfo(_COUNT).max


@dataclass(frozen=True)
class CountMin:
    """Sketch dimensions: ``depth`` rows of ``width`` counters that saturate at ``MAX_COUNT``."""

    depth: int
    width: int
    slice_width: int

    @classmethod
    def sized_for(
        cls, num_keys: float, depth: int, counters_per_key: int
    ) -> "CountMin":
        """Size a sketch to overcount about one in ``counters_per_key ** depth`` singleton keys."""
        width = counters_per_key * max(math.ceil(num_keys), 1)
        return cls(depth, width, counters_per_key * ENTRIES_PER_SLICE)

    def of_block(self, block_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build one block's sketch and pack its non-zero counters by destination slice."""
        cells, inverse = self._cells(keys)
        sums = np.bincount(inverse, np.tile(counts, self.depth), len(cells))
        slice_ids, offsets = np.divmod(cells, self.slice_width)
        entries = np.rec.fromarrays([offsets, np.minimum(sums, MAX_COUNT)], _ENTRY)
        return parcels.pack(block_id, slice_ids, entries)

    @staticmethod
    def merge(sketches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum one slice across all sketches and emit the totals for the cells each block sent.

        A block whose counters are all saturated is emitted immediately, so entries for a hot key
        that occurs in every block do not accumulate in memory.
        """
        blocks = np.empty(0, np.int64)
        entries = np.empty(0, _ENTRY)
        saturated = np.empty(0, np.uint32)
        for chunk in parcels.iter_chunks(sketches):
            slice_id = chunk["receiver"][0].as_py()
            senders, new_entries, _ = parcels.unpack(chunk, _ENTRY)
            blocks = np.append(blocks, senders)
            entries = np.append(entries, new_entries)
            cells, inverse = np.unique(entries["cell"], return_inverse=True)
            sums = np.bincount(inverse, entries["count"]) + MAX_COUNT * np.isin(
                cells, saturated
            )
            saturated = np.union1d(saturated, cells[sums >= MAX_COUNT])
            counters = np.minimum(sums, MAX_COUNT).astype(_COUNT)[inverse]
            pending = np.isin(blocks, blocks[counters < MAX_COUNT])
            yield from parcels.pack(
                slice_id, blocks[~pending], counters[~pending]
            ).to_batches()
            blocks = blocks[pending]
            entries = entries[pending]
            counters = counters[pending]
        yield from parcels.pack(slice_id, blocks, counters).to_batches()

    def estimates(self, keys: np.ndarray, merged: pa.Table) -> np.ndarray:
        """Return an upper bound on each key's corpus-wide count, capped at ``MAX_COUNT``.

        ``keys`` must be the keys that the block's sketch was built from.
        """
        _, inverse = self._cells(keys)
        counters = parcels.unpack(merged, _COUNT).records
        return counters[inverse].reshape(self.depth, len(keys)).min(axis=0)

    def _cells(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = [
            row * self.width + hash_bucket(keys, self.width, row)
            for row in range(self.depth)
        ]
        return np.unique(np.concatenate(rows), return_inverse=True)
