"""Flat array representation of text batches, for vectorised processing without per-row loops."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Process data in chunks so that temporary arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 17


class Spans(NamedTuple):
    """Half-open ranges in a flat array. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def where(self, mask: np.ndarray) -> "Spans":
        """Filter the spans by a boolean mask."""
        return Spans(
            self.starts[mask], self.ends[mask], lengths_to_offsets(mask)[self.offsets]
        )


class Texts(NamedTuple):
    """Texts in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column, treating nulls as empty."""
        array = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())

    def chunks(self) -> Iterator[tuple[int, "Texts"]]:
        """Yield consecutive chunks of whole texts, each with its byte offset in ``data``."""
        for i, j in chunk_bounds(self.offsets):
            start, end = self.offsets[i], self.offsets[j]
            yield start, Texts(self.data[start:end], self.offsets[i : j + 1] - start)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Copy each range of ``data`` into a new text. The ranges may overlap."""
        offsets = lengths_to_offsets(ends - starts)
        parts = [
            self.data[concat_ranges(starts[i:j], ends[i:j])]
            for i, j in chunk_bounds(offsets)
        ]
        return Texts(np.concatenate(parts), offsets)

    def words(self) -> Spans:
        """Return the spans that match ``WORD_PATTERN``."""
        return find_runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D)),
            self.offsets,
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def find_runs(labels: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find maximal runs of the same non-zero label, splitting at text boundaries."""
    is_boundary = np.ones(len(labels) + 1, bool)
    is_boundary[1:-1] = labels[1:] != labels[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return Spans(starts, boundaries[nonzero_runs + 1], np.searchsorted(starts, offsets))


def ranges_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas, out=deltas)[:-1] > 0


def chunk_bounds(offsets: np.ndarray) -> list[tuple[int, int]]:
    """Return one or more segment index ranges, each covering about ``CHUNK_SIZE`` elements."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // CHUNK_SIZE)) + 1
    return list(pairwise([0, *boundaries.tolist(), len(offsets) - 1]))
