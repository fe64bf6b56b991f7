"""Feature hashing of whole texts for the linear models."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.hashing import span_hashes
from tillwise.llm.texts import (
    Texts,
    chunk_bounds,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_runs,
)

# Two odd 32-bit hash multipliers with well-distributed bits.
_EXTEND = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


class Sparse(NamedTuple):
    """A feature matrix in CSR format. Row ``i`` has the entries ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, num_rows: int, row_ids: np.ndarray, features: np.ndarray, bits: int
    ) -> "Sparse":
        """Count the occurrences of each feature per row. Feature ids are ``bits`` bits wide."""
        dtype = np.uint32 if num_rows.bit_length() + bits <= 32 else np.uint64
        keys = np.sort(
            row_ids.astype(dtype, copy=False) << bits
            | features.astype(dtype, copy=False)
        )
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        boundaries = np.flatnonzero(is_boundary)
        unique_keys = keys[boundaries[:-1]]
        return cls(
            np.searchsorted(unique_keys, np.arange(num_rows + 1, dtype=dtype) << bits),
            (unique_keys & (2**bits - 1)).astype(np.int64),
            np.diff(boundaries).astype(np.float32),
        )

    @classmethod
    def stacked(cls, matrices: Iterable["Sparse"]) -> "Sparse":
        """Stack ``matrices`` vertically."""
        offsets, features, values = zip(*matrices, strict=True)
        lengths = np.concatenate(
            [np.diff(matrix_offsets) for matrix_offsets in offsets]
        )
        return cls(
            lengths_to_offsets(lengths),
            np.concatenate(features),
            np.concatenate(values),
        )

    def take(self, row_ids: np.ndarray) -> "Sparse":
        """Select rows by index. Indexes may repeat."""
        starts = self.offsets[row_ids]
        ends = self.offsets[row_ids + 1]
        entries = concat_ranges(starts, ends)
        return Sparse(
            lengths_to_offsets(ends - starts),
            self.features[entries],
            self.values[entries],
        )

    def where(self, mask: np.ndarray) -> "Sparse":
        """Filter entries by a boolean ``mask``, preserving all rows."""
        return Sparse(
            lengths_to_offsets(mask)[self.offsets],
            self.features[mask],
            self.values[mask],
        )


def sanitized_text() -> Column:
    """Return ``text`` for feature extraction, with null as empty and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def iter_chunks(
    texts: pa.Array | pa.ChunkedArray,
) -> Iterator[pa.Array | pa.ChunkedArray]:
    """Iterate over consecutive chunks of whole texts, each small enough to process at once."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return (texts[start:stop] for start, stop in chunk_bounds(offsets))


def to_code_points(texts: pa.Array | pa.ChunkedArray) -> Texts:
    """Decode the texts to one element per Unicode code point."""
    utf32_bytes = str(Texts.of(texts).data, "utf-8").encode("utf-32-le")
    return Texts(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def build_alphabet(code_points: Texts) -> np.ndarray:
    """Return all characters up to the highest code point in use, for building lookup tables."""
    return np.arange(code_points.data.max(initial=0) + 1, dtype=np.uint32).view("U1")


def token_hashes(
    texts: pa.Array | pa.ChunkedArray, stem_length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, hash and stem hash of each token, ignoring case.

    A token is a run of alphanumeric characters or a run of other non-whitespace characters. Its
    stem is its first ``stem_length`` characters.
    """
    code_points = to_code_points(pc.utf8_lower(texts))
    alphabet = build_alphabet(code_points)
    char_classes = np.strings.isalnum(alphabet).astype(np.int8) + ~np.strings.isspace(
        alphabet
    )
    tokens = find_runs(char_classes[code_points.data], code_points.offsets)
    ends = np.stack([tokens.ends, np.minimum(tokens.ends, tokens.starts + stem_length)])
    return offsets_to_segment_ids(tokens.offsets), *span_hashes(
        code_points.data, tokens.starts, ends
    )


def character_ngrams(
    texts: pa.Array | pa.ChunkedArray, longest: int, bits: int
) -> Sparse:
    """Count hashed n-grams up to length ``longest``, ignoring case, digits and ASCII punctuation."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    is_ignored = (code_points < ord("a")) | (
        (code_points > ord("z")) & (code_points < 0x80)
    )
    letters = np.where(is_ignored, np.uint32(ord(" ")), code_points)
    char_rows = offsets_to_segment_ids(offsets).astype(np.uint32)
    hashes = letters * _SPREAD
    row_ids = []
    features = []
    for shift in range(longest):
        if shift:
            hashes = (hashes[:-1] * _EXTEND ^ letters[shift:]) * _SPREAD
        is_same_row = char_rows[shift:] == char_rows[: len(hashes)]
        row_ids.append(char_rows[shift:][is_same_row])
        features.append(hashes[is_same_row] >> 32 - bits)
    return Sparse.counted(
        len(texts), np.concatenate(row_ids), np.concatenate(features), bits
    )
