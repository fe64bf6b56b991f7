"""Pack many small records into a few rows to reduce shuffle overhead.

Spark's per-row overhead outweighs a six-byte record, so all records with the same sender and
receiver are packed into one row (a parcel). Spark groups the packed rows by ``receiver``.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tillwise.llm.texts import Texts

SCHEMA = "receiver long, sender long, records binary, passages binary"

# Typical groups fit in one chunk. A skewed group that every block writes to is read in several.
INSTALMENT_BYTES = 16 << 20


class ReceivedRecords(NamedTuple):
    """A group's received records, ordered by sender, and their decompressed passage bytes."""

    senders: np.ndarray
    records: np.ndarray
    data: np.ndarray


def pack(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    passages: Texts | None = None,
) -> pa.Table:
    """Pack records into one row per receiver.

    Equal ``receivers`` must be contiguous. ``passages``, if given, has one text per record.
    """
    bounds = np.append(np.flatnonzero(np.diff(receivers, prepend=-1)), len(receivers))
    num_rows = len(bounds) - 1
    payloads = [None] * num_rows
    if passages is not None:
        compress = zstandard.ZstdCompressor(level=1).compress
        payloads = [
            compress(passages.data[i:j]) for i, j in pairwise(passages.offsets[bounds])
        ]
    packed = Texts(
        np.frombuffer(records.tobytes(), np.uint8), bounds * records.itemsize
    )
    return pa.table(
        {
            "receiver": pa.array(receivers[bounds[:-1]], pa.int64()),
            "sender": np.full(num_rows, sender, np.int64),
            "records": packed.to_arrow(),
            "passages": pa.array(payloads, pa.binary()),
        }
    )


def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one receiver's packed rows in tables of about ``INSTALMENT_BYTES``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= INSTALMENT_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def unpack(table: pa.Table, dtype: np.dtype) -> ReceivedRecords:
    """Deserialise one receiver's packed rows into records of type ``dtype``."""
    table = table.sort_by("sender")
    packed = Texts.of(table["records"])
    decompress = zstandard.ZstdDecompressor().decompress
    data = b"".join(map(decompress, table["passages"].drop_null().to_pylist()))
    return ReceivedRecords(
        np.repeat(
            table["sender"].to_numpy(), np.diff(packed.offsets) // dtype.itemsize
        ),
        packed.data.view(dtype),
        np.frombuffer(data, np.uint8),
    )
