"""Text columns as byte arrays, for operators that work on whole texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024


def slices(batches, column: str = "text", most_bytes: int = SLICE_BYTES, most_rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each piece's texts fit in ``most_bytes``, or is one row."""
    for batch in batches:
        ends = np.cumsum(text_bytes(batch[column])[2])
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            upto = max(row + 1, min(row + most_rows, int(np.searchsorted(ends, done + most_bytes, "right"))))
            yield batch.slice(row, upto - row)
            row = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, each row's start in them, and its length.

    A null text is empty.
    """
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0]: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends[:-1] - ends[0], np.diff(ends)


def sums(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each of the given ranges, empty ranges included."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[starts + lengths] - total[starts]


def row_share(rows, limit: int, count: int):
    """Condition that keeps about ``limit`` of ``count`` rows, chosen by a hash of their id and text.

    Copies of a text under different ids are chosen one by one, so no text can fill a sample."""
    from pyspark.sql import functions as F

    if count <= limit:
        return F.lit(True)
    key = [c for c in ("doc_id", "text") if c in rows.columns]
    return F.pmod(F.xxhash64(F.lit("share"), *key), F.lit(1 << 30)) < int((1 << 30) * limit / count)


def word_hashes(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word between ASCII white space, and the number of the text it is in."""
    solid = (data != 32) & ((data < 9) | (data > 13))
    row = np.repeat(np.arange(len(lengths)), lengths)
    first = solid.copy()
    first[1:] &= ~solid[:-1] | (row[1:] != row[:-1])
    owner = row[first]
    begins = np.flatnonzero(first[solid])
    if not len(begins):
        return np.zeros(0, np.uint64), owner
    letters = data[solid].astype(np.uint64)
    sizes = np.diff(np.append(begins, len(letters)))
    powers = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    hashes = np.add.reduceat((letters + np.uint64(1)) * powers[np.arange(len(letters)) - np.repeat(begins, sizes)], begins)
    return mix(hashes), owner


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
