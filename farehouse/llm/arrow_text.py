"""Array views of text batches, shared by the operators that run numpy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once in a task; one longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose ``column`` holds about ``size`` bytes."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        length = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
        group = np.cumsum(length) // size
        cuts = np.flatnonzero(np.diff(group)) + 1
        for start, stop in zip(np.r_[0, cuts], np.r_[cuts, batch.num_rows], strict=True):
            yield batch.slice(start, stop - start)


def texts(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The column as strings, NULL as the empty string."""
    return pc.fill_null(batch.column(column), "")


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array and the offsets of its rows in them."""
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    offsets = np.frombuffer(array.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[array.offset:array.offset + len(array) + 1].astype(np.int64)
    data = np.frombuffer(array.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set elements of ``mask`` between consecutive offsets."""
    total = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def flatten(parts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Elements of a list array and the row each one comes from."""
    return parts.flatten(), np.asarray(pc.list_parent_indices(parts), dtype=np.int64)


def words(array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words (runs without space, tab, newline or \\v \\f \\r) and the row of each."""
    found, row = flatten(pc.ascii_split_whitespace(array))
    full = pc.not_equal(pc.binary_length(found), 0)
    return found.filter(full), row[np.asarray(full)]


def codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary code of each value, and the distinct values."""
    coded = values.dictionary_encode()
    return np.asarray(coded.indices), coded.dictionary


def row_starts(row: np.ndarray, n_rows: int) -> np.ndarray:
    """Offsets of each row's elements, given the ascending row of each element."""
    return np.searchsorted(row, np.arange(n_rows + 1))
