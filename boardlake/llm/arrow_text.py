"""Arrow batches of text, cut so that a task's memory doesn't follow the batch size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds about ``most`` bytes, or states them as a number; one longer value stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch[column] if pa.types.is_integer(batch[column].type) else pc.binary_length(batch[column])
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The values of a text column; null becomes the empty text."""
    return pc.fill_null(batch[column], "").to_pylist()


def ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column whose rows are the runs of ``values`` between ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose rows are the runs of bytes between ``offsets``."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list or binary column without nulls, and the offsets of its rows, from 0."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if pa.types.is_binary(column.type):
        data = column.buffers()[2]
        values = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    else:
        values = column.values.to_numpy(zero_copy_only=False)
    return values[offsets[0]:offsets[-1]], offsets - offsets[0]
