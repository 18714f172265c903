"""Ragged array helpers for use inside a task. Variable-length rows are stored as a flat array plus row offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every row."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all ``columns`` are constant, including the final end offset."""
    n_rows = len(columns[0])
    is_boundary = np.zeros(n_rows + 1, bool)
    is_boundary[[0, n_rows]] = True
    for column in columns:
        is_boundary[1:n_rows] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def flatten_column(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary column without nulls to a flat array of ``dtype`` and its row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column holding the raw bytes of each row's values. This is the inverse of ``flatten_column``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def gather_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return ``values[ranges(starts, lengths)]`` without allocating a per-element index array."""
    slices = pa.LargeListViewArray.from_arrays(
        starts.astype(np.int64), lengths.astype(np.int64), pa.array(values)
    )
    return slices.flatten().to_numpy()


def slice_by_bytes(column: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of a string or binary column, each covering about ``target_bytes``.

    Each row counts as at least 128 bytes, which also limits the number of rows per slice.
    """
    row_sizes = np.maximum(pc.binary_length(column).to_numpy(), 128)
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(row_sizes)[:-1] // target_bytes)
    ):
        yield slice(start, stop)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` in ``column``, which limits a task's working memory."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], target_bytes):
            yield batch[row_slice]


def sliding_uint64_view(data: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    """Return an array whose element ``i`` is the 64-bit word starting at byte ``i`` of ``data``, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1,
        dtype,
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
