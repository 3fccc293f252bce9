"""Ragged NumPy arrays, stored as flat values plus row lengths, and conversions to and from Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

StringArrayLike = pa.Array | pa.ChunkedArray

# Bytes of text a task converts to arrays at once. The arrays use tens of times as much memory.
SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sum_by_row(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer values of each row."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(sorted_values)
    return sorted_values[starts], counts


def find_matching_indices(
    sorted_keys: np.ndarray, probe_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into `probe_keys` and `sorted_keys` of the fingerprints present in both."""
    # Prefilter on the low bits so that most non-matching fingerprints skip the binary search.
    mask = (1 << (16 * len(sorted_keys)).bit_length()) - 1
    prefilter = np.zeros(mask + 1, bool)
    prefilter[sorted_keys.view(np.int64) & mask] = True
    candidates = np.flatnonzero(prefilter[probe_keys.view(np.int64) & mask])
    key_indices = np.minimum(
        np.searchsorted(sorted_keys, probe_keys[candidates]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[key_indices] == probe_keys[candidates]
    return candidates[is_match], key_indices[is_match]


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers much faster than an array."""
    return array_from_offsets(
        np.ascontiguousarray(values),
        lengths_to_offsets(lengths) * values.itemsize,
        pa.binary(),
    )


def unpack_binary(
    column: StringArrayLike, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of a binary or string column that has no nulls."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(array):
        return np.zeros(0, dtype), np.zeros(0, np.int64)
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def array_from_offsets(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from the bytes between consecutive offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def nullify_unless(kept: np.ndarray, values: StringArrayLike) -> StringArrayLike:
    """Set values to null where `kept` is false.

    Avoids Arrow's `if_else`, which corrupts sliced string arrays when one branch is null.
    """
    return values.take(pa.array(np.arange(len(kept)), mask=~kept))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that hold at most `SLICE_BYTES` of `column`, plus one row."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        for start, length in zip(*find_runs(row_offsets // SLICE_BYTES)):
            yield batch.slice(start, length)
