"""Ragged arrays stored as flat NumPy values and offsets, with conversion to and from Arrow.

Row ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, so that each output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_slot(hashes: np.ndarray, n_slots: int | np.ndarray) -> np.ndarray:
    """Map 64-bit hashes uniformly to ``range(n_slots)`` using their upper 32 bits."""
    return ((hashes >> 32) * np.asarray(n_slots, np.uint64) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_rows(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row with ``ufunc`` (sum by default). Empty rows reduce to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    result = np.zeros(len(offsets) - 1, values.dtype)
    result[non_empty_rows] = ufunc.reduceat(values, offsets[non_empty_rows])
    return result


def broadcast_row_reduction(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each row and repeat the result for every value in that row."""
    return np.repeat(reduce_rows(values, offsets, ufunc), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that split sorted columns into runs of equal values."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` by the lower 32 bits, using NumPy's much faster value sort."""
    packed = keys.astype(np.uint64) << 32
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def sort_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row, returning values and offsets. Sorts ``values`` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first)
    return values[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    prefix_sums = np.cumsum(weights, dtype=np.int64) - weights
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(prefix_sums // limit).tolist())
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert values and offsets to an Arrow list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a numeric Arrow list column to values and offsets. Nulls become empty rows."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode rows as raw bytes, which Spark transfers without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column without nulls into read-only values and their offsets."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def iter_row_dicts(
    batches: Iterable[pa.RecordBatch], step: int = 256
) -> Iterator[dict]:
    """Yield the rows of record batches as dicts, converting ``step`` rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), step):
            yield from batch.slice(start, step).to_pylist()


def to_arrow_batches(
    rows: Iterable[dict], schema: pa.Schema, target_bytes: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of approximately ``target_bytes`` bytes."""
    buffer, estimated_bytes = [], 0
    for row in rows:
        buffer.append(row)
        estimated_bytes += sum(
            len(value) if isinstance(value, (str, bytes)) else 64
            for value in row.values()
        )
        if estimated_bytes >= target_bytes:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, estimated_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
