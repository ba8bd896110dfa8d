"""Minimal sparse matrix operations for the text models."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from blotter.llm.arrays import (
    offsets_to_row_indices,
    reduce_rows,
    run_offsets,
    stable_order,
)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
    ) -> SparseRows:
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        column_bits = max(shape[1] - 1, 0).bit_length()
        dtype = np.uint32 if shape[0] << column_bits < 1 << 32 else np.uint64
        keys = rows.astype(dtype) << column_bits
        keys |= columns.astype(dtype, copy=False)
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        offsets = np.searchsorted(
            keys, np.arange(shape[0] + 1, dtype=dtype) << column_bits
        )
        return cls(
            offsets, (keys & (1 << column_bits) - 1).astype(np.int64), np.diff(runs)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def with_values(self, values: np.ndarray) -> SparseRows:
        """Return a matrix with the same sparsity pattern and new values."""
        return replace(self, values=values)

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored cell in that row."""
        return np.repeat(row_values, np.diff(self.offsets))

    def renumbered(self, column_map: np.ndarray) -> SparseRows:
        """Remap column ``c`` to ``column_map[c]``, dropping columns mapped to a negative index."""
        columns = column_map[self.columns]
        selected = np.flatnonzero(columns >= 0)
        return SparseRows(
            np.searchsorted(selected, self.offsets),
            columns[selected],
            self.values[selected],
        )

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense vector or matrix."""
        if dense.ndim == 1:
            return reduce_rows(self.values * dense.take(self.columns), self.offsets)
        # Group rows by number of stored cells so each group is one batched dense multiplication.
        lengths = np.diff(self.offsets)
        order = stable_order(lengths)
        result = np.empty((len(self), dense.shape[1]), dense.dtype)
        for start, end in pairwise(run_offsets(lengths[order]).tolist()):
            rows = order[start:end]
            cell_indices = self.offsets[rows, None] + np.arange(lengths[rows[0]])
            dense_rows = dense.take(self.columns.take(cell_indices), axis=0)
            result[rows] = (self.values.take(cell_indices)[:, None] @ dense_rows)[:, 0]
        return result

    def add_transposed_times(self, dense: np.ndarray, out: np.ndarray) -> None:
        """Multiply the transpose by a dense vector or matrix and accumulate into ``out``."""
        if dense.ndim == 1:
            out += np.bincount(
                self.columns, self.values * self.per_cell(dense), len(out)
            )
            return
        order = stable_order(self.columns)
        columns = self.columns[order]
        runs = run_offsets(columns)
        transposed = SparseRows(
            runs, offsets_to_row_indices(self.offsets)[order], self.values[order]
        )
        out[columns[runs[:-1]]] += transposed.times(dense)
