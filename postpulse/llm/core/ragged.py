"""Ragged arrays: variable-length rows stored as flat values and offsets, for vectorized batch processing in NumPy."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True, eq=False)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, _lengths_to_offsets(lengths))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = _lengths_to_offsets(lengths)
        values = np.arange(offsets[-1])
        values += np.repeat(starts - offsets[:-1], lengths)
        return cls(values, offsets)

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype = np.uint8
    ) -> "Ragged":
        """View an Arrow binary column as rows of packed ``dtype`` values. The column must not contain nulls."""
        column = _combine_chunks(column).cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert an Arrow column of numeric lists. Null lists become empty rows."""
        column = _combine_chunks(column)
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        )

    def to_binary(self) -> pa.Array:
        offsets_buffer = pa.py_buffer(self.offsets * self.values.itemsize)
        data_buffer = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buffer, data_buffer]
        ).cast(pa.binary())

    def to_keys(self) -> pa.Array:
        """Convert rows of 64-bit hashes to Arrow lists of signed longs, as Spark requires."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), self.values.view(np.int64)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - self.spread(self.offsets[:-1])

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def sums(self) -> np.ndarray:
        """Return the sum of each row. Empty rows sum to zero."""
        nonempty_rows = np.flatnonzero(self.lengths)
        nonempty_sums = np.add.reduceat(self.values, self.offsets[nonempty_rows])
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[nonempty_rows] = nonempty_sums
        return sums

    def slice(self, start: int, end: int) -> "Ragged":
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, rows: np.ndarray) -> "Ragged":
        indices = Ragged.of_ranges(self.offsets[rows], self.lengths[rows])
        return indices.holding(self.values[indices.values])

    def expand(self, table: "Ragged") -> "Ragged":
        """Treat each value as a row index into ``table`` and replace it with that row's values."""
        rows = table.take(self.values)
        return Ragged(rows.values, rows.offsets[self.offsets])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def followed_by(self, other: "Ragged") -> "Ragged":
        """Concatenate each row with the corresponding row of ``other``."""
        offsets = self.offsets + other.offsets
        values = np.empty(offsets[-1], self.values.dtype)
        values[Ragged.of_ranges(offsets[:-1], self.lengths).values] = self.values
        values[Ragged.of_ranges(offsets[:-1] + self.lengths, other.lengths).values] = (
            other.values
        )
        return Ragged(values, offsets)

    def counted(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            sorted_values[start:end].sort()
        is_run_start = np.ones(len(sorted_values) + 1, bool)
        is_run_start[1:-1] = sorted_values[1:] != sorted_values[:-1]
        is_run_start[self.offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Ragged(
            sorted_values[run_starts[:-1]], np.searchsorted(run_starts, self.offsets)
        ), np.diff(run_starts)

    def distinct(self) -> "Ragged":
        return self.counted()[0]
