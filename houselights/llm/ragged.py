"""Ragged arrays backed by a flat NumPy array, for vectorised processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def sizes_to_bounds(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


class RaggedArray:
    """An array of variable-length rows. Row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds

    @classmethod
    def of_bytes(cls, array: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes in a string or binary array without nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def of_hashes(cls, array: pa.ListArray) -> RaggedArray:
        """Read an `array<bigint>` column without nulls as rows of unsigned integers."""
        bounds = array.offsets.to_numpy().astype(np.int64)
        return cls(array.flatten().to_numpy().view(np.uint64), bounds - bounds[0])

    @classmethod
    def counting(cls, sizes: np.ndarray) -> RaggedArray:
        """Create a ragged array whose row `i` is `np.arange(sizes[i])`."""
        bounds = sizes_to_bounds(sizes)
        return cls(np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes), bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each entry of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def reduce(self, per_value: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Aggregate `per_value` by row using `ufunc`. Empty rows yield 0."""
        non_empty = self.sizes > 0
        aggregates = ufunc.reduceat(per_value, self.bounds[:-1][non_empty])
        result = np.zeros(len(self), aggregates.dtype)
        result[non_empty] = aggregates
        return result

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values in each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def runs(self, mask: np.ndarray) -> tuple[RaggedArray, np.ndarray]:
        """Return the starts (grouped by row) and exclusive ends of each row's runs of True."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:])
        return RaggedArray(starts, np.searchsorted(starts, self.bounds)), ends + 1

    def distinct(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.bounds] = True
        return sorted_rows.where(is_first[:-1])

    def hashes(self) -> np.ndarray:
        """Return an order-sensitive hash of each row of uint64 values. Empty rows hash to 0."""
        positions = RaggedArray.counting(self.sizes).values.view(np.uint64)
        return self.reduce(mix(self.values + (positions + 1) * GOLDEN_RATIO_64))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_hashes(self) -> pa.ListArray:
        """Convert rows of 64-bit values to an `array<bigint>` column."""
        return self.to_lists(pa.array(self.values.view(np.int64)))

    def to_lists(self, per_value: pa.Array) -> pa.ListArray:
        """Group `per_value` into an Arrow list array using this array's row offsets."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), per_value)
