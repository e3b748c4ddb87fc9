"""NumPy helpers for processing a size-limited batch of rows within a Spark task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Base of the polynomial hash of a word sequence: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort by group (a non-negative integer), then by hash.

    A plain sort is several times faster than an argsort, so the group, hash prefix and index are
    packed into one sort key. Falls back to lexsort in the rare case that the prefix is not enough.
    """
    group_bits = np.uint64(int(groups.max(initial=1)).bit_length())
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    prefixes = (
        groups.astype(np.uint64) << (np.uint64(64) - group_bits) | hashes >> group_bits
    )
    keys = np.sort(prefixes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & index_mask).view(np.int64)
    sorted_hashes = hashes[order]
    group_diffs = np.diff(groups[order])
    out_of_order = (group_diffs < 0) | (group_diffs == 0) & (
        sorted_hashes[1:] < sorted_hashes[:-1]
    )
    return np.lexsort((hashes, groups)) if out_of_order.any() else order


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the first index of each query value in the sorted ``keys``, or -1 if absent."""
    if not len(keys):
        return np.full(len(queries), -1)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return np.where(keys[indices] == queries, indices, -1)


def batch_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with total weight up to ``limit``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_hashes(cls, lists: pa.ListArray) -> RaggedArray:
        """Build from an Arrow ``array<bigint>`` column, reinterpreted as unsigned hashes."""
        values = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        return cls(values, lengths_to_offsets(list_lengths(lists)))

    @classmethod
    def of_packed(cls, packed: pa.BinaryArray, dtype: type = np.uint64) -> RaggedArray:
        """Deserialize a binary column produced by ``packed()``, reading values as ``dtype``."""
        packed = packed.cast(pa.large_binary())
        _, offsets, data = packed.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def by_row(
        cls, values: np.ndarray, row_indices: np.ndarray, n_rows: int
    ) -> RaggedArray:
        """Build ``n_rows`` rows from values and their row indices, which must be sorted."""
        return cls(
            values, lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def lengths(self) -> np.ndarray:
        """Return the number of values in each row."""
        return np.diff(self.bounds)

    def per_value(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of ``per_row`` once for every value in the corresponding row."""
        return np.repeat(per_row, self.lengths())

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.per_value(np.arange(len(self)))

    def positions(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - self.per_value(self.bounds[:-1])

    def reduce(
        self, ufunc: np.ufunc, per_value: np.ndarray, fill_value: float = 0
    ) -> np.ndarray:
        """Reduce ``per_value`` by row with ``ufunc``. Empty rows get ``fill_value``."""
        dtype = np.result_type(per_value.dtype, np.int32)
        non_empty = self.lengths() > 0
        result = np.full(len(self), fill_value, dtype)
        result[non_empty] = ufunc.reduceat(
            per_value, self.bounds[:-1][non_empty], dtype=dtype
        )
        return result

    def sum(self, per_value: np.ndarray) -> np.ndarray:
        """Sum ``per_value`` by row."""
        return self.reduce(np.add, per_value)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(self.sum(mask)))

    def ngrams(self, n: int, short_whole: bool = False) -> RaggedArray:
        """Hash each row's n-grams. With ``short_whole``, a shorter non-empty row gets one hash."""
        positions = self.positions()
        hashes = self.values
        for _ in range(n - 1):
            hashes = np.roll(hashes, 1) * HASH_BASE * (positions > 0) + self.values
        is_ngram_end = positions >= n - 1
        if short_whole:
            is_ngram_end[self.bounds[1:][self.lengths() > 0] - 1] = True
        return RaggedArray(hashes, self.bounds).where(is_ngram_end)

    def packed(self) -> pa.BinaryArray:
        """Serialize rows to a binary column, which Spark copies in bulk rather than per element."""
        offsets = pa.py_buffer((self.bounds * self.values.itemsize).astype(np.int64))
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column, viewing uint64 as int64 (Spark has no unsigned type)."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)
