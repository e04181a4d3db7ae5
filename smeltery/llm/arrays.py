"""Vectorized NumPy utilities for processing batches of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored in one flat array: sequence i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the bytes of a string or binary column. Nulls are treated as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, column: pa.Array, fill_value: int = -1) -> RaggedArray:
        """Convert a numeric list column. Null lists become empty, and null elements become `fill_value`."""
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().fill_null(fill_value).to_numpy(),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def between(self, start: int, end: int) -> RaggedArray:
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each sequence to the values where `mask` is true."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each sequence where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        buffers = (
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_lists(self) -> pa.Array:
        return pa.LargeListArray.from_arrays(self.offsets, self.values)


def rows_as_lists(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distance_since_last_flag(flags: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each position's distance from the most recent flagged one. `positions` must be ascending."""
    return positions - np.maximum.accumulate(np.where(flags, positions, 0))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash all sliding windows of `width` items by repeated doubling, given the hashes for `current_width` items."""
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] >> 29
        combined ^= hashes[:-step]
        combined *= _MIX_MULTIPLIER_1
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def window_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of `width` hashes. The choice depends only on its content."""
    sort_keys = hashes >> 32
    sort_keys <<= 32
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        current_width = current_width + step
    return sort_keys.astype(np.uint32)


def union_components(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge connected components along new edges. Each vertex is labelled with its component's smallest vertex."""
    labels = labels.copy()
    while True:
        left, right = labels[left], labels[right]
        crosses_components = left != right
        if not crosses_components.any():
            return labels
        left = left[crosses_components]
        right = right[crosses_components]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
