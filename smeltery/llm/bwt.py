"""Column-wise construction of the Burrows-Wheeler transform and common prefixes of a collection of strings.

Each iteration inserts one more suffix of every string in sorted position, from shortest to longest. The transform
and its longest-common-prefix (LCP) array are stored in a file that is only read and written sequentially
(Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation sequencing datasets", 2012).

The files are anonymous, task-local spill files in Spark's local directories. Their contents are not needed
once the task has finished or failed.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

from smeltery.llm.arrays import RaggedArray, lengths_to_offsets

BLOCK_ROWS = 2**19

_SYMBOL, _LCP = np.int32, np.uint16
MAX_STRING_LENGTH = np.iinfo(_LCP).max - 1
_LCP_INFINITY = _LCP(MAX_STRING_LENGTH)

Block = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SuffixIndex:
    """A sorted index with one row per suffix, including empty suffixes.

    `symbols` holds the symbol preceding each suffix, or -1, and `lcps` its LCP length with the previous row.
    Suffixes that meet the minimum length are at `rows` and begin at `starts` in the collection's flat values.
    """

    symbols: np.ndarray
    lcps: np.ndarray
    rows: np.ndarray
    starts: np.ndarray


class _BlockFile:
    """Blocks of symbols and LCP values in a sequential file."""

    def __init__(self, file: BinaryIO, block_rows: int) -> None:
        self._file, self._block_rows = file, block_rows
        self.sizes = [0]

    def __iter__(self) -> Iterator[Block]:
        self._file.seek(0)
        for size in self.sizes:
            block = np.empty(size, _SYMBOL), np.empty(size, _LCP)
            for column in block:
                self._file.readinto(column)
            yield block

    def write(self, blocks: Iterable[Block]) -> None:
        self._file.seek(0)
        self.sizes = []
        for block in blocks:
            num_splits = -(-len(block[0]) // self._block_rows)
            for symbols, lcps in zip(
                *(np.array_split(column, num_splits) for column in block)
            ):
                self._file.write(symbols)
                self._file.write(lcps)
                self.sizes.append(len(symbols))


def build_index(
    strings: RaggedArray, min_length: int = 1, block_rows: int = BLOCK_ROWS
) -> SuffixIndex:
    """Index one or more strings of non-negative symbols, recording where suffixes of at least `min_length` start.

    Shorter strings start in later iterations, so all finish together and no pass rewrites rows for a few stragglers.
    """
    length_order = np.argsort(-strings.lengths, kind="stable")
    lengths = strings.lengths[length_order]
    offsets = strings.offsets[length_order]
    string_ids = rows = new_symbols = long_rows = long_starts = np.zeros(0, np.int64)
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    with tempfile.TemporaryFile(dir=spill_dir) as file_a, tempfile.TemporaryFile(
        dir=spill_dir
    ) as file_b:
        current_file, next_file = _BlockFile(file_a, block_rows), _BlockFile(
            file_b, block_rows
        )
        for column in range(lengths[0], -1, -1):
            num_active = np.count_nonzero(lengths >= column)
            new_string_ids = np.arange(len(string_ids), num_active)
            occurrences = _pack_occurrences(new_symbols, rows)
            order = np.argsort(occurrences)
            ranks, lcp_above, lcp_below = _extend_suffixes(
                current_file, occurrences[order]
            )

            # The empty suffixes sort first, one per string.
            extended_rows = num_active + ranks
            string_ids, rows = np.concatenate(
                [new_string_ids, string_ids[order]]
            ), np.concatenate([new_string_ids, extended_rows])
            starts = offsets[string_ids] + column
            new_symbols = (
                strings.values[starts - 1] if column else np.full(num_active, -1)
            )
            updated_rows, updated_lcps = np.append(
                extended_rows, extended_rows[lcp_below > 0] + 1
            ), np.append(lcp_above, lcp_below[lcp_below > 0])
            next_file.write(
                _insert_symbols(
                    current_file, rows, new_symbols, updated_rows, updated_lcps
                )
            )
            current_file, next_file = next_file, current_file
            if lengths[0] - column >= min_length:
                is_long = lengths[string_ids] - column >= min_length
                long_rows, long_starts = _update_long_suffixes(
                    long_rows, long_starts, rows, starts, is_long
                )
        symbols, lcps = map(np.concatenate, zip(*current_file))
    return SuffixIndex(symbols, lcps, long_rows, long_starts)


def _pack_occurrences(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Pack each symbol and row into one integer key. Keys sort like the suffixes formed by prepending the symbol."""
    occurrences = symbols.astype(np.int64)
    occurrences <<= 32
    occurrences |= rows
    return occurrences


def _extend_suffixes(
    block_file: _BlockFile, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each extended suffix's rank and its LCP with the rows above and below. `occurrences` must be ascending.

    For adjacent suffixes with the same first symbol, the LCP is one plus the minimum LCP between its two occurrences.
    """
    rows = occurrences & 0xFFFFFFFF
    ranks = np.zeros(len(occurrences), np.int64)
    lcp_above, lcp_below = np.full((2, len(occurrences)), _LCP_INFINITY)
    has_above, has_below = np.zeros((2, len(occurrences)), bool)
    block_start = 0
    for symbols, lcps in block_file:
        local_rows = rows - block_start
        block_keys = np.concatenate(
            [
                [-1],
                _pack_occurrences(
                    symbols, np.arange(block_start, block_start + len(symbols))
                ),
                [2**63 - 1],
            ]
        )
        block_keys.sort()
        indices = np.searchsorted(block_keys, occurrences)
        ranks += indices - 1
        minima = _RangeMinima(lcps)

        predecessors = block_keys[indices - 1]
        is_same_symbol = (predecessors ^ occurrences) >> 32 == 0
        lcp_above[is_same_symbol] = _LCP_INFINITY
        lcp_above = np.minimum(
            lcp_above,
            minima.of(
                np.where(
                    is_same_symbol, local_rows + predecessors - occurrences + 1, 0
                ),
                local_rows,
            ),
        )
        has_above |= is_same_symbol

        successors = block_keys[indices + (block_keys[indices] == occurrences)]
        is_same_symbol = (successors ^ occurrences) >> 32 == 0
        last_indices = np.where(
            is_same_symbol, local_rows + successors - occurrences, len(lcps)
        )
        lcp_below = np.minimum(
            lcp_below, minima.of(local_rows + 1, np.where(has_below, -1, last_indices))
        )
        has_below |= is_same_symbol
        block_start += len(symbols)
    return ranks, (lcp_above + 1) * has_above, (lcp_below + 1) * has_below


class _RangeMinima:
    """Range minimum queries over a block. Long ranges almost always contain a zero, in which case no scan is needed."""

    def __init__(self, values: np.ndarray) -> None:
        self._values = np.append(values, _LCP_INFINITY)
        self._octets_with_zeros = lengths_to_offsets(np.packbits(values == 0) != 0)

    def of(self, starts: np.ndarray, last_indices: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range. Ranges may be empty or extend beyond the block."""
        size = len(self._values) - 1
        starts = starts.clip(0, size)
        ends = (last_indices + 1).clip(0, size)
        minima = (starts >= ends) * _LCP_INFINITY
        contains_zero = (
            self._octets_with_zeros[(starts + 7) >> 3]
            < self._octets_with_zeros[ends >> 3]
        )
        scan_indices = np.flatnonzero((starts < ends) & ~contains_zero)
        # Sort descending so that the gaps between ranges, which `reduceat` also reduces, are empty.
        scan_indices = scan_indices[np.argsort(-starts[scan_indices])]
        bounds = np.column_stack([starts[scan_indices], ends[scan_indices]]).ravel()
        minima[scan_indices] = np.minimum.reduceat(self._values, bounds)[::2]
        return minima


def _insert_symbols(
    block_file: _BlockFile,
    rows: np.ndarray,
    new_symbols: np.ndarray,
    updated_rows: np.ndarray,
    updated_lcps: np.ndarray,
) -> Iterator[Block]:
    """Yield the file's blocks with `new_symbols` inserted at `rows` and the LCP updates applied."""
    insert_ends = np.searchsorted(
        rows - np.arange(len(rows)), np.cumsum(block_file.sizes), side="right"
    )
    insert_start = rows_written = 0
    for (old_symbols, old_lcps), insert_end in zip(block_file, insert_ends):
        size = len(old_symbols) + insert_end - insert_start
        insert_indices = rows[insert_start:insert_end] - rows_written
        is_existing = np.ones(size, bool)
        is_existing[insert_indices] = False
        symbols = np.empty(size, _SYMBOL)
        lcps = np.empty(size, _LCP)
        symbols[is_existing], symbols[insert_indices] = (
            old_symbols,
            new_symbols[insert_start:insert_end],
        )
        lcps[is_existing], lcps[insert_indices] = old_lcps, 0
        in_block = (updated_rows >= rows_written) & (updated_rows < rows_written + size)
        lcps[updated_rows[in_block] - rows_written] = updated_lcps[in_block]
        yield symbols, lcps
        insert_start = insert_end
        rows_written = rows_written + size


def _update_long_suffixes(
    long_rows: np.ndarray,
    long_starts: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    is_long: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Shift the tracked long suffixes to account for the inserted `rows`, and add the new long suffixes."""
    insert_indices = np.searchsorted(long_rows, rows - np.arange(len(rows)))
    shifted_rows = long_rows + np.repeat(
        np.arange(len(rows) + 1),
        np.diff(insert_indices, prepend=0, append=len(long_rows)),
    )
    return np.insert(shifted_rows, insert_indices[is_long], rows[is_long]), np.insert(
        long_starts, insert_indices[is_long], starts[is_long]
    )
