"""Vectorized word splitting and shingling for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from smeltery.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    window_hashes,
)

SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class HashedWords:
    """64-bit word hashes grouped by text, with each word's start and end offsets in the flat byte buffer."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return RaggedArray(texts.values | (is_upper.view(np.uint8) * 0x20), texts.offsets)


def find_word_boundaries(
    texts: RaggedArray, breaks: np.ndarray | slice = slice(0)
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in the flat byte buffer, also splitting before each offset in `breaks`."""
    in_word = ~is_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = continues_word[breaks] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as one uint64, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def split_words(texts: RaggedArray) -> HashedWords:
    starts, ends = find_word_boundaries(texts)
    chunk_counts = (ends - starts + 7) // 8
    chunk_offsets = lengths_to_offsets(chunk_counts)
    byte_offsets = np.repeat(starts - 8 * chunk_offsets[:-1], chunk_counts) + np.arange(
        0, 8 * chunk_offsets[-1], 8
    )
    remaining_bytes = (np.repeat(ends, chunk_counts) - byte_offsets).view(np.uint64)
    chunks = sliding_uint64_windows(texts.values)[byte_offsets] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    prefix_sums = np.concatenate(
        [
            np.zeros(1, np.uint64),
            np.cumsum(mix64(chunks + remaining_bytes * GOLDEN_RATIO_64)),
        ]
    )
    return HashedWords(
        RaggedArray(
            mix64(np.diff(prefix_sums[chunk_offsets])),
            np.searchsorted(starts, texts.offsets),
        ),
        starts,
        ends,
    )


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    A text with fewer than `width` words yields one shingle, and a text with no words yields none.
    """
    word_counts = words.lengths
    padded_starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * len(words), np.uint64)
    padded[concat_ranges(padded_starts, word_counts)] = words.values
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = RaggedArray(
        window_hashes(padded, width)[concat_ranges(padded_starts, shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )
    for text_shingles in shingles:
        text_shingles.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][shingle_counts > 0]] = True
    return shingles.where(distinct_mask)
