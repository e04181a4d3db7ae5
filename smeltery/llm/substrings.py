"""Exact substring deduplication using suffix arrays built column by column.

A single task cannot sort all suffixes of a corpus, so the corpus is partitioned into independent collections. Each
window of `min_bytes` selects an anchor, its minimizer (the substring with the smallest hash); equal windows select
equal anchors. Consecutive windows with the same anchor form a segment, and all segments of an anchor go to the same
collection, whose LCP array identifies every repeat among them. Windows of `min_words` are processed in the same
pass, using words as symbols.

Anchors that occur only once cannot match and are skipped. Identical segments, identified by a 128-bit digest, are
shuffled only once and indexed at most twice, however often they occur; the results apply to every copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import null_to_zero
from smeltery.llm import bwt, spans
from smeltery.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    distance_since_last_flag,
    window_hashes,
    window_minimizers,
)
from smeltery.llm.execution import (
    ROW_KEY,
    Columns,
    iter_chunks,
    batch_to_columns,
    map_batches,
    row_key,
    materialize_step,
    valid_text,
    iter_group_chunks,
    find_duplicate_key_candidates,
)
from smeltery.llm.words import (
    sliding_uint64_windows,
    is_space,
    split_words,
    find_word_boundaries,
)
from smeltery.session import choose_task_count
from smeltery.storage.sizes import SizedFrame

MAX_MIN_BYTES = bwt.MAX_STRING_LENGTH // 3

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_SCHEMA = "doc_key bigint, text_key bigint, start int, end int"
_SEGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, digest_high bigint, digest_low bigint, by_word boolean"

_MAX_SYMBOL_BYTES = 40

# Sized to keep a task's arrays in the CPU cache.
_SCAN_BYTES = 2**16
_COLLECTION_BYTES = 2**16
_WORD_COLLECTION_BYTES = 2**19

# Indexing costs far more per byte than Spark's default task sizing assumes.
_INDEXED_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class _RepeatWindow:
    """The minimum repeat `length`, in words or bytes, and the number of candidate anchors per window (`choices`)."""

    by_word: bool
    length: int
    choices: int

    @classmethod
    def of(cls, length: int, by_word: bool) -> _RepeatWindow:
        if not 1 <= length <= MAX_MIN_BYTES:
            raise ValueError(
                f"{'min_words' if by_word else 'min_bytes'} must be between 1 and {MAX_MIN_BYTES}"
            )
        return cls(by_word, length, length - length * 8 // 25)

    def with_longer_anchors(self) -> _RepeatWindow:
        return replace(self, choices=max(self.choices // 8, 1))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    raw: bool = False,
    collection_segments: int = 512,
    min_words: int | None = None,
    cut_passages: bool = True,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first, overlapping ones and those within a single document. Matches
    are computed on the input and never cross document boundaries. Duplicate rows count as repeats of each other.
    Returns every row with its remaining `text` and the statistics from `spans.remove_spans`, which documents `raw`.

    With `min_words`, repeated passages of that many words are also removed, from first word to last, regardless of
    byte length or the whitespace between words. If `cut_passages` is false, these passages are only reported as
    `marked_spans` of the input text, and removal is based on `min_bytes` alone.

    Skewed anchors, with more than `collection_segments` distinct segments, are split by re-segmenting with longer
    anchors, up to the full window length. The limit bounds the work per task and does not affect results.
    """
    windows = [_RepeatWindow.of(min_bytes, by_word=False)]
    if min_words is not None:
        windows.append(_RepeatWindow.of(min_words, by_word=True))
    texts = docs.select(
        *row_key(), valid_text(), F.lit(None).cast("boolean").alias("by_word")
    )
    repeats = _find_repeated_spans(texts, windows, collection_segments)
    if cut_passages:
        return spans.remove_spans(docs, repeats, raw)
    return spans.remove_spans(
        docs, repeats.where("NOT by_word"), raw, marks=repeats.where("by_word")
    )


def _find_repeated_spans(
    texts: DataFrame, windows: Sequence[_RepeatWindow], collection_segments: int
) -> DataFrame:
    """Return byte ranges (`ROW_KEY`, `start`, `end`, `by_word`) that together cover exactly the repeated windows."""
    segments = materialize_step(_build_segments(texts, windows))
    candidates = materialize_step(
        find_duplicate_key_candidates(segments.frame, "anchor")
    ).frame
    segments.discard()
    location_aggs = (F.first(name).alias(name) for name in (*ROW_KEY, "start", "end"))
    distinct_segments = materialize_step(
        candidates.groupBy("anchor", *_DIGEST_COLUMNS, "by_word").agg(
            F.count("*").alias("copies"), *location_aggs
        )
    ).frame

    anchor_counts = distinct_segments.groupBy("anchor", "by_word").agg(
        F.count("*").alias("rivals"), F.sum("copies").alias("total")
    )
    is_splittable = F.col("by_word").isin(
        [window.by_word for window in windows if window.choices > 1]
    )
    is_skewed = is_splittable & (F.col("rivals") > collection_segments)
    metrics = null_to_zero(F.sum("rivals")).alias("segments"), F.count_if(
        is_skewed
    ).alias("crowded")
    anchors = materialize_step(anchor_counts.where("total > 1").drop("total"), *metrics)
    fetched = spans.fetch_span_bytes(
        texts,
        distinct_segments.join(anchors.frame, ["anchor", "by_word"]),
        anchors.metrics["segments"],
    )

    # From here on, each segment is treated as a separate text, keyed by its digest.
    key_cols = (
        F.col(digest_col).alias(name)
        for digest_col, name in zip(_DIGEST_COLUMNS, ROW_KEY)
    )
    segment_texts = fetched.frame.select(
        *key_cols, "anchor", "by_word", "copies", "rivals", F.col("data").alias("text")
    )
    repeats = _find_repeats_with_index(
        fetched.bounding(segment_texts.where(~is_skewed)), windows
    )
    if anchors.metrics["crowded"]:
        skewed_texts = (
            segment_texts.where(is_skewed)
            .unionByName(segment_texts.where(is_skewed).where("copies > 1"))
            .select(texts.columns)
        )
        refined_windows = [window.with_longer_anchors() for window in windows]
        # Merge first: finer segments overlap heavily, and all their spans would be joined to every copy of a segment.
        repeats = repeats.unionByName(
            spans.merge_spans(
                _find_repeated_spans(skewed_texts, refined_windows, collection_segments)
            )
        )
    repeats = materialize_step(repeats.toDF(*_DIGEST_COLUMNS, "lead", "reach")).frame
    fetched.discard()
    return candidates.join(repeats, _DIGEST_COLUMNS).selectExpr(
        *ROW_KEY, "start + lead AS start", "start + reach AS end", "by_word"
    )


def _split_batches_by_window(
    batches: Iterable[pa.RecordBatch], windows: Sequence[_RepeatWindow]
) -> Iterator[tuple[_RepeatWindow, pa.RecordBatch]]:
    """Yield each batch's rows for each window type. Rows with a null `by_word` apply to all types."""
    for batch in batches:
        for window in windows:
            if len(
                matching_rows := batch.filter(
                    pc.equal(batch["by_word"], window.by_word).fill_null(True)
                )
            ):
                yield window, matching_rows


def _build_segments(texts: DataFrame, windows: Sequence[_RepeatWindow]) -> DataFrame:
    def generate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for window, batch in _split_batches_by_window(batches, windows):
            chunk_segments, row_offset = [], 0
            for chunk in iter_chunks([batch], "text", _SCAN_BYTES):
                text_indices, *fields = _segment_batch(
                    RaggedArray.of_bytes(chunk["text"]), window
                )
                chunk_segments.append((text_indices + row_offset, *fields))
                row_offset += len(chunk)
            text_indices, *fields = map(np.concatenate, zip(*chunk_segments))
            keys = batch_to_columns(batch.select(ROW_KEY).take(text_indices))
            by_word = np.full(len(text_indices), window.by_word)
            yield {
                **keys,
                **dict(zip(("start", "end", "anchor", *_DIGEST_COLUMNS), fields)),
                "by_word": by_word,
            }

    return map_batches(texts, generate_segments, _SEGMENT_SCHEMA)


def _segment_batch(texts: RaggedArray, window: _RepeatWindow) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end, anchor and digest. Word and byte digests use different seeds."""
    data = texts.values
    anchor_length = window.length - window.choices + 1
    if window.by_word:
        words = split_words(texts)
        hashes = mix64(window_hashes(words.hashes.values, anchor_length))
        text_indices, starts, ends, anchors = _segment_by_anchor(
            hashes, words.hashes.offsets, window
        )
        starts = words.starts[starts]
        ends = words.ends[ends - 1]
    else:
        units, unit_bytes = (
            (sliding_uint64_windows(data)[:-7].copy(), 8)
            if anchor_length >= 8
            else (data.astype(np.uint64), 1)
        )
        hashes = window_hashes(mix64(units), anchor_length, unit_bytes)
        text_indices, starts, ends, anchors = _segment_by_anchor(
            hashes, texts.offsets, window
        )
    view = memoryview(data)
    bounds = zip(starts.tolist(), ends.tolist())
    seed = int(window.by_word)
    digests = b"".join(
        xxhash.xxh3_128_digest(view[start:end], seed) for start, end in bounds
    )
    text_offsets = texts.offsets[text_indices]
    digest_halves = np.frombuffer(digests, np.int64)
    return (
        text_indices,
        starts - text_offsets,
        ends - text_offsets,
        mix64(anchors).view(np.int64),
        digest_halves[::2],
        digest_halves[1::2],
    )


def _segment_by_anchor(
    hashes: np.ndarray, offsets: np.ndarray, window: _RepeatWindow
) -> tuple[np.ndarray, ...]:
    """Return each segment's text index, start, end and anchor, given the anchor hash at every flat position."""
    minimizer_positions = window_minimizers(hashes, window.choices)
    is_segment_start = run_start_mask(minimizer_positions)
    is_segment_start[offsets[offsets < len(is_segment_start)]] = True
    starts = np.flatnonzero(is_segment_start)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = starts + window.length <= offsets[text_indices + 1]
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]
    anchors = hashes[minimizer_positions[starts]]

    # Periodic text repeats the same anchor every few positions. Merge these tiny segments, except for the first:
    # a recurring anchor must keep at least two segments, or it would be treated as unique.
    is_run_start = run_start_mask(anchors) | run_start_mask(text_indices)
    is_segment_start = (
        is_run_start
        | np.roll(is_run_start, 1)
        | run_start_mask(
            distance_since_last_flag(is_run_start, starts) // (window.length // 4 + 1)
        )
    )
    starts = starts[is_segment_start]
    text_indices = text_indices[is_segment_start]
    anchors = anchors[is_segment_start]
    ends = np.minimum(
        np.append(starts, offsets[-1])[1:] + window.length - 1,
        offsets[text_indices + 1],
    )
    return text_indices, starts, ends, anchors


def _find_repeats_with_index(
    segments: SizedFrame, windows: Sequence[_RepeatWindow]
) -> DataFrame:
    def search_collections(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for window, window_batches in groupby(
            _split_batches_by_window(batches, windows), key=lambda pair: pair[0]
        ):
            find_repeats = (
                _find_repeated_passages if window.by_word else _find_repeated_strings
            )
            chunk_bytes = (
                _WORD_COLLECTION_BYTES if window.by_word else _COLLECTION_BYTES
            )
            for collection in iter_group_chunks(
                (batch for _, batch in window_batches), "anchor", "text", chunk_bytes
            ):
                texts = RaggedArray.of_bytes(collection["text"])
                has_duplicates, shares_anchor = (
                    collection[name].to_numpy() > 1 for name in ("copies", "rivals")
                )
                starts, ends = find_repeats(
                    texts, has_duplicates, shares_anchor, window.length
                )
                text_indices = np.searchsorted(texts.offsets, starts, side="right") - 1
                keys = batch_to_columns(collection.select(ROW_KEY).take(text_indices))
                text_offsets = texts.offsets[text_indices]
                yield {
                    **keys,
                    "start": starts - text_offsets,
                    "end": ends - text_offsets,
                }

    num_partitions = choose_task_count(
        segments.frame.sparkSession, segments.bytes / _INDEXED_BYTES_PER_TASK
    )
    return map_batches(
        segments.frame.repartition(num_partitions, "anchor").sortWithinPartitions(
            "by_word", "anchor"
        ),
        search_collections,
        _SPAN_SCHEMA,
    )


def _find_repeated_strings(
    texts: RaggedArray, twice: np.ndarray, rivalled: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of repeated windows in a collection's flat byte buffer.

    Each symbol spans several bytes, and each text is indexed once per possible alignment of its first symbol. This
    gives the same suffix count and matches as single-byte symbols in a fraction of the iterations. For a text with
    a duplicate (`twice`), the two alignments at its start and end cover every byte. Only a text that shares its
    anchor with a different text (`rivalled`) needs the other alignments.
    """
    symbol_bytes = next(
        size for size in range(_MAX_SYMBOL_BYTES, 0, -1) if min_bytes % size == 0
    )
    alignments = np.arange(symbol_bytes)
    is_boundary_aligned = (alignments == 0) | (
        alignments == texts.lengths[:, None] % symbol_bytes
    )
    should_index = is_boundary_aligned | rivalled[:, None]
    run_starts = (texts.offsets[:-1, None] + alignments)[should_index]
    lengths = (texts.lengths[:, None] - alignments)[should_index] // symbol_bytes
    positions = np.repeat(run_starts, lengths) + symbol_bytes * concat_ranges(
        np.zeros_like(run_starts), lengths
    )
    raw_symbols = np.ndarray(
        len(texts.values) - symbol_bytes + 1,
        f"V{symbol_bytes}",
        texts.values,
        strides=(1,),
    )[positions]
    symbols = pa.Array.from_buffers(
        pa.binary(symbol_bytes), len(positions), [None, pa.py_buffer(raw_symbols)]
    ).dictionary_encode()
    strings = RaggedArray(symbols.indices.to_numpy(), lengths_to_offsets(lengths))
    repeated = _find_repeated_windows(
        strings,
        (is_boundary_aligned & twice[:, None])[should_index],
        min_bytes // symbol_bytes,
    )
    run_starts, last_window_starts = _merge_overlapping_windows(
        positions[repeated], min_bytes
    )
    return run_starts, last_window_starts + min_bytes


def _find_repeated_passages(
    texts: RaggedArray, twice: np.ndarray, rivalled: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like `_find_repeated_strings`, but using words as symbols.

    A duplicated text repeats in full, so it is indexed only once, and only if a different text shares its anchor.
    """
    starts = [texts.offsets[:-1][twice]]
    ends = [texts.offsets[1:][twice]]
    if rivalled.any():
        word_starts, word_ends = find_word_boundaries(texts)
        words = RaggedArray(
            texts.values[~is_space(texts.values)],
            lengths_to_offsets(word_ends - word_starts),
        ).to_binary()
        word_indices = RaggedArray(
            np.arange(len(words)), np.searchsorted(word_starts, texts.offsets)
        )
        candidate_indices = word_indices.take(np.flatnonzero(rivalled))
        strings = RaggedArray(
            words.take(candidate_indices.values).dictionary_encode().indices.to_numpy(),
            candidate_indices.offsets,
        )
        repeated = candidate_indices.values[
            _find_repeated_windows(strings, np.zeros(len(strings), bool), min_words)
        ]
        run_starts, last_window_starts = _merge_overlapping_windows(
            repeated[~twice[word_indices.owners()[repeated]]], min_words
        )
        starts.append(word_starts[run_starts])
        ends.append(word_ends[last_window_starts + min_words - 1])
    return np.concatenate(starts), np.concatenate(ends)


def _find_repeated_windows(
    strings: RaggedArray, twice: np.ndarray, length: int
) -> np.ndarray:
    """Return the start offsets of repeated windows of `length` in a collection's flat symbol array."""
    string_indices = np.concatenate([np.arange(len(strings)), np.flatnonzero(twice)])
    index = bwt.build_index(strings.take(string_indices), length)
    matches_previous = np.append(index.lcps >= length, False)
    match_starts = index.starts[
        matches_previous[index.rows] | matches_previous[index.rows + 1]
    ]
    return match_starts[match_starts < len(strings.values)]


def _merge_overlapping_windows(
    starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last start offset of each run of overlapping windows."""
    starts = np.sort(starts)
    is_run_start = np.diff(starts, prepend=-length) >= length
    return starts[is_run_start], starts[np.roll(is_run_start, -1)]
