"""Remove exact and near-duplicate paragraphs using MinHash LSH banding.

Each line is a paragraph. Paragraphs that collide in a band are compared exactly, and only the first in each connected
component of similar paragraphs is kept. A passage pasted into the middle of other text leaves its paragraphs below
the similarity threshold, so word n-grams are also matched exactly. Each n-gram contains a shorter minimizer (`seed`)
determined only by its content, and consecutive n-grams with the same minimizer form a segment. An n-gram can only
repeat if its minimizer does, and identical segments are matched as a whole. Individual n-grams are therefore compared
only where distinct segments share a minimizer, such as at the ends of a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import spans
from smeltery.llm.arrays import (
    RaggedArray,
    run_start_mask,
    mix64,
    concat_ranges,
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
    find_duplicate_key_candidates,
)
from smeltery.llm.similarity import (
    SIGNATURE_SCHEMA,
    Banding,
    SimilarityConfig,
    find_similar_components,
)
from smeltery.llm.words import HashedWords, lower_ascii, build_shingle_sets, split_words
from smeltery.storage.scratch import Materialized

_MAX_SIGNATURE_LENGTH = 64

# A word span used for exact matching: its offsets and 96-bit hash.
_HASHED_SPAN_SCHEMA = "start int, end int, hash bigint, checksum int"

# Splits a batch of texts into units, returning each unit's first and last word index and any extra columns.
TextSplitter = Callable[
    [RaggedArray, HashedWords], tuple[np.ndarray, np.ndarray, Columns]
]


def remove_repeated_paragraphs(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    min_words: int = 20,
    passage_words: int = 32,
    recall: float = 0.995,
    seed: int = 0,
) -> DataFrame:
    """Deduplicate similar paragraphs and identical passages, both within and across documents.

    The first occurrence by id and position is kept. Paragraphs shorter than `min_words` are not treated as duplicates,
    which preserves headings and stock phrases. However, a text with exactly the same words as an earlier one has them
    removed regardless of length. The bands are tuned to detect paragraphs at the similarity threshold with probability
    `recall`, and more similar ones with higher probability. Every duplicate passage of at least `passage_words` words
    is removed from its first word to its last, regardless of line breaks.

    Returns every row with its deduplicated `text` and the statistics from `spans.remove_spans`. Rows with the same id
    and text count as one document and are not deduplicated against each other.
    """
    if not 0 < min_words <= passage_words:
        raise ValueError("min_words must be positive and at most passage_words")
    texts = docs.select(*row_key(), valid_text())
    banding = Banding.tuned(likeness.percent / 100, recall, _MAX_SIGNATURE_LENGTH)
    paragraph_spans = _find_duplicate_paragraphs(
        texts, partial(_split_paragraphs, likeness, banding, min_words, seed), likeness
    )
    return spans.remove_spans(
        docs,
        paragraph_spans.unionByName(_find_duplicate_passages(texts, passage_words)),
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, splitter: TextSplitter, likeness: SimilarityConfig
) -> DataFrame:
    signatures = materialize_step(
        _split_into_units(texts, splitter, SIGNATURE_SCHEMA).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    duplicates = _find_later_occurrences(
        find_similar_components(signatures.frame, texts, likeness)
    )
    signatures.discard()
    return duplicates


def _find_duplicate_passages(texts: DataFrame, length: int) -> DataFrame:
    """Return spans covering every `length`-word n-gram that also occurs earlier, and thus any longer duplicate."""
    segments = materialize_step(
        _split_into_units(
            texts,
            partial(_split_segments, length),
            f"{_HASHED_SPAN_SCHEMA}, seed bigint, runs int",
        )
    )
    candidates = materialize_step(find_duplicate_key_candidates(segments.frame, "seed"))
    segments.discard()
    distinct_segments = _find_first_occurrences(candidates.frame, "seed", "runs")
    duplicate_segments = _find_later_occurrences(
        candidates.frame.join(distinct_segments.frame, ["hash", "checksum"])
    )
    candidates.discard()

    hits = find_duplicate_key_candidates(
        distinct_segments.frame.select("seed", "runs", "first.*"), "seed"
    )
    hits_by_row = hits.groupBy(*ROW_KEY).agg(
        F.collect_list(F.struct("start", "runs")).alias("hits")
    )
    ngrams = materialize_step(
        _extract_word_ngrams(
            texts.join(hits_by_row.hint("shuffle_hash"), ROW_KEY), length
        )
    )
    distinct_ngrams = _find_first_occurrences(ngrams.frame)
    duplicate_ngrams = _find_later_occurrences(
        ngrams.frame.join(distinct_ngrams.frame, ["hash", "checksum"])
    )
    for step in (distinct_segments, ngrams, distinct_ngrams):
        step.discard()
    return duplicate_segments.unionByName(duplicate_ngrams)


def _find_first_occurrences(units: DataFrame, *extra_keys: str) -> Materialized:
    return materialize_step(
        units.groupBy("hash", "checksum", *extra_keys).agg(
            F.min(F.struct(*ROW_KEY, "start")).alias("first")
        )
    )


def _find_later_occurrences(units: DataFrame) -> DataFrame:
    duplicates = units.where(
        "doc_key != first.doc_key OR text_key != first.text_key OR start != first.start"
    )
    return materialize_step(duplicates.select(*ROW_KEY, "start", "end")).frame


def _split_into_units(
    texts: DataFrame, splitter: TextSplitter, schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            text_bytes = lower_ascii(RaggedArray.of_bytes(chunk["text"]))
            words = split_words(text_bytes)
            first_words, last_words, extra_columns = splitter(text_bytes, words)
            row_indices = (
                np.searchsorted(words.hashes.offsets, first_words, side="right") - 1
            )
            row_offsets = text_bytes.offsets[row_indices]
            keys = batch_to_columns(chunk.select(ROW_KEY).take(row_indices))
            yield {
                **keys,
                "start": words.starts[first_words] - row_offsets,
                "end": words.ends[last_words] - row_offsets,
                **extra_columns,
            }

    return map_batches(
        texts, process_batches, f"doc_key bigint, text_key bigint, {schema}"
    )


def _split_paragraphs(
    likeness: SimilarityConfig,
    banding: Banding,
    min_words: int,
    seed: int,
    texts: RaggedArray,
    words: HashedWords,
) -> tuple[np.ndarray, np.ndarray, Columns]:
    line_starts = np.searchsorted(
        words.starts, np.flatnonzero(texts.values == ord("\n"))
    )
    lines = RaggedArray(
        words.hashes.values, np.union1d(words.hashes.offsets, line_starts)
    )
    eligible_lines = np.flatnonzero(lines.lengths >= min_words)
    shingle_sets = build_shingle_sets(
        lines.take(eligible_lines), likeness.shingle_words
    )
    extra_columns = banding.describe(
        shingle_sets,
        _compute_minhash_signatures(shingle_sets, banding.coordinates, seed),
    )
    return (
        lines.offsets[eligible_lines],
        lines.offsets[eligible_lines + 1] - 1,
        extra_columns,
    )


def _compute_minhash_signatures(
    shingle_sets: RaggedArray, num_permutations: int, seed: int
) -> np.ndarray:
    """Compute classic MinHash signatures of non-empty sets. Multiplying by an odd number permutes the 32-bit hashes."""
    hashes = mix64(shingle_sets.values).astype(np.uint32)
    multipliers = (
        np.random.default_rng(seed).integers(
            2**32, size=num_permutations, dtype=np.uint32
        )
        | 1
    )
    return np.column_stack(
        [
            np.minimum.reduceat(hashes * factor, shingle_sets.offsets[:-1])
            for factor in multipliers
        ]
    )


def _split_segments(
    length: int, texts: RaggedArray, words: HashedWords
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Split texts into segments of consecutive `length`-word n-grams that share a minimizer.

    `seed` identifies the minimizer (the shingle with the lowest hash) and `runs` is the number of n-grams. A text
    shorter than `length` words forms a single segment and is its own minimizer.
    """
    # The width does not affect results: shorter minimizers are fewer, while longer ones yield fewer false candidates.
    width = length - length // 2
    shingle_hashes = window_hashes(words.hashes.values, width)
    ngram_starts = concat_ranges(
        words.hashes.offsets[:-1], np.maximum(words.hashes.lengths - length + 1, 0)
    )
    minimizers = window_minimizers(mix64(shingle_hashes), length - width + 1)[
        ngram_starts
    ]
    segment_starts = np.flatnonzero(run_start_mask(minimizers))
    first_words = ngram_starts[segment_starts]
    ngram_counts = np.diff(segment_starts, append=len(ngram_starts))
    seeds = shingle_hashes[minimizers[segment_starts]]
    last_words = first_words + ngram_counts + length - 2
    hashes = _sum_ranges(
        mix64(window_hashes(shingle_hashes, length, width)),
        first_words,
        first_words + ngram_counts,
    )

    short_rows = np.flatnonzero(
        (words.hashes.lengths > 0) & (words.hashes.lengths < length)
    )
    digests = build_shingle_sets(words.hashes.take(short_rows), length).values
    first_words = np.append(first_words, words.hashes.offsets[short_rows])
    last_words = np.append(last_words, words.hashes.offsets[short_rows + 1] - 1)
    hashes = np.append(hashes, digests)
    seeds = np.append(seeds, digests)
    ngram_counts = np.append(ngram_counts, np.zeros_like(short_rows))

    checksums = _sum_ranges(words.hashes.values, first_words, last_words + 1).astype(
        np.int32
    )
    extra_columns = {
        "hash": hashes.view(np.int64),
        "checksum": checksums,
        "seed": seeds.view(np.int64),
        "runs": ngram_counts,
    }
    return first_words, last_words, extra_columns


def _extract_word_ngrams(texts: DataFrame, length: int) -> DataFrame:
    """Extract every `length`-word n-gram from the segments listed in each text's `hits`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            text_bytes = lower_ascii(RaggedArray.of_bytes(chunk["text"]))
            words = split_words(text_bytes)
            starts, ngram_counts = (
                field.to_numpy() for field in chunk["hits"].flatten().flatten()
            )
            row_indices = np.repeat(
                np.arange(len(chunk)), chunk["hits"].value_lengths().to_numpy()
            )
            first_words = concat_ranges(
                np.searchsorted(words.starts, text_bytes.offsets[row_indices] + starts),
                ngram_counts,
            )
            row_indices = row_indices.repeat(ngram_counts)
            yield {
                **batch_to_columns(chunk.select(ROW_KEY).take(row_indices)),
                "start": words.starts[first_words] - text_bytes.offsets[row_indices],
                "end": words.ends[first_words + length - 1]
                - text_bytes.offsets[row_indices],
                "hash": window_hashes(words.hashes.values, length)[first_words].view(
                    np.int64
                ),
                "checksum": _sum_ranges(
                    words.hashes.values, first_words, first_words + length
                ).astype(np.int32),
            }

    return map_batches(
        texts,
        process_batches,
        f"doc_key bigint, text_key bigint, {_HASHED_SPAN_SCHEMA}",
    )


def _sum_ranges(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    return prefix_sums[ends] - prefix_sums[starts]
