"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the character n-grams of length one to four shared by two texts, normalized so that a text's
self-similarity is one. The Nystrom method approximates the full kernel matrix using the columns of a few landmark
texts. A one-vs-rest regression is fitted for each language.

A book-length text contains nearly every short n-gram regardless of its language. Long texts are therefore split into
windows, and their kernel values are averaged, weighted by each window's letter count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    rows_as_lists,
)
from smeltery.llm.execution import (
    Columns,
    iter_chunks,
    batch_to_columns,
    map_batches,
    map_texts,
    materialize_step,
    spread,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WINDOW_BYTES = 2**13
_MATMUL_BATCH_WINDOWS = 64

# Regression outputs sum to about one for a known language. A much lower sum means the text resembles none of them.
_MIN_SUPPORT = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `weights` holds the pre-summed landmark coefficients per hashed n-gram and language."""

    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `lang_pred` and `score`, the top language's share of the positive regression outputs.

        The score is reduced when all outputs are small, as for a script not seen in training. Null texts and texts
        without letters get 'und' with score 0, as do all texts if the model has no languages. Ties go to the first
        language in sorted order.
        """
        return map_texts(docs, self.classify, "lang_pred string, score double")

    def keep_identified(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Keep documents whose language is identified with at least `min_score`, preserving all columns."""

        def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for chunk in iter_chunks(batches, "text"):
                predictions = self.classify(RaggedArray.of_bytes(chunk["text"]))
                yield batch_to_columns(
                    chunk.filter(
                        (predictions["lang_pred"] != UNDETERMINED)
                        & (predictions["score"] >= min_score)
                    )
                )

        return map_batches(docs, filter_batches, docs.schema)

    def classify(self, texts: RaggedArray) -> Columns:
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return {
                "lang_pred": labels.repeat(len(texts)),
                "score": np.zeros(len(texts)),
            }
        outputs, has_letters = _project(texts, self.weights)
        support = outputs.astype(np.float64).clip(min=0)
        scores = support.max(axis=1) / support.sum(axis=1).clip(min=_MIN_SUPPORT)
        return {
            "lang_pred": labels[np.where(has_letters, outputs.argmax(axis=1), -1)],
            "score": scores * has_letters,
        }


def fit(
    labelled_df: DataFrame,
    max_rows: int = 8000,
    landmarks: int = 256,
    ridge: float = 1e-2,
) -> LanguageModel:
    """Fit a model using only the `text` and `lang` columns. Rows with no label or no letters are ignored.

    Training uses at most `max_rows` distinct texts, balanced across languages. Sampling is based on text hashes, so
    it is independent of partitioning. Up to `landmarks` sampled texts, also balanced across languages, form the basis
    of the solution; allow several per language. Texts stay on the executors. The driver collects 8 KiB per landmark
    and one kernel value per pair of sampled text and landmark.
    """
    sample = _sample_training_texts(labelled_df, max_rows)
    presence = _select_landmarks(sample, landmarks)
    if not len(presence):
        return LanguageModel([], np.zeros((2**_NGRAM_HASH_BITS, 0), np.float32))
    ngram_ids = np.flatnonzero(presence.any(axis=0))
    packed = np.packbits(presence[:, ngram_ids].T, axis=1)
    scales = _inverse_l2_norms(presence)

    def unpack_basis() -> np.ndarray:
        return np.unpackbits(packed, axis=1, count=len(scales)) * scales

    def compute_kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        basis = unpack_basis()
        for chunk in iter_chunks(batches, "text"):
            kernels, _ = _project(RaggedArray.of_bytes(chunk["text"]), basis, ngram_ids)
            yield {**batch_to_columns(chunk), "kernels": rows_as_lists(kernels)}

    kernel_table = map_batches(
        spread(sample),
        compute_kernels,
        "lang string, draw double, kernels array<float>",
    ).toArrow()
    kernel_table = kernel_table.sort_by(
        [("draw", "ascending"), ("lang", "ascending")]
    ).combine_chunks()
    kernels = RaggedArray.of_lists(kernel_table["kernels"].chunk(0)).values.reshape(
        len(kernel_table), -1
    )
    languages, labels = np.unique(kernel_table["lang"].to_numpy(), return_inverse=True)
    basis = unpack_basis()
    coefficients = _solve_ridge(
        kernels, basis.T @ basis, labels[:, None] == np.arange(len(languages)), ridge
    )
    weights = np.zeros((2**_NGRAM_HASH_BITS, len(languages)), np.float32)
    weights[ngram_ids] = basis @ coefficients.astype(np.float32)
    return LanguageModel(languages.tolist(), weights)


def _sample_training_texts(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    counts = materialize_step(valid_df.groupBy("lang").count())
    # About k rows per language have a sample key below k. Oversample by 2x to allow for duplicates.
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**53)) / 2**53 * F.col("count")
    sample = valid_df.join(counts.join_side(), "lang").select(
        "lang", "text", sample_key.alias("draw")
    )
    sample = sample.where(
        (F.col("draw") < 2 * max_rows / max(counts.rows, 1))
        & F.col("text").rlike(r"\p{L}")
    )
    candidates = materialize_step(sample.dropDuplicates(["lang", "draw"])).frame
    selected_keys = (
        candidates.select("lang", "draw").orderBy("draw", "lang").limit(max_rows)
    )
    return candidates.join(F.broadcast(selected_keys), ["lang", "draw"], "left_semi")


def _select_landmarks(sample: DataFrame, count: int) -> np.ndarray:
    """Return n-gram presence vectors for up to `count` sampled texts, using each text's window with the most letters."""

    def extract_features(texts: RaggedArray) -> Columns:
        packed = []
        for i in range(len(texts)):
            windows, _ = _split_into_windows(texts.between(i, i + 1))
            candidates = (
                (counts.max(), presence[counts.argmax()])
                for presence, counts in _iter_presence_batches(windows)
            )
            packed.append(np.packbits(max(candidates, key=itemgetter(0))[1]).tobytes())
        return {"present": packed}

    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    selected_keys = (
        sample.select("lang", "draw", rank.alias("place"))
        .orderBy("place", "draw", "lang")
        .limit(count)
    )
    features = map_texts(
        sample.join(F.broadcast(selected_keys), ["lang", "draw"], "left_semi"),
        extract_features,
        "present binary",
    )
    packed = np.frombuffer(
        b"".join(row["present"] for row in sorted(features.collect())), np.uint8
    )
    return np.unpackbits(packed).reshape(-1, 2**_NGRAM_HASH_BITS).view(bool)


def _solve_ridge(
    kernels: np.ndarray, landmark_kernel: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the landmark coefficients. Whitening first drops near-zero eigenvalues caused by duplicate landmarks."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernels @ whitening
    return whitening @ np.linalg.solve(
        features.T @ features + ridge * np.eye(features.shape[1]), features.T @ targets
    )


def extract_ngram_presence(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram presence vector and letter count.

    Texts are lowercased, and ASCII digits and punctuation are treated as spaces.
    """
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded_texts = [
        padding + data.tobytes().decode(errors="replace").lower() for data in texts
    ]
    code_points = np.frombuffer(
        ("".join(padded_texts) + padding).encode("utf-32-le"), "<u4"
    )
    lengths = np.fromiter(map(len, padded_texts), np.int64, len(padded_texts))
    is_letter = code_points - ord("a") < 26
    is_non_ascii = code_points > 0x7F
    code_points = np.where(is_letter | is_non_ascii, code_points, ord(" "))
    is_letter[is_non_ascii] = np.char.isalpha(code_points[is_non_ascii].view("<U1"))

    presence = np.zeros((len(texts), 2**_NGRAM_HASH_BITS), bool)
    row_starts = np.repeat(np.arange(len(texts)) << _NGRAM_HASH_BITS, lengths)
    hashes = np.zeros(len(row_starts), np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes += code_points[offset : offset + len(hashes)]
        hashes *= _NGRAM_HASH_MULTIPLIER
        presence.ravel()[row_starts + (hashes >> (32 - _NGRAM_HASH_BITS))] = True
    return presence, np.add.reduceat(
        is_letter, np.cumsum(lengths) - lengths, dtype=np.int64
    )


def _inverse_l2_norms(presence: np.ndarray) -> np.ndarray:
    return np.array([np.count_nonzero(row) for row in presence], np.float32) ** -0.5


def _split_into_windows(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split each text evenly at UTF-8 character boundaries. Return the windows and each text's first window index."""
    counts = np.maximum(-(-texts.lengths // _WINDOW_BYTES), 1)
    window_indices = concat_ranges(np.zeros_like(counts), counts)
    starts = np.repeat(texts.offsets[:-1], counts) + window_indices * np.repeat(
        texts.lengths, counts
    ) // counts.repeat(counts)
    split_indices = np.flatnonzero(window_indices)
    for _ in range(3):
        starts[split_indices] += (texts.values[starts[split_indices]] & 0xC0) == 0x80
    return (
        RaggedArray(texts.values, np.append(starts, len(texts.values))),
        lengths_to_offsets(counts)[:-1],
    )


def _iter_presence_batches(
    windows: RaggedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(windows), _MATMUL_BATCH_WINDOWS):
        yield extract_ngram_presence(
            windows.between(start, start + _MATMUL_BATCH_WINDOWS)
        )


def _project(
    texts: RaggedArray, basis: np.ndarray, ngram_ids: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, ...]:
    """Project normalized presence vectors, restricted to `ngram_ids`, onto `basis`, and flag texts that have letters."""
    windows, window_offsets = _split_into_windows(texts)
    weighted_batches = [
        (
            presence[:, ngram_ids].astype(np.float32)
            @ basis
            * (_inverse_l2_norms(presence) * letter_counts)[:, None],
            letter_counts,
        )
        for presence, letter_counts in _iter_presence_batches(windows)
    ]
    weighted_sums, letter_counts = (
        np.add.reduceat(np.concatenate(parts), window_offsets)
        for parts in zip(*weighted_batches)
    )
    return (weighted_sums / np.maximum(letter_counts, 1)[:, None]).astype(
        np.float32
    ), letter_counts > 0
