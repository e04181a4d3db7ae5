"""Fetch, merge and remove byte ranges (spans) of documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.llm.arrays import RaggedArray, lengths_to_offsets
from smeltery.llm.execution import (
    ROW_KEY,
    Columns,
    iter_chunks,
    batch_to_columns,
    map_batches,
    other_columns,
    row_key,
    materialize_step,
    valid_text,
)
from smeltery.storage.scratch import Materialized

_SPAN_ARRAY_TYPE = "array<struct<start: bigint, end: bigint>>"
_REMOVAL_STATS_SCHEMA = f"n_bytes bigint, n_removed bigint, n_spans bigint, removed_spans {_SPAN_ARRAY_TYPE}"


def fetch_span_bytes(
    texts: DataFrame,
    spans: DataFrame,
    span_count: int,
    on: Sequence[str] = tuple(ROW_KEY),
) -> Materialized:
    """Add `data`, the bytes from `start` to `end` of the matching `text`, to each of `span_count` distinct `spans`."""
    non_key_cols = [name for name in spans.columns if name not in on]
    spans_by_key = spans.groupBy(*on).agg(
        F.collect_list(F.struct(*non_key_cols)).alias("places")
    )
    joined = texts.select(*on, F.col("text").cast("binary")).join(
        spans_by_key.hint("shuffle_hash"), list(on)
    )

    def with_data(span: Column) -> Column:
        return span.withField(
            "data", F.substring("text", span.start + 1, span.end - span.start)
        )

    fetched = materialize_step(
        joined.select(*on, F.inline(F.transform("places", with_data)))
    )
    # Duplicate rows in `texts` fan out the join, so deduplicate if the row count differs.
    return (
        fetched
        if fetched.rows == span_count
        else materialize_step(fetched.frame.distinct())
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent spans, returning `ROW_KEY`, `start` and `end`."""
    window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    numbered = spans.withColumn("opens", F.col("start") > prev_max_end).withColumn(
        "run", F.count_if("opens").over(window)
    )
    return (
        numbered.groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, raw: bool = False, marks: DataFrame | None = None
) -> DataFrame:
    """Remove the byte ranges in `spans` (`ROW_KEY`, `start`, `end`) from the documents; spans may overlap.

    Adds `n_bytes` (original length), `n_removed` (bytes removed), `removed_spans` (merged ranges) and `n_spans`
    (their count). With `raw`, `text` holds exactly the remaining bytes; otherwise partially removed characters are
    dropped entirely, and a null text stays null.

    `marks` are spans to report without removing. They are merged into `marked_spans`, relative to the original text.
    """
    output_schema = StructType.fromDDL(
        f"text {'binary' if raw else 'string'}, {_REMOVAL_STATS_SCHEMA}"
    )
    if marks is not None:
        output_schema = StructType(
            [*output_schema, *StructType.fromDDL(f"marked_spans {_SPAN_ARRAY_TYPE}")]
        )
    packed = docs.select(
        *row_key(),
        F.struct(*other_columns(docs, output_schema.names)).alias("rest"),
        valid_text(),
    )
    joined = _with_spans(packed, spans, "spans")
    joined = (joined if marks is None else _with_spans(joined, marks, "marks")).drop(
        *ROW_KEY
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            columns = {
                **batch_to_columns(chunk),
                **_remove_spans_from_batch(chunk["text"], chunk["spans"], raw),
            }
            if "marks" in columns:
                texts = RaggedArray.of_bytes(chunk["text"])
                columns["marked_spans"] = _group_spans_by_text(
                    texts, *_merge_flat_spans(texts, chunk["marks"])
                )
            yield columns

    return map_batches(
        joined, process_batches, StructType([joined.schema["rest"], *output_schema])
    ).select("rest.*", *output_schema.names)


def _with_spans(df: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    spans_by_row = spans.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias(output_col)
    )
    return df.join(spans_by_row.hint("shuffle_hash"), ROW_KEY, "left")


def _remove_spans_from_batch(
    text_column: pa.Array, spans: pa.Array, raw: bool
) -> Columns:
    texts = RaggedArray.of_bytes(text_column)
    text_indices, starts, ends = _merge_flat_spans(texts, spans)
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), texts.offsets[-1:]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_removed = np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64)
    remaining = RaggedArray(
        texts.values[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
    )
    if raw:
        output_texts = remaining.to_binary()
    else:
        output_texts = pc.if_else(
            text_column.is_valid(),
            pa.array([data.tobytes().decode(errors="ignore") for data in remaining]),
            None,
        )
    return {
        "text": output_texts,
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "n_spans": np.bincount(text_indices, minlength=len(texts)),
        "removed_spans": _group_spans_by_text(texts, text_indices, starts, ends),
    }


def _group_spans_by_text(
    texts: RaggedArray, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Group sorted spans of the flat byte buffer into one list per text, with offsets relative to that text."""
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[text_indices], ends - texts.offsets[text_indices]],
        ["start", "end"],
    )
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))), spans
    )


def _merge_flat_spans(
    texts: RaggedArray, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning their text indices and their starts and ends in the flat buffer."""
    text_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        field.to_numpy() + texts.offsets[text_indices]
        for field in spans.flatten().flatten()
    )
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        text_indices[is_run_start],
        starts[is_run_start],
        max_ends[np.roll(is_run_start, -1)],
    )
