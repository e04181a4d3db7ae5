"""Execution helpers for the corpus operators: bounded-size text batching and intermediate table materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import RaggedArray, run_start_mask
from smeltery.session import broadcasts_up_to, default_settings
from smeltery.storage.scratch import Materialized, materialize

T = TypeVar("T")
Columns = Mapping[str, Any]

# Target bytes of text per chunk. A task's working memory is a small multiple of this, or of its longest text.
CHUNK_BYTES = 2**19

# Composite key of two non-null integers, shared only by duplicate rows. Sorts by document id, nulls last.
ROW_KEY = ["doc_key", "text_key"]

# Settings for materialized steps: clean up shuffle files immediately and send small Arrow batches to Python.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
}

# Spark estimates join input sizes from compressed files. Near-duplicates, and their shingles or buckets, take many
# times that much memory on the driver when it builds a broadcast, so keep the broadcast threshold very low.
TRUSTED_ESTIMATE_BYTES = 2**18


def materialize_step(df: DataFrame, *metrics: Column) -> Materialized:
    """Write a step's result to shared scratch storage and clean up its shuffle files."""
    spark = df.sparkSession
    with default_settings(spark, STEP_SETTINGS), broadcasts_up_to(
        spark, TRUSTED_ESTIMATE_BYTES
    ):
        return materialize(df, *metrics)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input partitions would use at most half the cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def valid_text() -> Column:
    """Return the `text` column with invalid UTF-8 converted to the Unicode replacement character."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def row_key(*extra_cols: str) -> list[Column]:
    """Build a document's `ROW_KEY` columns, including `extra_cols` in the hash."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_key"),
        F.xxhash64(F.isnull("doc_id"), F.isnull("text"), "text", *extra_cols).alias(
            "text_key"
        ),
    ]


def other_columns(rows: DataFrame, exclude: Iterable[str]) -> list[Column]:
    """Return the columns not named in `exclude`, matching case-insensitively and escaping special characters."""
    exclude = {name.lower() for name in exclude}
    return [
        F.col("`" + name.replace("`", "``") + "`")
        for name in rows.columns
        if name.lower() not in exclude
    ]


class PerWorker(Generic[T]):
    """Lazily builds an expensive object once per Python worker from fixed-size broadcast arguments."""

    def __init__(
        self, spark: SparkSession, build: Callable[..., T], *arguments: Any
    ) -> None:
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> T:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields mappings of column names to NumPy or Arrow arrays."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)
    input_names = rows.columns

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(
            batch.rename_columns(input_names) for batch in batches if batch.num_rows
        ):
            yield pa.record_batch(
                [
                    to_arrow_array(result[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )

    # Use positional names because Spark cannot pass columns with dots or backticks in their names to the UDF.
    return rows.toDF(*(f"_{i}" for i in range(len(input_names)))).mapInArrow(
        process_batches, schema
    )


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.schema.names, batch.columns))


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batch slices containing about `budget` bytes or list elements of `column`."""
    for batch in batches:
        values = batch[column]
        offsets = (
            values.offsets.to_numpy()
            if pa.types.is_nested(values.type)
            else RaggedArray.of_bytes(values).offsets
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(offsets[:-1] // budget)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str, budget: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Like `iter_chunks` for rows sorted by an integer `key`, but never splits a group. Callers must bound group size."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        chunk_starts = group_starts[
            run_start_mask(
                RaggedArray.of_bytes(batch[column]).offsets[group_starts] // budget
            )
        ]
        for start, end in pairwise(chunk_starts):
            yield batch.slice(start, end - start)
        pending = [batch.slice(chunk_starts[-1])]
    yield from pending


def map_texts(
    docs: DataFrame,
    func: Callable[[RaggedArray], Columns],
    schema: str,
    keep: Sequence[Column | str] | None = None,
    budget: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to the text bytes and append its output to the `keep` columns (by default, all except `text`)."""
    result_schema = StructType.fromDDL(schema)
    keep = other_columns(docs, ["text", *result_schema.names]) if keep is None else keep
    input_df = docs.select(*keep, valid_text())

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text", budget):
            yield {
                **batch_to_columns(chunk),
                **func(RaggedArray.of_bytes(chunk["text"])),
            }

    return map_batches(
        input_df,
        process_batches,
        StructType(input_df.schema.fields[:-1] + result_schema.fields),
    )


def find_duplicate_key_candidates(table: DataFrame, key: str) -> DataFrame:
    """Return the rows of a materialized table with a duplicate integer `key`, plus a few false positives.

    A single range shuffle makes equal keys adjacent while allowing a hot key to span multiple partitions.
    The first and last rows of each batch are always kept, because their duplicates may be in an adjacent batch.
    """

    def filter_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            keys = batch[key].to_numpy()
            matches_neighbor = np.concatenate([[True], keys[1:] == keys[:-1], [True]])
            yield batch_to_columns(
                batch.filter(matches_neighbor[1:] | matches_neighbor[:-1])
            )

    partitioned_df = table.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(key, "_origin")
    return map_batches(
        partitioned_df.drop("_origin").sortWithinPartitions(key),
        filter_candidates,
        table.schema,
    )
