"""Store token ids as Parquet list columns, laid out for predicate pushdown and column pruning.

    <path>/tokens/   doc_id, part, offset, n_tokens and token_ids; sorted by doc_id within and across files
    <path>/parts/    the number of tokens before each part, written last

Sorting by doc_id makes row group statistics and page indexes selective. Token ids are dictionary-encoded,
which packs them into as many bits as the vocabulary needs, and the ascending columns are delta-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.values import null_to_zero
from smeltery.llm.arrays import RaggedArray, lengths_to_offsets
from smeltery.llm.encoders import TextEncoder, WordEncoder
from smeltery.llm.execution import (
    STEP_SETTINGS,
    Columns,
    PerWorker,
    iter_chunks,
    map_batches,
    materialize_step,
    valid_text,
)
from smeltery.llm.vocabularies import read_tokenizer
from smeltery.operators.joins import join_lookup
from smeltery.operators.running import OrderedGroups, agg_preceding
from smeltery.session import default_settings
from smeltery.storage import parquet

_TOKENS_SCHEMA = (
    "doc_id bigint, part int, offset bigint, n_tokens bigint, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, first_token bigint"

_CHUNK_BYTES = 2**22


@dataclass(frozen=True)
class ParquetLayout:
    """Row group, page and encoding settings. If `dictionary` is false, token ids are also delta-encoded."""

    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 1024
    dictionary: bool = True
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.dictionary,
            # Nearly every page has both low and high token ids, so min/max statistics would not help data skipping.
            "parquet.column.statistics.enabled#token_ids.list.element": False,
            "parquet.size.statistics.enabled#token_ids.list.element": False,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize every text, append `end_id`, and write the token ids to a new directory, sorted by `doc_id`.

    A null text produces only `end_id`. Null document ids sort last, and ties are broken by text hash.
    `by_word` encodes each distinct word once. This is many times faster, and gives the same ids for any tokenizer
    that drops whitespace and splits words at punctuation the same way it does at whitespace.
    """
    spark = docs.sparkSession
    encoder = PerWorker(
        spark,
        WordEncoder if by_word else TextEncoder,
        read_tokenizer(spark, tokenizer_path),
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for chunk in iter_chunks(batches, "text", _CHUNK_BYTES):
            ids = encoder.get().encode(RaggedArray.of_bytes(chunk["text"]))
            ids = RaggedArray(
                np.insert(ids.values, ids.offsets[1:], end_id),
                lengths_to_offsets(ids.lengths + 1),
            )
            yield {
                "doc_id": chunk["doc_id"],
                "part": np.full(len(ids), TaskContext.get().partitionId()),
                "offset": token_offset + ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "token_ids": ids.to_lists(),
            }
            token_offset += len(ids.values)

    id_order = F.asc_nulls_last("doc_id")
    texts = docs.select(F.col("doc_id").cast("long"), valid_text()).withColumn(
        "tie", F.xxhash64("text")
    )
    texts = texts.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        id_order, "tie", "origin"
    )
    tokens = map_batches(
        texts.sortWithinPartitions(id_order, "tie").select("doc_id", "text"),
        tokenize_batches,
        _TOKENS_SCHEMA,
    )
    with default_settings(spark, STEP_SETTINGS):
        tokens.write.options(**layout.options()).parquet(f"{path}/tokens")

    part_sizes = materialize_step(
        parquet.read(spark, f"{path}/tokens", _TOKENS_SCHEMA)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    parts = OrderedGroups(part_sizes.frame, [], ["part"], part_sizes.rows).add(
        part_sizes.frame, earlier=agg_preceding(F.sum, "size")
    )
    parts.select("part", null_to_zero("earlier").alias("first_token")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the total token count of all preceding documents), `n_tokens` and `token_ids`.

    Filters on `doc_id` skip row groups and pages, and `token_ids` is only read if selected.
    """
    parts = parquet.read(spark, f"{path}/parts", _PARTS_SCHEMA)
    tokens = join_lookup(
        parquet.read(spark, f"{path}/tokens", _TOKENS_SCHEMA),
        parts,
        ["part"],
        null_keys=False,
    )
    return tokens.selectExpr(
        "doc_id", "first_token + offset AS start", "n_tokens", "token_ids"
    )
