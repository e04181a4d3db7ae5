"""Read and write Parquet directories, with optional bucketing."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import DoubleType, StructType, TimestampType

from smeltery.schema import KEY
from smeltery.storage.files import escape_glob

# Attempting dictionary encoding on high-cardinality columns accounts for a third of the write time.
_HIGH_CARDINALITY_COLUMNS = (KEY, "row_no")
_HIGH_CARDINALITY_TYPES = (DoubleType(), TimestampType())

# A catalog table's location cannot be escaped, so this option is used to disable glob expansion.
_GLOB_PATHS = "__globPaths__"

# Bloom filter false positive probability: the chance of reading a row group that does not contain the key.
_BLOOM_FILTER_FPP = 0.0002

# The page index lets filters on the sort columns skip pages within a row group.
_MIN_PAGES_PER_ROW_GROUP = 4
_MAX_PAGE_ROWS = 20_000


@dataclass(frozen=True)
class Layout:
    """Physical Parquet layout, optimized for data skipping.

    If `buckets` is set, files are bucketed by `key`. Within a file, rows are sorted by `order` and split into row
    groups of `group_rows` rows. Row groups are pruned by min/max statistics on the sort columns and by Bloom filters
    on the first key column. `codec` defaults to the session's compression codec.
    """

    key: Sequence[str] = ()
    buckets: int = 0
    order: Sequence[str] = ()
    group_rows: int = 0
    codec: str | None = None

    def options(self) -> dict[str, object]:
        if not self.order:
            return {}
        bloom_conf = {
            "enabled": True,
            "expected.ndv": self.group_rows,
            "fpp": _BLOOM_FILTER_FPP,
        }
        bloom_options = {
            f"parquet.bloom.filter.{option}#{self.key[0]}": value
            for option, value in bloom_conf.items()
        }
        page_rows = min(self.group_rows // _MIN_PAGES_PER_ROW_GROUP, _MAX_PAGE_ROWS)
        size_options = {
            "parquet.block.row.count.limit": self.group_rows,
            "parquet.page.row.count.limit": page_rows,
        }
        return (
            size_options
            if self.key[0] == self.order[0]
            else size_options | bloom_options
        )


def write(
    rows: DataFrame, folder: str, metrics: Sequence[Column], layout: Layout = Layout()
) -> dict[str, Any]:
    """Write `rows` to a new Parquet directory and return the aggregate `metrics` observed during the write."""
    high_cardinality_columns = [
        field.name
        for field in rows.schema
        if field.name in _HIGH_CARDINALITY_COLUMNS
        or field.dataType in _HIGH_CARDINALITY_TYPES
    ]
    observation = Observation()
    if layout.order and not layout.buckets:
        rows = rows.sortWithinPartitions(*layout.order)
    writer = (
        rows.observe(observation, *metrics)
        .write.format("parquet")
        .options(**layout.options())
    )
    writer = writer.options(
        path=folder,
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        },
    )
    # Readers only learn of the directory after the write returns, so no _SUCCESS marker is needed.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    if layout.codec:
        writer = writer.option("compression", layout.codec)
    if layout.buckets:
        writer = writer.option(_GLOB_PATHS, False).bucketBy(layout.buckets, *layout.key)
        with _temp_catalog_table(rows.sparkSession) as table:
            (writer.sortBy(*layout.order) if layout.order else writer).saveAsTable(
                table
            )
    else:
        writer.save()
    return observation.get


def read(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet directory with an explicit schema. Missing columns are null and extra columns are ignored."""
    return spark.read.schema(schema).parquet(escape_glob(folder))


def read_bucketed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    buckets: int,
    bucket_by: Sequence[str],
) -> DataFrame:
    """Read a bucketed Parquet directory so that joins on `bucket_by` do not shuffle it."""
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_catalog_table(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet OPTIONS ('{_GLOB_PATHS}' false) "
            f"CLUSTERED BY ({', '.join(bucket_by)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name and drop the table on exit.

    Spark only supports bucketing through the catalog. The table is external, so dropping it keeps the data files.
    """
    table = f"smeltery_{uuid.uuid4().hex}"
    try:
        yield table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
