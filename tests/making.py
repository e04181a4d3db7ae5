"""Helpers for building small test DataFrames and files."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.schema import COLUMNS, RAW_TRANSACTION_SCHEMA, TRANSACTION_SCHEMA
from smeltery.sources.landing import TableLanding

TRANSACTION_ARROW_SCHEMA = to_arrow_schema(TRANSACTION_SCHEMA)
DELIVERED_ARROW_SCHEMA = to_arrow_schema(RAW_TRANSACTION_SCHEMA)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class Txn(NamedTuple):
    """A raw transaction row, with typical defaults for the fields a test does not set."""

    transaction_id: str | None
    account_id: str | None = "a1"
    transaction_timestamp: datetime | None = utc("2024-01-01 12:00")
    mcc_code: int | None = 5411
    channel: str | None = "POS"
    amount: float | None = 10.0
    txn_type: str | None = "DEBIT"
    counterparty_id: str | None = "c1"
    file_id: int | None = 1
    row_no: int | None = 0

    @property
    def values(self) -> tuple:
        return self[: len(COLUMNS)]


def make_txn(
    transaction_id: str | None, at: str | None = "2024-01-01 12:00", **overrides: object
) -> Txn:
    return Txn(
        transaction_id, transaction_timestamp=utc(at) if at else None, **overrides
    )


def assign_file_positions(file_id: int, rows: Iterable[Txn]) -> list[Txn]:
    return [
        row._replace(file_id=file_id, row_no=row_no) for row_no, row in enumerate(rows)
    ]


def make_arrow_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows, ignoring values beyond the schema's columns."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: StructType | str = RAW_TRANSACTION_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        make_arrow_table(rows, to_arrow_schema(schema)), schema
    )


def make_table_landing(
    spark: SparkSession, files: Mapping[str, Iterable[Txn] | None]
) -> TableLanding:
    """Build an in-memory TableLanding from a path-to-rows mapping in arrival order. None marks an unreadable file."""
    listing = [
        (file_id, path, 1, utc("2024-07-01"), files[path] is not None)
        for file_id, path in enumerate(files)
    ]
    rows = [
        row
        for file_id, path in enumerate(files)
        for row in assign_file_positions(file_id, files[path] or [])
    ]
    schema = "file_id long, file_path string, size_bytes long, modified_at timestamp, readable boolean"
    listing_df = frame(spark, listing, schema).selectExpr(
        "*", "if(readable, NULL, 'cut off') AS problem"
    )
    return TableLanding(listing_df, frame(spark, rows))


def to_parquet_bytes(
    content: pa.Table | Iterable[Sequence], schema: pa.Schema = TRANSACTION_ARROW_SCHEMA
) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        content if isinstance(content, pa.Table) else make_arrow_table(content, schema),
        sink,
    )
    return sink.getvalue().to_pybytes()


def make_corrupt_page_parquet(rows: Iterable[Txn]) -> bytes:
    """Return Parquet bytes with a valid footer and a deliberately corrupted first page."""
    valid_bytes = to_parquet_bytes(rows)
    return valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:]


def write_landing_file(
    path: Path, content: bytes | pa.Table | Iterable[Sequence], at: str | None = None
) -> Path:
    """Write a file atomically. If `at` is given, use it as the modification time to simulate arrival at that time."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(".draft")
    temp_path.write_bytes(
        content if isinstance(content, bytes) else to_parquet_bytes(content)
    )
    if at:
        os.utime(temp_path, (utc(at).timestamp(),) * 2)
    return temp_path.rename(path)


class FileStreamFeeder:
    """A streaming file source that lets a test supply one micro-batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        schema: StructType | str = RAW_TRANSACTION_SCHEMA,
    ) -> None:
        folder.mkdir(parents=True, exist_ok=True)
        self._folder, self._sent = folder, 0
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(folder))
        )

    def send(self, *batches: Iterable[Sequence]) -> None:
        for rows in batches:
            self._sent += 1
            content = to_parquet_bytes(rows, to_arrow_schema(self.stream.schema))
            write_landing_file(
                self._folder / f"{self._sent}.parquet",
                content,
                f"2025-01-01 00:{self._sent:02}",
            )
