"""Readers for a directory of input tables, each a Parquet file or directory named `<name>.parquet`.

raw_transactions      rows from landed files with the current schema, plus `file_id` and `row_no`
legacy_transactions   the same for files with a legacy schema
stored_transactions   the existing silver table from previous loads
landing_files         the landing zone file listing, with each file's last four bytes in `tail_magic`
csv_lines             `file_name`, `line_no` and `line_text` of CSV extracts
queue_messages        `message_id` and `payload` of file announcements
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.schema import RAW_TRANSACTION_SCHEMA, TRANSACTION_SCHEMA
from smeltery.settings import BATCH_BYTES
from smeltery.sources.alignment import union_aligned
from smeltery.sources.landing import TableLanding
from smeltery.sources.messages import MESSAGE_SCHEMA
from smeltery.storage.files import escape_glob

# The last four bytes of a complete Parquet file.
PARQUET_MAGIC = "PAR1"

DECLARED_SCHEMAS = {
    "raw_transactions": RAW_TRANSACTION_SCHEMA,
    "stored_transactions": TRANSACTION_SCHEMA,
    "landing_files": "file_id bigint, file_path string, size_bytes bigint, modified_at timestamp, tail_magic string",
    "csv_lines": "file_name string, line_no bigint, line_text string",
    "queue_messages": MESSAGE_SCHEMA,
}

# Listed in order of precedence, which breaks ties between otherwise equal rows.
DELIVERY_TABLES = ("raw_transactions", "legacy_transactions")


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(
            escape_glob(self.path(name))
        )

    def stream(self, name: str, uncut: bool = False) -> DataFrame:
        """Read the table as a file stream.

        `uncut` disables the per-trigger size limit, for consumers that need ordered rows and do their own batching.
        """
        reader = self.spark.readStream.schema(DECLARED_SCHEMAS[name])
        if not uncut:
            reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(self.spark))
        # The braces make the path a glob, which unlike a plain path can also match a single file.
        return reader.parquet(f"{escape_glob(str(self.folder))}/{{{name}.parquet}}")

    def raw(self) -> DataFrame:
        return self.read("raw_transactions")

    def stored(self) -> DataFrame:
        return self.read("stored_transactions")

    def as_delivered(self, name: str) -> DataFrame:
        """Read a table, inferring the schema from its files."""
        return self.spark.read.parquet(escape_glob(self.path(name)))

    def deliveries(self) -> dict[str, DataFrame]:
        return {name: self.as_delivered(name) for name in DELIVERY_TABLES}

    def listing(self) -> DataFrame:
        files_df = self.read("landing_files")
        is_readable = F.col("tail_magic").eqNullSafe(PARQUET_MAGIC)
        error = F.when(
            ~is_readable,
            f"the file does not end in {PARQUET_MAGIC}, so it is cut off or no Parquet file",
        )
        return files_df.withColumns({"problem": error, "readable": is_readable}).drop(
            "tail_magic"
        )

    def landing(self) -> TableLanding:
        """Return the landed files with rows from all source schemas."""
        return TableLanding(
            self.listing(), union_aligned(self.deliveries()).drop("source_table")
        )

    def current_landing(self) -> TableLanding:
        """Return the landed files with rows from the current schema only."""
        return TableLanding(self.listing(), self.raw())
