"""TSV bulk-load files compatible with PostgreSQL's `COPY ... (FORMAT csv, DELIMITER E'\\t', NULL '\\N')`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.functions.values import with_clean_amount
from smeltery.schema import COLUMNS, TRANSACTION_SCHEMA
from smeltery.storage.files import escape_glob

# File format: no header, null as \N, and strings with special characters double-quoted with inner quotes doubled.
_TSV_OPTIONS = {
    "sep": "\t",
    "lineSep": "\n",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(transactions_df: DataFrame, path: str) -> None:
    """Write the eight transaction columns to a new directory, one file per task. NaN amounts are written as null."""
    # Readers strip a byte order mark at the start of a file. Setting it as the comment character forces quoting there.
    with_clean_amount(transactions_df.select(*COLUMNS)).write.options(
        **_TSV_OPTIONS, comment="\ufeff"
    ).csv(path)


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read TSV files with the transaction schema. All values round-trip except the string `\\N`, which becomes null."""
    return (
        spark.read.schema(TRANSACTION_SCHEMA)
        .options(**_TSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(escape_glob(path))
    )
