"""The transaction schema shared by all layers."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "transaction_id"
TIME = "transaction_timestamp"

# The eight business columns, in the order used by silver and the delimited file formats.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("account_id", StringType()),
        StructField("transaction_timestamp", TimestampType()),
        StructField("mcc_code", LongType()),
        StructField("channel", StringType()),
        StructField("amount", DoubleType()),
        StructField("txn_type", StringType()),
        StructField("counterparty_id", StringType()),
    ]
)
COLUMNS = tuple(TRANSACTION_SCHEMA.fieldNames())

# Columns that can differ between two versions of a transaction with the same timestamp.
PAYLOAD_COLUMNS = tuple(name for name in COLUMNS if name not in (KEY, TIME))

# Row lineage: the source file's arrival sequence number (higher is later) and the row's position in that file.
LINEAGE_COLUMNS = ("file_id", "row_no")
RAW_TRANSACTION_SCHEMA = StructType(
    [
        *TRANSACTION_SCHEMA.fields,
        *(StructField(name, LongType()) for name in LINEAGE_COLUMNS),
    ]
)

# Optional final tie-breaker for rows with identical lineage that were read from different source tables.
SOURCE_NO = "source_no"

# Transaction types that move money out of (debit) or into (credit) the account.
DEBIT = "DEBIT"
CREDIT = "CREDIT"
