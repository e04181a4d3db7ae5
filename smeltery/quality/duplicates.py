"""Data quality checks for transactions that were delivered or posted more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import MICROS_PER_SECOND
from smeltery.functions.values import present, with_clean_amount
from smeltery.operators.latest import first_per_key, filter_keyed_rows
from smeltery.operators.running import OrderedGroups, lag
from smeltery.operators.skew import aggregate_duplicate_keys
from smeltery.schema import COLUMNS, KEY, PAYLOAD_COLUMNS, TIME


def find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Find duplicate IDs, including the empty string, with their row, file and distinct version counts."""

    def summarize_keys(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(KEY).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.count_distinct(F.struct(TIME, *PAYLOAD_COLUMNS)).alias("version_count"),
            F.min(TIME).alias("first_timestamp"),
            F.max(TIME).alias("last_timestamp"),
        )

    return aggregate_duplicate_keys(
        with_clean_amount(df.where(F.isnotnull(KEY))), KEY, summarize_keys
    ).where("row_count > 1")


def find_ambiguous_versions(df: DataFrame) -> DataFrame:
    """Find IDs whose silver row depends on load order because conflicting versions share the latest timestamp."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    def summarize_latest_versions(subset_df: DataFrame) -> DataFrame:
        per_timestamp = subset_df.distinct().groupBy(
            KEY, F.col(TIME).alias("latest_timestamp")
        )
        version_stats_df = per_timestamp.agg(
            F.count("*").alias("version_count"),
            F.concat_ws(
                ",", *(F.when(has_conflict(name), name) for name in PAYLOAD_COLUMNS)
            ).alias("differing_columns"),
        )
        return first_per_key(
            version_stats_df, [KEY], [F.desc_nulls_last("latest_timestamp")]
        )

    return aggregate_duplicate_keys(
        filter_keyed_rows(df).select(*COLUMNS), KEY, summarize_latest_versions
    ).where("version_count > 1")


def double_postings(silver: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find payments made at most `within_seconds` after one with the same account, counterparty, amount and type."""
    match_cols = ["account_id", "counterparty_id", "amount", "txn_type"]
    payments_df = silver.where(
        present("account_id") & present("counterparty_id")
    ).dropna(subset=[TIME, "amount"])
    ordered_groups = OrderedGroups(payments_df, match_cols, [TIME, KEY], silver.count())
    with_previous_df = ordered_groups.add(
        payments_df, previous=lag(F.struct(TIME, KEY))
    )
    return with_previous_df.select(
        KEY,
        F.col(f"previous.{KEY}").alias("previous_transaction_id"),
        "account_id",
        "amount",
        (F.unix_micros(TIME) - F.unix_micros(f"previous.{TIME}")).alias("gap_micros"),
    ).where(F.col("gap_micros") <= within_seconds * MICROS_PER_SECOND)
