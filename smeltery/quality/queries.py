"""Named data quality queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.quality import deliveries, duplicates
from smeltery.sources.tables import Tables


def dq_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate IDs in the raw data and summarize how their rows differ."""
    return duplicates.find_duplicate_keys(Tables(spark, tables_dir).raw())


def dq_ambiguous_winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find transactions whose silver row depends on load order."""
    return duplicates.find_ambiguous_versions(Tables(spark, tables_dir).raw())


def dq_double_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find payments that were likely posted twice under different IDs."""
    return duplicates.double_postings(Tables(spark, tables_dir).stored())


def dq_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the lag between transaction time and file arrival, per arrival day."""
    return deliveries.compute_arrival_lag(Tables(spark, tables_dir).current_landing())


def dq_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find files that were redelivered under a different name."""
    return deliveries.find_resent_files(Tables(spark, tables_dir).raw())


def dq_unannounced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find landed files with no queue notification and count the transactions that silver would miss."""
    tables = Tables(spark, tables_dir)
    return deliveries.find_unannounced_files(
        tables.landing(), tables.read("queue_messages"), tables.stored()
    )


def dq_channel_gaps(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 6, 30),
) -> DataFrame:
    """Find date ranges with no transactions on a channel, which may indicate an outage or a missing feed."""
    return deliveries.find_channel_gaps(
        Tables(spark, tables_dir).stored(), first_day, last_day
    )
