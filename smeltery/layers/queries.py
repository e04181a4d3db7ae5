"""Named queries on the bronze, silver and gold layers of a folder of input tables.

Queries that write tables use their own temporary warehouse in shared scratch space and return the written data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_day
from smeltery.layers import gold, reports, silver
from smeltery.operators.joins import join_lookup
from smeltery.operators.latest import get_latest_versions
from smeltery.operators.running import OrderedGroups, row_number
from smeltery.schema import COLUMNS, KEY
from smeltery.sources.tables import Tables
from smeltery.storage.scratch import materialize
from smeltery.warehouse import Warehouse


def silver_latest_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of each incoming transaction, with its source file and row."""
    return get_latest_versions(Tables(spark, tables_dir).raw())


def silver_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after upserting the incoming rows into the existing table."""
    tables = Tables(spark, tables_dir)
    with silver.create_working_copy(tables).change() as change:
        silver.merge(change, tables.raw())
    return silver.read(change)


def silver_small_batch_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver after an incremental load of the last day's files, with the merge action for each row."""
    tables = Tables(spark, tables_dir)
    warehouse = silver.create_working_copy(tables)
    landing = tables.current_landing()
    arrival_day = F.unix_date(utc_day("modified_at"))
    files = materialize(
        landing.files.join(landing.row_counts(), "file_id"),
        F.max(arrival_day).alias("last_day"),
    )
    last_day_files = files.bounding(
        files.frame.where(arrival_day == F.lit(files.metrics["last_day"])).select(
            "file_id"
        )
    )
    with warehouse.change() as change:
        silver.merge(
            change,
            join_lookup(
                landing.rows, last_day_files, ["file_id"], "left_anti", null_keys=False
            ),
        )
    with warehouse.change() as change:
        merge_actions = silver.merge_with_row_status(
            change, materialize(landing.rows_of(last_day_files))
        )
    return join_lookup(
        silver.read(warehouse), merge_actions, [KEY], "left", null_keys=False
    ).fillna("untouched", ["batch_action"])


def upsert_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The net changes that the merge makes to silver, with before and after images."""
    tables = Tables(spark, tables_dir)
    return Warehouse.temporary(spark).save(
        "silver_changes", silver.build_change_feed(tables.stored(), tables.raw())
    )


def gold_daily_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refreshed daily metrics for the days affected by merging the incoming rows."""
    tables = Tables(spark, tables_dir)
    warehouse = silver.create_working_copy(tables)
    incoming_df = tables.raw()
    warehouse.save(reports.DAILY.name, reports.daily(silver.read(warehouse)))
    with warehouse.change() as change:
        row_count = incoming_df.count()
        _, row_images_df = silver.merge_with_images(
            change,
            incoming_df,
            row_count,
            silver.read_existing_versions(change, incoming_df, row_count),
        )
        return gold.refresh_days(change, row_images_df)


def gold_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily metrics with the number of distinct accounts."""
    return reports.DAILY.build(Tables(spark, tables_dir).stored())


def gold_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total and average amount per channel."""
    return reports.BY_CHANNEL.build(Tables(spark, tables_dir).stored())


def gold_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total and average amount per transaction type."""
    return reports.BY_TYPE.build(Tables(spark, tables_dir).stored())


def gold_top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 counterparties with the largest volume."""
    return reports.TOP_COUNTERPARTIES.build(Tables(spark, tables_dir).stored())


def gold_by_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 merchant categories with the largest total amount."""
    return reports.BY_MCC.build(Tables(spark, tables_dir).stored())


def gold_channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's fraction of all transactions and of the total amount."""
    return reports.CHANNEL_SHARE.build(Tables(spark, tables_dir).stored())


def gold_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Control totals of silver."""
    return reports.control_totals(Tables(spark, tables_dir).stored())


def compact_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total and average amount per day, excluding null timestamps."""
    return reports.COMPACT_DAILY.build(Tables(spark, tables_dir).stored())


def compact_top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 counterparties with the most transactions."""
    return reports.COMPACT_TOP_COUNTERPARTIES.build(Tables(spark, tables_dir).stored())


def compact_by_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total and average amount per merchant category."""
    return reports.COMPACT_BY_MCC.build(Tables(spark, tables_dir).stored())


def compact_channel_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each channel's percentage of the total amount."""
    return reports.COMPACT_CHANNEL_SHARE.build(Tables(spark, tables_dir).stored())
