"""Streaming jobs exposed as named queries over a directory of input tables.

Each query streams an entire table into its own warehouse in shared scratch space and returns the output.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.layers import gold, silver
from smeltery.sources import messages
from smeltery.sources.tables import Tables
from smeltery.storage.scratch import scratch_folder
from smeltery.streaming import bursts, combined, live, queue, worker
from smeltery.warehouse import Warehouse


def stream_file_announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enqueue the listed source files and return the messages read back from the queue."""
    file_queue = queue.Queue(spark, scratch_folder(spark, "queue").path)
    queue.announce_listing(
        file_queue, Tables(spark, tables_dir).stream("landing_files")
    )
    return messages.read_announcements(file_queue.read())


def stream_message_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each queue message's validation outcome: accepted, or the rejection reason."""
    tables = Tables(spark, tables_dir)
    warehouse = Warehouse.temporary(spark)
    queue.validate(warehouse, tables.stream("queue_messages"), tables.listing())
    rejected_df = warehouse.read(queue.REJECTED_MESSAGES).drop("payload")
    return warehouse.read(queue.ACCEPTED_MESSAGES).unionByName(
        rejected_df, allowMissingColumns=True
    )


def queue_worker_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the queued files into a copy of the stored silver table and return the result for each message."""
    tables = Tables(spark, tables_dir)
    warehouse = silver.create_working_copy(tables)
    landing = tables.landing()
    worker.work(
        warehouse,
        tables.stream("queue_messages", uncut=True),
        find_files=lambda paths: landing,
    )
    results = warehouse.read(worker.MESSAGE_RESULTS)
    return results.select(
        "message_id", "status", "error_kind", "rows_loaded", "rows_upserted"
    )


def orchestrated_stream_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the watcher, queue and worker as one job. Return an overview of the six gold tables and any file errors."""
    tables = Tables(spark, tables_dir)
    warehouse = silver.create_working_copy(tables)
    combined.run_on_listing(warehouse, tables.stream("landing_files"), tables.landing())
    errors = warehouse.read(worker.MESSAGE_RESULTS).where("status = 'error'")
    failed_files = errors.selectExpr(
        "'failed_files' AS table_name", "file_path AS group_key", "error_text"
    )
    return gold.build_overview(warehouse.read).unionByName(
        failed_files, allowMissingColumns=True
    )


def stream_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest state of each transaction in the raw stream."""
    warehouse = Warehouse.temporary(spark)
    live.keep_latest_versions(
        warehouse, Tables(spark, tables_dir).stream("raw_transactions")
    )
    return warehouse.read(live.LIVE_TRANSACTIONS)


def stream_hourly_channel_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return provisional totals per hour and channel, computed over deduplicated rows."""
    warehouse = Warehouse.temporary(spark)
    live.keep_hourly_totals(
        warehouse, Tables(spark, tables_dir).stream("raw_transactions")
    )
    return warehouse.read(live.HOURLY_TOTALS)


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the not-null check results for each file in the raw stream."""
    warehouse = Warehouse.temporary(spark)
    live.monitor_quality(
        warehouse, Tables(spark, tables_dir).stream("raw_transactions")
    )
    return warehouse.read(live.FILE_QUALITY)


def stream_account_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each account's bursts of activity in the stream of cleaned transactions."""
    warehouse = Warehouse.temporary(spark)
    bursts.track_sessions(
        warehouse, Tables(spark, tables_dir).stream("stored_transactions")
    )
    return bursts.read_bursts(warehouse)
