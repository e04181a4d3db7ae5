"""Live tables backed by Spark's streaming state. No watermark is set, so late rows are never dropped."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_hour
from smeltery.functions.values import nan_to_null, present
from smeltery.operators.joins import join_lookup
from smeltery.operators.latest import filter_keyed_rows, version_sort_keys
from smeltery.schema import COLUMNS, KEY, TIME
from smeltery.storage.scratch import materialize
from smeltery.streaming.runner import PollingConfig, stream_to_warehouse
from smeltery.warehouse import WarehouseTransaction, Warehouse

LIVE_TRANSACTIONS = "live_transactions"
HOURLY_TOTALS = "hourly_channel_totals"
FILE_QUALITY = "file_quality"

_HOURLY_TOTALS_SCHEMA = (
    "hour_start timestamp, channel string, record_count bigint, total_amount double"
)
_HOURLY_TOTALS_KEY = ["hour_start", "channel"]


def _upsert_stream(
    warehouse: Warehouse,
    table: str,
    updates: DataFrame,
    key: Sequence[str],
    polling: PollingConfig | None,
) -> None:
    """Upsert only the rows changed by each micro-batch into the table."""

    def upsert_batch(change: WarehouseTransaction, batch: DataFrame, _: int) -> None:
        change.upsert(table, batch, key)

    stream_to_warehouse(
        warehouse, table, updates, upsert_batch, polling, output_mode="update"
    )
    with warehouse.change() as change:
        change.create_if_missing(table, updates.schema, key)


def keep_latest_versions(
    warehouse: Warehouse, rows: DataFrame, polling: PollingConfig | None = None
) -> None:
    """Maintain the latest version and a running row count for each transaction."""
    version = F.struct(*version_sort_keys(), *(name for name in COLUMNS if name != KEY))
    state = (
        filter_keyed_rows(rows)
        .groupBy(KEY)
        .agg(F.min(version).alias("winner"), F.count("*").alias("rows_seen"))
    )
    updates = state.select(KEY, "winner.*", "rows_seen").select(*COLUMNS, "rows_seen")
    _upsert_stream(warehouse, LIVE_TRANSACTIONS, updates, [KEY], polling)


def keep_hourly_totals(
    warehouse: Warehouse, rows: DataFrame, polling: PollingConfig | None = None
) -> None:
    """Maintain provisional totals per hour and channel, counting duplicate rows only once."""
    records = (
        filter_keyed_rows(rows)
        .where(F.isnotnull(TIME))
        .withColumn("batch_time", F.current_timestamp())
    )
    # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. A record is new if it has only
    # one batch timestamp. This is safe on retry because Spark reuses the timestamp when it replays a batch.
    deduplicated_df = records.groupBy(*COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    stream_to_warehouse(
        warehouse,
        HOURLY_TOTALS,
        deduplicated_df,
        _add_to_hourly_totals,
        polling,
        output_mode="update",
    )
    with warehouse.change() as change:
        change.create_if_missing(
            HOURLY_TOTALS, _HOURLY_TOTALS_SCHEMA, _HOURLY_TOTALS_KEY
        )


def _add_to_hourly_totals(
    change: WarehouseTransaction, records: DataFrame, _: int
) -> None:
    totals = (
        records.where("is_new")
        .groupBy(utc_hour(TIME).alias("hour_start"), "channel")
        .agg(F.count("*").alias("record_count"), F.sum("amount").alias("total_amount"))
    )
    if change.has(HOURLY_TOTALS):
        batch_totals = materialize(totals)
        existing_totals = join_lookup(
            change.read(HOURLY_TOTALS), batch_totals, _HOURLY_TOTALS_KEY, "left_semi"
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("record_count", "total_amount")
        )
        totals = (
            existing_totals.unionByName(batch_totals.frame)
            .groupBy(*_HOURLY_TOTALS_KEY)
            .agg(*sum_exprs)
        )
    change.upsert(HOURLY_TOTALS, totals, _HOURLY_TOTALS_KEY)


def monitor_quality(
    warehouse: Warehouse,
    rows: DataFrame,
    alert_percent: int = 5,
    polling: PollingConfig | None = None,
) -> None:
    """Count not-null check failures per file, and flag files whose failure rate exceeds `alert_percent`."""
    failure_conditions = {
        "keyless_rows": ~present(KEY),
        "no_account_rows": F.isnull("account_id"),
        "no_amount_rows": F.isnull(nan_to_null("amount")),
    }
    counts = rows.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        F.count_if(reduce(or_, failure_conditions.values())).alias("failing_rows"),
    )
    exceeds_threshold = F.col("failing_rows") * 100 > F.col("row_count") * alert_percent
    _upsert_stream(
        warehouse,
        FILE_QUALITY,
        counts.withColumn("alert", exceeds_threshold),
        ["file_id"],
        polling,
    )
