"""Sessionize transactions by account and detect bursts of activity.

Spark's session windows must either use a watermark, which drops late rows, or rewrite every session after every
batch. Instead, sessions are stored in a table, and each batch rewrites only the sessions it extends or merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import MICROS_PER_SECOND, time_slot
from smeltery.functions.values import nan_to_null, present
from smeltery.operators.joins import join_lookup
from smeltery.operators.latest import first_per_key
from smeltery.schema import TIME
from smeltery.storage.scratch import materialize
from smeltery.streaming.runner import PollingConfig, stream_to_warehouse
from smeltery.warehouse import REMOVED, WarehouseTransaction, Warehouse

SESSIONS = "account_sessions"

SESSION_GAP_SECONDS = 30 * 60
MIN_BURST_ROWS = 3

_SESSION_GAP_MICROS = SESSION_GAP_SECONDS * MICROS_PER_SECOND
_SESSION_SCHEMA = "account_id string, burst_start timestamp, burst_end timestamp, txn_count bigint, total_amount double"
_SESSION_KEY = ["account_id", "burst_start"]

# Bucketing avoids shuffling the table on upsert; sorting enables data skipping on account_id.
_LAYOUT = {"key": _SESSION_KEY, "bucketed": True, "order": ["account_id"]}


def track_sessions(
    warehouse: Warehouse, transactions: DataFrame, polling: PollingConfig | None = None
) -> None:
    """Maintain all sessions per account, including short ones, since a late row can merge two into a burst."""
    valid_df = transactions.where(F.isnotnull(TIME) & present("account_id")).select(
        "account_id", TIME, "amount"
    )
    stream_to_warehouse(warehouse, SESSIONS, valid_df, _upsert_sessions, polling)
    with warehouse.change() as change:
        change.create_if_missing(SESSIONS, _SESSION_SCHEMA, **_LAYOUT)


def read_bursts(warehouse: Warehouse, min_rows: int = MIN_BURST_ROWS) -> DataFrame:
    return warehouse.read(SESSIONS).where(F.col("txn_count") >= min_rows)


def _upsert_sessions(change: WarehouseTransaction, batch: DataFrame, _: int) -> None:
    single_row_sessions = batch.select(
        "account_id",
        F.col(TIME).alias("burst_start"),
        F.col(TIME).alias("burst_end"),
        F.lit(1).alias("txn_count"),
        nan_to_null("amount").alias("total_amount"),
        time_slot(TIME, SESSION_GAP_SECONDS).alias("piece"),
    )
    # Pre-aggregate by gap-sized time slot. Rows in one slot always share a session, so even the busiest account
    # reduces to 48 partial sessions a day.
    sessions = _aggregate_sessions(single_row_sessions)
    if not change.has(SESSIONS):
        change.replace(
            SESSIONS,
            _merge_adjacent_sessions(sessions).repartition(*_SESSION_KEY),
            size=batch.count(),
            **_LAYOUT,
        )
        return
    sessions = materialize(sessions).frame
    bounds = sessions.groupBy("account_id").agg(
        (F.unix_micros(F.min("burst_start")) - _SESSION_GAP_MICROS).alias("earliest"),
        (F.unix_micros(F.max("burst_end")) + _SESSION_GAP_MICROS).alias("latest"),
    )
    bounds = materialize(bounds)
    existing_df = materialize(
        join_lookup(
            change.lookup(SESSIONS, bounds.frame, bounds.rows, on=["account_id"]),
            bounds,
            ["account_id"],
        )
        .where(
            "unix_micros(burst_end) >= earliest AND unix_micros(burst_start) <= latest"
        )
        .select(*sessions.columns)
    ).frame
    merged_df = _merge_adjacent_sessions(sessions.unionByName(existing_df)).withColumn(
        REMOVED, F.lit(False)
    )
    tombstones = existing_df.withColumn(REMOVED, F.lit(True))
    change.upsert(
        SESSIONS,
        first_per_key(merged_df.unionByName(tombstones), _SESSION_KEY, [REMOVED]),
        _SESSION_KEY,
    )


def _aggregate_sessions(sessions: DataFrame) -> DataFrame:
    aggregated_df = sessions.groupBy("account_id", "piece").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
    )
    return aggregated_df.drop("piece")


def _merge_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each account's sessions that overlap or are separated by at most the session gap."""
    window = Window.partitionBy("account_id").orderBy("burst_start")
    max_prev_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("burst_start") - F.unix_micros(max_prev_end) > _SESSION_GAP_MICROS
    )
    flagged_df = sessions.repartition("account_id").withColumn("opens", is_new_session)
    return _aggregate_sessions(
        flagged_df.withColumn("piece", F.count_if("opens").over(window))
    )
