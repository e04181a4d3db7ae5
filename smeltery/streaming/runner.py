"""Run streaming queries that write to a warehouse with exactly-once semantics."""

from __future__ import annotations

import json
import logging
import threading
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from smeltery.operators.running import OrderedGroups, agg_preceding
from smeltery.session import default_settings
from smeltery.settings import BATCH_BYTES, BATCH_FILES
from smeltery.storage import files
from smeltery.storage.scratch import Materialized, materialize, scratch_scope
from smeltery.storage.sizes import SizedFrame
from smeltery.warehouse import WarehouseTransaction, Warehouse

log = logging.getLogger(__name__)

DEFAULT_TIME_LIMIT = 300

# Keys never expire, so use RocksDB to keep state on executor disks rather than on the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_INTERVAL_SECONDS = 0.1


@dataclass(frozen=True)
class PollingConfig:
    """Poll for input until `time_limit` seconds have elapsed (0 for no limit) or `stop` is set.

    A job given None instead of a config processes the available input and exits.
    """

    time_limit: float = DEFAULT_TIME_LIMIT
    interval_seconds: float = 1.0
    stop: threading.Event | None = None

    def stop_requested(self) -> bool:
        return self.stop is not None and self.stop.is_set()


DEFAULT_POLLING = PollingConfig()


def run_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    polling: PollingConfig | None,
) -> None:
    """Start a streaming query and block until it terminates, propagating any failure."""
    trigger = (
        {"processingTime": f"{int(polling.interval_seconds * 1000)} milliseconds"}
        if polling
        else None
    )
    with default_settings(spark, _STATE_SETTINGS):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger or {"availableNow": True})
            .start()
        )
    try:
        if polling:
            _wait_for_stop(query, polling)
        else:
            query.awaitTermination()
    finally:
        query.stop()


def _wait_for_stop(query: StreamingQuery, polling: PollingConfig) -> None:
    deadline = time.monotonic() + (polling.time_limit or float("inf"))
    while not polling.stop_requested() and time.monotonic() < deadline:
        if query.awaitTermination(_POLL_INTERVAL_SECONDS):
            return
    log.info("stopping once the batch under way is done")
    last_timestamp = _last_batch_timestamp(query)
    while (
        query.status["isTriggerActive"]
        and _last_batch_timestamp(query) == last_timestamp
    ):
        if query.awaitTermination(_POLL_INTERVAL_SECONDS):
            return


def _last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None


def get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def stream_to_warehouse(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[WarehouseTransaction, DataFrame, int], object],
    polling: PollingConfig | None = None,
    output_mode: str = "append",
) -> None:
    """Apply each micro-batch in a single warehouse transaction.

    The batch ID is committed with the table writes, making them idempotent. If Spark replays a batch because the
    job failed before checkpointing, the replay is detected and leaves the warehouse unchanged.
    """

    def apply_idempotently(batch: DataFrame, batch_id: int) -> None:
        progress_key = _progress_key(warehouse, name)
        with scratch_scope(), warehouse.change() as change:
            if batch_id > change.notes.get(progress_key, -1):
                apply_batch(change, batch, batch_id)
                change.notes[progress_key] = batch_id
            else:
                # Stateful operators commit their state only when the batch is computed.
                batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply_idempotently)
    run_query(warehouse.spark, writer, get_checkpoint_path(warehouse, name), polling)


def run_in_order(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_range: Callable[[WarehouseTransaction, SizedFrame, int], object],
    polling: PollingConfig | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Process a stream of files or messages in `position` order, in ranges bounded by total `size_bytes`.

    Spark's own batch limits ignore this ordering, so each micro-batch contains all new input and is split here.
    Each range is committed with its last position in a single warehouse transaction, so an interruption loses
    at most one range of work.
    """
    spark = warehouse.spark
    max_files = files_per_batch or BATCH_FILES.of(spark)
    min_weight = max(BATCH_BYTES.of(spark) // max_files, 1)
    weight_limit = min_weight * max_files
    weight = F.least(
        F.greatest("size_bytes", F.lit(min_weight)), F.lit(weight_limit)
    ).cast("decimal(20,0)")

    def apply_ranges(batch: DataFrame, batch_id: int) -> None:
        progress_key = f"{_progress_key(warehouse, name)}.position"
        last_batch_id, last_position = warehouse.current().notes.get(
            progress_key, (None, None)
        )
        is_pending = (
            F.col("position") > last_position
            if last_batch_id == batch_id
            else F.lit(True)
        )
        with scratch_scope():
            pending = materialize(
                batch.where(is_pending),
                F.sum(weight).alias("weight"),
                F.max("position").alias("end"),
            )
            for range_end in _compute_range_bounds(pending, weight, weight_limit):
                range_df = pending.frame.where(
                    is_pending & (F.col("position") <= range_end)
                )
                with scratch_scope(), warehouse.change() as change:
                    apply_range(change, pending.bounding(range_df), batch_id)
                    change.notes[progress_key] = [batch_id, range_end]
                is_pending = F.col("position") > range_end

    run_query(
        spark,
        stream.writeStream.foreachBatch(apply_ranges),
        get_checkpoint_path(warehouse, name),
        polling,
    )


def _compute_range_bounds(
    pending: Materialized, weight: Column, weight_limit: int
) -> list:
    if not pending.rows or pending.metrics["weight"] <= weight_limit:
        return [pending.metrics["end"]] if pending.rows else []
    by_position = OrderedGroups(pending.frame, [], ["position"], pending.rows)
    ranges = by_position.add(pending.frame, ahead=agg_preceding(F.sum, weight)).groupBy(
        F.expr(f"nvl(ahead, 0) div {weight_limit}")
    )
    return sorted(
        {range_end for _, range_end in ranges.agg(F.max("position")).collect()}
    )


def _progress_key(warehouse: Warehouse, name: str) -> str:
    """Return a progress key scoped to the checkpoint ID, since a new checkpoint restarts batch IDs at 0."""
    metadata = json.loads(
        files.read_text(
            warehouse.spark, f"{get_checkpoint_path(warehouse, name)}/metadata"
        )
    )
    return f"stream.{name}.{metadata['id']}"


def first_start_time(
    spark: SparkSession, checkpoint: str, now: datetime | None = None
) -> Column:
    """Return the time the stream first started, persisting `now` (default: the current time) on the first run."""
    path = f"{checkpoint}/first-start"
    if not files.exists(spark, path):
        files.create_text_atomically(
            spark, path, (now or datetime.now(UTC)).astimezone(UTC).isoformat()
        )
    return F.lit(files.read_text(spark, path)).cast("timestamp")
