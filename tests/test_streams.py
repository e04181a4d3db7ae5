"""Test that streams produce the same tables as a single batch across micro-batches, restarts and replays."""

import threading
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from smeltery.layers import gold, silver
from smeltery.sources import messages
from smeltery.sources import sql as sources_sql
from smeltery.sources.tables import DECLARED_SCHEMAS, Tables
from smeltery.streaming import bursts, live, queue, worker
from smeltery.streaming import sql as streaming_sql
from smeltery.streaming.runner import PollingConfig, stream_to_warehouse
from smeltery.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, read_input, rows_of
from tests.making import FileStreamFeeder, Txn, make_txn, utc
from tests.one_by_one import ReferenceSilver


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


def remove_last_checkpoint_commit(root_dir):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    [commits_dir] = Path(root_dir.removeprefix("file:")).rglob("commits")
    last_commit = max(path.name for path in commits_dir.glob("[0-9]*"))
    for path in (commits_dir / last_commit, commits_dir / f".{last_commit}.crc"):
        path.unlink(missing_ok=True)


@pytest.fixture
def in_three_batches(tables, tmp_path):
    """Stream a table to a job: one large and one small batch, then another small one after a crash and restart."""

    def run_with_restart(table, root_dir, job, order_by=None):
        rows = rows_of(
            tables.read(table).orderBy(order_by) if order_by else tables.read(table)
        )
        small_batch_size = len(rows) // 10
        feeder = FileStreamFeeder(
            tables.spark, tmp_path / "feed", DECLARED_SCHEMAS[table]
        )
        feeder.send(
            rows[: -2 * small_batch_size],
            rows[-2 * small_batch_size : -small_batch_size],
        )
        job(Warehouse(tables.spark, root_dir), feeder.stream)
        remove_last_checkpoint_commit(root_dir)
        feeder.send(rows[-small_batch_size:])
        return job(Warehouse(tables.spark, root_dir), feeder.stream)

    return run_with_restart


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (
            live.keep_latest_versions,
            live.LIVE_TRANSACTIONS,
            streaming_sql.LIVE_TRANSACTIONS,
        ),
        (live.keep_hourly_totals, live.HOURLY_TOTALS, streaming_sql.HOURLY_TOTALS),
        (live.monitor_quality, live.FILE_QUALITY, streaming_sql.FILE_QUALITY),
    ],
    ids=["latest", "hourly", "quality"],
)
def test_live_tables_match_sql_after_restart(
    tables, warehouse, in_three_batches, job, table, sql
):
    in_three_batches("raw_transactions", warehouse.root, job)
    assert_matches_sql(warehouse.read(table), tables.folder, sql)


def test_micro_batch_emits_only_keys_in_its_input(spark, warehouse, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "feed")
    feeder.send([make_txn(f"t{i}") for i in range(9)], [make_txn("t1", "2020-01-01")])
    live.keep_latest_versions(warehouse, feeder.stream)
    emitted_df = spark.read.parquet(
        warehouse.current().folders(live.LIVE_TRANSACTIONS)[-1]
    )
    assert_same_rows(emitted_df, [(*make_txn("t1").values, 2)])


def test_bursts_match_sql_after_restart(tables, warehouse, in_three_batches):
    in_three_batches("stored_transactions", warehouse.root, bursts.track_sessions)
    assert_matches_sql(
        bursts.read_bursts(warehouse), tables.folder, streaming_sql.ACCOUNT_BURSTS
    )


def test_late_event_merges_two_sessions_into_burst(spark, warehouse, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "feed")
    bursts.track_sessions(warehouse, feeder.stream)
    assert bursts.read_bursts(warehouse).isEmpty()
    on_time_rows = [
        make_txn("a", "2024-01-01 10:00"),
        make_txn("b", "2024-01-01 11:00"),
        make_txn("c", "2024-01-01 11:30:00.000001"),
    ]
    feeder.send(on_time_rows, [make_txn("late", "2024-01-01 10:30", amount=None)])
    bursts.track_sessions(warehouse, feeder.stream)
    assert_same_rows(
        bursts.read_bursts(warehouse),
        [("a1", utc("2024-01-01 10:00"), utc("2024-01-01 11:00"), 3, 20.0)],
    )


def test_file_announcements_match_sql_after_restart(
    tables, warehouse, in_three_batches
):
    target_queue = queue.Queue(tables.spark, warehouse.root)
    in_three_batches(
        "landing_files",
        warehouse.root,
        lambda _, listing: queue.announce_listing(target_queue, listing),
    )
    announcements_df = messages.read_announcements(target_queue.read())
    assert_matches_sql(
        announcements_df.drop("announced_at"),
        tables.folder,
        streaming_sql.ANNOUNCED_FILES,
    )
    assert all(
        row.announced_at == pytest.approx(time.time(), abs=600)
        for row in announcements_df.collect()
    )


def test_message_validation_matches_sql_after_restart(
    tables, warehouse, in_three_batches
):
    in_three_batches(
        "queue_messages",
        warehouse.root,
        lambda *args: queue.validate(*args, tables.listing()),
    )
    accepted_df = warehouse.read(queue.ACCEPTED_MESSAGES)
    rejected_df = warehouse.read(queue.REJECTED_MESSAGES)
    outcomes_df = accepted_df.unionByName(
        rejected_df.drop("payload"), allowMissingColumns=True
    )
    assert_matches_sql(outcomes_df, tables.folder, sources_sql.MESSAGE_OUTCOMES)
    assert set(rows_of(rejected_df.select("message_id", "payload"))) < set(
        rows_of(tables.read("queue_messages"))
    )


def test_worker_matches_reference_after_restart(tables, in_three_batches):
    warehouse = silver.create_working_copy(tables)
    landing = tables.landing()
    totals = in_three_batches(
        "queue_messages",
        warehouse.root,
        lambda *args: worker.work(*args, lambda _: landing),
        order_by="message_id",
    )
    results_df = warehouse.read(worker.MESSAGE_RESULTS)
    counts_df = results_df.select(
        "message_id", "status", "error_kind", "rows_loaded", "rows_upserted"
    )
    assert_matches_sql(counts_df, tables.folder, streaming_sql.MESSAGE_RESULTS)

    merged_ids = [
        row.file_id
        for row in results_df.where("status = 'success'")
        .orderBy("message_id")
        .collect()
    ]
    assert totals == worker.WorkerTotals(
        processed=len(merged_ids), errors=results_df.count() - len(merged_ids)
    )
    rows = [
        Txn(*row[:-1]) for row in rows_of(landing.rows.orderBy("row_no", "source_no"))
    ]
    reference = ReferenceSilver(
        read_input(tables.folder),
        *([row for row in rows if row.file_id == file_id] for file_id in merged_ids),
    )
    assert_same_rows(
        silver.read(warehouse).where("transaction_id != ''"), reference.rows()
    )


def test_worker_commits_message_ranges_in_order_and_resumes_after_failure(tables):
    warehouse = silver.create_working_copy(tables)
    landing = tables.landing()
    stream = tables.stream("queue_messages", True)
    message_ids = sorted(
        message_id for message_id, _ in rows_of(tables.read("queue_messages"))
    )
    batch_size = len(message_ids) // 3 + 1
    get_landing = Mock(
        side_effect=[landing, RuntimeError("out of luck"), landing, landing]
    )
    with pytest.raises(Exception, match="out of luck"):
        worker.work(warehouse, stream, get_landing, messages_per_batch=batch_size)
    assert_same_rows(
        warehouse.read(worker.MESSAGE_RESULTS).select("message_id"),
        zip(message_ids[:batch_size]),
    )

    worker.work(
        Warehouse(tables.spark, warehouse.root),
        stream,
        get_landing,
        messages_per_batch=batch_size,
    )
    results_df = warehouse.read(worker.MESSAGE_RESULTS)
    counts_df = results_df.select(
        "message_id", "status", "error_kind", "rows_loaded", "rows_upserted"
    )
    assert_matches_sql(counts_df, tables.folder, streaming_sql.MESSAGE_RESULTS)
    assert get_landing.call_count == 4
    assert (
        warehouse.read("loaded_files")
        .groupBy("file_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_failed_batch_is_applied_exactly_once_after_restart(spark, warehouse, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "feed", "id long")
    failures = [RuntimeError("out of luck")]
    feeder.send([(1,)], [(2,)])

    def append_batch(change, batch_df, batch_id):
        change.append("numbers", batch_df)
        if batch_id == 1 and failures:
            raise failures.pop()

    with pytest.raises(Exception, match="out of luck"):
        stream_to_warehouse(warehouse, "job", feeder.stream, append_batch)
    assert_same_rows(warehouse.read("numbers"), [(1,)])
    stream_to_warehouse(warehouse, "job", feeder.stream, append_batch)
    assert_same_rows(warehouse.read("numbers"), [(1,), (2,)])


def test_graceful_shutdown_completes_in_flight_batch(spark, warehouse, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "feed", "id long")
    stop_event = threading.Event()
    feeder.send([(1,)])

    def append_batch(change, batch_df, _):
        stop_event.set()
        time.sleep(0.5)
        change.append("numbers", batch_df)

    stream_to_warehouse(
        warehouse,
        "job",
        feeder.stream,
        append_batch,
        PollingConfig(time_limit=0, interval_seconds=0.1, stop=stop_event),
    )
    assert_same_rows(warehouse.read("numbers"), [(1,)])
    assert not spark.streams.active
