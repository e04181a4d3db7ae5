"""Test that a small batch scans only a small fraction of the tables it updates."""

from functools import partial

import pytest
from py4j.protocol import Py4JJavaError

from smeltery.layers import gold, reports, silver
from smeltery.streaming import bursts
from tests.comparing import assert_same_rows
from tests.making import (
    FileStreamFeeder,
    frame,
    assign_file_positions,
    write_landing_file,
    make_txn,
)

NUM_ROWS = 400_000


@pytest.fixture
def many(spark):
    """Generate a year of transactions whose keys are uncorrelated with their timestamps."""
    return spark.range(NUM_ROWS).selectExpr(
        "concat('t', id) AS transaction_id",
        "concat('a', id % 50000) AS account_id",
        "timestamp_seconds(1704067200 + pmod(xxhash64(id), 365 * 86400)) AS transaction_timestamp",
        "id % 200 AS mcc_code",
        "'POS' AS channel",
        "double(id % 1000) AS amount",
        "'DEBIT' AS txn_type",
        "concat('c', id % 3000) AS counterparty_id",
        "0L AS file_id",
        "id AS row_no",
    )


@pytest.fixture
def rows_read(spark):
    """Return a function that counts the rows an action scans, using Spark's stage input metrics."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage():
        spark.sparkContext.setJobGroup("marker", "")
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return max(
            tracker.getJobInfo(max(tracker.getJobIdsForGroup("marker"))).stageIds
        )

    def get_input_record_count(stage_id):
        try:
            return jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            # Once full, the status store evicts skipped stages immediately and executed stages oldest first.
            assert "NoSuchElementException" in str(error)
            return 0

    def count_rows_read(action):
        start_stage_id = run_marker_stage()
        action()
        return sum(
            map(get_input_record_count, range(start_stage_id, run_marker_stage()))
        )

    return count_rows_read


def make_upsert_batch(spark, existing_df, file_id, day):
    """Build a batch of five updates and five inserts, all on the given day."""
    existing_rows = existing_df.where(
        f"transaction_timestamp BETWEEN '{day} 00:00:00Z' AND '{day} 22:00:00Z'"
    ).take(5)
    keys = [
        *(row.transaction_id for row in existing_rows),
        *(f"new{file_id}-{i}" for i in range(5)),
    ]
    return frame(
        spark,
        assign_file_positions(file_id, [make_txn(key, f"{day} 23:00") for key in keys]),
    )


def apply(merge, warehouse, rows):
    with warehouse.change() as change:
        return merge(change, rows)


def test_silver_merge_avoids_full_scan(spark, warehouse, many, rows_read):
    apply(silver.merge, warehouse, many)
    batch_df = make_upsert_batch(spark, many, 1, "2024-06-01")
    assert (
        0 < rows_read(lambda: apply(silver.merge, warehouse, batch_df)) < NUM_ROWS / 25
    )
    assert (
        silver.read(warehouse).exceptAll(silver.preview_merge(many, batch_df)).isEmpty()
    )
    assert warehouse.row_counts()["silver"] == NUM_ROWS + 5


def test_adopted_silver_layout_is_optimized_after_repeated_small_batches(
    spark, warehouse, many, rows_read, tmp_path
):
    silver.adopt(
        warehouse, str(write_landing_file(tmp_path / "given.parquet", many.toArrow()))
    )
    batches = [
        make_upsert_batch(spark, many, day, f"2024-06-0{day}") for day in (1, 2, 3)
    ]
    read_counts = [
        rows_read(partial(apply, silver.merge, warehouse, batch_df))
        for batch_df in batches
    ]
    assert (
        NUM_ROWS <= read_counts[1] < 3 * NUM_ROWS and 0 < read_counts[2] < NUM_ROWS / 25
    )
    assert warehouse.row_counts()["silver"] == NUM_ROWS + 15


def test_gold_refresh_avoids_full_scan(spark, warehouse, many, rows_read):
    for df in (many, make_upsert_batch(spark, many, 1, "2024-06-01")):
        apply(gold.merge_and_refresh, warehouse, df)
    batch_df = make_upsert_batch(spark, many, 2, "2024-06-02")
    assert (
        rows_read(lambda: apply(gold.merge_and_refresh, warehouse, batch_df))
        < NUM_ROWS / 4
    )
    for report in reports.GOLD_REPORTS:
        assert_same_rows(
            warehouse.read(report.name), report.build(silver.read(warehouse))
        )


def test_account_sessionization_avoids_full_scan(
    spark, warehouse, many, rows_read, tmp_path
):
    feeder = FileStreamFeeder(spark, tmp_path / "feed")
    write_landing_file(tmp_path / "feed/first.parquet", many.toArrow(), at="2025-01-01")
    bursts.track_sessions(warehouse, feeder.stream)
    feeder.send(
        [
            make_txn(f"new{minute}", f"2025-02-01 10:0{minute}", account_id="a77")
            for minute in range(10)
        ]
    )
    assert (
        rows_read(lambda: bursts.track_sessions(warehouse, feeder.stream))
        < NUM_ROWS / 25
    )
    assert_same_rows(
        bursts.read_bursts(warehouse, min_rows=10).select("account_id"), [("a77",)]
    )
