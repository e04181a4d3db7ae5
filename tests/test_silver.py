"""Test silver merges against a pure-Python reference implementation that merges files sequentially."""

from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from smeltery.layers import silver
from smeltery.layers.silver import SILVER, MergeCounts
from smeltery.storage import parquet
from tests.comparing import assert_same_rows, physical_plan, downstream_operators
from tests.making import frame, assign_file_positions, make_txn
from tests.odd_tables import generate_skewed_files
from tests.one_by_one import ReferenceSilver

EXISTING_ROWS = assign_file_positions(0, [make_txn(f"old{i}") for i in range(400)])


def merge(warehouse, rows, **options):
    with warehouse.change() as change:
        return silver.merge(change, frame(warehouse.spark, rows), **options)


def test_merge_keeps_latest_record_per_key(warehouse):
    first_batch = assign_file_positions(
        1,
        [
            make_txn("corrected", "2024-01-01", amount=1.0),
            make_txn("tied", "2024-01-01", amount=1.0),
            make_txn("tied", "2024-01-02", amount=2.0),
            make_txn("tied", "2024-01-02", amount=3.0),
            make_txn("undated", None, amount=1.0),
            make_txn(" "),
            make_txn(""),
            make_txn(None),
        ],
    )
    second_batch = assign_file_positions(
        2,
        [
            make_txn("corrected", "2024-01-03", amount=None),
            make_txn("tied", "2024-01-02", amount=4.0),
            make_txn("undated", None, amount=2.0),
            make_txn(" ", None),
            make_txn("new"),
        ],
    )
    assert merge(warehouse, first_batch) == MergeCounts(loaded=4, inserted=4, updated=0)
    assert merge(warehouse, second_batch) == MergeCounts(
        loaded=5, inserted=1, updated=2
    )
    assert_same_rows(
        silver.read(warehouse),
        [row.values for row in (first_batch[2], first_batch[5], *second_batch[::2])],
    )


def test_small_and_large_batches_match_reference_rows_and_counts(
    warehouse, either_size
):
    rng, reference = Random(7), ReferenceSilver()
    batches = [
        EXISTING_ROWS,
        *generate_skewed_files(rng, [1, 2, 3], 40),
        *generate_skewed_files(rng, [4], 300),
    ]
    for rows in [*batches, *generate_skewed_files(rng, [5], 40)]:
        assert merge(warehouse, rows) == reference.merge(rows)
        assert_same_rows(silver.read(warehouse), reference.rows())


def test_merge_with_file_positions_handles_out_of_order_and_duplicate_rows(warehouse):
    rng = Random(8)
    files = generate_skewed_files(
        rng, range(1, 9), 30, ids=["a", "b", "c", "d", *map(str, range(40))]
    )
    files = [
        [
            row._replace(transaction_timestamp=None) if row[0] == "a" else row
            for row in rows
        ]
        for rows in files
    ]
    shuffled = rng.sample([row for rows in files for row in rows], 240)
    for rows in (
        EXISTING_ROWS,
        shuffled[:60],
        shuffled[40:200],
        shuffled[180:],
        shuffled[:30],
    ):
        merge(warehouse, rows, any_order=True)
    assert_same_rows(
        silver.read(warehouse), ReferenceSilver(EXISTING_ROWS, *files).rows()
    )


def test_small_batch_writes_only_changed_rows(spark, warehouse):
    merge(warehouse, EXISTING_ROWS)
    [base_dir] = warehouse.current().folders(SILVER)
    merge(
        warehouse,
        [
            make_txn("old1", "2024-05-01"),
            make_txn("old2", "2023-01-01"),
            make_txn("new"),
        ],
    )
    retained_dir, delta_dir = warehouse.current().folders(SILVER)
    assert retained_dir == base_dir
    assert_same_rows(
        spark.read.parquet(delta_dir).select("transaction_id"), [("old1",), ("new",)]
    )


@pytest.mark.parametrize(
    "rows",
    [[], [make_txn(None)], [make_txn("")] * 200],
    ids=["empty", "small", "large"],
)
def test_batch_without_valid_rows_is_noop(warehouse, rows):
    merge(warehouse, EXISTING_ROWS)
    assert merge(warehouse, rows) == MergeCounts(0, 0, 0)
    assert silver.read(warehouse).count() == len(EXISTING_ROWS)


@pytest.mark.parametrize("upserts", [0, 2])
@pytest.mark.parametrize("batch_rows", [2, 200])
def test_merge_does_not_shuffle_full_silver_table(
    warehouse, as_if_large, monkeypatch, upserts, batch_rows
):
    for rows in [EXISTING_ROWS, *([make_txn(f"new{i}")] for i in range(upserts))]:
        merge(warehouse, rows)
    write_spy = Mock(wraps=parquet.write)
    monkeypatch.setattr(parquet, "write", write_spy)
    merge(warehouse, [make_txn(f"t{i}") for i in range(batch_rows)])
    assert write_spy.called
    for call in write_spy.call_args_list:
        downstream_ops = " ".join(
            downstream_operators(
                physical_plan(call.args[0]), "Scan parquet spark_catalog"
            )
        )
        ops_before_semi_join, _, _ = downstream_ops.partition("LeftSemi")
        assert "SortMergeJoin" in ops_before_semi_join
        assert "Exchange" not in ops_before_semi_join


def test_merge_handles_changed_shuffle_partition_count(warehouse, configure):
    files = [
        EXISTING_ROWS,
        *generate_skewed_files(Random(9), [1], 300),
        *generate_skewed_files(Random(10), [2], 20),
    ]
    for num_partitions, rows in zip((8, 3, 5), files):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        merge(warehouse, rows)
    assert_same_rows(silver.read(warehouse), ReferenceSilver(*files).rows())


def test_small_batch_matches_invalid_utf8_key(spark, warehouse):
    # The key is deliberately invalid UTF-8, like a raw identifier from a binary column.
    key_expr = F.expr("if(transaction_id = 'raw', string(X'FF01'), transaction_id)")
    for rows in ([make_txn("raw", "2024-05-01"), *EXISTING_ROWS], [make_txn("raw")]):
        with warehouse.change() as change:
            counts = silver.merge(
                change, frame(spark, rows).withColumn("transaction_id", key_expr)
            )
    assert counts == MergeCounts(loaded=1, inserted=0, updated=0)


def test_failed_merge_leaves_silver_readable(spark, warehouse):
    merge(warehouse, [make_txn("a")])
    failing_df = (
        frame(spark, [make_txn("b")])
        .repartition(2)
        .withColumn("channel", F.raise_error("out of luck").cast("string"))
    )
    with pytest.raises(Exception, match="out of luck"), warehouse.change() as change:
        silver.merge(change, failing_df)
    assert_same_rows(silver.read(warehouse), [make_txn("a").values])
