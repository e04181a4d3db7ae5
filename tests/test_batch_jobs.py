"""Tests for the state left by batch jobs after reruns, empty input and partial failures."""

import logging
from dataclasses import replace

import pytest

from smeltery.layers import gold, silver
from smeltery.plans import incremental, queries
from smeltery.schema import COLUMNS
from smeltery.warehouse import Warehouse
from tests.comparing import assert_same_rows, rows_of
from tests.making import (
    frame,
    assign_file_positions,
    write_landing_file,
    make_table_landing,
    make_txn,
)
from tests.one_by_one import ReferenceSilver


def fail(*_, **__):
    raise RuntimeError("out of luck")


def test_stray_file_rollback_matches_silver_built_from_remaining_files(
    spark, warehouse
):
    dataset = {
        "part_0001.parquet": [make_txn("kept"), make_txn("restored")],
        "part_0002a.parquet": [make_txn("restored", None)],
    }
    landing = make_table_landing(
        spark,
        {
            **dataset,
            "export.parquet": [
                make_txn("restored", "2024-09-01"),
                make_txn("deleted"),
                make_txn("kept"),
            ],
        },
    )
    existing_txn = make_txn("older", file_id=None, row_no=None)
    with warehouse.change() as change:
        silver.replace(change, frame(spark, [existing_txn]).select(*COLUMNS))
        silver.merge(change, landing.rows)
    repairs_df = incremental.withdraw_stray_files(warehouse, landing)
    assert_same_rows(
        repairs_df.select("transaction_id", "action"),
        [("restored", "restore"), ("deleted", "delete")],
    )
    assert_same_rows(
        silver.read(warehouse),
        ReferenceSilver(
            assign_file_positions(0, [existing_txn]), *dataset.values()
        ).rows(),
    )
    assert incremental.withdraw_stray_files(warehouse, landing).isEmpty()


@pytest.mark.parametrize("adopted", [True, False], ids=["adopted", "without origin"])
def test_stray_file_rollback_restores_initial_silver_row(
    spark, warehouse, tmp_path, adopted
):
    initial_rows = [make_txn("overwritten", amount=1.0), make_txn("corrected")]
    if adopted:
        silver.adopt(
            warehouse, str(write_landing_file(tmp_path / "given.parquet", initial_rows))
        )
    dataset = {
        "part_0001.parquet": [
            make_txn("overwritten", amount=2.0),
            make_txn("corrected", "2024-02-01"),
        ]
    }
    stray_file_rows = [
        make_txn(key, "2024-09-01") for key in ("overwritten", "corrected", "deleted")
    ]
    landing = make_table_landing(spark, {**dataset, "export.parquet": stray_file_rows})
    with warehouse.change() as change:
        if not adopted:
            silver.replace(change, frame(spark, initial_rows).select(*COLUMNS))
        silver.merge(change, landing.rows)
    incremental.withdraw_stray_files(Warehouse(spark, warehouse.root), landing)
    assert_same_rows(
        silver.read(warehouse), ReferenceSilver(initial_rows, *dataset.values()).rows()
    )
