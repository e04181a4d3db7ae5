"""Tests for the optimizations that reduce bytes written and shuffled when rebuilding and publishing tables."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from smeltery.layers import reports, silver
from tests.comparing import assert_same_rows, physical_plan, downstream_operators
from tests.making import frame, make_txn


@pytest.mark.parametrize(
    ("chosen", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_compression_defaults_to_zstd_unless_session_overrides_it(
    spark, warehouse, configure, chosen, codec
):
    configure(chosen)
    with warehouse.change() as change:
        silver.merge(change, frame(spark, [make_txn("a")]))
    [table_dir] = change.folders(silver.SILVER)
    footers = map(
        pq.read_metadata, Path(table_dir.removeprefix("file:")).glob("*.parquet")
    )
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {codec}


def test_daily_report_separates_amounts_from_accounts_before_shuffle(spark):
    rows = [
        make_txn(str(i), account_id=account, amount=float(i))
        for i, account in enumerate(["a", "a", "", None])
    ]
    daily_df = reports.daily(
        frame(spark, [*rows, make_txn("undated", None, account_id=None)])
    )
    assert "Exchange" in " ".join(
        downstream_operators(physical_plan(daily_df), "Expand")
    )
    assert_same_rows(
        daily_df.drop("day"),
        [(4, 2, 6.0, 1.5, 0.0, 3.0), (1, 0, 10.0, 10.0, 10.0, 10.0)],
    )
