"""Compare named queries that have a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

import pytest
from smeltery.catalog import QUERIES
from smeltery.layers import sql as layers
from smeltery.sources import sql as sources
from smeltery.streaming import sql as streaming
from tests.comparing import assert_matches_sql

ORDERED_QUERIES = {
    "gold_daily": layers.DAILY,
    "gold_by_channel": layers.BY_CHANNEL,
    "gold_by_type": layers.BY_TYPE,
    "gold_top_counterparties": layers.TOP_COUNTERPARTIES,
    "gold_by_mcc": layers.TOP_CATEGORIES,
    "gold_channel_share": layers.CHANNEL_SHARES,
    "compact_daily": layers.COMPACT_DAILY,
    "compact_top_counterparties": layers.TOP_COUNTERPARTIES_BY_COUNT,
    "compact_by_mcc": layers.ALL_CATEGORIES,
    "compact_channel_share": layers.CHANNEL_PERCENTAGES,
}


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_matches_sql_rows_and_order(spark, name, tables_dir):
    assert_matches_sql(
        QUERIES[name](spark, tables_dir),
        tables_dir,
        ORDERED_QUERIES[name],
        ordered=True,
    )


def test_orchestrated_run_returns_gold_and_error_per_failed_file(spark, tables_dir):
    result_df = QUERIES["orchestrated_stream_run"](spark, tables_dir)
    assert result_df.where(
        "(table_name = 'failed_files') != nvl(error_text != '', false)"
    ).isEmpty()
    assert_matches_sql(
        result_df.drop("error_text"), tables_dir, streaming.GOLD_AND_FAILED_FILES
    )
