"""Tests comparing approximate queries with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from smeltery.analytics import amounts
from smeltery.analytics import queries as analytics
from smeltery.schema import COLUMNS
from tests.comparing import is_finite, read_input, rows_of


def test_unique_accounts_per_day_week_and_month(spark, tables_dir):
    accounts_by_period = defaultdict(list)
    for row in read_input(tables_dir):
        if row.transaction_timestamp:
            day = row.transaction_timestamp.date()
            for period in [
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("month", day.replace(day=1)),
            ]:
                accounts_by_period[period].append(row.account_id)
    estimates = analytics.approx_unique_accounts_rollup(spark, tables_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(accounts_by_period)
    for grain, start, txn_count, unique_accounts in estimates:
        assert txn_count == len(accounts_by_period[grain, start])
        assert unique_accounts == pytest.approx(
            len(set(accounts_by_period[grain, start]) - {None}), rel=0.03
        )


def assert_close_in_rank(estimates, sorted_values):
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = 0.001 * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_amount_quantiles(spark, tables_dir):
    groups = defaultdict(list)
    for row in read_input(tables_dir):
        if is_finite(row.amount):
            groups[row.channel, row.txn_type].append(row.amount)
    result = analytics.approx_amount_quantiles(spark, tables_dir).collect()
    assert {row[:2]: row.amount_count for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for channel, txn_type, _, *estimates in result:
        assert_close_in_rank(estimates, sorted(groups[channel, txn_type]))


def test_amount_quantiles_when_group_exceeds_sketch_size(spark):
    df = spark.range(300_000).selectExpr(
        "'POS' AS channel", "'DEBIT' AS txn_type", "double(id) AS amount"
    )
    assert_close_in_rank(amounts.approximate_quantiles(df).first()[3:], range(300_000))
