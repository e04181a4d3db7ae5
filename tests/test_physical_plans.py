"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from smeltery.analytics import trends
from smeltery.catalog import QUERIES
from tests.comparing import physical_plan


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


def get_plan_operators(plan):
    """Return the plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_deduplication_applies_group_limit_before_single_shuffle(plan_of):
    plan = plan_of("silver_latest_dedup")
    assert get_plan_operators(plan).count("Exchange") == 1
    assert get_plan_operators(plan).index("WindowGroupLimit") < get_plan_operators(
        plan
    ).index("Exchange")
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan


@pytest.mark.parametrize(
    "name", ["gold_top_counterparties", "gold_by_mcc", "compact_top_counterparties"]
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in get_plan_operators(plan_of(name))
    assert get_plan_operators(plan_of(name)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("gold_by_channel", "channel:string,amount:double"),
        (
            "gold_daily",
            "account_id:string,transaction_timestamp:timestamp,amount:double",
        ),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert f"ReadSchema: struct<{columns}>" in plan_of(name)


@pytest.mark.parametrize("name", ["dq_channel_gaps", "account_cohort_retention"])
def test_reporting_period_filters_are_pushed_down(plan_of, name):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transaction_timestamp", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bronze_union_by_name",
        "gold_channel_share",
        "daily_rolling_kpis",
        "dq_double_postings",
        "gold_cube",
    ],
)
def test_plans_avoid_cross_joins_and_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|MapInArrow",
        " ".join(get_plan_operators(plan_of(name))),
    )


def test_cube_partition_count_scales_with_input_size(spark):
    def get_partition_count(num_rows):
        silver_df = spark.range(num_rows).selectExpr(
            "string(id) AS account_id",
            "timestamp_seconds(id) AS transaction_timestamp",
            "'POS' AS channel",
            "'DEBIT' AS txn_type",
            "1D AS amount",
        )
        return int(
            re.search(
                r"hashpartitioning\(account_id#\d+, (\d+)\)",
                physical_plan(trends.cube(silver_df)),
            )[1]
        )

    num_rows = 2**18 * spark.sparkContext.defaultParallelism
    assert get_partition_count(3 * num_rows) == 3 * get_partition_count(num_rows)
