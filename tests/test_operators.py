"""Tests comparing skew-resistant operators with brute-force results, on data where a third of the rows share one key."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from smeltery import settings
from smeltery.operators import running
from smeltery.operators.joins import (
    join_lookup,
    prefilter_by_key_hash,
    with_group_aggregates,
)
from smeltery.operators.quantiles import exact_quantiles
from smeltery.operators.skew import detect_hot_keys
from smeltery.storage.sizes import measure
from tests.comparing import assert_same_rows, physical_plan
from tests.making import frame

SCHEMA = "key string, place bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{i}" for i in range(340)]
    return [
        (rng.choice(keys), position, rng.choice([None, *range(-20, 20)]))
        for position in range(3000)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    return groups


def total(agg_fn, rows):
    non_null_values = [value for _, _, value in rows if value is not None]
    return agg_fn(non_null_values) if non_null_values else None


def get_max_task_share(df):
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_detects_hot_keys(spark, rows, as_if_large):
    df = frame(spark, rows, SCHEMA)
    hot_df = df.where(detect_hot_keys(df, ["key"]).matches())
    assert {row.key for row in hot_df.collect()} == {"hot", None}


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates(spark, rows, by, either_size):
    df = frame(spark, rows[:900], SCHEMA)
    result_df = running.OrderedGroups(df, by, ["place"]).add(
        df,
        number=running.row_number(),
        before=running.agg_preceding(F.max, "value"),
        through=running.agg_cumulative(F.sum, "value"),
        after=running.agg_following(F.min, "value"),
        overall=running.overall(F.sum, "value"),
    )
    expected = [
        (
            *row,
            row_no,
            total(max, group[: row_no - 1]),
            total(sum, group[:row_no]),
            total(min, group[row_no:]),
            total(sum, group),
        )
        for group in (group_by_key(rows[:900]).values() if by else [rows[:900]])
        for row_no, row in enumerate(group, start=1)
    ]
    assert_same_rows(result_df, expected)


def test_lag_and_lead_cross_slice_boundaries(spark, rows, as_if_large):
    df = frame(spark, rows, SCHEMA)
    ordered_groups = running.OrderedGroups(df, ["key"], ["place"])
    result_df = ordered_groups.add(
        df, previous=running.lag("place"), next=running.lead("place")
    )
    expected = []
    for group in group_by_key(rows).values():
        positions = [None, *(position for _, position, _ in group), None]
        expected += [
            (*row, prev_position, next_position)
            for row, prev_position, next_position in zip(
                group, positions, positions[2:]
            )
        ]
    assert_same_rows(result_df, expected)


def test_running_aggregates_do_not_depend_on_sampled_rows(spark, rows, as_if_large):
    unrepresentative_df = frame(
        spark, [("k1", position, 0) for position in range(500)], SCHEMA
    )
    result_df = running.OrderedGroups(unrepresentative_df, ["key"], ["place"]).add(
        frame(spark, rows, SCHEMA), no=running.row_number()
    )
    assert_same_rows(
        result_df,
        [
            (*row, row_no)
            for group in group_by_key(rows).values()
            for row_no, row in enumerate(group, start=1)
        ],
    )


def test_running_aggregates_distribute_hot_key_across_tasks(
    spark, rows, as_if_large, uncoalesced
):
    df = frame(spark, rows, SCHEMA)
    numbered_df = running.OrderedGroups(df, ["key"], ["place"]).add(
        df, no=running.row_number()
    )
    assert get_max_task_share(numbered_df) < 0.25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_is_null_safe(spark, rows, how, either_size):
    labels = {"hot": "h", None: "n", "k1": "k", "absent": "a"}
    result_df = join_lookup(
        frame(spark, rows, SCHEMA),
        frame(spark, labels.items(), "key string, label string"),
        ["key"],
        how,
    )
    expected = {
        "inner": [(*row, labels[row[0]]) for row in rows if row[0] in labels],
        "left": [(*row, labels.get(row[0])) for row in rows],
        "left_semi": [row for row in rows if row[0] in labels],
        "left_anti": [row for row in rows if row[0] not in labels],
    }
    assert_same_rows(result_df, expected[how])


def test_join_lookup_without_null_lookup_keys(spark, rows, either_size):
    df = frame(spark, rows, SCHEMA)
    lookup_df = frame(spark, [(1, "one")], "value long, label string")
    result_df = join_lookup(df, lookup_df, ["value"], "left", null_keys=False)
    assert_same_rows(
        result_df, [(*row, "one" if row[2] == 1 else None) for row in rows]
    )


def test_join_lookup_broadcasts_only_within_size_threshold(spark, rows, configure):
    df = frame(spark, rows, SCHEMA)
    lookup_df = frame(spark, [("hot", "x" * 5000)], "key string, label string")
    lookup_bytes = measure(lookup_df).bytes
    assert lookup_bytes > 5000
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            settings.BROADCAST_BYTES.name: lookup_bytes,
        }
    )
    assert "BroadcastHashJoin" in physical_plan(join_lookup(df, lookup_df, ["key"]))
    configure({settings.BROADCAST_BYTES.name: lookup_bytes - 1})
    assert "Broadcast" not in physical_plan(join_lookup(df, lookup_df, ["key"]))


def test_join_lookup_salts_hot_keys_when_it_cannot_broadcast(
    spark, rows, as_if_large, uncoalesced
):
    lookup_df = frame(
        spark, [(key, 1) for key in group_by_key(rows)], "key string, one int"
    )
    joined_df = join_lookup(
        frame(spark, rows, SCHEMA).repartition(32), lookup_df, ["key"]
    )
    assert get_max_task_share(joined_df) < 0.25


def test_key_hash_prefilter_keeps_all_matching_rows(spark, rows, either_size):
    keys_df = frame(spark, [("k1",), (None,), (None,)], "key string")
    filtered_df = prefilter_by_key_hash(
        frame(spark, rows, SCHEMA), keys_df, ["key"], at_most=3
    )
    assert_same_rows(
        filtered_df.where("key = 'k1' OR key IS NULL"),
        [row for row in rows if row[0] in ("k1", None)],
    )


def test_with_group_aggregates(spark, rows, as_if_large):
    aggregates = {
        ("value",): {"alike": F.count("*")},
        (): {"most_alike": F.max("alike")},
    }
    value_counts = Counter((key, value) for key, _, value in rows)
    max_count_by_key = {
        key: max(value_counts[key, value] for _, _, value in group)
        for key, group in group_by_key(rows).items()
    }
    expected = [
        (key, position, value, value_counts[key, value], max_count_by_key[key])
        for key, position, value in rows
    ]
    assert_same_rows(
        with_group_aggregates(frame(spark, rows, SCHEMA), "key", aggregates), expected
    )


def test_exact_quantiles(spark, either_size):
    rng = Random(5)
    groups = {
        "narrow": [100 + rng.random() / 100 for _ in range(700)],
        "wide": [
            rng.choice([-1, 1]) * 10.0 ** rng.randint(-300, 300) for _ in range(200)
        ],
        "equal": [0.0, -0.0] * 50,
        None: [7.0],
    }
    df = frame(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    percentiles = {"low": 1, "median": 50, "high": 99, "top": 100}
    expected = [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", percentiles), expected)
