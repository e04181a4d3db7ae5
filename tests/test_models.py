"""Tests evaluating the models against simple baselines on held-out rows, and on synthetic patterns."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.models import anomalies, channels, forecast, queries, segments
from smeltery.sources.tables import Tables
from tests.comparing import assert_same_rows, is_finite, read_input
from tests.making import frame, make_txn, utc

JANUARY, JUNE = date(2024, 1, 1), date(2024, 6, 1)


def compute_behaviour_features(rows):
    abs_amounts = [abs(row.amount) for row in rows if is_finite(row.amount)]
    counterparties = {row.counterparty_id for row in rows if row.counterparty_id}
    debit_count = sum(row.txn_type == "DEBIT" for row in rows)
    return (
        len(rows),
        sum(abs_amounts) / len(abs_amounts) if abs_amounts else 0.0,
        len(counterparties),
        debit_count / len(rows),
    )


def scatter(clusters):
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_segments_are_compact_and_no_worse_than_single_feature_binning(
    spark, folder, request
):
    tables_dir = request.getfixturevalue(folder)
    rows_by_account = defaultdict(list)
    for row in read_input(tables_dir):
        rows_by_account[row.account_id].append(row)
    result = sorted(queries.account_segments(spark, tables_dir).collect())
    assert_same_rows(
        [row[:5] for row in result],
        [
            (key, *compute_behaviour_features(rows))
            for key, rows in rows_by_account.items()
            if key
        ],
    )

    features = np.array([(*np.log1p(row[1:4]), row.debit_share) for row in result])
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[5] for row in result])
    assert set(labels) == set(range(5))
    clusters = [points[labels == segment] for segment in range(5)]
    distances = np.array(
        [((points - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in clusters]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    for feature_values in points.T:
        assert scatter(clusters) <= scatter(
            np.array_split(points[np.argsort(feature_values, kind="stable")], 5)
        )


def test_segments_do_not_depend_on_partitioning(spark, odd_dir):
    silver_df = Tables(spark, odd_dir).stored()
    assert_same_rows(
        segments.segment_accounts(silver_df),
        segments.segment_accounts(silver_df.repartition(7)),
    )


def test_outlier_accounts_get_own_segments_even_if_missed_by_initialization(spark):
    typical_rows = [make_txn("t", account_id=f"a{i}") for i in range(30_000)]
    outlier_rows = [
        make_txn("t", account_id=f"rare{i}", amount=100.0**i) for i in range(1, 5)
    ]
    sizes = (
        segments.segment_accounts(frame(spark, typical_rows + outlier_rows))
        .groupBy("segment")
        .count()
        .collect()
    )
    assert sorted(size for _, size in sizes) == [1, 1, 1, 1, 30_000]


@pytest.mark.parametrize("accounts", [0, 1, 3])
def test_segmentation_with_fewer_accounts_than_segments(spark, accounts):
    rows = [make_txn("t", account_id=f"a{i}", amount=float(i)) for i in range(accounts)]
    assert sorted(
        row.segment for row in segments.segment_accounts(frame(spark, rows)).collect()
    ) == [*range(accounts)]


def get_most_common_channel(counts):
    return min(counts, key=lambda channel: (-counts[channel], channel))


def test_channel_imputation_is_no_worse_than_category_mode(spark, tables_dir):
    rows = read_input(tables_dir)
    counts_by_category = defaultdict(Counter)
    roles = {}
    for row in rows:
        if not row.channel:
            roles[row.transaction_id] = "fill"
        elif row.transaction_timestamp and row.transaction_timestamp.date() >= JUNE:
            roles[row.transaction_id] = "test"
        elif row.transaction_timestamp:
            counts_by_category[row.mcc_code][row.channel] += 1
    overall_counts = sum(counts_by_category.values(), Counter())
    result = queries.channel_imputation(spark, tables_dir).collect()
    assert_same_rows([row[:2] for row in result], roles.items())
    predicted = {row.transaction_id: row.predicted_channel for row in result}
    assert set(predicted.values()) <= set(overall_counts)

    held_out = [row for row in rows if roles.get(row.transaction_id) == "test"]
    baseline_correct = sum(
        get_most_common_channel(counts_by_category[row.mcc_code] or overall_counts)
        == row.channel
        for row in held_out
    )
    assert sum(
        predicted[row.transaction_id] == row.channel for row in held_out
    ) >= baseline_correct - 0.02 * len(held_out)


def test_channel_model_backs_off_from_merchant_to_category_to_overall(spark):
    training_rows = [
        *[make_txn("t", mcc_code=1, counterparty_id="shop", channel="POS")] * 20,
        *[make_txn("t", mcc_code=1, counterparty_id="web shop", channel="WEB")] * 8,
        make_txn("t", mcc_code=1, counterparty_id="seen once", channel="QR"),
        make_txn("t", mcc_code=None, channel="ATM"),
    ]
    test_rows = [(1, "web shop"), (1, "seen once"), (None, "new"), (2, None)]
    model = channels.train(frame(spark, training_rows))
    predictions_df = model.predict(
        frame(spark, test_rows, "mcc_code long, counterparty_id string")
    )
    assert_same_rows(
        predictions_df,
        [
            (*row, channel)
            for row, channel in zip(test_rows, ["WEB", "POS", "ATM", "POS"])
        ],
    )


def test_held_out_channels_do_not_influence_predictions(spark, odd_dir):
    silver_df = Tables(spark, odd_dir).stored()
    is_held_out = (F.col("transaction_timestamp") >= utc("2024-06-01")) & (
        F.col("channel") != ""
    )
    relabelled_df = silver_df.withColumn(
        "channel", F.when(is_held_out, "OTHER").otherwise(F.col("channel"))
    )
    assert_same_rows(
        channels.impute_channels(relabelled_df, JUNE),
        channels.impute_channels(silver_df, JUNE),
    )


def test_predicted_channel_is_null_without_training_rows(spark):
    assert_same_rows(
        channels.impute_channels(frame(spark, [make_txn("t", channel="")]), JUNE),
        [("t", "fill", None)],
    )


def test_forecast_is_no_worse_than_trailing_mean(spark, tables_dir):
    valid_rows = [
        row
        for row in read_input(tables_dir)
        if row.channel is not None and row.transaction_timestamp
    ]
    counts = Counter(
        (row.channel, row.transaction_timestamp.date()) for row in valid_rows
    )
    training_channels = {channel for channel, day in counts if JANUARY <= day < JUNE}
    trailing_means = {
        channel: sum(counts[channel, JUNE - timedelta(lag)] for lag in range(1, 29))
        / 28
        for channel in training_channels
    }
    days = [JUNE + timedelta(offset) for offset in range(30)]
    result = queries.daily_volume_forecast(spark, tables_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(name, day, counts[name, day]) for name in training_channels for day in days],
    )
    assert all(0 <= row.forecast_count < math.inf for row in result)
    total_abs_error = sum(abs(row.forecast_count - row.actual_count) for row in result)
    assert total_abs_error <= 1.1 * sum(
        abs(trailing_means[row.channel] - row.actual_count) for row in result
    )


def test_forecast_learns_weekly_seasonality_and_ignores_future_data(spark):
    days = [JANUARY + timedelta(offset) for offset in range((JUNE - JANUARY).days)]
    rows = [
        make_txn("t", str(day))
        for day in days
        for _ in range(2 if day.weekday() >= 5 else 10)
    ]
    future_spike = [make_txn("t", "2024-06-03")] * 500
    for row in forecast.forecast_daily_counts(
        frame(spark, rows + future_spike), JANUARY, JUNE, days=7
    ).collect():
        assert row.forecast_count == pytest.approx(
            2 if row.day.weekday() >= 5 else 10, rel=0.02
        )


def test_injected_anomalies_score_highest_with_expected_reason(spark, either_size):
    rng = Random(2)
    normal_rows = [
        make_txn(
            f"{account}-{i}",
            account_id=account,
            amount=base_amount * rng.uniform(0.9, 1.1),
        )
        for account, base_amount, count in [
            ("a1", 10, 300),
            ("a2", 12, 40),
            ("a3", 9000, 40),
        ]
        for i in range(count)
    ]
    anomalous_rows = [
        make_txn("amount", amount=9000.0),
        make_txn("time", "2024-01-01 03:30"),
        make_txn("channel", channel="ATM"),
        make_txn("counterparty", counterparty_id="stranger"),
    ]
    top_anomalies = (
        anomalies.anomaly_scores(frame(spark, normal_rows + anomalous_rows))
        .orderBy(F.desc("anomaly_score"))
        .take(4)
    )
    assert {row.transaction_id: row.main_reason for row in top_anomalies} == {
        row[0]: row[0] for row in anomalous_rows
    }


def test_every_transaction_gets_a_finite_score(spark, tables_dir):
    scores = queries.transaction_anomaly_scores(spark, tables_dir).collect()
    assert sorted(row.transaction_id for row in scores) == sorted(
        row.transaction_id for row in read_input(tables_dir)
    )
    assert all(0 <= row.anomaly_score < math.inf for row in scores)
