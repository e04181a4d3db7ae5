"""Anomaly scoring of transactions relative to their account.

The score sums four surprisal components, each in nats and 0 for typical values: amount, time of day, channel
and counterparty. Amounts are compared with leave-one-out statistics, which are smoothed towards the
population for accounts with few transactions.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import SECONDS_PER_DAY, time_slot
from smeltery.functions.values import finite, null_to_zero, present
from smeltery.operators.joins import with_group_aggregates
from smeltery.schema import KEY, TIME

_TIME_BUCKETS_PER_DAY = 8

# Weight of the population prior on amounts, as a number of pseudo-observations per account.
_PRIOR_ROWS = 5

# Variance floor, so a one-cent difference does not look extreme for an account with identical amounts.
_MIN_LOG_VARIANCE = 0.01

_BEHAVIOUR_FEATURES = ("time", "channel", "counterparty")


def anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return each transaction's four component scores, their sum `anomaly_score`, and the largest as `main_reason`.

    Missing values contribute 0, and a transaction without an account scores 0.
    """
    features = silver.select(
        KEY,
        "account_id",
        F.when(finite("amount"), F.log1p(F.abs("amount"))).alias("size"),
        F.pmod(
            time_slot(TIME, SECONDS_PER_DAY // _TIME_BUCKETS_PER_DAY),
            F.lit(_TIME_BUCKETS_PER_DAY),
        ).alias("time"),
        F.nullif("channel", F.lit("")).alias("channel"),
        F.nullif("counterparty_id", F.lit("")).alias("counterparty"),
    )
    mean, variance = features.agg(
        null_to_zero(F.avg("size")), null_to_zero(F.var_pop("size"))
    ).first()

    frequency_aggs = [
        ((feature,), {f"{feature}_uses": F.count(feature)})
        for feature in _BEHAVIOUR_FEATURES
    ]
    account_aggs = {
        "sizes": F.count("size"),
        "size_sum": F.sum("size"),
        "size_squares": F.sum(F.pow("size", 2)),
        **{
            f"{feature}_usual": F.avg(F.log(f"{feature}_uses"))
            for feature in _BEHAVIOUR_FEATURES
        },
    }
    with_stats = with_group_aggregates(
        features.where(present("account_id")),
        "account_id",
        dict([*frequency_aggs, ((), account_aggs)]),
    )

    # A behaviour feature scores the account's mean log frequency minus the log frequency of this row's value.
    raw_scores = {
        "amount": _amount_anomaly_score(mean, variance),
        **{
            feature: F.col(f"{feature}_usual") - F.log(f"{feature}_uses")
            for feature in _BEHAVIOUR_FEATURES
        },
    }
    all_transactions = with_stats.unionByName(
        features.where(~present("account_id")), allowMissingColumns=True
    )
    scored = all_transactions.select(
        KEY,
        "account_id",
        *(
            _clamp_and_round(value).alias(f"{name}_score")
            for name, value in raw_scores.items()
        ),
    )
    scores = {name: F.col(f"{name}_score") for name in raw_scores}
    max_score = F.greatest(*scores.values())
    reason = F.coalesce(
        *(
            F.when((score == max_score) & (score > 0), name)
            for name, score in scores.items()
        )
    )
    return scored.withColumns(
        {"anomaly_score": reduce(add, scores.values()), "main_reason": reason}
    )


def _amount_anomaly_score(population_mean: float, population_variance: float) -> Column:
    """Return half the squared z-score of the log amount, relative to the account's other transactions."""
    log_amount = F.col("size")
    weight = F.col("sizes") - 1 + _PRIOR_ROWS
    mean = (F.col("size_sum") - log_amount + _PRIOR_ROWS * population_mean) / weight
    mean_square = (
        F.col("size_squares")
        - log_amount * log_amount
        + _PRIOR_ROWS * (population_variance + population_mean**2)
    ) / weight
    return F.pow(log_amount - mean, 2) / (
        2 * F.greatest(mean_square - mean * mean, F.lit(_MIN_LOG_VARIANCE))
    )


def _clamp_and_round(score: Column) -> Column:
    """Clamp to at least 0 and round to six decimals, so summation order does not affect the result."""
    return F.rint(F.greatest(score, F.lit(0.0)) * 1e6) / 1e6
