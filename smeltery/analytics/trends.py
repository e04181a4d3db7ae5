"""Gold metrics over time."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_day, utc_month
from smeltery.functions.values import nan_to_null, null_to_zero
from smeltery.layers.reports import MEASURES, to_facts, sum_facts, with_average
from smeltery.operators.sketches import distinct_sketch, for_sketching
from smeltery.operators.skew import detect_hot_keys
from smeltery.schema import TIME
from smeltery.session import choose_task_count

_LONGEST_MONTH = 31

# Spark sizes tasks by input bytes, which does not account for each row expanding into eight groups.
_CUBED_ROWS_PER_TASK = 2**17


def cube(silver: DataFrame) -> DataFrame:
    """Aggregate metrics for every combination of month, channel and type; `by_*` flags identify the grouping set.

    Counting distinct accounts with Spark's built-in cube would shuffle eight copies of every account's rows. Instead,
    rows are shuffled first, then expanded and summed per account within each partition, in tasks of bounded size.
    """
    flag_to_dim = {
        "by_month": "month_start",
        "by_channel": "channel",
        "by_type": "txn_type",
    }
    cube_keys = [*flag_to_dim, *flag_to_dim.values()]
    grouping_sets = [
        F.struct(
            *(
                F.lit(is_grouped).alias(flag)
                for flag, is_grouped in zip(flag_to_dim, flag_values)
            )
        )
        for flag_values in product([False, True], repeat=len(flag_to_dim))
    ]
    grain_cols = [*flag_to_dim.values(), "account_id"]
    row_count = silver.count()
    facts = (
        to_facts(silver)
        .withColumn("month_start", utc_month(TIME))
        .select(*grain_cols, *MEASURES)
    )
    # Pre-aggregate hot accounts to one row per month, channel and type to avoid skew.
    if hot_keys := detect_hot_keys(silver, ["account_id"], row_count):
        facts = facts.where(~hot_keys.matches()).unionByName(
            sum_facts(facts.where(hot_keys.matches()), *grain_cols)
        )
    expanded = (
        facts.repartition(
            choose_task_count(silver.sparkSession, row_count / _CUBED_ROWS_PER_TASK),
            "account_id",
        )
        .select("*", F.inline(F.array(*grouping_sets)))
        .withColumns(
            {
                name: F.when(F.col(flag), F.col(name))
                for flag, name in flag_to_dim.items()
            }
        )
    )
    totals = (
        sum_facts(expanded, *cube_keys, "account_id")
        .groupBy(*cube_keys)
        .agg(
            *(F.sum(name).alias(name) for name in MEASURES),
            F.count("account_id").alias("unique_accounts"),
        )
    )
    return with_average(totals).select(
        *cube_keys, "txn_count", "unique_accounts", "total_amount", "avg_amount"
    )


def rolling_kpis(silver: DataFrame) -> DataFrame:
    """Compute trailing totals and exact 7-day and 30-day active account counts for each day with transactions.

    Each account is counted once per window, on its last active day: the day whose gap to the next active day
    (`idle_days`) extends past the window's end. This turns distinct counts into sums over a small daily aggregate.
    """
    account_days = (
        silver.where(F.isnotnull(TIME))
        .groupBy("account_id", utc_day(TIME).alias("day"))
        .agg(F.count("*").alias("txns"), F.sum(nan_to_null("amount")).alias("amount"))
    )
    next_active_day = F.lead("day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    daily_totals = (
        account_days.withColumn(
            "idle_days",
            F.least(F.datediff(next_active_day, "day"), F.lit(_LONGEST_MONTH)),
        )
        .groupBy("day", "idle_days")
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("amount").alias("amount"),
            F.count("account_id").alias("accounts"),
        )
    )
    age = F.col("age")
    exploded = daily_totals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(_LONGEST_MONTH - 1)))
    ).withColumn("day", F.date_add("day", age))

    def trailing_sum(col_name: str, days: Column | int) -> Column:
        return F.sum(F.when(age < days, F.col(col_name)))

    return (
        exploded.groupBy("day")
        .agg(
            F.min(age).alias("youngest"),
            trailing_sum("txns", 7).alias("txn_count_7d"),
            trailing_sum("amount", 7).alias("total_amount_7d"),
            trailing_sum("amount", F.dayofmonth("day")).alias("month_to_date_amount"),
            null_to_zero(
                trailing_sum("accounts", F.least("idle_days", F.lit(7)))
            ).alias("active_accounts_7d"),
            null_to_zero(
                trailing_sum("accounts", F.least("idle_days", F.lit(30)))
            ).alias("active_accounts_30d"),
        )
        .where("youngest = 0")
        .drop("youngest")
    )


def channel_share_trend(silver: DataFrame) -> DataFrame:
    """Compute each channel's share of monthly transactions and amount, and its prior-month transaction share."""
    sums = sum_facts(
        to_facts(silver), utc_month(TIME).alias("month_start"), "channel"
    ).where("month_start IS NOT NULL")
    month_window = Window.partitionBy("month_start")
    shares = sums.drop("amount_count").withColumns(
        {
            "txn_share": F.try_divide(
                "txn_count", F.sum("txn_count").over(month_window)
            ),
            "amount_share": F.try_divide(
                "total_amount", F.sum("total_amount").over(month_window)
            ),
        }
    )
    channel_window = Window.partitionBy("channel").orderBy("month_start")
    has_prev_month = F.lag("month_start").over(channel_window) == F.add_months(
        "month_start", -1
    )
    return shares.withColumn(
        "previous_txn_share",
        F.when(has_prev_month, F.lag("txn_share").over(channel_window)),
    )


def daily_account_sketches(silver: DataFrame) -> DataFrame:
    """Build a summary of at most 16 KiB per day: the transaction count and a mergeable HLL sketch of accounts."""
    by_day = for_sketching(silver.where(F.isnotnull(TIME))).groupBy(
        utc_day(TIME).alias("day")
    )
    return by_day.agg(
        F.count("*").alias("txn_count"), distinct_sketch("account_id").alias("accounts")
    )


def unique_accounts_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to transaction counts and estimated distinct accounts per day, week (from Monday) and month."""
    periods = F.expr(
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    return (
        sketches.select(periods.alias("grain", "period_start"), "txn_count", "accounts")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("unique_accounts"),
        )
    )
