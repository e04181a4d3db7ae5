"""Activity, statements and retention per account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import date_literal, in_date_range, utc_day
from smeltery.functions.values import present
from smeltery.layers.reports import MEASURES, to_facts, with_average
from smeltery.operators.running import OrderedGroups, row_number, agg_cumulative
from smeltery.schema import CREDIT, DEBIT, KEY, TIME

# Statements use exact decimals with a scale of 4, and only include absolute amounts below this limit.
MAX_STATEMENT_AMOUNT = 1e15


def summary(silver: DataFrame) -> DataFrame:
    """Return one row per account with its counts, activity period, amounts and most frequent channel.

    A single pass uses grouping sets for (account, day), (account, counterparty) and (account, channel). Distinct
    counts come from counting those groups, so no step holds an account's values in memory.
    """
    facts = to_facts(silver.where(present("account_id"))).withColumns(
        {"day": utc_day(TIME), "counterparty": F.nullif("counterparty_id", F.lit(""))}
    )
    dimensions = ["day", "counterparty", "channel"]
    grouped = facts.groupingSets(
        [["account_id", dim] for dim in dimensions], "account_id", *dimensions
    ).agg(
        (F.grouping("day") == 0).alias("by_day"),
        *(F.sum(name).alias(name) for name in MEASURES),
        F.min(TIME).alias("first_timestamp"),
        F.max(TIME).alias("last_timestamp"),
    )
    period_aggs = [
        F.min("first_timestamp").alias("first_timestamp"),
        F.max("last_timestamp").alias("last_timestamp"),
    ]
    # Selecting the main channel requires a sort, so pre-aggregate to a few rows per account.
    channel_totals = grouped.groupBy("account_id", "channel").agg(
        F.sum("txn_count").alias("channel_rows"),
        *(F.sum(F.when(F.col("by_day"), F.col(name))).alias(name) for name in MEASURES),
        *period_aggs,
        F.count("day").alias("active_days"),
        F.count("counterparty").alias("counterparties"),
    )
    channel_rank = F.when(
        F.isnotnull("channel"), F.struct(-F.col("channel_rows"), "channel")
    )
    accounts = channel_totals.groupBy("account_id").agg(
        *(
            F.sum(name).alias(name)
            for name in (*MEASURES, "active_days", "counterparties")
        ),
        *period_aggs,
        F.min(channel_rank)["channel"].alias("main_channel"),
    )
    return with_average(accounts).select(
        "account_id",
        "txn_count",
        "first_timestamp",
        "last_timestamp",
        "active_days",
        "counterparties",
        "total_amount",
        "avg_amount",
        "main_channel",
    )


def running_balances(silver: DataFrame) -> DataFrame:
    """Return each timestamped debit and credit with its entry number and the account's exact running balance."""
    is_valid = (
        present("account_id")
        & F.col("txn_type").isin(DEBIT, CREDIT)
        & (F.abs("amount") < MAX_STATEMENT_AMOUNT)
    )
    signed = (
        F.when(F.col("txn_type") == DEBIT, -F.col("amount"))
        .otherwise(F.col("amount"))
        .cast("decimal(19,4)")
    )
    entries = silver.where(is_valid & F.isnotnull(TIME)).select(
        KEY, "account_id", TIME, signed.alias("signed_amount")
    )
    statements = OrderedGroups(silver, ["account_id"], [TIME, KEY]).add(
        entries, entry_no=row_number(), balance=agg_cumulative(F.sum, "signed_amount")
    )
    amount_cols = (
        F.col(name).cast("decimal(38,4)") for name in ("signed_amount", "balance")
    )
    return statements.select(KEY, "account_id", "entry_no", *amount_cols)


def cohort_retention(silver: DataFrame, year: int) -> DataFrame:
    """Compute monthly retention within `year`, assigning accounts to cohorts by their first active month that year."""
    year_start = date(year, 1, 1)
    # Encode each account's active months as a bitmask, so all accounts aggregate to at most 4,095 rows.
    bitmask_counts = (
        silver.where(
            present("account_id")
            & in_date_range(TIME, year_start, date(year + 1, 1, 1))
        )
        .withColumn("month", F.month(utc_day(TIME)) - 1)
        .groupBy("account_id")
        .agg(F.expr("bit_or(shiftleft(1, month))").alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    activity = (
        bitmask_counts.withColumn(
            "months",
            F.expr("filter(sequence(0, 11), month -> bit_get(pattern, month) = 1)"),
        )
        .select(
            "count",
            F.get("months", 0).alias("first"),
            F.explode("months").alias("month"),
        )
        .groupBy(
            F.add_months(date_literal(year_start), "first").alias("cohort_month"),
            (F.col("month") - F.col("first")).alias("months_since"),
        )
        .agg(F.sum("count").alias("active_accounts"))
    )
    cohorts = activity.withColumn(
        "cohort_size", F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_accounts") / F.col("cohort_size")
    )
