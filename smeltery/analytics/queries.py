"""Named analytical queries on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.analytics import accounts, amounts, counterparties, flows, trends
from smeltery.layers import silver
from smeltery.operators.latest import get_latest_versions
from smeltery.sources.tables import Tables
from smeltery.warehouse import Warehouse


def gold_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold metrics for every combination of month, channel and type."""
    return trends.cube(Tables(spark, tables_dir).stored())


def daily_rolling_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing totals and exact weekly and monthly active accounts per day."""
    return trends.rolling_kpis(Tables(spark, tables_dir).stored())


def channel_share_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month share per channel, after merging in the raw rows."""
    tables = Tables(spark, tables_dir)
    return trends.channel_share_trend(
        silver.preview_merge(tables.stored(), tables.raw())
    )


def approx_unique_accounts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per day, week and month, from persisted daily sketches."""
    sketches = trends.daily_account_sketches(Tables(spark, tables_dir).stored())
    return trends.unique_accounts_rollup(
        Warehouse.temporary(spark).save("daily_account_sketches", sketches)
    )


def account_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per account, over the latest version of each raw transaction."""
    return accounts.summary(get_latest_versions(Tables(spark, tables_dir).raw()))


def account_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account statements with exact running balances."""
    return accounts.running_balances(Tables(spark, tables_dir).stored())


def account_cohort_retention(
    spark: SparkSession, tables_dir: str, year: int = 2024
) -> DataFrame:
    """Monthly account retention, with cohorts defined by first active month."""
    return accounts.cohort_retention(Tables(spark, tables_dir).stored(), year)


def counterparty_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All counterparties ranked, with cumulative shares of transactions and volume."""
    return counterparties.concentration(Tables(spark, tables_dir).stored())


def monthly_top_counterparties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 counterparties by volume per month and channel, with their prior-month rank."""
    return counterparties.monthly_leaders(Tables(spark, tables_dir).stored())


def amount_outliers_by_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions above the p99 amount of their merchant category."""
    return amounts.outliers_by_category(Tables(spark, tables_dir).stored())


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 amounts per channel and type."""
    return amounts.approximate_quantiles(Tables(spark, tables_dir).stored())


def linked_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of accounts linked directly or indirectly by transfers."""
    return flows.linked_groups(Tables(spark, tables_dir).stored())


def money_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and counterparties scored by amount-weighted PageRank."""
    return flows.money_flow_rank(Tables(spark, tables_dir).stored())


def fund_tracing(
    spark: SparkSession, tables_dir: str, since: date = date(2024, 1, 1)
) -> DataFrame:
    """Accounts reachable by funds from the most active account, with earliest arrival times."""
    return flows.trace_funds(Tables(spark, tables_dir).stored(), since)
