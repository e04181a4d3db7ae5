"""Definitions of the gold tables.

Most reports are sums, so they are defined on *facts*: rows with the additive measures `txn_count`, `amount_count`
and `total_amount`. A fact can represent a single silver row or an aggregate of other facts. The same definition
therefore works on silver, on a small subtotal table shared by several reports, and on streaming running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_day
from smeltery.functions.values import nan_to_null, present, with_clean_amount
from smeltery.schema import TIME

# Row limits for the top-N reports.
TOP_BY_AMOUNT = 20
TOP_BY_COUNT = 100

MEASURES = ("txn_count", "amount_count", "total_amount")
CATEGORIES = ("channel", "txn_type", "mcc_code")
COUNTERPARTY = ("counterparty_id",)


def to_facts(silver_df: DataFrame) -> DataFrame:
    """Convert silver rows to facts by adding the measure columns."""
    amount = nan_to_null("amount")
    count_cols = {
        "txn_count": F.lit(1).cast("long"),
        "amount_count": amount.isNotNull().cast("long"),
    }
    return silver_df.withColumns({**count_cols, "total_amount": amount})


def sum_facts(rows: DataFrame, *group_cols: Column | str) -> DataFrame:
    return rows.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )


def with_average(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumn(
        "avg_amount", F.try_divide("total_amount", "amount_count")
    ).drop("amount_count")


def _with_grand_total(totals_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Add grand totals as the struct `grand`. The subquery reuses the shuffle of `totals_df`, saving a scan."""
    grand_total_df = totals_df.agg(
        F.struct(*(F.sum(name).alias(name) for name in measures))
    )
    return totals_df.withColumn("grand", grand_total_df.scalar())


def _top_by_amount(rows: DataFrame, group_col: str) -> DataFrame:
    """Return the top groups by total amount. Null totals rank first, matching PostgreSQL's descending sort."""
    ranked_df = sum_facts(rows, group_col).orderBy(
        F.desc_nulls_first("total_amount"), F.asc_nulls_last(group_col)
    )
    return ranked_df.limit(TOP_BY_AMOUNT).drop("amount_count")


def daily(rows: DataFrame) -> DataFrame:
    """Aggregate transactions by UTC day, including a group for null timestamps.

    The distinct account count and the min/max amounts require transaction-level rows rather than subtotals.
    """
    # The FILTER clause lets Spark pre-aggregate amounts per day before the shuffle, instead of per day and account.
    unique_accounts = F.expr(
        "count(DISTINCT account_id) FILTER (WHERE account_id IS NOT NULL)"
    )
    return (
        with_clean_amount(rows)
        .groupBy(utc_day(TIME).alias("day"))
        .agg(
            F.count("*").alias("txn_count"),
            unique_accounts.alias("unique_accounts"),
            F.sum("amount").alias("total_amount"),
            F.avg("amount").alias("avg_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def by_channel(rows: DataFrame) -> DataFrame:
    return with_average(sum_facts(rows, "channel"))


def by_type(rows: DataFrame) -> DataFrame:
    return with_average(sum_facts(rows, "txn_type"))


def top_counterparties(rows: DataFrame) -> DataFrame:
    """Return the top counterparties by signed volume. Cash transactions have no counterparty and are excluded."""
    counterparty_facts_df = rows.where(present("counterparty_id"))
    return _top_by_amount(counterparty_facts_df, "counterparty_id").withColumnRenamed(
        "total_amount", "total_volume"
    )


def top_categories(rows: DataFrame) -> DataFrame:
    """Return the top merchant categories by signed total. A null `mcc_code` is ranked as its own category."""
    return _top_by_amount(rows, "mcc_code")


def channel_shares(rows: DataFrame) -> DataFrame:
    """Return each channel's fraction of the transaction count and of the total amount (null if that total is zero)."""
    return _with_grand_total(
        sum_facts(rows, "channel"), ["txn_count", "total_amount"]
    ).select(
        "channel",
        "txn_count",
        "total_amount",
        F.try_divide("txn_count", "grand.txn_count").alias("txn_share"),
        F.try_divide("total_amount", "grand.total_amount").alias("amount_share"),
    )


def dated_days(rows: DataFrame) -> DataFrame:
    """Return the count, total and average amount per UTC day, excluding null timestamps."""
    return with_average(
        sum_facts(rows.where(F.isnotnull(TIME)), utc_day(TIME).alias("txn_date"))
    )


def busiest_counterparties(rows: DataFrame) -> DataFrame:
    """Return the top counterparties by transaction count. An empty string counts as a counterparty here."""
    totals_df = sum_facts(rows.where(F.isnotnull("counterparty_id")), "counterparty_id")
    return (
        totals_df.orderBy(F.desc("txn_count"), "counterparty_id")
        .limit(TOP_BY_COUNT)
        .drop("amount_count")
    )


def all_categories(rows: DataFrame) -> DataFrame:
    return with_average(sum_facts(rows, "mcc_code"))


def channel_percentages(rows: DataFrame) -> DataFrame:
    """Return each channel's percentage of the total amount, rounded to four decimal places."""
    percent = F.round(
        F.try_divide(100 * F.col("total_amount"), "grand.total_amount"), 4
    )
    return _with_grand_total(sum_facts(rows, "channel"), ["total_amount"]).select(
        "channel",
        F.col("total_amount").alias("channel_total"),
        percent.alias("pct_of_total"),
    )


def control_totals(silver_df: DataFrame) -> DataFrame:
    """Return one row of control totals for reconciling the gold tables that cover every transaction."""
    return silver_df.agg(
        F.count("*").alias("txn_count"),
        F.sum(nan_to_null("amount")).alias("total_amount"),
    )


@dataclass(frozen=True)
class Report:
    """Definition of a gold table.

    `from_facts` builds the table from subtotals at `grain`, or from transaction-level facts if `grain` is None.
    `group` and `amount` name the grouping key and amount columns. Rows are sorted by the `largest_first` column
    in descending order, if set, and then by the grouping key.
    """

    name: str
    from_facts: Callable[[DataFrame], DataFrame]
    grain: tuple[str, ...] | None
    group: str
    amount: str = "total_amount"
    largest_first: str | None = None
    nulls_first: bool = False

    def build(self, silver_df: DataFrame) -> DataFrame:
        return self.in_order(self.from_facts(to_facts(silver_df)))

    def in_order(self, df: DataFrame) -> DataFrame:
        sort_desc = F.desc_nulls_first if self.nulls_first else F.desc_nulls_last
        primary_sort_cols = (
            [sort_desc(self.largest_first)] if self.largest_first else []
        )
        return df.orderBy(*primary_sort_cols, F.asc_nulls_last(self.group))


DAILY = Report("gold_daily", daily, None, "day")
BY_CHANNEL = Report(
    "gold_by_channel", by_channel, CATEGORIES, "channel", largest_first="txn_count"
)
BY_TYPE = Report(
    "gold_by_type", by_type, CATEGORIES, "txn_type", largest_first="txn_count"
)
TOP_COUNTERPARTIES = Report(
    "gold_top_counterparties",
    top_counterparties,
    COUNTERPARTY,
    "counterparty_id",
    amount="total_volume",
    largest_first="total_volume",
    nulls_first=True,
)
BY_MCC = Report(
    "gold_by_mcc",
    top_categories,
    CATEGORIES,
    "mcc_code",
    largest_first="total_amount",
    nulls_first=True,
)
CHANNEL_SHARE = Report(
    "gold_channel_share",
    channel_shares,
    CATEGORIES,
    "channel",
    largest_first="txn_count",
)

COMPACT_DAILY = Report("compact_daily", dated_days, None, "txn_date")
COMPACT_TOP_COUNTERPARTIES = Report(
    "compact_top_counterparties",
    busiest_counterparties,
    COUNTERPARTY,
    "counterparty_id",
    largest_first="txn_count",
)
COMPACT_BY_MCC = Report(
    "compact_by_mcc", all_categories, CATEGORIES, "mcc_code", largest_first="txn_count"
)
COMPACT_CHANNEL_SHARE = Report(
    "compact_channel_share",
    channel_percentages,
    CATEGORIES,
    "channel",
    "channel_total",
    largest_first="channel_total",
)

# Reports built by regular runs, and the lightweight set built by the standalone run.
GOLD_REPORTS = (DAILY, BY_CHANNEL, BY_TYPE, TOP_COUNTERPARTIES, BY_MCC, CHANNEL_SHARE)
COMPACT_REPORTS = (
    COMPACT_DAILY,
    BY_CHANNEL,
    BY_TYPE,
    COMPACT_TOP_COUNTERPARTIES,
    COMPACT_BY_MCC,
    COMPACT_CHANNEL_SHARE,
)

# Gold tables that cover every transaction, so their totals can be reconciled with silver.
RECONCILABLE_REPORTS = (DAILY, BY_CHANNEL, BY_TYPE, CHANNEL_SHARE)

_REPORTS_BY_NAME = {report.name: report for report in (*GOLD_REPORTS, *COMPACT_REPORTS)}


def names() -> list[str]:
    return list(_REPORTS_BY_NAME)


def get(name: str) -> Report:
    if name not in _REPORTS_BY_NAME:
        raise KeyError(
            f"unknown report {name!r}; the reports are {', '.join(_REPORTS_BY_NAME)}"
        )
    return _REPORTS_BY_NAME[name]
