"""Registry of named queries on a directory of input tables, and of named analyses of the silver table."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smeltery.analytics import accounts, amounts, counterparties, flows, trends
from smeltery.analytics import queries as analytics
from smeltery.layers import queries as layers
from smeltery.models import anomalies, segments
from smeltery.models import queries as models
from smeltery.plans import queries as plans
from smeltery.quality import duplicates
from smeltery.quality import queries as quality
from smeltery.sources import queries as sources
from smeltery.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (sources, layers, plans, streaming, quality, analytics, models)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}

# These analyses depend only on the silver table, so they can run on any warehouse.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "account_running_balance": accounts.running_balances,
    "account_segments": segments.segment_accounts,
    "account_summary": accounts.summary,
    "amount_outliers_by_mcc": amounts.outliers_by_category,
    "approx_amount_quantiles": amounts.approximate_quantiles,
    "channel_share_trend": trends.channel_share_trend,
    "counterparty_concentration": counterparties.concentration,
    "daily_rolling_kpis": trends.rolling_kpis,
    "dq_double_postings": duplicates.double_postings,
    "gold_cube": trends.cube,
    "linked_account_groups": flows.linked_groups,
    "money_flow_rank": flows.money_flow_rank,
    "monthly_top_counterparties": counterparties.monthly_leaders,
    "transaction_anomaly_scores": anomalies.anomaly_scores,
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
