"""Named model queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.models import anomalies, channels, forecast, segments
from smeltery.sources.tables import Tables


def account_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster accounts into five segments with similar behaviour."""
    return segments.segment_accounts(Tables(spark, tables_dir).stored())


def channel_imputation(
    spark: SparkSession, tables_dir: str, held_out_from: date = date(2024, 6, 1)
) -> DataFrame:
    """Predict channels for transactions without one and for a held-out evaluation set."""
    return channels.impute_channels(Tables(spark, tables_dir).stored(), held_out_from)


def daily_volume_forecast(
    spark: SparkSession,
    tables_dir: str,
    train_from: date = date(2024, 1, 1),
    forecast_from: date = date(2024, 6, 1),
    days: int = 30,
) -> DataFrame:
    """Return the forecast and actual daily transaction counts for each channel."""
    return forecast.forecast_daily_counts(
        Tables(spark, tables_dir).stored(), train_from, forecast_from, days
    )


def transaction_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each transaction by how anomalous it is for its account."""
    return anomalies.anomaly_scores(Tables(spark, tables_dir).stored())
