"""Quantiles and outliers of transaction amounts, which the averages in the gold tables do not show."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import finite
from smeltery.operators.joins import join_lookup
from smeltery.operators.quantiles import exact_quantiles
from smeltery.operators.sketches import for_sketching
from smeltery.schema import KEY
from smeltery.storage.scratch import materialize


def outliers_by_category(silver: DataFrame) -> DataFrame:
    """Return transactions with amounts above the exact 99th percentile of their merchant category."""
    amounts = silver.where(finite("amount")).select(KEY, "mcc_code", "amount")
    quantiles = materialize(
        exact_quantiles(
            amounts, ["mcc_code"], "amount", {"median_amount": 50, "p99_amount": 99}
        )
    )
    return join_lookup(amounts, quantiles, ["mcc_code"]).where("amount > p99_amount")


def approximate_quantiles(silver: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate the median, p90 and p99 per channel and type, with a relative rank error of at most 1 / accuracy."""
    quantiles = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}
    estimates = (
        for_sketching(silver.where(finite("amount")))
        .groupBy("channel", "txn_type")
        .agg(
            F.count("*").alias("amount_count"),
            F.percentile_approx("amount", list(quantiles.values()), accuracy).alias(
                "amounts"
            ),
        )
    )
    return estimates.withColumns(
        {name: F.get("amounts", i) for i, name in enumerate(quantiles)}
    ).drop("amounts")
