"""Behavioural account segmentation using k-means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import finite, null_to_zero, present
from smeltery.operators.kmeans import assign_clusters
from smeltery.schema import DEBIT
from smeltery.storage.scratch import materialize

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def build_account_features(silver: DataFrame) -> DataFrame:
    """Compute each account's transaction count, mean absolute amount, distinct counterparties and debit share."""
    return (
        silver.where(present("account_id"))
        .groupBy("account_id")
        .agg(
            F.count("*").alias("txn_count"),
            null_to_zero(F.avg(F.when(finite("amount"), F.abs("amount")))).alias(
                "mean_size"
            ),
            F.count_distinct(F.nullif("counterparty_id", F.lit(""))).alias(
                "counterparties"
            ),
            (F.count_if(F.col("txn_type") == DEBIT) / F.count("*")).alias(
                "debit_share"
            ),
        )
    )


def segment_accounts(silver: DataFrame, segments: int = 5) -> DataFrame:
    """Return each account's features and `segment`.

    For clustering, counts and amounts are log-transformed and all features are standardised.
    """
    features = [
        F.log1p("txn_count"),
        F.log1p("mean_size"),
        F.log1p("counterparties"),
        F.col("debit_share"),
    ]
    accounts = materialize(
        build_account_features(silver),
        *(F.avg(feature).alias(f"mean_{i}") for i, feature in enumerate(features)),
        *(
            F.stddev_pop(feature).alias(f"spread_{i}")
            for i, feature in enumerate(features)
        ),
    )
    scaled_features = []
    for i, feature in enumerate(features):
        mean = accounts.metrics[f"mean_{i}"]
        stddev = accounts.metrics[f"spread_{i}"] or 0.0
        scaled_features.append(
            (feature - mean) / stddev
            if stddev > _ZERO_VARIANCE_TOLERANCE
            else F.lit(0.0)
        )
    return assign_clusters(accounts, scaled_features, segments).withColumnRenamed(
        "cluster", "segment"
    )
