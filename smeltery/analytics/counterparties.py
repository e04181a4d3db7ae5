"""Rankings of counterparties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_month
from smeltery.functions.values import finite, null_to_zero, present
from smeltery.layers.reports import TOP_BY_AMOUNT
from smeltery.operators.joins import join_lookup, join_null_safe
from smeltery.operators.running import (
    OrderedGroups,
    overall,
    row_number,
    agg_cumulative,
)
from smeltery.schema import TIME
from smeltery.storage.scratch import materialize


def concentration(silver: DataFrame) -> DataFrame:
    """Rank all counterparties by transaction count, with cumulative shares of transactions and gross volume."""
    totals = materialize(
        silver.where(present("counterparty_id"))
        .groupBy("counterparty_id")
        .agg(
            F.count("*").alias("txn_count"),
            null_to_zero(F.sum(F.when(finite("amount"), F.abs("amount")))).alias(
                "gross_volume"
            ),
        )
        .withColumn("descending", -F.col("txn_count"))
    )
    ranked = OrderedGroups(
        totals.frame, [], ["descending", "counterparty_id"], totals.rows
    ).add(
        totals.frame,
        place=row_number(),
        txns_so_far=agg_cumulative(F.sum, "txn_count"),
        all_txns=overall(F.sum, "txn_count"),
        volume_so_far=agg_cumulative(F.sum, "gross_volume"),
        all_volume=overall(F.sum, "gross_volume"),
    )
    return ranked.select(
        "counterparty_id",
        "place",
        "txn_count",
        "gross_volume",
        F.try_divide("txns_so_far", "all_txns").alias("cumulative_txn_share"),
        F.try_divide("volume_so_far", "all_volume").alias("cumulative_volume_share"),
    )


def monthly_leaders(silver: DataFrame, places: int = TOP_BY_AMOUNT) -> DataFrame:
    """Return the top N counterparties by volume per month and channel, with their prior-month rank even if beyond N."""
    keys = ["month_start", "channel", "counterparty_id"]
    totals = materialize(
        silver.where(F.isnotnull(TIME) & finite("amount") & present("counterparty_id"))
        .withColumn("month_start", utc_month(TIME))
        .groupBy(*keys)
        .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("total_volume"))
        # Round to four decimals so floating-point summation error does not break ties.
        .withColumn("descending", -F.round("total_volume", 4))
    )
    window = OrderedGroups(
        totals.frame,
        ["month_start", "channel"],
        ["descending", "counterparty_id"],
        totals.rows,
    )
    ranked = materialize(
        window.add(totals.frame, place=row_number()).drop("descending")
    ).frame

    top_n = ranked.where(F.col("place") <= places).select(
        *keys, "place", "txn_count", "total_volume"
    )
    prev_month = ranked.withColumn("month_start", F.add_months("month_start", 1))
    prev_ranks = join_lookup(
        prev_month.select(*keys, F.col("place").alias("previous_place")),
        top_n,
        keys,
        "left_semi",
    )
    return join_null_safe(top_n, prev_ranks, keys, "left")
