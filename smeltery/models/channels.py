"""Imputation of missing channels, which would otherwise form a null group in gold and fail its checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_midnight
from smeltery.functions.values import null_to_zero, present
from smeltery.operators.joins import join_lookup
from smeltery.schema import KEY, TIME
from smeltery.storage.scratch import materialize
from smeltery.storage.sizes import SizedFrame

# Minimum z-score for a counterparty's most frequent channel to override its category's.
_MIN_LEAD = 1.7

_CATEGORY_KEY = ["mcc_code"]
_MERCHANT_KEY = ["mcc_code", "counterparty_id"]


@dataclass(frozen=True)
class ChannelModel:
    """A back-off classifier: uses the counterparty's channel, then its merchant category's, then the overall mode."""

    by_merchant: SizedFrame
    by_category: SizedFrame
    overall: str | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_channel`, ignoring any existing channel values."""
        joined = join_lookup(
            join_lookup(df, self.by_category, _CATEGORY_KEY, "left"),
            self.by_merchant,
            _MERCHANT_KEY,
            "left",
        )
        predicted = F.coalesce(
            "merchant_channel", "category_channel", F.lit(self.overall)
        )
        return joined.select(*df.columns, predicted.alias("predicted_channel"))


def train(labelled: DataFrame) -> ChannelModel:
    """Train the model in a single scan of rows that have a channel."""
    counts = materialize(
        labelled.groupBy(*_MERCHANT_KEY, "channel").agg(F.count("*").alias("rows"))
    ).frame
    overall = _most_frequent_channel_by(counts, []).first()["channel"]
    by_category = materialize(
        _most_frequent_channel_by(counts, _CATEGORY_KEY).withColumnRenamed(
            "channel", "category_channel"
        )
    )

    baseline_count = null_to_zero(
        F.sum(F.when(F.col("channel") == F.col("category_channel"), F.col("rows")))
    )
    top_channels = (
        join_lookup(counts, by_category, _CATEGORY_KEY)
        .groupBy(*_MERCHANT_KEY)
        .agg(_top_channel(), baseline_count.alias("usual"))
    )
    # A sign test filters out chance majorities from counterparties with few transactions.
    z_score = F.expr("(leader.rows - usual) / sqrt(leader.rows + usual)")
    overrides = top_channels.where(z_score >= _MIN_LEAD).selectExpr(
        *_MERCHANT_KEY, "leader.channel AS merchant_channel"
    )
    return ChannelModel(materialize(overrides), by_category, overall)


def _top_channel() -> Column:
    """Select the channel with the most rows, breaking ties by ascending channel name."""
    return F.min(F.struct(-F.col("rows"), "channel", "rows")).alias("leader")


def _most_frequent_channel_by(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    per_channel = counts.groupBy(*group_cols, "channel").agg(
        F.sum("rows").alias("rows")
    )
    return (
        per_channel.groupBy(*group_cols)
        .agg(_top_channel())
        .select(*group_cols, "leader.channel")
    )


def impute_channels(silver: DataFrame, held_out_from: date) -> DataFrame:
    """Predict channels for rows without one ('fill') and for held-out evaluation rows ('test')."""
    has_channel = present("channel")
    is_held_out = F.col(TIME) >= utc_midnight(held_out_from)
    model = train(silver.where(has_channel & ~is_held_out))
    role = F.when(has_channel, "test").otherwise("fill")
    to_predict = silver.where(~has_channel | is_held_out).select(
        KEY, role.alias("row_role"), *_MERCHANT_KEY
    )
    return model.predict(to_predict).drop(*_MERCHANT_KEY)
