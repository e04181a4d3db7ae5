"""Daily transaction count forecasts per channel, used to detect incomplete or duplicated loads."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.dates import date_literal, in_date_range, utc_day
from smeltery.functions.values import null_to_zero
from smeltery.schema import TIME
from smeltery.storage.scratch import materialize

# The level is the mean of the last four training weeks.
_LEVEL_DAYS = 28


def forecast_daily_counts(
    silver: DataFrame, train_from: date, forecast_from: date, days: int
) -> DataFrame:
    """Return `forecast_count` and `actual_count` per channel and forecast day, training only on earlier days.

    The forecast is the channel's recent level times a weekday factor. Factors are shrunk towards 1 by the share
    of their variance attributable to noise, so a channel without weekly seasonality is forecast at its level.
    """
    end = forecast_from + timedelta(days=days)
    counts = materialize(
        silver.where(F.isnotnull("channel") & in_date_range(TIME, train_from, end))
        .groupBy("channel", utc_day(TIME).alias("day"))
        .agg(F.count("*").alias("actual_count"))
    ).frame
    is_training = F.col("day") < date_literal(forecast_from)
    is_recent = F.col("day") >= date_literal(
        forecast_from - timedelta(days=_LEVEL_DAYS)
    )
    calendar = F.sequence(
        date_literal(train_from), date_literal(end - timedelta(days=1))
    )
    series = (
        counts.where(is_training)
        .select("channel")
        .distinct()
        .withColumn("day", F.explode(calendar))
        .join(counts, ["channel", "day"], "left")
        .withColumns(
            {"actual_count": null_to_zero("actual_count"), "weekday": F.weekday("day")}
        )
        .withColumn("seen", F.when(is_training, F.col("actual_count")))
        .repartition("channel")
    )

    # Each channel's window partition holds only one row per calendar day.
    channel_window = Window.partitionBy("channel")
    weekday_window = Window.partitionBy("channel", "weekday")
    means = series.withColumns(
        {
            "level": F.avg(F.when(is_recent, F.col("seen"))).over(channel_window),
            "mean": F.avg("seen").over(channel_window),
            "weekday_mean": F.avg("seen").over(weekday_window),
        }
    )
    # One-way ANOVA over the seven weekdays.
    between_var = (
        F.sum(F.when(is_training, F.expr("pow(weekday_mean - mean, 2)"))).over(
            channel_window
        )
        / 6
    )
    within_var = F.try_divide(
        F.sum(F.expr("pow(seen - weekday_mean, 2)")).over(channel_window),
        F.count("seen").over(channel_window) - 7,
    )
    seasonal_weight = F.greatest(1 - F.try_divide(within_var, between_var), F.lit(0.0))
    weekday_factor = 1 + seasonal_weight * null_to_zero(
        F.expr("weekday_mean / mean - 1")
    )
    # Round to six decimals so summation order does not affect the result.
    forecast = F.round(F.col("level") * weekday_factor, 6)
    return means.select(
        "channel", "day", "actual_count", forecast.alias("forecast_count")
    ).where(~is_training)
