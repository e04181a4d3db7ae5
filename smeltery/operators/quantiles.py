"""Exact quantiles per group, without sorting or collecting the groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import join_lookup
from smeltery.operators.running import OrderedGroups, agg_cumulative
from smeltery.storage.scratch import materialize

# Bins are about 1.6% wide, so fewer than 100,000 of them cover all finite doubles.
_BINS_PER_LOG_UNIT = 64


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each named percentile per group as the value at rank ceil(n * percent / 100) of its n finite values.

    The first pass builds a log-scale histogram to locate the bin containing each target rank.
    The second pass filters to those bins and ranks their distinct values.
    """
    magnitude = F.abs(F.col(value_col).cast("double"))
    binned_df = df.select(
        *group_cols,
        value_col,
        F.floor(F.signum(value_col) * F.log1p(magnitude) * _BINS_PER_LOG_UNIT).alias(
            "band"
        ),
    )
    target_ranks = {
        name: F.expr(f"(group_rows * {int(percent)} + 99) div 100")
        for name, percent in percentiles.items()
    }

    bins = materialize(
        _find_quantile_bins(binned_df, group_cols, list(target_ranks.values()))
    )
    candidates = materialize(
        join_lookup(binned_df, bins, [*group_cols, "band"])
        .groupBy(*group_cols, "band", "rows_below", "group_rows", value_col)
        .count()
    )
    ordered_groups = OrderedGroups(
        candidates.frame, [*group_cols, "band"], [value_col], candidates.rows
    )
    ranked_df = ordered_groups.add(
        candidates.frame, in_band=agg_cumulative(F.sum, "count")
    )
    cumulative_count = F.col("rows_below") + F.col("in_band")
    return ranked_df.groupBy(*group_cols).agg(
        *(
            F.min(F.when(cumulative_count >= rank, F.col(value_col))).alias(name)
            for name, rank in target_ranks.items()
        )
    )


def _find_quantile_bins(
    binned_df: DataFrame, group_cols: Sequence[str], target_ranks: Sequence[Column]
) -> DataFrame:
    window = Window.partitionBy(*group_cols)
    histogram_df = (
        binned_df.groupBy(*group_cols, "band")
        .count()
        .withColumn("reached", F.sum("count").over(window.orderBy("band")))
        .withColumns(
            {
                "group_rows": F.sum("count").over(window),
                "rows_below": F.col("reached") - F.col("count"),
            }
        )
    )
    has_target_rank = reduce(
        or_,
        (
            rank.between(F.col("rows_below") + 1, F.col("reached"))
            for rank in target_ranks
        ),
    )
    return histogram_df.where(has_target_rank).select(
        *group_cols, "band", "rows_below", "group_rows"
    )
