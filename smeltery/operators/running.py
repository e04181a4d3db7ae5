"""Skew-tolerant running totals and row numbers over ordered groups.

A standard window sorts each group in a single task. This module range-partitions large groups into slices
of consecutive rows and evaluates the window on each slice independently. A broadcast join, with one row per
slice, then adds the carry-over from the other slices. Small groups form a single slice, so without large
groups this reduces to a standard window.

Slice boundaries are literals in the query plan, so a row's slice depends only on its values and is
deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from smeltery.operators.joins import join_null_safe
from smeltery.operators.skew import HotKeys, Sample, draw_sample, key_hash

Aggregate = Callable[[Column | str], Column]

# Splitting below the target slice size reduces the imbalance when several slices hash to the same task.
_BOUNDARIES_PER_SLICE = 4

_SLICE = "_slice"
_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Functions that merge two partial results of each supported aggregate; null means "no rows".
_COMBINERS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class WindowAggregate:
    """`F.sum`, `F.min` or `F.max` of a value over a window frame; null if the frame is empty.

    If the adjacent row alone determines the result, `neighbour` is the cheaper offset function (lag or lead) to use.
    """

    aggregate: Aggregate
    value: Column | str
    scope: Literal["before", "through", "after", "overall"]
    neighbour: Aggregate | None = None


def agg_preceding(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the rows before the current row."""
    return WindowAggregate(aggregate, value, "before")


def agg_cumulative(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the rows up to and including the current row."""
    return WindowAggregate(aggregate, value, "through")


def agg_following(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the rows after the current row."""
    return WindowAggregate(aggregate, value, "after")


def overall(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the entire group."""
    return WindowAggregate(aggregate, value, "overall")


def lag(value: Column | str) -> WindowAggregate:
    """Get the previous row's value. Values must be non-decreasing in the window order."""
    return WindowAggregate(F.max, value, "before", F.lag)


def lead(value: Column | str) -> WindowAggregate:
    """Get the next row's value. Values must be non-decreasing in the window order."""
    return WindowAggregate(F.min, value, "after", F.lead)


def row_number() -> WindowAggregate:
    """Compute the 1-based row number within the group, as a bigint."""
    return agg_cumulative(F.sum, F.lit(1))


class OrderedGroups:
    """A window partitioned by `group_cols` (a single group if empty) and sorted ascending by `order`.

    `reference_df` is sampled to choose slice boundaries. It should be cheap to read and distributed roughly like
    the data to be processed, such as its source before an aggregation. An unrepresentative reference affects load
    balancing, never correctness. Pass its `row_count` to avoid an extra count.
    """

    def __init__(
        self,
        reference_df: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> None:
        self._by = list(group_cols)
        self._order = list(order)
        sort_keys_df = reference_df.select(*group_cols, *order)
        sample = draw_sample(sort_keys_df, row_count)
        self._cut_type = ArrayType(sort_keys_df.schema)
        self._cuts, group_hashes = (
            _choose_slice_boundaries(sample, group_cols) if sample else ([], [])
        )
        self._large = HotKeys(self._by, sorted(set(group_hashes)))

    def shrink_large(
        self, df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pre-aggregate only the large groups with `aggregate_fn`, which must preserve the columns.

        Rows with equal sort keys always share a slice. This collapses large numbers of ties without a second
        shuffle of the other groups.
        """
        is_large = self._large.matches()
        return (
            df.where(~is_large).unionByName(aggregate_fn(df.where(is_large)))
            if self._large
            else df
        )

    def slice(self, df: DataFrame) -> DataFrame:
        """Assign a slice ID to each row. Multiple `add` calls on pre-sliced rows share one shuffle."""
        if not self._large:
            return df.withColumn(_SLICE, F.lit(0))
        sort_key = F.when(self._large.matches(), F.struct(*self._by, *self._order))
        sliced_df = df.withColumns({"_place": sort_key, _SLICE: F.lit(0)})
        # Binary search over the boundaries, with one projection per level so that it runs in generated code.
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots = ",".join(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = F.get(
                F.from_json(
                    F.lit(f"[{pivots}]"), self._cut_type, _JSON_TIMESTAMP_OPTIONS
                ),
                _SLICE,
            )
            sliced_df = sliced_df.withColumn(
                _SLICE,
                2 * F.col(_SLICE) + F.when(F.col("_place") >= pivot, 1).otherwise(0),
            )
        return sliced_df.drop("_place")

    def add(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add one column per named window aggregate."""
        sliced_df = df if _SLICE in df.columns else self.slice(df)
        partition_cols = [*self._by, _SLICE]
        result_df = sliced_df.withColumns(
            {
                name: _aggregate_within_slice(agg, partition_cols, self._order)
                for name, agg in aggregates.items()
            }
        )
        if self._large:
            # Safe to broadcast: at most one row per boundary plus one per large group, both bounded by the sample size.
            carry_df = F.broadcast(self._carried(sliced_df, aggregates))
            result_df = join_null_safe(
                result_df, carry_df, partition_cols, "left"
            ).withColumns(
                {
                    name: _combine_with_carry(name, agg)
                    for name, agg in aggregates.items()
                }
            )
        return result_df.select(*df.columns, *aggregates)

    def _carried(
        self, sliced_df: DataFrame, aggregates: dict[str, WindowAggregate]
    ) -> DataFrame:
        per_slice_df = (
            sliced_df.where(self._large.matches())
            .groupBy(*self._by, _SLICE)
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # Without a partition column, Spark would warn of an expensive window, though there is only one row per slice.
        partition_cols = self._by or [F.least(_SLICE, F.lit(0))]
        carry_cols = [
            agg.aggregate(name)
            .over(
                _window_spec(
                    partition_cols,
                    [_SLICE],
                    "before" if agg.scope == "through" else agg.scope,
                )
            )
            .alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ]
        return per_slice_df.select(*self._by, _SLICE, *carry_cols)


def _choose_slice_boundaries(
    sample: Sample, group_cols: Sequence[str]
) -> tuple[list[str], list[int]]:
    """Return the sorted slice boundaries of the large groups as JSON, along with their group hashes."""
    points = F.col("points")
    slice_size = sample.per_slice
    step = max(sample.per_slice // _BOUNDARIES_PER_SLICE, 1)

    def is_boundary(point: Column, index: Column) -> Column:
        """Match every `step`-th sampled row whose group extends at least a full slice before or after it."""
        offset_groups = (
            F.get(points, index + offset)["group"]
            for offset in (-slice_size, slice_size)
        )
        return (index % step == 0) & point["group"].isin(*offset_groups)

    sample_point = F.struct(
        F.struct(*sample.rows.columns).alias("place"),
        key_hash(group_cols).alias("group"),
    )
    boundaries, group_hashes = (
        sample.rows.agg(F.sort_array(F.collect_list(sample_point)).alias("points"))
        .select(F.filter(points, is_boundary).alias("cuts"))
        .select(
            F.transform(
                "cuts.place",
                lambda sort_key: F.to_json(sort_key, _JSON_TIMESTAMP_OPTIONS),
            ),
            "cuts.group",
        )
        .first()
    )
    return boundaries, group_hashes


def _aggregate_within_slice(
    agg: WindowAggregate, partition_cols: Sequence[str], order: Sequence[str]
) -> Column:
    if agg.neighbour:
        return agg.neighbour(agg.value).over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
    return agg.aggregate(agg.value).over(_window_spec(partition_cols, order, agg.scope))


def _window_spec(
    partition_cols: Sequence[Column | str], order: Sequence[str], scope: str
) -> WindowSpec:
    frame_end = {
        "before": -1,
        "after": -1,
        "through": Window.currentRow,
        "overall": Window.unboundedFollowing,
    }[scope]
    direction = F.desc if scope == "after" else F.asc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _combine_with_carry(name: str, agg: WindowAggregate) -> Column:
    combine = F.coalesce if agg.scope == "overall" else _COMBINERS[agg.aggregate]
    return combine(F.col(f"_carried_{name}"), F.col(name))
