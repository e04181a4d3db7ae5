"""Hot key detection for mitigating data skew.

The sample size scales with the cluster rather than the data. Sampling only affects how work is partitioned,
never which rows appear in a result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.session import parallelism
from smeltery.settings import MIN_SLICE_ROWS

# A slice is the target size limit for a single group: a quarter of an average task. Beyond `FINE_SLICES`,
# slices grow up to a full task, which limits the sample size on very large clusters.
SLICES_PER_TASK = 4
FINE_SLICES = 4096
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Sample:
    """A sample of at most 2 * SAMPLES_PER_SLICE rows per slice, where `per_slice` rows represent one input slice."""

    rows: DataFrame
    per_slice: int


def slice_count(df: DataFrame) -> int:
    num_tasks = parallelism(df.sparkSession)
    return max(min(SLICES_PER_TASK * num_tasks, FINE_SLICES), num_tasks)


def draw_sample(df: DataFrame, row_count: int | None = None) -> Sample | None:
    """Sample `df`, or return None if it is too small for any group to need splitting."""
    row_count = df.count() if row_count is None else row_count
    num_slices = slice_count(df)
    min_slice_rows = MIN_SLICE_ROWS.of(df.sparkSession)
    if row_count <= min_slice_rows:
        return None
    fraction = min(num_slices * SAMPLES_PER_SLICE / row_count, 1.0)
    sampled_df = df.sample(fraction, seed=1).limit(2 * num_slices * SAMPLES_PER_SLICE)
    return Sample(
        sampled_df,
        max(round(fraction * max(row_count / num_slices, min_slice_rows)), 2),
    )


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys whose row count exceeds the slice size. Falsy if there are none."""

    keys: Sequence[str]
    hashes: Sequence[int]

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a non-null predicate that is true for rows with a hot key."""
        return key_hash(self.keys).isin(list(self.hashes)) if self else F.lit(False)


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Detect hot keys by sampling, up to twice the slice count. Pass `row_count` to avoid an extra count."""
    sample = draw_sample(df.select(*keys), row_count)
    if sample is None:
        return HotKeys(keys, [])
    counts_df = sample.rows.groupBy(key_hash(keys).alias("hash")).count()
    return HotKeys(
        keys,
        sorted(
            row["hash"]
            for row in counts_df.where(F.col("count") > sample.per_slice).collect()
        ),
    )


def aggregate_duplicate_keys(
    df: DataFrame, key: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a chain of aggregations by `key` to duplicate keys. The result may also include some unique keys.

    Non-hot keys are shuffled once; that shuffle is used to drop unique keys and reused by every aggregation.
    Hot keys bypass it, so each step partially aggregates their rows before shuffling them.
    """
    hot_keys = detect_hot_keys(df, [key])
    group_size = F.count("*").over(Window.partitionBy(key))
    counted_df = (
        df.where(~hot_keys.matches())
        .repartition(key)
        .withColumn("_group_rows", group_size)
    )
    non_hot_df = aggregate_fn(counted_df.where("_group_rows > 1").drop("_group_rows"))
    return (
        non_hot_df.unionByName(aggregate_fn(df.where(hot_keys.matches())))
        if hot_keys
        else non_hot_df
    )
