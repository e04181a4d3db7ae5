"""Joins between a large, possibly skewed table and a lookup table that has one row per key."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smeltery.operators.skew import detect_hot_keys, key_hash, slice_count
from smeltery.session import choose_task_count
from smeltery.settings import BROADCAST_BYTES
from smeltery.storage.scratch import materialize
from smeltery.storage.sizes import FIELD_BYTES, ROW_BYTES, SizedFrame, measure

_SALT = "_salt"
_CACHED_BYTES_PER_TASK = 256 * 2**20


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping one copy of the join key columns."""
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    null_keys: bool = True,
) -> DataFrame:
    """Use a broadcast join if the lookup table's measured size allows it, otherwise a salted shuffle join.

    The join is null-safe, matching the grouping that produced the lookup table. If the lookup table has no null
    keys, pass `null_keys=False` for a faster join.
    """
    lookup = measure(lookup)
    join_fn = join_null_safe if null_keys else _join_unsalted
    if lookup.fits_broadcast():
        return join_fn(rows, F.broadcast(lookup.frame), on, how)
    salter = _KeySalter(rows, on)
    return join_fn(
        salter.spread(rows), salter.copy(lookup.frame), salter.keys, how
    ).drop(_SALT)


def _join_unsalted(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    joined = rows.join(lookup, list(on), how)
    return joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))


class _KeySalter:
    """Salts hot keys to spread their rows across tasks, and replicates their lookup rows for each salt value."""

    def __init__(
        self, rows: DataFrame, on: Sequence[str], row_count: int | None = None
    ) -> None:
        self._hot = detect_hot_keys(rows, on, row_count)
        self._ways = F.when(self._hot.matches(), slice_count(rows)).otherwise(1)
        self.keys = [*on, _SALT] if self._hot else list(on)

    def spread(self, rows: DataFrame) -> DataFrame:
        # The input partition ID separates even identical rows and, unlike a random salt, is stable across retries.
        return (
            rows.withColumn(_SALT, F.spark_partition_id() % self._ways)
            if self._hot
            else rows
        )

    def copy(self, lookup: DataFrame) -> DataFrame:
        return (
            lookup.withColumn(_SALT, F.explode(F.sequence(F.lit(0), self._ways - 1)))
            if self._hot
            else lookup
        )


class PartitionedRows:
    """Rows pre-partitioned by a salted, non-null join key, so each join shuffles only the lookup table."""

    def __init__(self, rows: SizedFrame, on: Sequence[str]) -> None:
        self._salt = _KeySalter(rows.frame, on, rows.rows)
        num_partitions = choose_task_count(
            rows.frame.sparkSession, rows.bytes / _CACHED_BYTES_PER_TASK
        )
        self.frame = self._salt.spread(rows.frame).repartition(
            num_partitions, *self._salt.keys
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        return self.frame.join(
            self._salt.copy(lookup).hint("shuffle_hash"), self._salt.keys, how
        ).drop(_SALT)


@contextmanager
def partitioned_for_joins(
    rows: SizedFrame, on: Sequence[str]
) -> Iterator[PartitionedRows]:
    """Partition and cache a materialized table for iterative joins. Lost partitions are recomputed from the table."""
    partitioned = PartitionedRows(rows, on)
    partitioned.frame.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield partitioned
    finally:
        partitioned.frame.unpersist()


def can_prefilter(spark: SparkSession, key_count: int) -> bool:
    """Return whether `key_count` key hashes fit within the broadcast size limit."""
    return key_count * (ROW_BYTES + FIELD_BYTES) <= BROADCAST_BYTES.of(spark)


def prefilter_by_key_hash(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str], at_most: int
) -> DataFrame:
    """Prefilter `rows` without a shuffle before a join with `keys_df`, which has up to `at_most` rows.

    Only fixed-width hashes of the join keys are broadcast. If even those are too large, `rows` is returned unfiltered.
    """
    if not can_prefilter(rows.sparkSession, at_most):
        return rows
    hashes = keys_df.select(key_hash(on).alias("_wanted"))
    return rows.join(F.broadcast(hashes), key_hash(on) == F.col("_wanted"), "left_semi")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    aggs_by_group: Mapping[tuple[str, ...], Mapping[str, Column]],
) -> DataFrame:
    """Add aggregate columns computed over each row's key, or over subgroups of that key.

    `aggs_by_group` maps extra grouping columns (`()` for none) to named aggregates, which may reference earlier ones.
    Non-skewed keys use window functions that share one shuffle. Hot keys are aggregated first and joined back, so
    no single task holds all rows of a hot key.
    """
    hot_keys = detect_hot_keys(rows, [key])
    regular_df = rows.where(~hot_keys.matches()).repartition(key)
    for subgroup_cols, aggregates in aggs_by_group.items():
        window = Window.partitionBy(key, *subgroup_cols)
        regular_df = regular_df.withColumns(
            {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
        )
    if not hot_keys:
        return regular_df
    hot_df = rows.where(hot_keys.matches())
    for subgroup_cols, aggregates in aggs_by_group.items():
        grouped = hot_df.groupBy(key, *subgroup_cols).agg(
            *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
        )
        hot_df = join_lookup(hot_df, materialize(grouped), [key, *subgroup_cols])
    return regular_df.unionByName(hot_df)
