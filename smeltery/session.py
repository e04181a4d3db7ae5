"""SparkSession setup and utilities. These settings affect performance only, not results."""

from __future__ import annotations

import contextvars
import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this encoding has min/max statistics, enabling data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Multi-step jobs and streaming micro-batches reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def parallelism(spark: SparkSession) -> int:
    """Return the target task count for a shuffle: the larger of shuffle partitions and default parallelism."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def choose_task_count(spark: SparkSession, estimated_tasks: float) -> int:
    """Round up the estimated task count, with a minimum of one task per core."""
    return max(math.ceil(estimated_tasks), spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def broadcasts_up_to(spark: SparkSession, estimated_bytes: int) -> Iterator[None]:
    """Temporarily cap the auto-broadcast join threshold at `estimated_bytes`. A lower threshold is preserved."""
    original_value = spark.conf.get(_BROADCAST_THRESHOLD, None)
    number, unit = re.search(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(_BROADCAST_THRESHOLD).lower()
    ).groups()
    threshold_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    spark.conf.set(_BROADCAST_THRESHOLD, min(threshold_bytes, estimated_bytes))
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(_BROADCAST_THRESHOLD)
        else:
            spark.conf.set(_BROADCAST_THRESHOLD, original_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently in the caller's job group and wait for all of them."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals, such as run metrics, that evaluates without a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )
