"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table cuts lineage and outlives any executor. Unlike a checkpoint it is also columnar, and
its size is known by the time the next step is planned.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from smeltery.settings import MissingSettingError
from smeltery.storage import parquet
from smeltery.storage.files import ManagedFolder
from smeltery.storage.sizes import SizedFrame, size_metrics

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


@dataclass(frozen=True)
class Materialized(SizedFrame):
    """A materialized intermediate table and the metrics observed while writing it."""

    folder: ManagedFolder
    metrics: dict[str, Any]

    def discard(self) -> None:
        self.folder.remove()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise MissingSettingError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="smeltery-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Allocate a unique shared directory path. It is deleted when the enclosing `scratch_scope`, if any, exits."""
    folder = ManagedFolder(spark, get_scratch_root(spark), f"smeltery-{label}")
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context, invalidating DataFrames that read them."""
    folders: list[ManagedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(frame: DataFrame, *metrics: Column) -> Materialized:
    """Write a DataFrame once to shared scratch storage and return it as a plain table scan."""
    spark = frame.sparkSession
    folder = scratch_folder(spark, "step")
    observed_metrics = parquet.write(
        frame, folder.path, [*size_metrics(frame), *metrics]
    )
    materialized_df = parquet.read(spark, folder.path, frame.schema)
    return Materialized(
        materialized_df,
        observed_metrics["rows"],
        observed_metrics["bytes"],
        folder,
        observed_metrics,
    )
