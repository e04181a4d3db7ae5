"""Performance tuning settings, configured through the Spark conf.

They control how work is partitioned and do not affect results, apart from floating-point rounding in sums of doubles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


class MissingSettingError(RuntimeError):
    """Raised when a required Spark setting is unset and has no safe default."""


@dataclass(frozen=True)
class Setting:
    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured, uncompressed size of a broadcast table.
BROADCAST_BYTES = Setting("spark.smeltery.broadcastBytes", 64 * 2**20)

# Approximate input bytes per micro-batch when processing a backlog. Limits the work lost if a stream is stopped.
BATCH_BYTES = Setting("spark.smeltery.batchBytes", 512 * 2**30)

# Maximum number of files or messages per micro-batch, regardless of their size.
BATCH_FILES = Setting("spark.smeltery.batchFiles", 100_000)

# Number of JDBC connections that executors use to load a table into the serving database.
SERVING_CONNECTIONS = Setting("spark.smeltery.serving.connections", 8)

# Groups with at most this many rows are never split, regardless of skew.
MIN_SLICE_ROWS = Setting("spark.smeltery.minSliceRows", 1000)
