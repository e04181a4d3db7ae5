"""Shared Spark configuration for the corpus operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(autouse=True)
def _small_batches(configure) -> None:
    """Use small Arrow batches so that groups and runs cross batch boundaries, as they do in large tables."""
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
            "spark.sql.shuffle.partitions": 4,
        }
    )
