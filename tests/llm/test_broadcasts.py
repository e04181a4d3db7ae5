"""Tests that tables that are small on disk but large in memory are not collected for a broadcast join."""

import pytest

from smeltery.llm import execution
from smeltery.storage.scratch import materialize
from tests.comparing import physical_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("threshold", "rows", "broadcast"),
    [("10m", 300_000, False), ("10m", 10, True), ("-1", 10, False)],
)
def test_materialize_step_broadcasts_only_small_tables(
    spark, configure, monkeypatch, threshold, rows, broadcast
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    compressible_df = materialize(
        spark.range(rows).selectExpr("id", "repeat('a', 200) AS data")
    ).frame
    monkeypatch.setattr(execution, "materialize", physical_plan)
    plan = execution.materialize_step(
        compressible_df.join(compressible_df.withColumnRenamed("data", "other"), "id")
    )
    assert ("BroadcastExchange" in plan) == broadcast
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == threshold
