"""Batch jobs exposed as named queries over a directory of input tables.

Each query runs in an isolated warehouse in shared scratch space and returns what it wrote.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.dates import utc_midnight
from smeltery.layers import gold, reports, silver
from smeltery.plans import incremental
from smeltery.session import create_literal_df
from smeltery.sources.tables import Tables
from smeltery.storage.scratch import materialize
from smeltery.warehouse import Warehouse


def incremental_load_resume(
    spark: SparkSession, tables_dir: str, first_run_on: date = date(2024, 10, 1)
) -> DataFrame:
    """Run three incremental loads (early files, remaining files, no new files) and return metrics for each."""
    tables = Tables(spark, tables_dir)
    root = silver.create_working_copy(tables).root
    landing = tables.current_landing()
    initial_landing = replace(
        landing,
        files=landing.files.where(F.col("modified_at") < utc_midnight(first_run_on)),
    )
    run_metrics = []
    for run_no, landing_snapshot in enumerate(
        [initial_landing, landing, landing], start=1
    ):
        warehouse = Warehouse(spark, root)
        counts = incremental.load_new_files(warehouse, landing_snapshot)
        totals = reports.control_totals(silver.read(warehouse)).first()
        run_metrics.append((run_no, counts.files_loaded, counts.rows_read, *totals))
    schema = "run_no int, files_loaded bigint, rows_read bigint, silver_rows bigint, silver_amount double"
    return create_literal_df(spark, run_metrics, schema)


def stray_file_rollback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver from all delivered rows, roll back the non-dataset files and return the repairs made."""
    warehouse = Warehouse.temporary(spark)
    landing = Tables(spark, tables_dir).current_landing()
    with warehouse.change() as txn:
        silver.merge(txn, landing.rows)
    return incremental.withdraw_stray_files(warehouse, landing)
