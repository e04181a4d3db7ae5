"""Jobs that update silver in place: incremental loads of new files and rollback of files loaded by mistake."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.layers import gold, ledger, silver
from smeltery.operators.joins import join_lookup, prefilter_by_key_hash
from smeltery.operators.latest import get_latest_versions
from smeltery.schema import RAW_TRANSACTION_SCHEMA, KEY, TIME
from smeltery.sources.folder import run_on_files
from smeltery.sources.landing import Landing, is_dataset_file
from smeltery.storage.scratch import materialize
from smeltery.storage.sizes import measure
from smeltery.warehouse import REMOVED, Warehouse

log = logging.getLogger(__name__)


def load_new_files(
    warehouse: Warehouse, landing: Landing, refresh_gold: bool = False
) -> ledger.LoadCounts:
    """Merge the readable, non-empty source files that have not been loaded yet into silver.

    Silver and the load ledger are committed atomically, so an interrupted run is safe to retry.
    Unreadable files are not recorded and are retried on the next run.
    """
    with warehouse.change() as txn:
        pending = materialize(ledger.not_yet_loaded(txn, landing.loadable_files()))
        counts = ledger.record(txn, landing, pending.frame)
        if counts.files_loaded:
            merge = gold.merge_and_refresh if refresh_gold else silver.merge
            merge(
                txn,
                landing.rows_of(pending.bounding(pending.frame.select("file_id"))),
                counts.rows_read,
            )
    log.info("%d new files with %d rows loaded", counts.files_loaded, counts.rows_read)
    return counts


def load_listed_files(
    warehouse: Warehouse, listing_df: DataFrame, refresh_gold: bool = False
) -> ledger.LoadCounts:
    """Load new files from a directory listing, without opening previously loaded files."""
    new_files_df = ledger.not_yet_loaded(warehouse.current(), listing_df)
    return run_on_files(
        new_files_df, lambda landing: load_new_files(warehouse, landing, refresh_gold)
    )


def withdraw_stray_files(warehouse: Warehouse, landing: Landing) -> DataFrame:
    """Roll back silver rows that did not come from the landing zone's dataset files, and return the repairs made.

    Each affected row is restored from the remaining files or the silver baseline, and is deleted only if none
    of them contains its key. Rows without lineage predate the landing zone and are left unchanged.
    """
    dataset_files = measure(landing.files.where(is_dataset_file()).select("file_id"))
    with warehouse.change() as txn:
        lineage_df = (
            txn.read(silver.SILVER).select(KEY, "file_id").where("file_id IS NOT NULL")
        )
        affected = materialize(
            join_lookup(lineage_df, dataset_files, ["file_id"], "left_anti").toDF(
                KEY, "withdrawn_file_id"
            )
        )
        candidates_df = prefilter_by_key_hash(
            landing.rows_of(dataset_files), affected.frame, [KEY], affected.rows
        )
        if txn.has(silver.BASELINE):
            baseline_df = txn.lookup(silver.BASELINE, affected.frame, affected.rows)
            restored_df = silver.preview_merge(
                baseline_df, candidates_df, with_origin=True
            )
        else:
            restored_df = get_latest_versions(candidates_df)
        joined_df = affected.frame.join(
            restored_df.withColumn(REMOVED, F.lit(False)), KEY, "left"
        )
        repairs_df = materialize(joined_df.fillna(True, [REMOVED])).frame
        txn.upsert(
            silver.SILVER,
            repairs_df.select(*RAW_TRANSACTION_SCHEMA.names, REMOVED),
            [KEY],
            affected.rows,
        )
    log.info("silver: %d rows of stray files withdrawn", affected.rows)
    return repairs_df.selectExpr(
        KEY,
        "withdrawn_file_id",
        f"if({REMOVED}, 'delete', 'restore') AS action",
        "file_id AS restored_file_id",
        "row_no AS restored_row_no",
        f"{TIME} AS restored_timestamp",
        "amount AS restored_amount",
    )
