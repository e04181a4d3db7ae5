"""Silver layer: the latest version of each transaction, with its source file and row number."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from smeltery.functions.values import with_clean_amount
from smeltery.operators.latest import (
    first_per_key,
    filter_keyed_rows,
    get_latest_versions,
    version_sort_keys,
    supersedes,
)
from smeltery.schema import COLUMNS, RAW_TRANSACTION_SCHEMA, KEY, LINEAGE_COLUMNS, TIME
from smeltery.sources.tables import Tables
from smeltery.storage.sizes import SizedFrame
from smeltery.warehouse import WarehouseTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

SILVER = "silver"

# Initial state of silver when it was not loaded from landing files. A rollback cannot otherwise restore those rows.
BASELINE = "silver_baseline"

# Bucket by key so merges never shuffle silver; sort by time so a single day can be read without a full scan.
_LAYOUT = {"key": [KEY], "bucketed": True, "order": [TIME]}

_VALUE_COLUMNS = [name for name in COLUMNS if name != KEY]
_MIN_FILE_ID = -(2**63)
_ADOPTED_IN_KEY = "silver.adopted_in"


@dataclass(frozen=True)
class MergeCounts:
    """The number of distinct transactions in a batch, and how many were inserted or updated."""

    loaded: int
    inserted: int
    updated: int

    @property
    def upserted(self) -> int:
        return self.inserted + self.updated


def read(tables: Warehouse | Snapshot) -> DataFrame:
    """Read the eight transaction columns from silver."""
    return with_clean_amount(tables.read(SILVER).select(*COLUMNS))


def replace(
    change: WarehouseTransaction, deduplicated_df: DataFrame, size: int | None = None
) -> int:
    """Overwrite silver with deduplicated rows. `size` is the approximate row count, if known."""
    rows_written = _rewrite(change, deduplicated_df, size)
    change.drop(BASELINE)
    if "file_id" not in deduplicated_df.columns:
        change.keep_as(SILVER, BASELINE)
    return rows_written


def _rewrite(
    change: WarehouseTransaction, deduplicated_df: DataFrame, size: int | None
) -> int:
    return change.replace(
        SILVER,
        _add_missing_columns(deduplicated_df).select(*RAW_TRANSACTION_SCHEMA.names),
        size=size,
        **_LAYOUT,
    )


def create_if_missing(change: WarehouseTransaction) -> None:
    change.create_if_missing(SILVER, RAW_TRANSACTION_SCHEMA, **_LAYOUT)


def adopt(warehouse: Warehouse, path: str) -> None:
    """Initialize silver from an existing Parquet table with unique keys, without copying or modifying it."""
    with warehouse.change() as change:
        change.adopt(SILVER, path, RAW_TRANSACTION_SCHEMA, **_LAYOUT)
        change.keep_as(SILVER, BASELINE)
        change.notes[_ADOPTED_IN_KEY] = change.version


def lineage(snapshot: Snapshot) -> list[str]:
    """Return an id for each silver folder. Snapshots with the same first id differ only in their later folders."""
    return [
        f"{snapshot.root} {snapshot.notes.get(_ADOPTED_IN_KEY)} {folder}"
        for folder in snapshot.folders(SILVER)
    ]


def create_working_copy(tables: Tables) -> Warehouse:
    """Create a temporary warehouse with silver initialized from the stored transactions."""
    warehouse = Warehouse.temporary(tables.spark)
    adopt(warehouse, tables.path("stored_transactions"))
    return warehouse


def _add_missing_columns(df: DataFrame) -> DataFrame:
    missing_fields = [
        field for field in RAW_TRANSACTION_SCHEMA if field.name not in df.columns
    ]
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )


def compare_versions(
    held: DataFrame,
    incoming: DataFrame,
    how: str,
    arrival: Column | str = "file_id",
    any_order: bool = False,
) -> DataFrame:
    """Join each key's latest incoming version (`new`) to its existing one (`old`) and add an `accepted` flag.

    `how` is 'left' for incoming keys only or 'full' for all keys. Existing rows (`held`) are treated as arriving
    first. With `any_order`, those with lineage are ranked by it instead, so batches can arrive out of order.
    """

    def pack_as_struct(df: DataFrame, alias: str) -> DataFrame:
        return with_clean_amount(_add_missing_columns(df)).select(
            KEY, F.struct(*_VALUE_COLUMNS, *LINEAGE_COLUMNS).alias(alias)
        )

    def build_sort_key(side: str) -> Column:
        return F.struct(
            *version_sort_keys(f"{side}.{TIME}", f"{side}.file_id", f"{side}.row_no")
        )

    supersedes_existing = supersedes(f"new.{TIME}", f"old.{TIME}")
    if any_order:
        supersedes_existing = F.when(
            F.isnull("old.file_id"), supersedes_existing
        ).otherwise(build_sort_key("new") < build_sort_key("old"))
    joined_df = pack_as_struct(get_latest_versions(incoming, arrival), "new").join(
        pack_as_struct(held, "old"), KEY, how
    )
    return joined_df.select(
        KEY, "old", "new", (F.isnotnull("new") & supersedes_existing).alias("accepted")
    )


def _select_winning_versions(comparison_df: DataFrame) -> DataFrame:
    winning_version = F.when(F.col("accepted"), F.col("new")).otherwise(F.col("old"))
    return comparison_df.select(KEY, winning_version.alias("standing")).select(
        KEY, "standing.*"
    )


def preview_merge(
    held: DataFrame, incoming: DataFrame, with_origin: bool = False
) -> DataFrame:
    """Return the result of a merge without writing anything. Existing rows have no lineage in the result.

    Existing rows (`held`) are ranked as if they came from the earliest file. This query shape lets Spark
    prune the columns the caller does not use before the shuffle.
    """
    existing_df = with_clean_amount(held).withColumn("file_id", F.lit(_MIN_FILE_ID))
    versions_df = existing_df.unionByName(
        filter_keyed_rows(incoming), allowMissingColumns=True
    )
    lineage_columns = (
        [F.nullif("file_id", F.lit(_MIN_FILE_ID)).alias("file_id"), "row_no"]
        if with_origin
        else []
    )
    return first_per_key(versions_df, [KEY], version_sort_keys()).select(
        *COLUMNS, *lineage_columns
    )


def read_existing_versions(
    snapshot: Snapshot,
    incoming: DataFrame,
    size: int,
    image_columns: Sequence[str] = (),
) -> DataFrame:
    """Read the key, timestamp, lineage and `image_columns` of the rows that the `size` incoming rows may replace."""
    return snapshot.lookup(SILVER, incoming, size).select(
        KEY, TIME, *LINEAGE_COLUMNS, *image_columns
    )


def merge(
    change: WarehouseTransaction,
    incoming: DataFrame,
    size: int | None = None,
    arrival: Column | str = "file_id",
    any_order: bool = False,
    held: DataFrame | None = None,
) -> MergeCounts:
    """Merge incoming rows into silver, creating the table if needed. `size` is the incoming row count, if known.

    A batch that is large relative to silver triggers a full rewrite; otherwise only changed rows are written.
    Callers that already have the result of `read_existing_versions` can pass it as `held`.
    """
    size = incoming.count() if size is None else size
    if not change.has(SILVER):
        rows_written = replace(change, get_latest_versions(incoming, arrival), size)
        return _log_merge_counts(
            MergeCounts(loaded=rows_written, inserted=rows_written, updated=0)
        )
    observation = Observation()
    needs_rewrite = change.due_for_rewrite(SILVER, size)
    # With uncompacted upserts, silver is read as a union, so a single-pass join would shuffle the whole table.
    if needs_rewrite and len(change.folders(SILVER)) == 1:
        comparison_df = compare_versions(
            change.read(SILVER), incoming, "full", arrival, any_order
        )
        _rewrite(
            change,
            _select_winning_versions(_observe_merge_counts(comparison_df, observation)),
            change.row_bound(SILVER) + size,
        )
    else:
        held = read_existing_versions(change, incoming, size) if held is None else held
        comparison_df = _observe_merge_counts(
            compare_versions(held, incoming, "left", arrival, any_order), observation
        )
        change.upsert(
            SILVER, comparison_df.where("accepted").select(KEY, "new.*"), [KEY], size
        )
        if change.due_for_rewrite(SILVER) and needs_rewrite:
            change.compact(SILVER)
    return _log_merge_counts(MergeCounts(**observation.get))


def merge_with_images(
    change: WarehouseTransaction,
    incoming: DataFrame,
    size: int,
    held: DataFrame,
    arrival: Column | str = "file_id",
    any_order: bool = False,
) -> tuple[MergeCounts, DataFrame]:
    """Merge `size` incoming rows, given the result of `read_existing_versions` as `held`.

    Also returns the upserted rows, each with its before-image as `old`, limited to the columns present in `held`.
    """
    observation = Observation()
    comparison_df = _observe_merge_counts(
        compare_versions(held, incoming, "left", arrival, any_order), observation
    )
    images_df = change.upsert(
        SILVER, comparison_df.where("accepted").select(KEY, "new.*", "old"), [KEY], size
    )
    return _log_merge_counts(MergeCounts(**observation.get)), images_df


def merge_with_row_status(
    change: WarehouseTransaction, batch: SizedFrame
) -> SizedFrame:
    """Merge a batch without rewriting silver. Returns each key's status: 'inserted', 'updated' or 'ignored'."""
    start_time = time.monotonic()
    existing_df = read_existing_versions(change, batch.frame, batch.rows)
    counts, images_df = merge_with_images(change, batch.frame, batch.rows, existing_df)
    elapsed_seconds = time.monotonic() - start_time
    log.info(
        "batch merged in %.2f s: %d rows loaded, %d upserted",
        elapsed_seconds,
        counts.loaded,
        counts.upserted,
    )
    upserted_df = images_df.select(
        KEY,
        F.when(F.isnull("old"), "inserted").otherwise("updated").alias("batch_action"),
    )
    batch_keys_df = filter_keyed_rows(batch.frame).select(KEY).distinct()
    return batch.bounding(
        batch_keys_df.join(upserted_df, KEY, "left").fillna("ignored", ["batch_action"])
    )


def _observe_merge_counts(
    comparison_df: DataFrame, observation: Observation
) -> DataFrame:
    return comparison_df.observe(
        observation,
        F.count("new").alias("loaded"),
        F.count_if(F.isnull("old")).alias("inserted"),
        F.count_if(F.col("accepted") & F.isnotnull("old")).alias("updated"),
    )


def _log_merge_counts(counts: MergeCounts) -> MergeCounts:
    log.info(
        "silver: %d rows loaded, %d inserted, %d updated",
        counts.loaded,
        counts.inserted,
        counts.updated,
    )
    return counts


def build_change_feed(held: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a merge's net changes: an 'insert', or an 'update_before' and an 'update_after', per changed key."""

    def build_value_struct(side: str) -> Column:
        return F.struct(*(F.col(f"{side}.{name}") for name in _VALUE_COLUMNS))

    def build_change_record(change_type: str, side: str) -> Column:
        return F.struct(
            F.lit(change_type).alias("change_type"),
            build_value_struct(side).alias("image"),
        )

    is_insert = F.isnull("old")
    change_records = F.when(
        is_insert, F.array(build_change_record("insert", "new"))
    ).otherwise(
        F.array(
            build_change_record("update_before", "old"),
            build_change_record("update_after", "new"),
        )
    )
    accepted_df = compare_versions(held, incoming, "left").where("accepted")
    changed_df = accepted_df.where(
        is_insert | (build_value_struct("old") != build_value_struct("new"))
    )
    return changed_df.select(KEY, F.inline(change_records)).select(
        "change_type", KEY, "image.*"
    )
