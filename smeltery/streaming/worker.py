"""Queue consumer that merges queued files into silver and records a result for each message."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import null_to_zero
from smeltery.layers import gold, history, ledger, silver
from smeltery.operators.joins import join_lookup
from smeltery.operators.running import OrderedGroups, agg_following, overall
from smeltery.schema import TIME
from smeltery.session import run_concurrently
from smeltery.sources import messages
from smeltery.sources.folder import run_on_files
from smeltery.sources.landing import Landing, TableLanding
from smeltery.storage.scratch import Materialized, materialize
from smeltery.storage.sizes import SizedFrame
from smeltery.streaming.ingest import complete_tables
from smeltery.streaming.runner import PollingConfig, run_in_order
from smeltery.warehouse import WarehouseTransaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

MESSAGE_RESULTS = "message_results"

_RESULT_SCHEMA = """message_id bigint, file_path string, file_id bigint, error_kind string, error_text string,
    rows_loaded bigint, rows_upserted bigint, status string, batch_seconds double, finished_at timestamp"""
_TOTALS_KEY = "worker.totals"
_MAX_LONG = 2**63 - 1

# Error text for each kind of invalid message. Unreadable files report their own error in the `problem` column.
_ERROR_MESSAGES = {
    "bad_json": "the message is not one JSON object",
    "unknown_type": f"the message's type is not '{messages.FILE_TYPE}'",
    "no_path": "the message names no path",
    "missing_file": "there is no file at the announced path",
}

FileFinder = Callable[[DataFrame], Landing]


@dataclass(frozen=True)
class WorkerTotals:
    processed: int
    errors: int


@dataclass(frozen=True)
class _StagedBatch:
    """Validated messages and their files' rows, tagged with each file's `first` and `last` message ID."""

    checked: Materialized
    rows: SizedFrame
    files: DataFrame


def work(
    warehouse: Warehouse,
    stream: DataFrame,
    find_files: FileFinder | None = None,
    polling: PollingConfig | None = None,
    refresh_gold: bool = False,
    messages_per_batch: int | None = None,
) -> WorkerTotals:
    """Merge each queued file into silver in message order, and write one result per message.

    A backlog is committed in bounded ranges of `message_id`. `find_files` resolves a DataFrame of paths to files
    and rows; by default the files are read directly. An invalid message or unreadable file produces an error result
    with its cause and does not stop the worker. Returns the cumulative totals across all runs.
    """

    def process_batch(change: WarehouseTransaction, batch: SizedFrame, _: int) -> None:
        start_time = time.monotonic()
        paths = messages.distinct_announced_paths(batch.frame)
        stage = partial(_stage_batch, batch.frame)
        staged = (
            stage(find_files(paths))
            if find_files
            else run_on_files(paths, stage, hearsay=True)
        )
        validated = staged.checked
        valid_messages = validated.bounding(validated.frame.where("error_kind IS NULL"))
        success_df = _count_per_message(
            valid_messages, _merge_announced(change, staged, refresh_gold)
        )
        results = success_df.unionByName(
            validated.frame.where("error_kind IS NOT NULL"), allowMissingColumns=True
        )
        audit_columns = {
            "status": F.when(F.isnull("error_kind"), "success").otherwise("error"),
            "batch_seconds": F.lit(time.monotonic() - start_time),
            "finished_at": F.current_timestamp(),
        }
        change.append(MESSAGE_RESULTS, results.withColumns(audit_columns))
        previous = _read_totals(change)
        errors = validated.metrics["errors"]
        change.notes[_TOTALS_KEY] = [
            previous.processed + validated.rows - errors,
            previous.errors + errors,
        ]

    batching_columns = {
        "position": F.col("message_id"),
        "size_bytes": messages.announced_size(),
    }
    parsed = messages.parse(stream).withColumns(batching_columns).drop("payload")
    run_in_order(
        warehouse, "worker", parsed, process_batch, polling, messages_per_batch
    )
    complete_tables(warehouse, refresh_gold)
    with warehouse.change() as change:
        change.create_if_missing(MESSAGE_RESULTS, _RESULT_SCHEMA)
    totals = _read_totals(change)
    log.info(
        "worker stopped: %d messages processed, %d errors",
        totals.processed,
        totals.errors,
    )
    return totals


def _read_totals(snapshot: Snapshot) -> WorkerTotals:
    return WorkerTotals(*snapshot.notes.get(_TOTALS_KEY, [0, 0]))


def _stage_batch(parsed: DataFrame, landing: Landing) -> _StagedBatch:
    """Validate the messages and read each file once, even if several messages reference it."""
    outcome = F.col("outcome")
    error_text_exprs = (
        F.when(outcome == kind, text) for kind, text in _ERROR_MESSAGES.items()
    )
    validated = messages.validate_messages(parsed, landing.files).select(
        "message_id",
        "file_path",
        "file_id",
        F.when(outcome != messages.ACCEPTED, outcome)
        .when(F.isnotnull("problem"), "unreadable")
        .alias("error_kind"),
        F.coalesce("problem", *error_text_exprs).alias("error_text"),
    )
    validated = materialize(validated, F.count("error_kind").alias("errors"))
    id_bounds = F.min("message_id").alias("first"), F.max("message_id").alias("last")
    files_to_load = validated.bounding(
        validated.frame.where("error_kind IS NULL").groupBy("file_id").agg(*id_bounds)
    )
    return _StagedBatch(
        validated, materialize(landing.rows_of(files_to_load)), landing.files
    )


def _merge_announced(
    change: WarehouseTransaction, staged: _StagedBatch, refresh_gold: bool
) -> SizedFrame:
    """Merge the staged files and count the keys loaded (`offered`) and upserted (`written`) at each `first` message.

    Reprocessing a file can only rewrite its keys with a null timestamp, and only until some file supplies a timestamp
    for them. Counts are grouped by the ID of the message that does so, `open_until`. Rows with a timestamp are
    therefore ordered by their file's first message, and rows without one by its last.
    """
    silver.create_if_missing(change)
    rows = staged.rows.frame
    row_count = staged.rows.rows
    existing_df = materialize(
        silver.read_existing_versions(
            change, rows, row_count, gold.GROUPING_COLUMNS if refresh_gold else ()
        )
    ).frame
    first_timestamped_id = overall(F.min, F.when(F.isnotnull(TIME), F.col("first")))
    classified_df = history.Offers(
        rows.drop("row_no"), ["first", "file_id"], row_count
    ).judge(existing_df, dated_by=first_timestamped_id)

    is_upserted = F.col("inserted") | F.col("updated")
    cutoff_id = F.when(
        is_upserted & F.isnull(TIME), F.coalesce("dated_by", F.lit(_MAX_LONG))
    )
    merge_counts = classified_df.groupBy(
        "file_id", "first", cutoff_id.alias("open_until")
    ).agg(F.count("*").alias("offered"), F.count_if(is_upserted).alias("written"))
    arrival_order = F.when(F.isnull(TIME), F.col("last")).otherwise(F.col("first"))
    tasks = [
        partial(materialize, merge_counts),
        partial(
            gold.merge_and_refresh if refresh_gold else silver.merge,
            change,
            rows,
            row_count,
            arrival_order,
            held=existing_df,
        ),
        partial(
            ledger.record,
            change,
            TableLanding(staged.files, rows),
            ledger.not_yet_loaded(change, staged.files),
        ),
    ]
    return run_concurrently(change.spark, tasks)[0]


def _count_per_message(
    valid_messages: SizedFrame, merge_counts: SizedFrame
) -> DataFrame:
    """Add `rows_loaded` and `rows_upserted`. A requeued file upserts only the keys that still have a null timestamp."""
    null_timestamp_counts = merge_counts.frame.where("open_until IS NOT NULL")
    cutoff_events = null_timestamp_counts.selectExpr(
        "file_id", "open_until AS message_id", "offered AS closed"
    )
    events = valid_messages.frame.unionByName(cutoff_events, allowMissingColumns=True)
    by_file = OrderedGroups(
        events, ["file_id"], ["message_id"], valid_messages.rows + merge_counts.rows
    )
    per_message = by_file.add(events, open_keys=agg_following(F.sum, "closed")).where(
        "closed IS NULL"
    )

    sum_exprs = (F.sum(name).alias(name) for name in ("offered", "written"))
    per_file = merge_counts.bounding(
        merge_counts.frame.groupBy("file_id", "first").agg(*sum_exprs)
    )
    upsert_count = F.when(
        F.col("message_id") == F.col("first"), F.col("written")
    ).otherwise(F.col("open_keys"))
    return join_lookup(per_message, per_file, ["file_id"], "left").select(
        *valid_messages.frame.columns,
        null_to_zero("offered").alias("rows_loaded"),
        null_to_zero(upsert_count).alias("rows_upserted"),
    )
