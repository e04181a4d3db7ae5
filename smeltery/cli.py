"""Command-line interface with one subcommand per job. Run `python -m smeltery --help` to list them."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from smeltery import catalog
from smeltery.layers import bronze, gold, history, reports, silver
from smeltery.plans import batch, incremental, serving
from smeltery.session import build_session
from smeltery.settings import MissingSettingError
from smeltery.sources import csv_extracts, folder, tsv
from smeltery.sources.landing import is_dataset_file
from smeltery.storage.database import UnsupportedValuesError
from smeltery.storage.embedded import named_database
from smeltery.storage.scratch import scratch_scope
from smeltery.streaming import combined, ingest, queue, worker
from smeltery.streaming.runner import DEFAULT_POLLING, PollingConfig
from smeltery.streaming.watching import WatchedFolder
from smeltery.warehouse import (
    ConcurrentModificationError,
    TableNotFoundError,
    Warehouse,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

# A command returns False if it completed but a check failed.
Command = Callable[[SparkSession, Namespace], bool | None]


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ASSIGNMENT_OPTIONS = {
    "type": _parse_assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_FLAG_OPTIONS = {"action": "store_true"}

_ARGUMENTS = {
    "source": {"help": "folder of landed files, searched at any depth"},
    "warehouse": {"help": "folder of the bronze, silver and gold tables"},
    "queue": {"help": "folder of the message queue"},
    "target": {"help": "folder to create"},
    "tables": {"help": "folder of input tables"},
    "table": {"help": "name of a table in the warehouse"},
    "file_id": {
        "type": int,
        "help": "arrival number of a file, as in the table loaded_files",
    },
    "statement": {"help": "Spark SQL on the warehouse's tables"},
    "name": {
        "choices": catalog.QUERIES,
        "metavar": "name",
        "help": "one of the names that `list` prints",
    },
    "analysis": {
        "choices": catalog.ANALYSES,
        "metavar": "analysis",
        "help": "one of: %(choices)s",
    },
    "--pattern": {
        "default": folder.DEFAULT_PATTERN,
        "help": "file names to take (default: %(default)s)",
    },
    "--dataset-only": {
        **_FLAG_OPTIONS,
        "help": "pass over files that are not named like part_0001.parquet",
    },
    "--gold": {**_FLAG_OPTIONS, "help": "keep the gold tables up to date as well"},
    "--samples": {
        **_FLAG_OPTIONS,
        "help": "show the first rows of the daily, channel and share tables",
    },
    "--strict": {**_FLAG_OPTIONS, "help": "exit with status 1 if a check fails"},
    "--full-profile": {**_FLAG_OPTIONS, "help": "count exactly instead of estimating"},
    "--backlog": {
        **_FLAG_OPTIONS,
        "help": "also take the files that were there before the first start",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take no more files than this at a time",
    },
    "--time-limit": {
        "type": float,
        "default": DEFAULT_POLLING.time_limit,
        "help": "seconds after which to stop, 0 for never (default: %(default)s)",
    },
    "--poll-interval": {
        "type": float,
        "default": DEFAULT_POLLING.interval_seconds,
        "help": "seconds between looks for new input (default: %(default)s)",
    },
    "--once": {**_FLAG_OPTIONS, "help": "process the input that is there, then stop"},
    "--full": {
        **_FLAG_OPTIONS,
        "help": "replace the served silver instead of sending its changes",
    },
    "--to": {"help": "serve from this folder instead of the database"},
    "--retention-hours": {
        "type": float,
        "default": 24.0,
        "help": "time left to readers (default: %(default)s)",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to show (default: %(default)s)",
    },
    "--output": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--set": {**_ASSIGNMENT_OPTIONS, "help": "value of a :NAME marker"},
}

_LANDING_ARGS = ("source", "warehouse", "--pattern", "--dataset-only")
_WATCH_ARGS = ("--pattern", "--backlog")
_POLLING_ARGS = ("--time-limit", "--poll-interval", "--once")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a subcommand with the given `_ARGUMENTS` keys. The handler's docstring becomes its help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_command("run", *_LANDING_ARGS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Rebuild bronze, silver and gold from the landed files."""
    _print_counts(_run_on_landed_files(spark, args, batch.run_medallion))


@_command("bronze", "warehouse")
def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Create an empty bronze staging table, replacing any existing one."""
    with Warehouse(spark, args.warehouse).change() as change:
        bronze.create(change)


@_command("stage", *_LANDING_ARGS)
def _stage(spark: SparkSession, args: Namespace) -> None:
    """Load each landed file into bronze as a cleaned batch."""
    _print_counts(
        {bronze.BRONZE: _run_on_landed_files(spark, args, batch.stage_bronze)}
    )


@_command("silver", *_LANDING_ARGS)
def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from the landed files."""
    _print_counts(_run_on_landed_files(spark, args, batch.rebuild_silver))


@_command("gold", "warehouse")
def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the six gold tables from silver."""
    _print_counts(batch.rebuild_gold(Warehouse(spark, args.warehouse)))


@_command("standalone", *_LANDING_ARGS, "--samples")
def _standalone(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and the compact reports from all landed files, and print a summary."""
    _print_counts(
        _run_on_landed_files(
            spark, args, batch.run_standalone_on_files, show_samples=args.samples
        )
    )


@_command("csv", "source", "warehouse")
def _csv(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver and gold from CSV extracts with header rows."""
    _print_counts(
        batch.run_csv(
            Warehouse(spark, args.warehouse),
            csv_extracts.read_lines(spark, args.source),
        )
    )


@_command("load", *_LANDING_ARGS, "--gold")
def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge the landed files that have not been loaded yet into silver."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_counts(
        asdict(
            incremental.load_listed_files(
                warehouse, _list_source_files(spark, args), args.gold
            )
        )
    )


@_command("withdraw-strays", "source", "warehouse")
def _roll_back_non_dataset_files(spark: SparkSession, args: Namespace) -> None:
    """Roll back the changes that non-dataset files made to silver."""
    rollback_job = partial(
        incremental.withdraw_stray_files, Warehouse(spark, args.warehouse)
    )
    _print_counts(
        dict(
            folder.run_on_folder(spark, args.source, rollback_job)
            .groupBy("action")
            .count()
            .collect()
        )
    )


@_command("audit", *_LANDING_ARGS)
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Load all readable files into bronze and print file counts by status."""
    _print_counts(
        dict(
            _run_on_landed_files(spark, args, batch.audit_landing)
            .groupBy("status")
            .count()
            .collect()
        )
    )


@_command("check", "warehouse", "--strict")
def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run the data quality checks on silver and gold, and reconcile gold totals with silver."""
    warehouse = Warehouse(spark, args.warehouse)
    results = [batch.check_layers(warehouse), batch.check_control_totals(warehouse)]
    for result_df in results:
        result_df.show(truncate=False)
    return not args.strict or all(
        result_df.where("NOT passed").isEmpty() for result_df in results
    )


@_command("analyze", "warehouse", "--full-profile")
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Compute and store statistics for silver."""
    batch.analyze_silver(Warehouse(spark, args.warehouse), args.full_profile).show(
        truncate=False
    )


@_command("derive", "warehouse", "analysis")
def _derive(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis on silver and store it as a table of the same name."""
    with Warehouse(spark, args.warehouse).change() as change:
        row_count = change.replace(
            args.analysis, catalog.ANALYSES[args.analysis](silver.read(change))
        )
    _print_counts({args.analysis: row_count})


@_command(
    "watch",
    "source",
    "warehouse",
    *_WATCH_ARGS,
    *_POLLING_ARGS,
    "--files-per-batch",
    "--gold",
)
def _watch(spark: SparkSession, args: Namespace) -> None:
    """Merge files into silver as they land."""
    with _polling_context(args) as polling:
        ingest.watch(
            Warehouse(spark, args.warehouse),
            _build_watched_folder(args),
            polling,
            args.gold,
        )


@_command("announce", "source", "queue", *_WATCH_ARGS, *_POLLING_ARGS)
def _enqueue_files(spark: SparkSession, args: Namespace) -> None:
    """Send a queue message for every file that lands."""
    with _polling_context(args) as polling:
        queue.announce_folder(
            queue.Queue(spark, args.queue), _build_watched_folder(args), polling
        )


@_command("work", "queue", "warehouse", *_POLLING_ARGS, "--files-per-batch", "--gold")
def _consume_queue(spark: SparkSession, args: Namespace) -> None:
    """Merge the enqueued files into silver in queue order."""
    warehouse = Warehouse(spark, args.warehouse)
    messages = queue.Queue(spark, args.queue).stream()
    with _polling_context(args) as polling:
        options = {
            "polling": polling,
            "refresh_gold": args.gold,
            "messages_per_batch": args.files_per_batch,
        }
        _print_counts(asdict(worker.work(warehouse, messages, **options)))


@_command(
    "stream", "source", "warehouse", *_WATCH_ARGS, *_POLLING_ARGS, "--files-per-batch"
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run the queue producer and consumer in one job, updating silver and gold as files land."""
    with _polling_context(args) as polling:
        _print_counts(
            asdict(
                combined.run_on_folder(
                    Warehouse(spark, args.warehouse),
                    _build_watched_folder(args),
                    polling,
                )
            )
        )


@_command("publish", "warehouse", "--full", "--to")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Sync silver and gold to the database at spark.smeltery.serving.url, or to a folder."""
    target = Warehouse(spark, args.to) if args.to else named_database(spark)
    _print_counts(serving.publish(target, Warehouse(spark, args.warehouse), args.full))


@_command("export", "warehouse", "target")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write silver as tab-separated bulk-load files."""
    tsv.write_tsv(silver.read(Warehouse(spark, args.warehouse)), args.target)


@_command("tables", "warehouse")
def _tables(spark: SparkSession, args: Namespace) -> None:
    """Print the row count of every table and list unreferenced folders."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_counts(warehouse.row_counts())
    for path in warehouse.unused_folders():
        print(f"unused: {path}")


@_command("replaced", "warehouse", "--retention-hours")
def _list_expired_folders(spark: SparkSession, args: Namespace) -> None:
    """Print the byte size and path of replaced folders past retention. These are safe to delete while jobs run."""
    for path, size_bytes in (
        Warehouse(spark, args.warehouse)
        .replaced_folders(args.retention_hours * 3600)
        .items()
    ):
        print(f"{size_bytes}\t{path}")


@_command("history", *_LANDING_ARGS)
def _history(spark: SparkSession, args: Namespace) -> None:
    """Build and store silver's version history from the landed files, in arrival order."""
    _print_counts(
        {history.HISTORY: _run_on_landed_files(spark, args, batch.write_history)}
    )


@_command("as-of", "warehouse", "file_id", "--rows", "--output")
def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Query the history table for the state of silver after a given file was loaded."""
    _write_or_show(
        history.as_of(
            Warehouse(spark, args.warehouse).read(history.HISTORY), args.file_id
        ),
        args,
    )


@_command("show", "warehouse", "table", "--rows")
def _show(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a table."""
    warehouse = Warehouse(spark, args.warehouse)
    is_report = args.table in reports.names()
    df = (
        gold.preview(warehouse, args.table, args.rows)
        if is_report
        else warehouse.read(args.table)
    )
    df.show(args.rows, truncate=False)


@_command("sql", "warehouse", "statement", "--set", "--rows", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the warehouse's tables."""
    _write_or_show(
        Warehouse(spark, args.warehouse).sql(args.statement, dict(args.set)), args
    )


@_command("query", "name", "tables", "--rows", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(catalog.QUERIES[args.name](spark, args.tables), args)


def _list_source_files(spark: SparkSession, args: Namespace) -> DataFrame:
    files_df = folder.list_folder(spark, args.source, args.pattern)
    return files_df.where(is_dataset_file()) if args.dataset_only else files_df


def _run_on_landed_files(
    spark: SparkSession, args: Namespace, job: Callable[..., T], **options: object
) -> T:
    return folder.run_on_files(
        _list_source_files(spark, args),
        partial(job, Warehouse(spark, args.warehouse), **options),
    )


def _build_watched_folder(args: Namespace) -> WatchedFolder:
    return WatchedFolder(
        args.source, args.pattern, args.backlog, vars(args).get("files_per_batch")
    )


@contextmanager
def _polling_context(args: Namespace) -> Iterator[PollingConfig | None]:
    """Yield a polling config that stops after the current batch on SIGINT or SIGTERM, or None for `--once`."""
    if args.once:
        yield None
        return
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield PollingConfig(args.time_limit, args.poll_interval, stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _write_or_show(result_df: DataFrame, args: Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _print_counts(counts: Mapping[str, int]) -> None:
    for name, count in counts.items():
        print(f"{name:<32}{count:>16,}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="smeltery", description="Bronze, silver and gold tables of transactions."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument("--conf", **_ASSIGNMENT_OPTIONS, help="a Spark setting")
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(
            "\n".join(
                f"{name:<32}{catalog.get_query_description(name)}"
                for name in catalog.QUERIES
            )
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("smeltery").setLevel(args.log_level)
    spark = build_session(args.master, dict(args.conf))
    handler, _ = _COMMANDS[args.command]
    try:
        with scratch_scope():
            return 1 if handler(spark, args) is False else 0
    except (
        FileNotFoundError,
        MissingSettingError,
        TableNotFoundError,
        ConcurrentModificationError,
        serving.StaleGold,
        UnsupportedValuesError,
    ) as error:
        log.error("%s", error)
        return 1
