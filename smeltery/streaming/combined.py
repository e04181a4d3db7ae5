"""Run the watcher, queue and worker as a single job that loads each new file through silver to gold."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from smeltery.session import run_concurrently
from smeltery.sources.landing import Landing
from smeltery.streaming import queue, worker
from smeltery.streaming.runner import DEFAULT_POLLING, PollingConfig
from smeltery.streaming.watching import WatchedFolder
from smeltery.warehouse import Warehouse


def run_on_folder(
    warehouse: Warehouse,
    folder: WatchedFolder,
    polling: PollingConfig | None = DEFAULT_POLLING,
) -> worker.WorkerTotals:
    """Enqueue and load a folder's files until the time limit or a stop request. Return the cumulative totals."""
    producer = partial(queue.announce_folder, get_queue(warehouse), folder)
    return _run_producer_and_worker(
        warehouse, producer, polling, messages_per_batch=folder.files_per_batch
    )


def run_on_listing(
    warehouse: Warehouse,
    listing: DataFrame,
    landing: Landing,
    polling: PollingConfig | None = None,
) -> worker.WorkerTotals:
    """Enqueue and load a stream of newly listed files, reading their rows from `landing`."""
    producer = partial(queue.announce_listing, get_queue(warehouse), listing)
    return _run_producer_and_worker(
        warehouse, producer, polling, find_files=lambda paths: landing
    )


def get_queue(warehouse: Warehouse) -> queue.Queue:
    return queue.Queue(warehouse.spark, f"{warehouse.root}/_queue")


def _run_producer_and_worker(
    warehouse: Warehouse,
    producer: Callable[..., None],
    polling: PollingConfig | None,
    **options: object,
) -> worker.WorkerTotals:
    """Run the producer and worker until either exits for any reason, then drain the queue."""
    consumer = partial(
        worker.work,
        warehouse,
        get_queue(warehouse).stream(),
        refresh_gold=True,
        **options,
    )
    if polling is None:
        producer(polling=None)
        return consumer()
    stop_event = polling.stop or threading.Event()

    def run_and_signal_stop(task: Callable[..., object]) -> None:
        try:
            task(polling=replace(polling, stop=stop_event))
        finally:
            stop_event.set()

    run_concurrently(
        warehouse.spark,
        [partial(run_and_signal_stop, task) for task in (producer, consumer)],
    )
    return consumer()
