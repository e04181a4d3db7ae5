"""Publish and validate messages on the queue that decouples file discovery from loading.

The queue is an append-only folder of messages. Each consumer tracks its offset in its streaming checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.session import run_concurrently
from smeltery.sources import messages
from smeltery.sources.folder import arrival_number
from smeltery.sources.landing import is_source_file
from smeltery.storage.files import escape_glob, make_folder
from smeltery.storage.scratch import materialize
from smeltery.streaming.runner import PollingConfig, stream_to_warehouse, run_query
from smeltery.streaming.watching import WatchedFolder
from smeltery.warehouse import WarehouseTransaction, Warehouse

ACCEPTED_MESSAGES = "accepted_messages"
REJECTED_MESSAGES = "rejected_messages"

_ACCEPTED_SCHEMA = "message_id bigint, outcome string, file_path string, file_id bigint"
_REJECTED_SCHEMA = "message_id bigint, outcome string, file_path string, payload string"


@dataclass(frozen=True)
class Queue:
    spark: SparkSession
    root: str

    @property
    def folder(self) -> str:
        return f"{self.root}/messages"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/announcer"

    def read(self) -> DataFrame:
        """Return all messages published so far."""
        make_folder(self.spark, self.folder)
        return self.spark.read.schema(messages.MESSAGE_SCHEMA).parquet(
            escape_glob(self.folder)
        )

    def stream(self) -> DataFrame:
        # Create the file sink's metadata log directory up front so consumers only see committed messages.
        make_folder(self.spark, f"{self.folder}/_spark_metadata")
        return self.spark.readStream.schema(messages.MESSAGE_SCHEMA).parquet(
            escape_glob(self.folder)
        )

    def send(
        self, files: DataFrame, message_id: Column, polling: PollingConfig | None = None
    ) -> None:
        """Publish one message per row of the `files` stream, with exactly-once semantics."""
        writer = (
            messages.build_announcements(files, message_id)
            .writeStream.format("parquet")
            .option("path", self.folder)
        )
        run_query(self.spark, writer, self.checkpoint, polling)


def announce_folder(
    queue: Queue, folder: WatchedFolder, polling: PollingConfig | None
) -> None:
    """Enqueue files as they arrive in a folder, ordered by arrival time."""
    queue.send(folder.files(queue.spark, queue.checkpoint), arrival_number(), polling)


def announce_listing(
    queue: Queue, listing: DataFrame, polling: PollingConfig | None = None
) -> None:
    """Enqueue the source files from a stream of newly listed files, ordered by arrival sequence (`file_id`)."""
    queue.send(listing.where(is_source_file()), F.col("file_id"), polling)


def validate(
    warehouse: Warehouse,
    stream: DataFrame,
    files: DataFrame,
    polling: PollingConfig | None = None,
) -> None:
    """Accept messages that reference a listed file, and route the rest to a dead-letter table with the reason."""

    def route_messages(change: WarehouseTransaction, batch: DataFrame, _: int) -> None:
        validated_df = materialize(
            messages.validate_messages(messages.parse(batch), files)
        ).frame
        is_accepted = F.col("outcome") == messages.ACCEPTED
        accepted_df = validated_df.where(is_accepted).select(
            "message_id", "outcome", "file_path", "file_id"
        )
        rejected_df = validated_df.where(~is_accepted).select(
            "message_id", "outcome", "file_path", "payload"
        )
        run_concurrently(
            change.spark,
            [
                lambda: change.append(ACCEPTED_MESSAGES, accepted_df),
                lambda: change.append(REJECTED_MESSAGES, rejected_df),
            ],
        )

    stream_to_warehouse(warehouse, "validate", stream, route_messages, polling)
    with warehouse.change() as change:
        change.create_if_missing(ACCEPTED_MESSAGES, _ACCEPTED_SCHEMA)
        change.create_if_missing(REJECTED_MESSAGES, _REJECTED_SCHEMA)
