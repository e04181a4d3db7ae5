"""Source-agnostic access to landing zone files and their rows, the input to the ingestion jobs."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.values import null_to_zero
from smeltery.operators.joins import join_lookup
from smeltery.operators.running import OrderedGroups, row_number
from smeltery.storage.sizes import SizedFrame

log = logging.getLogger(__name__)

# Dataset file names: a part number with an optional a/b suffix for parts that were split in two.
DATASET_FILE_PATTERN = r"\Apart_[0-9]{4}a?b?\.parquet\z"
SOURCE_FILE_SUFFIX = ".parquet"

_PATHS_PER_LOG_LINE = 20


class Landing(ABC):
    """Base class for a landing zone's file listing and rows.

    `files` has `file_id`, `file_path`, `size_bytes`, `modified_at`, `readable` and, for unreadable files, `problem`.
    `rows` has the eight aligned transaction columns, `file_id` and `row_no`.
    """

    files: DataFrame
    rows: DataFrame

    @abstractmethod
    def rows_of(self, files: DataFrame | SizedFrame) -> DataFrame:
        """Return the rows of the given files, joined with the other columns of `files`."""

    @abstractmethod
    def row_counts(self) -> DataFrame:
        """Return `file_id` and `row_count` for each non-empty file."""

    def for_rereading(self, df: DataFrame) -> DataFrame:
        """Return the given landing rows in a form that is cheap to scan repeatedly."""
        return df

    def source_files(self) -> DataFrame:
        return self.files.where(is_source_file())

    def loadable_files(self) -> DataFrame:
        return self.source_files().where("readable")

    def count_source_files(self) -> int:
        """Count all source files, including unreadable ones, and log a warning if any are unreadable."""
        total, unreadable_count = (
            self.source_files()
            .agg(F.count("*"), F.count_if(~F.col("readable")))
            .first()
        )
        if unreadable_count:
            unreadable_df = (
                self.source_files()
                .where("NOT readable")
                .select("file_path")
                .sort("file_path")
            )
            paths = ", ".join(
                path for (path,) in unreadable_df.take(_PATHS_PER_LOG_LINE)
            )
            log.warning(
                "skipping %d unreadable of %d source files, starting with: %s",
                unreadable_count,
                total,
                paths,
            )
        return total


@dataclass(frozen=True)
class TableLanding(Landing):
    """A landing zone backed by a file listing and a single table containing the rows of all files."""

    files: DataFrame
    rows: DataFrame

    def rows_of(self, files: DataFrame | SizedFrame) -> DataFrame:
        return join_lookup(self.rows, files, ["file_id"], null_keys=False)

    def row_counts(self) -> DataFrame:
        return self.rows.groupBy("file_id").agg(F.count("*").alias("row_count"))


def file_name() -> Column:
    return F.substring_index("file_path", "/", -1)


def normalized_path() -> Column:
    """Normalize `file_path` so that `file:///a`, `file:/a` and `/a` compare equal."""
    return F.regexp_replace("file_path", r"^[A-Za-z][\w+.-]*:(//)?(?=/[^/])", "")


def is_source_file() -> Column:
    return F.col("file_path").endswith(SOURCE_FILE_SUFFIX)


def is_dataset_file() -> Column:
    return file_name().rlike(DATASET_FILE_PATTERN)


def with_load_order(
    files_df: DataFrame, partition_by: str, file_count: int | None = None
) -> DataFrame:
    """Add `load_order`, a 1-based row number ordered by path within each `partition_by` group."""
    return OrderedGroups(
        files_df, [partition_by], ["file_path", "file_id"], file_count
    ).add(files_df, load_order=row_number())


def classify_files(landing: Landing) -> DataFrame:
    """Classify files as 'dataset', 'stray' (other Parquet files) or 'ignored'. No files are moved or deleted."""
    selection = (
        F.when(is_dataset_file(), "dataset")
        .when(is_source_file(), "stray")
        .otherwise("ignored")
    )
    ranked_df = with_load_order(
        landing.files.select("file_id", "file_path", selection.alias("selection")),
        "selection",
    )
    return ranked_df.join(landing.row_counts(), "file_id", "left").select(
        "file_id",
        file_name().alias("file_name"),
        "selection",
        F.when(F.col("selection") == "dataset", F.col("load_order")).alias(
            "load_order"
        ),
        null_to_zero("row_count").alias("row_count"),
    )
