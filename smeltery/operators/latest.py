"""Latest-wins deduplication, which decides which version of a transaction is stored in silver.

When files are merged sequentially, an incoming version replaces the existing one if the existing timestamp is null
or strictly earlier. This is equivalent to selecting, in a single pass, the first version in this order:

1. the latest timestamp, nulls last;
2. the file that arrived first, or the one that arrived last among versions with a null timestamp;
3. the first row of that file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.values import as_column, present, with_clean_amount
from smeltery.schema import KEY, SOURCE_NO, TIME

_MAX_LONG = 2**63 - 1


def filter_keyed_rows(df: DataFrame) -> DataFrame:
    """Return the rows eligible for silver: those with a business key, with NaN amounts replaced by null."""
    return with_clean_amount(df.where(present(KEY)))


def latest_first_sort_key(timestamp: Column | str) -> Column:
    """Return an ascending numeric sort key that orders timestamps latest first, nulls last."""
    return F.coalesce(F.bitwise_not(F.unix_micros(timestamp)), F.lit(_MAX_LONG))


def version_sort_keys(
    timestamp: Column | str = TIME,
    arrival: Column | str = "file_id",
    row_number: Column | str = "row_no",
) -> list[Column]:
    """Return three ascending numeric sort keys that put the winning version first."""
    timestamp = as_column(timestamp)
    return [
        latest_first_sort_key(timestamp).alias("staleness"),
        F.when(timestamp.isNull(), F.bitwise_not(arrival))
        .otherwise(as_column(arrival))
        .alias("turn"),
        as_column(row_number).alias("position"),
    ]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the window group limit both before and after the shuffle, so a hot key shuffles one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def get_latest_versions(
    df: DataFrame, arrival: Column | str = "file_id", group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the full row of each transaction's latest version, per group if `group_cols` is given."""
    tiebreakers = [SOURCE_NO] if SOURCE_NO in df.columns else []
    return first_per_key(
        filter_keyed_rows(df),
        [KEY, *group_cols],
        [*version_sort_keys(arrival=arrival), *tiebreakers],
    ).drop(SOURCE_NO)


def get_latest_by_sequence(df: DataFrame, sequence_cols: Sequence[str]) -> DataFrame:
    """Return each transaction's latest version, treating rows as arriving one at a time in `sequence_cols` order."""
    null_timestamp_order = [
        F.when(F.isnull(TIME), F.col(name)).desc() for name in sequence_cols
    ]
    return first_per_key(
        filter_keyed_rows(df),
        [KEY],
        [F.desc_nulls_last(TIME), *null_timestamp_order, *sequence_cols],
    )


def supersedes(incoming: Column | str, held: Column | str) -> Column:
    """Return whether a version timestamped `incoming` replaces the existing one timestamped `held`. Never null."""
    held = as_column(held)
    return F.coalesce(as_column(incoming) > held, held.isNull())
