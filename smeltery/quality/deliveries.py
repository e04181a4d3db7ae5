"""Data quality checks for late, duplicate, unannounced and missing deliveries."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    date_literal,
    in_date_range,
    utc_day,
)
from smeltery.functions.values import nan_to_null, null_to_zero, present
from smeltery.operators.joins import join_lookup, prefilter_by_key_hash
from smeltery.operators.quantiles import exact_quantiles
from smeltery.schema import COLUMNS, KEY, TIME
from smeltery.sources import messages
from smeltery.sources.landing import Landing, is_source_file
from smeltery.storage.scratch import materialize

_HEX_DIGITS_PER_WORD = 15


def compute_arrival_lag(
    landing: Landing, late_after_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count undated, future-dated and late rows per arrival day, and compute the exact median and p95 lag."""
    lags_df = landing.rows_of(landing.files.select("file_id", "modified_at")).select(
        utc_day("modified_at").alias("arrival_day"),
        (F.unix_micros("modified_at") - F.unix_micros(TIME)).alias("lag"),
    )
    lag = F.col("lag")
    counts_df = lags_df.groupBy("arrival_day").agg(
        F.count("*").alias("row_count"),
        F.count_if(lag.isNull()).alias("undated_rows"),
        F.count_if(lag < 0).alias("future_rows"),
        F.count_if(lag > late_after_seconds * MICROS_PER_SECOND).alias("late_rows"),
    )
    percentiles = {"median_lag_seconds": 50, "p95_lag_seconds": 95}
    quantiles_df = exact_quantiles(
        lags_df.where(lag >= 0), ["arrival_day"], "lag", percentiles
    )
    quantile_seconds_df = quantiles_df.withColumns(
        {name: F.col(name) / MICROS_PER_SECOND for name in percentiles}
    )
    return counts_df.join(quantile_seconds_df, "arrival_day", "left")


def find_resent_files(df: DataFrame) -> DataFrame:
    """Find files with the same set of distinct rows as an earlier file.

    Identical sets have the same min and max row hash, which one scan computes without shuffling the raw rows. Only
    files that match another on both are fully fingerprinted, by XORing the SHA-256 digests of their distinct rows.
    """
    # Adding zero normalizes -0.0 to 0.0; epoch microseconds preserve timestamp precision in JSON.
    normalized_df = df.withColumns(
        {"amount": nan_to_null("amount") + 0.0, TIME: F.unix_micros(TIME)}
    )
    contents_df = normalized_df.select("file_id", *COLUMNS)

    row_hash = F.xxhash64(*COLUMNS)
    hash_ranges = materialize(
        contents_df.groupBy("file_id").agg(
            F.min(row_hash).alias("low"), F.max(row_hash).alias("high")
        )
    )
    duplicate_ranges_df = (
        hash_ranges.frame.groupBy("low", "high").count().where("count > 1")
    )
    candidates_df = join_lookup(
        hash_ranges.frame,
        hash_ranges.bounding(duplicate_ranges_df),
        ["low", "high"],
        "left_semi",
    )

    word_cols = [f"word_{index}" for index in range(4)]
    fingerprints = materialize(
        join_lookup(
            contents_df, hash_ranges.bounding(candidates_df), ["file_id"], "left_semi"
        )
        .distinct()
        .withColumn("digest", F.sha2(F.to_json(F.struct(*COLUMNS)), 256))
        .groupBy("file_id")
        .agg(
            F.count("*").alias("distinct_rows"),
            *(
                F.bit_xor(_hash_word(index)).alias(name)
                for index, name in enumerate(word_cols)
            ),
        )
    )
    fingerprint_cols = ["distinct_rows", *word_cols]
    originals_df = fingerprints.frame.groupBy(*fingerprint_cols).agg(
        F.min("file_id").alias("original_file_id")
    )
    matched_df = join_lookup(
        fingerprints.frame, fingerprints.bounding(originals_df), fingerprint_cols
    )
    return matched_df.where("file_id > original_file_id").select(
        "file_id", "original_file_id", "distinct_rows"
    )


def _hash_word(index: int) -> Column:
    hex_digits = F.substring(
        "digest", index * _HEX_DIGITS_PER_WORD + 1, _HEX_DIGITS_PER_WORD
    )
    return F.conv(hex_digits, 16, 10).cast("long")


def find_unannounced_files(
    landing: Landing, queue_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    """Find source files with no queue notification and count their IDs missing from both silver and announced files."""
    announced_df = messages.distinct_announced_paths(
        messages.parse(queue_df)
    ).withColumn("announced", F.lit(True))
    files = materialize(
        landing.files.select("file_id", "file_path").join(
            announced_df, "file_path", "left"
        )
    )
    unannounced_df = files.frame.where(F.isnull("announced") & is_source_file())

    def read_file_rows(files_df: DataFrame) -> DataFrame:
        return landing.rows_of(files_df.select("file_id"))

    unannounced_keys = materialize(
        read_file_rows(unannounced_df).groupBy("file_id", KEY).count()
    )
    known_keys_df = (
        read_file_rows(files.frame.where("announced"))
        .select(KEY)
        .unionByName(silver_df.select(KEY))
    )
    matched_keys_df = (
        prefilter_by_key_hash(
            known_keys_df, unannounced_keys.frame, [KEY], unannounced_keys.rows
        )
        .distinct()
        .withColumn("covered", F.lit(True))
    )
    file_counts_df = (
        unannounced_keys.frame.join(matched_keys_df, KEY, "left")
        .groupBy("file_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count_if(present(KEY) & F.isnull("covered")).alias("missed_ids"),
        )
    )
    return unannounced_df.join(file_counts_df, "file_id", "left").select(
        "file_id",
        "file_path",
        *(null_to_zero(name).alias(name) for name in ("row_count", "missed_ids")),
    )


def find_channel_gaps(
    silver_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Find ranges of consecutive days with no transactions for each channel active in the period."""
    day_before = first_day - timedelta(days=1)
    day_after = last_day + timedelta(days=1)
    daily_counts_df = (
        silver_df.where(
            F.isnotnull("channel") & in_date_range(TIME, first_day, day_after)
        )
        .groupBy("channel", utc_day(TIME).alias("day"))
        .count()
    )
    # The collected list is bounded: each channel has at most one entry per day of the period.
    active_days = F.sort_array(
        F.concat(
            F.collect_list("day"),
            F.array(date_literal(day_before), date_literal(day_after)),
        )
    )
    return (
        daily_counts_df.groupBy("channel")
        .agg(active_days.alias("days"), F.sum("count").alias("channel_txn_count"))
        .select("*", F.posexplode("days").alias("place", "day"))
        .selectExpr(
            "channel",
            "day + 1 AS gap_start",
            "get(days, place + 1) - 1 AS gap_end",
            "datediff(get(days, place + 1), day) - 1 AS gap_days",
            "channel_txn_count",
        )
        .where("gap_days > 0")
    )
