"""Build, parse and validate queue messages. Each message is a JSON object announcing one landed file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import join_lookup
from smeltery.operators.latest import first_per_key

# Schema of a queue table. Messages are ordered by `message_id`.
MESSAGE_SCHEMA = "message_id bigint, payload string"
ANNOUNCEMENT_SCHEMA = "type string, path string, timestamp double, size bigint"
FILE_TYPE = "file"

ACCEPTED = "accepted"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_announcements(files_df: DataFrame, message_id: Column) -> DataFrame:
    """Build one message per file from `file_path` and `size_bytes`, with the send time in epoch seconds."""
    body = F.struct(
        F.lit(FILE_TYPE).alias("type"),
        F.col("file_path").alias("path"),
        F.current_timestamp().cast("double").alias("timestamp"),
        F.col("size_bytes").alias("size"),
    )
    return files_df.select(
        message_id.alias("message_id"), F.to_json(body).alias("payload")
    )


def read_announcements(messages_df: DataFrame) -> DataFrame:
    """Deserialize messages produced by `build_announcements` into columns."""
    return messages_df.select(
        F.from_json("payload", ANNOUNCEMENT_SCHEMA).alias("body")
    ).selectExpr(
        "body.path AS file_path",
        "body.type AS message_type",
        "body.size AS size_bytes",
        "body.timestamp AS announced_at",
    )


def parse(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into `file_path`, or set `fault` to 'bad_json', 'unknown_type' or 'no_path'."""
    # Spark ignores content after the first JSON value, so wrap the payload in an array with a trailing sentinel.
    # The array has two elements and ends in the sentinel only if the payload is exactly one value.
    # The sentinel is the payload's own hash, so a payload cannot forge it.
    sentinel = F.md5("payload")
    wrapped_json = F.concat(
        F.lit("["), "payload", F.lit(',{"type":"'), sentinel, F.lit('"}]')
    )
    values = F.from_json(
        wrapped_json, "array<struct<type: string, path: variant>>", _STRICT_JSON_OPTIONS
    )
    body = F.get("_values", 0)
    trailer = F.get("_values", 1)

    is_single_object = (
        (F.array_size("_values") == 2)
        & body.isNotNull()
        & (trailer["type"] == sentinel)
    )
    # Parsing `path` as a string takes the last duplicate key but loses the JSON type; a variant preserves the type.
    path = F.from_json("payload", "path string")["path"]
    is_string_path = (F.schema_of_variant(body["path"]) == "STRING") & (
        body["path"].cast("string") == path
    )
    error_code = (
        F.when(~is_single_object.eqNullSafe(True), "bad_json")
        .when(~body["type"].eqNullSafe(FILE_TYPE), "unknown_type")
        .when(~is_string_path.eqNullSafe(True), "no_path")
    )
    return (
        messages_df.withColumn("_values", values)
        .withColumn("fault", error_code)
        .withColumn("file_path", F.when(F.isnull("fault"), body["path"].cast("string")))
        .drop("_values")
    )


def announced_size() -> Column:
    """Extract the file size from the payload, if present. It may be stale, so it is only used for batch sizing."""
    return F.get_json_object("payload", "$.size").try_cast("long")


def distinct_announced_paths(parsed_df: DataFrame) -> DataFrame:
    # Drop null paths by count after aggregating, since a pushed-down null filter would parse each message again.
    return (
        parsed_df.groupBy("file_path")
        .agg(F.count("file_path").alias("times"))
        .where("times > 0")
        .drop("times")
    )


def validate_messages(parsed_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Validate messages against the file listing, setting `outcome` to the parse error, 'missing_file' or 'accepted'.

    Accepted messages include the file's `file_id` and, if the file is unreadable, its `problem`.
    """
    lookup_df = first_per_key(
        files_df.select("file_path", "file_id", "problem"), ["file_path"], ["file_id"]
    )
    outcome = F.coalesce(
        "fault", F.when(F.isnull("file_id"), "missing_file").otherwise(ACCEPTED)
    )
    return (
        join_lookup(parsed_df, lookup_df, ["file_path"], "left")
        .withColumn("outcome", outcome)
        .drop("fault")
    )
