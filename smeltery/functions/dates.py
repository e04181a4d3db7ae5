"""UTC date arithmetic and parsing of source timestamp formats."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.functions.values import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE = r"(?!0000)[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_slot(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def utc_midnight(day: date | int) -> Column:
    """Return the timestamp at the start of a UTC day, given as a date or as days since the Unix epoch."""
    epoch_day = day if isinstance(day, int) else (day - date(1970, 1, 1)).days
    return F.timestamp_seconds(F.lit(epoch_day * SECONDS_PER_DAY))


def in_date_range(
    timestamp: Column | str, start: date | int, end: date | int
) -> Column:
    """Return a predicate for the UTC date range [`start`, `end`) that can be pushed down to Parquet scans."""
    timestamp = as_column(timestamp)
    return (timestamp >= utc_midnight(start)) & (timestamp < utc_midnight(end))


def parse_timestamp(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd` or `yyyy/MM/dd` with an optional time, fractional seconds and UTC offset.

    Invalid input returns null. The time defaults to midnight and the offset to UTC. The regexes validate the
    format and the cast validates the values. A cast alone would accept far more, such as '2024' or '10:30'.
    """
    text = F.trim(text)
    suffix = (
        F.when(text.rlike(rf"\A{_DATE}{_TIME}\z"), "Z")
        .when(text.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), "")
        .when(text.rlike(rf"\A{_DATE}\z"), " 00:00:00Z")
    )
    return F.concat(F.replace(text, F.lit("/"), F.lit("-")), suffix).try_cast(
        "timestamp"
    )
