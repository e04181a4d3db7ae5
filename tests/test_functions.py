"""Tests for timestamp and number parsing, and for UTC date arithmetic."""

import math
from datetime import date

from pyspark.sql import functions as F

from smeltery.functions import dates, values
from tests.comparing import assert_same_rows
from tests.making import frame, utc


def assert_maps(spark, column_fn, input_type, expected):
    input_df = frame(spark, [(value,) for value in expected], f"value {input_type}")
    assert_same_rows(
        input_df.select("value", column_fn(F.col("value"))),
        expected.items(),
        ordered=True,
    )


def test_parse_timestamp_accepts_supported_formats(spark):
    expected = {
        "2024-02-29": utc("2024-02-29"),
        "  2024/03/10 02:30:00 ": utc("2024-03-10 02:30"),
        "2024-07-01T10:00:00.000001": utc("2024-07-01 10:00:00.000001"),
        "2024-07-01 10:00:00.5Z": utc("2024-07-01 10:00:00.5"),
        "2024-01-01 01:00:00+05:30": utc("2023-12-31 19:30"),
        "2024/12/31T23:00:00-08:00": utc("2025-01-01 07:00"),
    }
    assert_maps(spark, dates.parse_timestamp, "string", expected)


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    out_of_range = [
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
    ]
    unsupported_formats = [
        None,
        "",
        "2024",
        "10:30:00",
        "2024-1-1",
        "2024-01/01",
        "2024-01-01Z",
        "2024-01-01\n",
        "now",
    ]
    invalid_suffixes = [
        f"2024-01-01 10:00:00{suffix}"
        for suffix in (".", ".1234567", " Z", "+0200", "+02:60", "+25:00")
    ]
    assert_maps(
        spark,
        dates.parse_timestamp,
        "string",
        dict.fromkeys([*out_of_range, *unsupported_formats, *invalid_suffixes]),
    )


def test_truncation_uses_utc_before_and_after_epoch(spark):
    before = utc("1969-12-31 23:59:59.999999")
    after = utc("2024-03-01 00:10")
    assert_maps(
        spark,
        dates.utc_day,
        "timestamp",
        {before: date(1969, 12, 31), after: date(2024, 3, 1), None: None},
    )
    assert_maps(
        spark,
        dates.utc_month,
        "timestamp",
        {before: date(1969, 12, 1), after: date(2024, 3, 1)},
    )
    assert_maps(
        spark,
        dates.utc_hour,
        "timestamp",
        {before: utc("1969-12-31 23:00"), after: utc("2024-03-01")},
    )


def test_parse_integer_is_strict(spark):
    rejected = dict.fromkeys(["", " 1", "12.0", "1e3", "9223372036854775808", "١"])
    assert_maps(
        spark,
        values.parse_integer,
        "string",
        {"007": 7, "+1": 1, "-9223372036854775808": -(2**63), **rejected},
    )


def test_parse_decimal_is_strict(spark):
    rejected = dict.fromkeys(["", ".", "1d", "0x10", "inf", "nan", "1,5", "1 "])
    accepted = {"-.5": -0.5, "2.": 2.0, "1E2": 100.0, "NaN": math.nan}
    assert_maps(spark, values.parse_decimal, "string", accepted | rejected)


def test_whitespace_counts_as_present(spark):
    assert_maps(
        spark, values.present, "string", {None: False, "": False, " ": True, "0": True}
    )
