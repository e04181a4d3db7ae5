"""Missing-value handling, validity checks and strict numeric parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN)\z"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def present(text: Column | str) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as a value. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column | str) -> Column:
    return F.nanvl(number, F.lit(None))


def null_to_zero(number: Column | str) -> Column:
    return F.coalesce(number, F.lit(0))


def with_clean_amount(df: DataFrame) -> DataFrame:
    """Replace NaN amounts with null so that NaN does not propagate into sums."""
    return df.withColumn("amount", nan_to_null("amount"))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid. Unlike a cast, this rejects ' 12' and '12.0'."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with an optional exponent, or 'NaN', as a double, returning null if invalid.

    Unlike a cast, this rejects 'inf' and '1d'.
    """
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
