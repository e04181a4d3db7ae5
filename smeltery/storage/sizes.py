"""DataFrame size measurement. The library requires a measured size before it broadcasts a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from smeltery.functions.values import null_to_zero
from smeltery.settings import BROADCAST_BYTES

ROW_BYTES = 16
FIELD_BYTES = 8


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and uncompressed size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def fits_broadcast(self) -> bool:
        return self.bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it fits within the broadcast threshold."""
        return F.broadcast(self.frame) if self.fits_broadcast() else self.frame

    def bounding(self, df: DataFrame) -> SizedFrame:
        """Reuse these size bounds for a DataFrame that is no larger, such as a filtered or renamed version."""
        return SizedFrame(df, self.rows, self.bytes)


def size_metrics(df: DataFrame, columns: Sequence[str] | None = None) -> list[Column]:
    """Build the `rows` and `bytes` aggregate expressions for a DataFrame, optionally restricted to `columns`."""
    fields = [
        (F.col(field.name), field.dataType)
        for field in df.schema
        if columns is None or field.name in columns
    ]
    fixed_size, variable_sizes = ROW_BYTES, []
    while fields:
        column, dtype = fields.pop()
        fixed_size += FIELD_BYTES
        if isinstance(dtype, StructType):
            fields += [(column[field.name], field.dataType) for field in dtype]
        elif isinstance(dtype, (StringType, BinaryType)):
            variable_sizes.append(null_to_zero(F.octet_length(column)))
        elif isinstance(dtype, ArrayType) and isinstance(
            dtype.elementType, NumericType
        ):
            variable_sizes.append(
                null_to_zero(F.array_size(column)).cast("long") * FIELD_BYTES
            )
        elif isinstance(dtype, (ArrayType, MapType)):
            raise TypeError(
                f"cannot bound the size of a column of type {dtype.simpleString()}"
            )
    return [
        F.count("*").alias("rows"),
        null_to_zero(F.sum(sum(variable_sizes, F.lit(fixed_size)))).alias("bytes"),
    ]


def measure(df: DataFrame | SizedFrame) -> SizedFrame:
    """Measure a DataFrame's size in one aggregation. Use `materialize` instead if it is expensive to recompute."""
    if isinstance(df, SizedFrame):
        return df
    size = df.agg(*size_metrics(df)).first()
    return SizedFrame(df, size["rows"], size["bytes"])
