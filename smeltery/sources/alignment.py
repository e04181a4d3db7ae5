"""Align source schemas to the eight typed transaction columns and report any resulting data loss."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    StringType,
    StructType,
    TimestampNTZType,
)

from smeltery.functions.dates import parse_timestamp
from smeltery.functions.values import nan_to_null, present
from smeltery.schema import (
    COLUMNS,
    LINEAGE_COLUMNS,
    SOURCE_NO,
    TIME,
    TRANSACTION_SCHEMA,
)

# These types are cast to string before conversion to the target type.
_READ_AS_TEXT = (StringType, BinaryType, BooleanType, DateType, TimestampNTZType)


def aligned_column(source_schema: StructType, name: str) -> Column:
    """Cast a source column to its transaction schema type, returning null if it is missing or the cast fails."""
    target_type = TRANSACTION_SCHEMA[name].dataType
    if name not in source_schema.fieldNames():
        return F.lit(None).cast(target_type)
    column = F.col(name)
    if isinstance(source_schema[name].dataType, _READ_AS_TEXT):
        column = column.cast("string")
        if name == TIME:
            return parse_timestamp(column)
    if source_schema[name].dataType != target_type:
        column = column.try_cast(target_type)
    return nan_to_null(column) if name == "amount" else column


def align_schema(
    source_df: DataFrame, extra_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Align the eight transaction columns by name and drop all others except `extra_columns`."""
    source_schema = source_df.schema
    return source_df.select(
        *(aligned_column(source_schema, name).alias(name) for name in COLUMNS),
        *extra_columns,
    )


def union_aligned(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Align and union the sources, keeping lineage columns and adding each source's name and index."""
    aligned_dfs = (
        align_schema(
            df,
            [
                *LINEAGE_COLUMNS,
                F.lit(name).alias("source_table"),
                F.lit(index).alias(SOURCE_NO),
            ],
        )
        for index, (name, df) in enumerate(sources.items())
    )
    return reduce(DataFrame.unionByName, aligned_dfs)


def build_drift_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Report schema drift per source and column, including the number of values that alignment would lose."""
    return reduce(
        DataFrame.unionByName,
        (_measure_source_drift(name, df) for name, df in sources.items()),
    )


def _measure_source_drift(source_name: str, source_df: DataFrame) -> DataFrame:
    source_schema = source_df.schema

    def build_column_stats(name: str) -> Column:
        is_not_null = F.col(name).isNotNull()
        if name not in source_schema.fieldNames():
            status = "missing"
            is_not_null = F.lit(False)
            is_lost = F.lit(False)
        elif name not in COLUMNS:
            status, is_lost = "extra", is_not_null
        else:
            status = (
                "same"
                if source_schema[name].dataType == TRANSACTION_SCHEMA[name].dataType
                else "converted"
            )
            is_lost = is_not_null & aligned_column(source_schema, name).isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(status).alias("status"),
            F.count_if(is_not_null).alias("filled_rows"),
            F.count_if(is_lost).alias("lost_rows"),
        )

    names = [
        name
        for name in dict.fromkeys([*COLUMNS, *source_schema.fieldNames()])
        if name not in LINEAGE_COLUMNS
    ]
    stats_df = source_df.agg(F.array(*map(build_column_stats, names)).alias("columns"))
    return stats_df.select(
        F.lit(source_name).alias("source_table"), F.inline("columns")
    )


def build_timestamp_parse_report(source_df: DataFrame) -> DataFrame:
    """Report each source row's raw timestamp string, parsed value and status: 'ok', 'missing' or 'unreadable'."""
    status = F.when(F.col("parsed_at").isNotNull(), "ok").when(
        present(F.trim("raw_text")), "unreadable"
    )
    return (
        source_df.select(*LINEAGE_COLUMNS, F.col(TIME).alias("raw_text"))
        .distinct()
        .withColumn("parsed_at", parse_timestamp("raw_text"))
        .withColumn("status", status.otherwise("missing"))
    )
