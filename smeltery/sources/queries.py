"""Named queries over the source tables in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.schema import COLUMNS, LINEAGE_COLUMNS
from smeltery.sources import alignment, landing, tsv
from smeltery.sources.tables import Tables
from smeltery.storage.scratch import scratch_folder


def bronze_union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the rows of all source schemas, aligned to the eight typed transaction columns."""
    return alignment.union_aligned(Tables(spark, tables_dir).deliveries()).select(
        "source_table", *LINEAGE_COLUMNS, *COLUMNS
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how each source schema differs from the target schema and how many values alignment loses."""
    return alignment.build_drift_report(Tables(spark, tables_dir).deliveries())


def timestamp_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse legacy timestamp strings as UTC timestamps and flag unparseable values."""
    return alignment.build_timestamp_parse_report(
        Tables(spark, tables_dir).as_delivered("legacy_transactions")
    )


def dataset_file_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which landed files belong to the dataset, with their load order and row counts."""
    return landing.classify_files(Tables(spark, tables_dir).landing())


def tsv_staging_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export raw transactions as TSV bulk-load files and read them back."""
    staging_dir = scratch_folder(spark, "tsv").path
    tsv.write_tsv(Tables(spark, tables_dir).raw(), staging_dir)
    return tsv.read_tsv(spark, staging_dir)
