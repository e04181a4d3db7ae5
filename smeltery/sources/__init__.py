"""External data sources: landed Parquet files, CSV extracts, bulk-load files and queue messages."""
