"""The results of the batch jobs restated in DuckDB's SQL, over the input tables as views. Tests compare the two."""

from smeltery.layers import sql as layers
from smeltery.sources.sql import (
    ALIGNED_ROWS,
    CLEAN_RAW,
    CLEAN_STORED,
    COLUMNS,
    IS_DATASET_FILE,
    IS_LOADABLE_FILE,
)

REBUILT_SILVER = f"""
SELECT {COLUMNS} FROM ({ALIGNED_ROWS}) JOIN landing_files USING (file_id)
WHERE {IS_LOADABLE_FILE} AND transaction_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY transaction_timestamp DESC NULLS LAST, CASE WHEN transaction_timestamp IS NULL THEN file_path END DESC,
             file_path, row_no, source_table DESC) = 1
"""

GOLD_FROM_LANDED_FILES = (
    f"WITH stored_transactions AS ({REBUILT_SILVER}) {layers.GOLD_OVERVIEW}"
)

WRITTEN_ROW_COUNTS = f"""
WITH delivered AS ({ALIGNED_ROWS}), stored_transactions AS ({REBUILT_SILVER}),
sources AS (FROM landing_files WHERE ends_with(file_path, '.parquet'))
SELECT 'bronze' AS table_name, 0::BIGINT AS row_count
UNION ALL SELECT 'silver', count(*) FROM stored_transactions
UNION ALL SELECT 'loaded_files', count(*) FILTER (tail_magic = 'PAR1' AND file_id IN (SELECT file_id FROM delivered))
          FROM sources HAVING count(*) > 0
UNION ALL SELECT 'skipped_files', count(*) FILTER (tail_magic IS DISTINCT FROM 'PAR1') FROM sources HAVING count(*) > 0
UNION ALL SELECT 'subtotals_by_category', count(DISTINCT row(channel, txn_type, mcc_code)) FROM stored_transactions
UNION ALL SELECT 'subtotals_by_counterparty', count(DISTINCT row(counterparty_id)) FROM stored_transactions
UNION ALL SELECT 'gold_daily', count(*) FROM ({layers.DAILY})
UNION ALL SELECT 'gold_by_channel', count(*) FROM ({layers.BY_CHANNEL})
UNION ALL SELECT 'gold_by_type', count(*) FROM ({layers.BY_TYPE})
UNION ALL SELECT 'gold_top_counterparties', count(*) FROM ({layers.TOP_COUNTERPARTIES})
UNION ALL SELECT 'gold_by_mcc', count(*) FROM ({layers.TOP_CATEGORIES})
UNION ALL SELECT 'gold_channel_share', count(*) FROM ({layers.CHANNEL_SHARES})
"""

CONTROL_RESULTS = f"""
SELECT unnest(['gold_daily', 'gold_by_channel', 'gold_by_type', 'gold_channel_share']) AS table_name,
       txn_count, total_amount, txn_count AS silver_count, total_amount AS silver_amount, true AS passed
FROM ({layers.CONTROL_TOTALS})
"""

GOLD_FROM_CSV = f"""
WITH records AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS place FROM ({layers.CSV_RECORDS})
    WHERE status = 'loaded' AND transaction_id <> ''
), stored_transactions AS (
    SELECT {COLUMNS} FROM records
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY transaction_timestamp DESC NULLS LAST,
                 CASE WHEN transaction_timestamp IS NULL THEN -place ELSE place END) = 1
) {layers.GOLD_OVERVIEW}
"""

_KEYS = [
    ("silver", "transaction_id", CLEAN_STORED),
    ("gold_daily", "day", layers.DAILY),
    ("gold_by_channel", "channel", layers.BY_CHANNEL),
    ("gold_by_type", "txn_type", layers.BY_TYPE),
    ("gold_top_counterparties", "counterparty_id", layers.TOP_COUNTERPARTIES),
    ("gold_by_mcc", "mcc_code", layers.TOP_CATEGORIES),
    ("gold_channel_share", "channel", layers.CHANNEL_SHARES),
]
_NOT_NULL_COLUMNS = [
    *_KEYS,
    ("silver", "account_id", CLEAN_STORED),
    ("silver", "amount", CLEAN_STORED),
    ("gold_daily", "txn_count", layers.DAILY),
]
_UNIQUE_CHECK = """SELECT '{0}', '{1}', 'unique', count(*) FROM (SELECT {1} FROM ({2}) GROUP BY {1} HAVING count({1}) > 1)"""
_NOT_NULL_CHECK = (
    """SELECT '{0}', '{1}', 'not_null', count(*) - count({1}) FROM ({2})"""
)
_CHECK_QUERIES = [
    *(_UNIQUE_CHECK.format(*key) for key in _KEYS),
    *(_NOT_NULL_CHECK.format(*column) for column in _NOT_NULL_COLUMNS),
]

CHECK_RESULTS = f"""
SELECT *, failures = 0 AS passed
FROM ({" UNION ALL ".join(_CHECK_QUERIES)}) checks(table_name, column_name, check_name, failures)
"""

STANDALONE_SUMMARY = f"""
WITH bronze AS ({ALIGNED_ROWS}), stored_transactions AS (
    SELECT {COLUMNS} FROM bronze WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {layers.VERSION_PRECEDENCE_ORDER}, source_table DESC) = 1
)
SELECT 'files' AS item, count(DISTINCT file_id) AS item_count FROM bronze
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'silver', count(*) FROM stored_transactions
UNION ALL SELECT 'compact_daily', count(*) FROM ({layers.COMPACT_DAILY})
UNION ALL SELECT 'gold_by_channel', count(*) FROM ({layers.BY_CHANNEL})
UNION ALL SELECT 'gold_by_type', count(*) FROM ({layers.BY_TYPE})
UNION ALL SELECT 'compact_top_counterparties', count(*) FROM ({layers.TOP_COUNTERPARTIES_BY_COUNT})
UNION ALL SELECT 'compact_by_mcc', count(*) FROM ({layers.ALL_CATEGORIES})
UNION ALL SELECT 'compact_channel_share', count(*) FROM ({layers.CHANNEL_PERCENTAGES})
"""

_SILVER_TOTALS = f"SELECT count(*) AS silver_rows, sum(amount) AS silver_amount FROM ({layers.MERGED_SILVER})"
_LOAD_COUNTS = "count(DISTINCT file_id) AS files_loaded, count(*) AS rows_read"

SCHEDULED_LOADS = f"""
WITH loadable AS (
    SELECT raw_transactions.*, modified_at < TIMESTAMPTZ '2024-10-01' AS early
    FROM raw_transactions JOIN landing_files USING (file_id) WHERE {IS_LOADABLE_FILE}
),
after_first AS (WITH raw_transactions AS (SELECT * EXCLUDE (early) FROM loadable WHERE early) {_SILVER_TOTALS}),
after_second AS (
    WITH stored_transactions AS (
        WITH raw_transactions AS (SELECT * EXCLUDE (early) FROM loadable WHERE early) FROM ({layers.MERGED_SILVER})
    ), raw_transactions AS (SELECT * EXCLUDE (early) FROM loadable WHERE NOT early)
    {_SILVER_TOTALS}
)
SELECT * FROM (SELECT 1 AS run_no, {_LOAD_COUNTS} FROM loadable WHERE early) POSITIONAL JOIN after_first
UNION ALL SELECT * FROM (SELECT 2, {_LOAD_COUNTS} FROM loadable WHERE NOT early) POSITIONAL JOIN after_second
UNION ALL SELECT 3, 0, 0, * FROM after_second
"""

STRAY_FILE_REPAIRS = f"""
WITH trusted AS (SELECT file_id FROM landing_files WHERE {IS_DATASET_FILE}),
restored AS (SELECT * FROM {CLEAN_RAW} SEMI JOIN trusted USING (file_id) QUALIFY {layers.IS_LATEST_VERSION}),
affected AS (
    SELECT transaction_id, file_id AS withdrawn_file_id
    FROM ({layers.LATEST_VERSIONS}) ANTI JOIN trusted USING (file_id)
)
SELECT transaction_id, withdrawn_file_id, CASE WHEN file_id IS NULL THEN 'delete' ELSE 'restore' END AS action,
       file_id AS restored_file_id, row_no AS restored_row_no, transaction_timestamp AS restored_timestamp,
       amount AS restored_amount
FROM affected LEFT JOIN restored USING (transaction_id)
"""

GOLD_AFTER_MERGE = (
    f"WITH stored_transactions AS ({layers.MERGED_SILVER}) {layers.GOLD_OVERVIEW}"
)

SERVED_SILVER_CHANGES = f"""
SELECT coalesce(old.transaction_id, new.transaction_id) AS transaction_id,
       CASE WHEN new.transaction_id IS NULL THEN 'removed' WHEN old.transaction_id IS NULL THEN 'added'
            WHEN old IS NOT DISTINCT FROM new THEN 'kept' ELSE 'replaced' END AS change_type,
       new.* EXCLUDE (transaction_id)
FROM ({layers.MERGED_SILVER}) old FULL JOIN ({REBUILT_SILVER}) new ON old.transaction_id = new.transaction_id
"""
