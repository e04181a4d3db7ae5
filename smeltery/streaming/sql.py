"""DuckDB reference queries over views of the input tables. Tests compare them with the final streaming results."""

from smeltery.layers.sql import GOLD_OVERVIEW, IS_LATEST_VERSION, MERGED_SILVER
from smeltery.sources.sql import (
    ALIGNED_ROWS,
    CLEAN_RAW,
    CLEAN_STORED,
    COLUMNS,
    IS_LOADABLE_FILE,
    MESSAGE_OUTCOMES,
)

SILVER_OF_NEW_FILES = f"""
SELECT {COLUMNS} FROM {CLEAN_RAW} JOIN landing_files USING (file_id)
WHERE {IS_LOADABLE_FILE} AND modified_at >= TIMESTAMPTZ '2024-10-01' AND transaction_id <> '' QUALIFY {IS_LATEST_VERSION}
"""

ANNOUNCED_FILES = """
SELECT file_path, 'file' AS message_type, size_bytes FROM landing_files WHERE ends_with(file_path, '.parquet')
"""

MESSAGE_RESULTS = f"""
WITH checked AS (
    SELECT message_id, file_id,
           CASE WHEN outcome <> 'accepted' THEN outcome
                WHEN tail_magic IS DISTINCT FROM 'PAR1' THEN 'unreadable' END AS error_kind
    FROM ({MESSAGE_OUTCOMES}) LEFT JOIN landing_files USING (file_id)
), offers AS (
    SELECT message_id, transaction_id, max(transaction_timestamp) AS offered
    FROM checked JOIN ({ALIGNED_ROWS}) USING (file_id) WHERE error_kind IS NULL AND transaction_id <> '' GROUP BY ALL
), judged AS (
    SELECT message_id, transaction_id, offered, greatest(transaction_timestamp, max(offered) OVER earlier) AS held
    FROM offers LEFT JOIN stored_transactions USING (transaction_id)
    WINDOW earlier AS (PARTITION BY transaction_id ORDER BY message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT message_id, CASE WHEN error_kind IS NULL THEN 'success' ELSE 'error' END AS status, error_kind,
       CASE WHEN error_kind IS NULL THEN count(transaction_id) END AS rows_loaded,
       CASE WHEN error_kind IS NULL THEN count(transaction_id) FILTER (held IS NULL OR held < offered) END
           AS rows_upserted
FROM checked LEFT JOIN judged USING (message_id) GROUP BY message_id, error_kind
"""

GOLD_AND_FAILED_FILES = f"""
WITH announced AS (
    SELECT {COLUMNS}, file_id, 2 * row_no::HUGEINT + (source_table = 'legacy_transactions')::INT AS row_no
    FROM ({ALIGNED_ROWS}) JOIN landing_files USING (file_id) WHERE {IS_LOADABLE_FILE}
), stored_transactions AS (WITH raw_transactions AS (FROM announced) FROM ({MERGED_SILVER}))
FROM ({GOLD_OVERVIEW})
UNION ALL
SELECT 'failed_files', file_path, NULL, NULL FROM landing_files
WHERE ends_with(file_path, '.parquet') AND tail_magic IS DISTINCT FROM 'PAR1'
"""

LIVE_TRANSACTIONS = f"""
SELECT {COLUMNS}, count(*) OVER (PARTITION BY transaction_id) AS rows_seen
FROM {CLEAN_RAW} WHERE transaction_id <> '' QUALIFY {IS_LATEST_VERSION}
"""

HOURLY_TOTALS = f"""
SELECT date_trunc('hour', transaction_timestamp) AS hour_start, channel, count(*) AS record_count,
       sum(amount) AS total_amount
FROM (SELECT DISTINCT {COLUMNS} FROM {CLEAN_RAW} WHERE transaction_id <> '' AND transaction_timestamp IS NOT NULL)
GROUP BY ALL
"""

FILE_QUALITY = f"""
SELECT file_id, count(*) AS row_count, count(*) FILTER (coalesce(transaction_id, '') = '') AS keyless_rows,
       count(*) - count(account_id) AS no_account_rows, count(*) - count(amount) AS no_amount_rows,
       count(*) FILTER (coalesce(transaction_id, '') = '' OR account_id IS NULL OR amount IS NULL) AS failing_rows,
       failing_rows > 0.05 * row_count AS alert
FROM {CLEAN_RAW} GROUP BY file_id
"""

ACCOUNT_BURSTS = f"""
WITH paused AS (
    SELECT *, epoch_us(transaction_timestamp) AS micros,
           micros - lag(micros) OVER (PARTITION BY account_id ORDER BY transaction_timestamp) AS pause
    FROM {CLEAN_STORED} WHERE account_id <> '' AND transaction_timestamp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY account_id ORDER BY transaction_timestamp) AS burst
    FROM paused
)
SELECT account_id, min(transaction_timestamp) AS burst_start, max(transaction_timestamp) AS burst_end,
       count(*) AS txn_count, sum(amount) AS total_amount
FROM numbered GROUP BY account_id, burst HAVING count(*) >= 3
"""
