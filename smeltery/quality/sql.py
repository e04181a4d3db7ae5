"""The quality queries restated in DuckDB's SQL, over the input tables as views. Tests compare the two."""

from smeltery.sources.sql import (
    ALIGNED_ROWS,
    CLEAN_RAW,
    CLEAN_STORED,
    COLUMNS,
    MESSAGE_OUTCOMES,
    PARSED_TIMESTAMP,
)

MISSING_VALUES = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT 'bronze' AS layer, COLUMNS(* EXCLUDE (file_id, row_no))::VARCHAR FROM raw_transactions
        UNION ALL SELECT 'silver', COLUMNS(*)::VARCHAR FROM stored_transactions
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({COLUMNS}))
), wanted AS (SELECT layer, unnest({COLUMNS.split(", ")}) AS column_name FROM unnest(['bronze', 'silver']) t(layer))
SELECT layer, column_name, count(cells.layer) AS row_count, row_count - count(cell) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows,
       count(*) FILTER (column_name = 'amount' AND cell IN ('nan', '-nan')) AS nan_rows,
       (row_count - null_rows - empty_rows - nan_rows) / nullif(row_count, 0) AS filled_share
FROM wanted LEFT JOIN cells USING (layer, column_name) GROUP BY layer, column_name
"""

RISK_PROFILE = f"""
WITH delivered AS (
    SELECT 'raw_transactions' AS source, transaction_id AS id, transaction_timestamp IS NULL AS undated,
           false AS garbled
    FROM raw_transactions
    UNION ALL
    SELECT 'legacy_transactions', transaction_id::VARCHAR, transaction_timestamp IS NULL,
           transaction_timestamp IS NOT NULL AND {PARSED_TIMESTAMP} IS NULL
    FROM legacy_transactions
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source, id) AS copy_no
    FROM (SELECT * FROM delivered UNION ALL SELECT * REPLACE ('all' AS source) FROM delivered)
)
SELECT source, count(copy_no) AS row_count, count(copy_no) - count(id) AS null_keys,
       count(*) FILTER (id = '') AS empty_keys, count(*) FILTER (id <> '' AND copy_no = 1) AS distinct_keys,
       count(*) FILTER (id <> '' AND copy_no = 2) AS duplicated_keys,
       count(*) FILTER (id <> '' AND copy_no > 1) AS excess_rows,
       count(*) FILTER (undated) AS null_timestamps, count(*) FILTER (garbled) AS unreadable_timestamps
FROM unnest(['raw_transactions', 'legacy_transactions', 'all']) t(source) LEFT JOIN numbered USING (source)
GROUP BY source
"""

LABEL_VARIANTS = """
WITH spellings AS (
    SELECT column_name, spelling,
           translate(trim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS normal_form,
           count(*) AS row_count
    FROM stored_transactions UNPIVOT (spelling FOR column_name IN (channel, txn_type, counterparty_id)) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY column_name, normal_form ORDER BY row_count DESC, spelling) = 1 AS is_main
FROM spellings QUALIFY count(*) OVER (PARTITION BY column_name, normal_form) > 1
"""

HEAVY_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_rows
FROM raw_transactions UNPIVOT (key_value FOR column_name IN (transaction_id, account_id, counterparty_id))
GROUP BY ALL HAVING count(*) >= 0.002 * (SELECT count(*) FROM raw_transactions)
"""

DUPLICATE_KEYS = f"""
SELECT transaction_id, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
       count(DISTINCT row({COLUMNS})) AS version_count,
       min(transaction_timestamp) AS first_timestamp, max(transaction_timestamp) AS last_timestamp
FROM {CLEAN_RAW} WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
"""

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in (
        "account_id",
        "mcc_code",
        "channel",
        "amount",
        "txn_type",
        "counterparty_id",
    )
)

AMBIGUOUS_VERSIONS = f"""
WITH contenders AS (
    SELECT DISTINCT {COLUMNS} FROM {CLEAN_RAW} WHERE transaction_id <> ''
    QUALIFY rank() OVER (PARTITION BY transaction_id ORDER BY transaction_timestamp DESC NULLS LAST) = 1
)
SELECT transaction_id, transaction_timestamp AS latest_timestamp, count(*) AS version_count,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM contenders GROUP BY transaction_id, transaction_timestamp HAVING count(*) > 1
"""

DOUBLE_POSTINGS = f"""
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id, account_id, amount,
       epoch_us(transaction_timestamp) - lag(epoch_us(transaction_timestamp)) OVER alike AS gap_micros
FROM {CLEAN_STORED}
WHERE account_id <> '' AND counterparty_id <> '' AND transaction_timestamp IS NOT NULL AND amount IS NOT NULL
WINDOW alike AS (
    PARTITION BY account_id, counterparty_id, amount, txn_type ORDER BY transaction_timestamp, transaction_id)
QUALIFY gap_micros <= 60000000
"""

ARRIVAL_LAG = """
WITH lags AS (
    SELECT modified_at::DATE AS arrival_day, (epoch_us(modified_at) - epoch_us(transaction_timestamp)) / 1e6 AS lag
    FROM raw_transactions JOIN landing_files USING (file_id)
), days AS (
    SELECT arrival_day, count(*) AS row_count, count(*) - count(lag) AS undated_rows,
           count(*) FILTER (lag < 0) AS future_rows, count(*) FILTER (lag > 86400) AS late_rows,
           list(lag ORDER BY lag) FILTER (lag >= 0) AS sorted
    FROM lags GROUP BY arrival_day
)
SELECT * EXCLUDE (sorted), sorted[ceil(0.5 * len(sorted))::BIGINT] AS median_lag_seconds,
       sorted[ceil(0.95 * len(sorted))::BIGINT] AS p95_lag_seconds
FROM days
"""

RESENT_FILES = f"""
WITH contents AS (
    SELECT file_id, list(record ORDER BY record) AS content
    FROM (SELECT DISTINCT file_id, row({COLUMNS}) AS record FROM {CLEAN_RAW}) GROUP BY file_id
)
SELECT file_id, min(file_id) OVER (PARTITION BY content) AS original_file_id, len(content) AS distinct_rows
FROM contents QUALIFY file_id > original_file_id
"""

UNANNOUNCED_FILES = f"""
WITH announced AS (SELECT file_id FROM ({MESSAGE_OUTCOMES}) WHERE outcome = 'accepted'),
delivered AS ({ALIGNED_ROWS}),
known AS (
    SELECT transaction_id FROM delivered SEMI JOIN announced USING (file_id) WHERE transaction_id IS NOT NULL
    UNION SELECT transaction_id FROM stored_transactions
)
SELECT file_id, file_path, count(row_no) AS row_count,
       count(DISTINCT transaction_id) FILTER (transaction_id <> '' AND transaction_id NOT IN (FROM known)) AS missed_ids
FROM landing_files ANTI JOIN announced USING (file_id) LEFT JOIN delivered USING (file_id)
WHERE ends_with(file_path, '.parquet') GROUP BY file_id, file_path
"""

CHANNEL_GAPS = """
WITH active AS (
    SELECT channel, transaction_timestamp::DATE AS day, count(*) AS n FROM stored_transactions
    WHERE channel IS NOT NULL AND day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' GROUP BY ALL
), calendar AS (
    SELECT channel, channel_txn_count, DATE '2024-01-01' + unnest(range(182))::INT AS day
    FROM (SELECT channel, sum(n)::BIGINT AS channel_txn_count FROM active GROUP BY channel)
), silent AS (
    SELECT *, day - (row_number() OVER (PARTITION BY channel ORDER BY day))::INT AS run
    FROM calendar ANTI JOIN active USING (channel, day)
)
SELECT channel, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS gap_days, channel_txn_count
FROM silent GROUP BY channel, channel_txn_count, run
"""
