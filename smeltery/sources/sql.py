"""The source queries restated in DuckDB's SQL, over the input tables as views. Tests compare the two."""

COLUMNS = "transaction_id, account_id, transaction_timestamp, mcc_code, channel, amount, txn_type, counterparty_id"

_CLEAN_AMOUNT = "CASE WHEN NOT isnan(amount) THEN amount END AS amount"
CLEAN_RAW = f"(SELECT * REPLACE ({_CLEAN_AMOUNT}) FROM raw_transactions)"
CLEAN_STORED = f"(SELECT * REPLACE ({_CLEAN_AMOUNT}) FROM stored_transactions)"

# The column `transaction_timestamp`, as text, read as an instant. The session's time zone must be UTC.
PARSED_TIMESTAMP = r"""
CASE WHEN regexp_full_match(
    trim(transaction_timestamp, ' '),
    '\d{4}(-\d\d-|/\d\d/)\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?)?')
THEN try_cast(replace(trim(transaction_timestamp, ' '), '/', '-') AS TIMESTAMPTZ) END"""

ALIGNED_ROWS = f"""
SELECT 'raw_transactions' AS source_table, file_id, row_no, {COLUMNS} FROM {CLEAN_RAW}
UNION ALL
SELECT 'legacy_transactions', file_id, row_no, transaction_id::VARCHAR, account_id, {PARSED_TIMESTAMP},
       mcc_code::BIGINT, NULL, amount::DOUBLE, txn_type, NULL
FROM legacy_transactions
"""

SCHEMA_DRIFT = f"""
WITH measured AS (
    SELECT 'raw_transactions' AS source_table, unnest([
        ('transaction_id', 'same', count(transaction_id), 0),
        ('account_id', 'same', count(account_id), 0),
        ('transaction_timestamp', 'same', count(transaction_timestamp), 0),
        ('mcc_code', 'same', count(mcc_code), 0),
        ('channel', 'same', count(channel), 0),
        ('amount', 'same', count(amount), count(*) FILTER (isnan(amount))),
        ('txn_type', 'same', count(txn_type), 0),
        ('counterparty_id', 'same', count(counterparty_id), 0)]) AS facts
    FROM raw_transactions
    UNION ALL
    SELECT 'legacy_transactions', unnest([
        ('transaction_id', 'converted', count(transaction_id), 0),
        ('account_id', 'same', count(account_id), 0),
        ('transaction_timestamp', 'converted', count(transaction_timestamp),
         count(transaction_timestamp) - count({PARSED_TIMESTAMP})),
        ('mcc_code', 'converted', count(mcc_code), 0),
        ('channel', 'missing', 0, 0),
        ('amount', 'converted', count(amount), 0),
        ('txn_type', 'same', count(txn_type), 0),
        ('counterparty_id', 'missing', 0, 0),
        ('narration', 'extra', count(narration), count(narration))])
    FROM legacy_transactions
)
SELECT source_table, facts[1] AS column_name, facts[2] AS status, facts[3] AS filled_rows, facts[4] AS lost_rows
FROM measured
"""

TIMESTAMP_PARSE_REPORT = f"""
SELECT DISTINCT file_id, row_no, transaction_timestamp AS raw_text, {PARSED_TIMESTAMP} AS parsed_at,
       CASE WHEN coalesce(trim(raw_text, ' '), '') = '' THEN 'missing'
            WHEN parsed_at IS NULL THEN 'unreadable' ELSE 'ok' END AS status
FROM legacy_transactions
"""

IS_DATASET_FILE = (
    r"regexp_full_match(string_split(file_path, '/')[-1], 'part_[0-9]{4}a?b?\.parquet')"
)
IS_LOADABLE_FILE = "ends_with(file_path, '.parquet') AND tail_magic = 'PAR1'"

FILE_SELECTION = f"""
WITH classified AS (
    SELECT *, CASE WHEN {IS_DATASET_FILE} THEN 'dataset'
                   WHEN ends_with(file_path, '.parquet') THEN 'stray' ELSE 'ignored' END AS selection
    FROM landing_files
), counts AS (SELECT file_id, count(*) AS n FROM ({ALIGNED_ROWS}) GROUP BY file_id)
SELECT file_id, string_split(file_path, '/')[-1] AS file_name, selection,
       CASE WHEN selection = 'dataset' THEN row_number() OVER (PARTITION BY selection ORDER BY file_path) END
           AS load_order,
       coalesce(n, 0) AS row_count
FROM classified LEFT JOIN counts USING (file_id)
"""

BULK_LOADED_ROWS = rf"""
SELECT nullif(transaction_id, '\N') AS transaction_id, nullif(account_id, '\N') AS account_id, transaction_timestamp,
       mcc_code, nullif(channel, '\N') AS channel, amount, nullif(txn_type, '\N') AS txn_type,
       nullif(counterparty_id, '\N') AS counterparty_id
FROM {CLEAN_RAW}
"""

MESSAGE_OUTCOMES = """
WITH bodies AS (
    SELECT message_id, CASE WHEN json_valid(payload) THEN payload ELSE 'null' END::JSON AS body FROM queue_messages
), parsed AS (
    SELECT message_id,
           CASE WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
                WHEN (body ->> 'type') IS DISTINCT FROM 'file' THEN 'unknown_type'
                WHEN json_type(body, '$.path') IS DISTINCT FROM 'VARCHAR' THEN 'no_path' END AS fault,
           CASE WHEN fault IS NULL THEN body ->> 'path' END AS file_path
    FROM bodies
)
SELECT message_id, coalesce(fault, CASE WHEN file_id IS NULL THEN 'missing_file' ELSE 'accepted' END) AS outcome,
       file_path, file_id
FROM parsed LEFT JOIN landing_files USING (file_path)
"""
