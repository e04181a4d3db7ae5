"""The layer queries restated in DuckDB's SQL, over the input tables as views. Tests compare the two."""

from smeltery.sources.sql import CLEAN_RAW, CLEAN_STORED, COLUMNS, PARSED_TIMESTAMP

VERSION_PRECEDENCE_ORDER = """
transaction_timestamp DESC NULLS LAST, CASE WHEN transaction_timestamp IS NULL THEN file_id END DESC, file_id, row_no"""
IS_LATEST_VERSION = f"row_number() OVER (PARTITION BY transaction_id ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1"

STAGED_BATCHES = f"""
SELECT file_id, {COLUMNS} FROM {CLEAN_RAW} WHERE transaction_id <> ''
QUALIFY row_number() OVER (PARTITION BY file_id, transaction_id ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1
"""

KEYLESS_ROWS = f"""
SELECT file_id, row_no, CASE WHEN transaction_id IS NULL THEN 'null_key' ELSE 'empty_key' END AS reason,
       * EXCLUDE (transaction_id, file_id, row_no)
FROM {CLEAN_RAW} WHERE coalesce(transaction_id, '') = ''
"""

_CSV_RECORD = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 8) + "$"

CSV_RECORDS = rf"""
WITH matched AS (
    SELECT file_name, line_no, regexp_matches(line_text, '{_CSV_RECORD}') AS shaped,
           unnest(regexp_extract(line_text, '{_CSV_RECORD}', {COLUMNS.split(", ")}))
    FROM csv_lines WHERE line_no <> 1
), fields AS (
    SELECT file_name, line_no, shaped,
           CASE WHEN starts_with(COLUMNS(* EXCLUDE (file_name, line_no, shaped)), '"')
                THEN replace(COLUMNS(* EXCLUDE (file_name, line_no, shaped))[2:-2], '""', '"')
                ELSE nullif(COLUMNS(* EXCLUDE (file_name, line_no, shaped)), '') END AS "\0"
    FROM matched
), typed AS (
    SELECT *, {PARSED_TIMESTAMP} AS instant,
           CASE WHEN regexp_full_match(mcc_code, '[+-]?\d+') THEN try_cast(mcc_code AS BIGINT) END AS code,
           CASE WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
                THEN try_cast(amount AS DOUBLE) END AS number,
           CASE WHEN NOT shaped THEN 'bad_shape'
                WHEN (transaction_timestamp IS NULL) <> (instant IS NULL) OR (mcc_code IS NULL) <> (code IS NULL)
                     OR (amount IS NULL) <> (number IS NULL) THEN 'bad_value'
                ELSE 'loaded' END AS status
    FROM fields
)
SELECT file_name, line_no, status, transaction_id, account_id, instant AS transaction_timestamp, code AS mcc_code,
       channel, CASE WHEN NOT isnan(number) THEN number END AS amount, txn_type, counterparty_id
FROM typed WHERE status = 'loaded'
UNION ALL BY NAME
SELECT file_name, line_no, status FROM typed WHERE status <> 'loaded'
"""

LATEST_VERSIONS = (
    f"SELECT * FROM {CLEAN_RAW} WHERE transaction_id <> '' QUALIFY {IS_LATEST_VERSION}"
)

ACCEPTED_VERSIONS = f"""
SELECT new.* EXCLUDE (file_id, row_no)
FROM ({LATEST_VERSIONS}) new LEFT JOIN stored_transactions old USING (transaction_id)
WHERE old.transaction_timestamp IS NULL OR old.transaction_timestamp < new.transaction_timestamp
"""

MERGED_SILVER = f"""
WITH accepted AS ({ACCEPTED_VERSIONS})
SELECT * FROM accepted UNION ALL SELECT * FROM {CLEAN_STORED} ANTI JOIN accepted USING (transaction_id)
"""

CHANGE_FEED = f"""
WITH changed AS (({ACCEPTED_VERSIONS}) EXCEPT SELECT * FROM {CLEAN_STORED})
SELECT CASE WHEN transaction_id IN (SELECT transaction_id FROM stored_transactions)
            THEN 'update_after' ELSE 'insert' END AS change_type, *
FROM changed
UNION ALL
SELECT 'update_before', * FROM {CLEAN_STORED} SEMI JOIN changed USING (transaction_id)
"""

FILE_MERGE_COUNTS = """
WITH offers AS (
    SELECT transaction_id, file_id, max(transaction_timestamp) AS offered
    FROM raw_transactions WHERE transaction_id <> '' GROUP BY ALL
), judged AS (
    SELECT file_id, offered,
           stored.transaction_id IS NOT NULL OR count(*) OVER earlier > 0 AS known,
           greatest(stored.transaction_timestamp, max(offered) OVER earlier) AS held
    FROM offers LEFT JOIN stored_transactions stored USING (transaction_id)
    WINDOW earlier AS (PARTITION BY transaction_id ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), files AS (SELECT file_id, count(*) AS rows_read FROM raw_transactions GROUP BY file_id)
SELECT file_id, rows_read, count(known) AS rows_loaded, count(*) FILTER (NOT known) AS rows_inserted,
       count(*) FILTER (known AND (held IS NULL OR held < offered)) AS rows_updated,
       rows_loaded - rows_inserted - rows_updated AS rows_ignored, rows_inserted + rows_updated AS rows_upserted
FROM files LEFT JOIN judged USING (file_id) GROUP BY file_id, rows_read
"""

VERSION_HISTORY = f"""
WITH accepted AS (
    SELECT *, max(transaction_timestamp) OVER (
        PARTITION BY transaction_id ORDER BY file_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM ({STAGED_BATCHES}) QUALIFY held IS NULL OR held < transaction_timestamp
)
SELECT {COLUMNS}, row_number() OVER versions AS version_no, file_id AS from_file_id,
       lead(file_id) OVER versions AS to_file_id, to_file_id IS NULL AS is_current
FROM accepted WINDOW versions AS (PARTITION BY transaction_id ORDER BY file_id)
"""

SILVER_AS_OF_FILES = f"""
WITH asked AS (
    SELECT file_id AS as_of_file_id FROM raw_transactions GROUP BY file_id
    QUALIFY row_number() OVER (ORDER BY file_id) IN (ceil(count(*) OVER () / 2), count(*) OVER ())
), standing AS (
    SELECT as_of_file_id, {COLUMNS}, file_id AS from_file_id
    FROM {CLEAN_RAW} JOIN asked ON file_id <= as_of_file_id WHERE transaction_id <> ''
    QUALIFY row_number() OVER (PARTITION BY as_of_file_id, transaction_id ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1
)
SELECT standing.*, to_file_id FROM standing JOIN ({VERSION_HISTORY}) USING (transaction_id, from_file_id)
"""

SILVER_AFTER_LAST_DAY = f"""
WITH last_files AS (
    SELECT file_id FROM landing_files SEMI JOIN raw_transactions USING (file_id)
    QUALIFY modified_at::DATE = max(modified_at::DATE) OVER ()
), batch AS (FROM raw_transactions SEMI JOIN last_files USING (file_id)),
earlier AS (FROM raw_transactions ANTI JOIN last_files USING (file_id)),
held AS (WITH raw_transactions AS (FROM earlier) FROM ({MERGED_SILVER}))
FROM (
    WITH raw_transactions AS (FROM batch), stored_transactions AS (FROM held)
    SELECT *, CASE WHEN transaction_id NOT IN (SELECT transaction_id FROM held) THEN 'inserted'
                   WHEN transaction_id IN (SELECT transaction_id FROM ({ACCEPTED_VERSIONS})) THEN 'updated'
                   WHEN transaction_id IN (SELECT nullif(transaction_id, '') FROM batch) THEN 'ignored'
                   ELSE 'untouched' END AS batch_action
    FROM ({MERGED_SILVER})
)
"""

RECONCILIATION = f"""
WITH judged AS (
    SELECT channel, amount,
           CASE WHEN coalesce(transaction_id, '') = '' THEN 'keyless'
                WHEN row_number() OVER versions = 1 THEN 'kept'
                WHEN first_value(row({COLUMNS})) OVER versions IS NOT DISTINCT FROM row({COLUMNS}) THEN 'copy'
                ELSE 'superseded' END AS outcome
    FROM {CLEAN_RAW} WINDOW versions AS (PARTITION BY transaction_id ORDER BY {VERSION_PRECEDENCE_ORDER})
)
SELECT channel, outcome, count(*) AS row_count, sum(amount) AS total_amount FROM judged GROUP BY ALL
"""

MONTH_END_FIGURES = f"""
WITH landed AS (
    SELECT *, date_trunc('month', transaction_timestamp)::DATE AS dated_in
    FROM {CLEAN_RAW} JOIN landing_files USING (file_id) WHERE transaction_id <> ''
), months AS (SELECT DISTINCT dated_in AS month_start FROM landed WHERE dated_in IS NOT NULL
), sides AS (
    SELECT month_start, amount, true AS reported FROM months JOIN landed ON modified_at < month_start + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY month_start, transaction_id ORDER BY {VERSION_PRECEDENCE_ORDER}) = 1
            AND dated_in = month_start
    UNION ALL
    SELECT dated_in, amount, false FROM landed QUALIFY {IS_LATEST_VERSION} AND dated_in IS NOT NULL
)
SELECT month_start,
       count(*) FILTER (reported) AS reported_count, coalesce(sum(amount) FILTER (reported), 0) AS reported_amount,
       count(*) FILTER (NOT reported) AS final_count, coalesce(sum(amount) FILTER (NOT reported), 0) AS final_amount
FROM sides GROUP BY month_start
"""

# The reports read `stored_transactions`; a WITH clause of that name applies them to any other silver.
_SUMS = "count(*) AS txn_count, sum(amount) AS total_amount"

DAILY = f"""
SELECT transaction_timestamp::DATE AS day, count(*) AS txn_count, count(DISTINCT account_id) AS unique_accounts,
       sum(amount) AS total_amount, avg(amount) AS avg_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM {CLEAN_STORED} GROUP BY day ORDER BY day NULLS LAST
"""
BY_CHANNEL = f"""
SELECT channel, {_SUMS}, avg(amount) AS avg_amount FROM {CLEAN_STORED} GROUP BY channel ORDER BY txn_count DESC, channel
"""
BY_TYPE = f"""
SELECT txn_type, {_SUMS}, avg(amount) AS avg_amount FROM {CLEAN_STORED}
GROUP BY txn_type ORDER BY txn_count DESC, txn_type
"""
TOP_COUNTERPARTIES = f"""
SELECT counterparty_id, count(*) AS txn_count, sum(amount) AS total_volume FROM {CLEAN_STORED}
WHERE counterparty_id <> '' GROUP BY counterparty_id ORDER BY total_volume DESC NULLS FIRST, counterparty_id LIMIT 20
"""
TOP_CATEGORIES = f"""
SELECT mcc_code, {_SUMS} FROM {CLEAN_STORED}
GROUP BY mcc_code ORDER BY total_amount DESC NULLS FIRST, mcc_code NULLS LAST LIMIT 20
"""
CHANNEL_SHARES = f"""
SELECT channel, {_SUMS}, count(*) / sum(count(*)) OVER () AS txn_share,
       sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS amount_share
FROM {CLEAN_STORED} GROUP BY channel ORDER BY txn_count DESC, channel
"""
CONTROL_TOTALS = f"SELECT {_SUMS} FROM {CLEAN_STORED}"

COMPACT_DAILY = f"""
SELECT transaction_timestamp::DATE AS txn_date, {_SUMS}, avg(amount) AS avg_amount FROM {CLEAN_STORED}
WHERE transaction_timestamp IS NOT NULL GROUP BY txn_date ORDER BY txn_date
"""
TOP_COUNTERPARTIES_BY_COUNT = f"""
SELECT counterparty_id, {_SUMS} FROM {CLEAN_STORED} WHERE counterparty_id IS NOT NULL
GROUP BY counterparty_id ORDER BY txn_count DESC, counterparty_id LIMIT 100
"""
ALL_CATEGORIES = f"""
SELECT mcc_code, {_SUMS}, avg(amount) AS avg_amount FROM {CLEAN_STORED}
GROUP BY mcc_code ORDER BY txn_count DESC, mcc_code
"""
CHANNEL_PERCENTAGES = f"""
SELECT channel, sum(amount) AS channel_total,
       round(100 * sum(amount) / nullif(sum(sum(amount)) OVER (), 0), 4) AS pct_of_total
FROM {CLEAN_STORED} GROUP BY channel ORDER BY channel_total DESC NULLS LAST, channel
"""

GOLD_OVERVIEW = f"""
SELECT 'gold_daily' AS table_name, day::VARCHAR AS group_key, txn_count, total_amount FROM ({DAILY})
UNION ALL SELECT 'gold_by_channel', channel, txn_count, total_amount FROM ({BY_CHANNEL})
UNION ALL SELECT 'gold_by_type', txn_type, txn_count, total_amount FROM ({BY_TYPE})
UNION ALL SELECT 'gold_top_counterparties', counterparty_id, txn_count, total_volume FROM ({TOP_COUNTERPARTIES})
UNION ALL SELECT 'gold_by_mcc', mcc_code::VARCHAR, txn_count, total_amount FROM ({TOP_CATEGORIES})
UNION ALL SELECT 'gold_channel_share', channel, txn_count, total_amount FROM ({CHANNEL_SHARES})
"""

REFRESHED_DAYS = f"""
WITH accepted AS ({ACCEPTED_VERSIONS}), touched AS (
    SELECT transaction_timestamp::DATE AS day FROM accepted
    UNION SELECT transaction_timestamp::DATE FROM stored_transactions SEMI JOIN accepted USING (transaction_id)
), daily AS (WITH stored_transactions AS ({MERGED_SILVER}) {DAILY})
SELECT touched.day, coalesce(txn_count, 0) AS txn_count, coalesce(unique_accounts, 0) AS unique_accounts,
       total_amount, avg_amount, min_amount, max_amount
FROM touched LEFT JOIN daily ON touched.day IS NOT DISTINCT FROM daily.day
"""
