"""The analytical queries restated in DuckDB's SQL, over the input tables as views. Tests compare the two."""

from smeltery.layers.sql import LATEST_VERSIONS, MERGED_SILVER
from smeltery.sources.sql import CLEAN_STORED

_MONTH = "date_trunc('month', transaction_timestamp)::DATE"

CUBE = f"""
SELECT grouping(month_start) = 0 AS by_month, grouping(channel) = 0 AS by_channel, grouping(txn_type) = 0 AS by_type,
       month_start, channel, txn_type, count(*) AS txn_count, count(DISTINCT account_id) AS unique_accounts,
       sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM (SELECT *, {_MONTH} AS month_start FROM {CLEAN_STORED})
GROUP BY CUBE (month_start, channel, txn_type) HAVING count(*) > 0
"""

ROLLING_KPIS = f"""
WITH dated AS (SELECT *, transaction_timestamp::DATE AS on_day FROM {CLEAN_STORED} WHERE on_day IS NOT NULL)
SELECT day, count(*) FILTER (on_day > day - 7) AS txn_count_7d,
       sum(amount) FILTER (on_day > day - 7) AS total_amount_7d,
       sum(amount) FILTER (on_day >= date_trunc('month', day)) AS month_to_date_amount,
       count(DISTINCT account_id) FILTER (on_day > day - 7) AS active_accounts_7d,
       count(DISTINCT account_id) FILTER (on_day > day - 30) AS active_accounts_30d
FROM (SELECT DISTINCT on_day AS day FROM dated) JOIN dated ON on_day BETWEEN day - 30 AND day GROUP BY day
"""

CHANNEL_SHARE_TREND = f"""
WITH shares AS (
    SELECT month_start, channel, count(*) AS txn_count, sum(amount) AS total_amount,
           count(*) / sum(count(*)) OVER whole_month AS txn_share,
           sum(amount) / nullif(sum(sum(amount)) OVER whole_month, 0) AS amount_share
    FROM (SELECT *, {_MONTH} AS month_start FROM ({MERGED_SILVER})) WHERE month_start IS NOT NULL
    GROUP BY month_start, channel WINDOW whole_month AS (PARTITION BY month_start)
)
SELECT this.*, earlier.txn_share AS previous_txn_share
FROM shares this LEFT JOIN shares earlier
ON this.channel IS NOT DISTINCT FROM earlier.channel AND this.month_start = earlier.month_start + INTERVAL 1 MONTH
"""

ACCOUNT_SUMMARY = f"""
WITH winners AS (
    SELECT *, count(channel) OVER (PARTITION BY account_id, channel) AS channel_rows
    FROM ({LATEST_VERSIONS}) WHERE account_id <> ''
)
SELECT account_id, count(*) AS txn_count, min(transaction_timestamp) AS first_timestamp,
       max(transaction_timestamp) AS last_timestamp, count(DISTINCT transaction_timestamp::DATE) AS active_days,
       count(DISTINCT nullif(counterparty_id, '')) AS counterparties, sum(amount) AS total_amount,
       avg(amount) AS avg_amount, first(channel ORDER BY channel_rows DESC, channel) AS main_channel
FROM winners GROUP BY account_id
"""

RUNNING_BALANCES = """
WITH entries AS (
    SELECT *, (CASE WHEN txn_type = 'DEBIT' THEN -amount ELSE amount END)::VARCHAR::DECIMAL(38, 4) AS signed_amount
    FROM stored_transactions
    WHERE account_id <> '' AND transaction_timestamp IS NOT NULL AND txn_type IN ('DEBIT', 'CREDIT')
          AND abs(amount) < 1e15
)
SELECT transaction_id, account_id, row_number() OVER statement AS entry_no, signed_amount,
       sum(signed_amount) OVER statement AS balance
FROM entries WINDOW statement AS (PARTITION BY account_id ORDER BY transaction_timestamp, transaction_id)
"""

COHORT_RETENTION = f"""
WITH activity AS (
    SELECT DISTINCT account_id, {_MONTH} AS month, min(month) OVER (PARTITION BY account_id) AS cohort_month
    FROM stored_transactions WHERE account_id <> '' AND year(transaction_timestamp) = 2024
), cohorts AS (SELECT cohort_month, count(DISTINCT account_id) AS cohort_size FROM activity GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, count(*) AS active_accounts,
       cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

COUNTERPARTY_CONCENTRATION = """
WITH totals AS (
    SELECT counterparty_id, count(*) AS txn_count,
           coalesce(sum(abs(amount)) FILTER (isfinite(amount)), 0) AS gross_volume
    FROM stored_transactions WHERE counterparty_id <> '' GROUP BY counterparty_id
)
SELECT counterparty_id, row_number() OVER ranking AS place, txn_count, gross_volume,
       sum(txn_count) OVER ranking / sum(txn_count) OVER () AS cumulative_txn_share,
       sum(gross_volume) OVER ranking / nullif(sum(gross_volume) OVER (), 0) AS cumulative_volume_share
FROM totals WINDOW ranking AS (ORDER BY txn_count DESC, counterparty_id)
"""

MONTHLY_LEADERS = f"""
WITH totals AS (
    SELECT {_MONTH} AS month_start, channel, counterparty_id, count(*) AS txn_count, sum(amount) AS total_volume
    FROM stored_transactions WHERE transaction_timestamp IS NOT NULL AND isfinite(amount) AND counterparty_id <> ''
    GROUP BY ALL
), ranked AS (
    SELECT month_start, channel, counterparty_id,
           row_number() OVER (PARTITION BY month_start, channel ORDER BY round(total_volume, 4) DESC, counterparty_id)
               AS place,
           txn_count, total_volume
    FROM totals
)
SELECT this.*, earlier.place AS previous_place
FROM ranked this LEFT JOIN ranked earlier
ON this.month_start = earlier.month_start + INTERVAL 1 MONTH AND this.channel IS NOT DISTINCT FROM earlier.channel
   AND this.counterparty_id = earlier.counterparty_id
WHERE this.place <= 20
"""

AMOUNT_OUTLIERS = """
WITH amounts AS (SELECT transaction_id, mcc_code, amount FROM stored_transactions WHERE isfinite(amount)),
limits AS (
    SELECT mcc_code AS code, list(amount ORDER BY amount)[ceil(0.5 * count(*))::BIGINT] AS median_amount,
           list(amount ORDER BY amount)[ceil(0.99 * count(*))::BIGINT] AS p99_amount
    FROM amounts GROUP BY mcc_code
)
SELECT * EXCLUDE (code) FROM amounts JOIN limits ON mcc_code IS NOT DISTINCT FROM code WHERE amount > p99_amount
"""
