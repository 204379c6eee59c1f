"""SQL (DuckDB dialect) for the final results of the stream jobs,
computed as plain batch queries over the topic archive."""

from __future__ import annotations

from cardwash.plans.cleaning_sql import CLEAN_TRAINING_SQL, _amount, _first_valid_amount, _first_valid_terminal, repaired_sql
from cardwash.plans.monitoring_sql import SNAPSHOT_CTES

MESSAGES_CTE = """
msgs AS (
  SELECT topic, "partition", "offset", "timestamp", TRY(decode(value)) AS raw_text FROM tx_messages
),
checked AS (
  SELECT *, CASE WHEN json_valid(raw_text) THEN raw_text END AS txt FROM msgs
),
flagged AS (
  SELECT *, coalesce(json_type(txt) = 'OBJECT'
                     AND json_type(txt, '$.transaction_id') IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract(txt, '$.transaction_id') AS BIGINT) IS NOT NULL, false) AS usable
  FROM checked
)"""


def _json_int(field: str) -> str:
    return (f"CASE WHEN json_type(txt, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(txt, '$.{field}') AS BIGINT) END")


_AMOUNT_TEXT = _amount("json_extract_string(txt, '$.tx_amount')")

STREAM_CLEAN_CTES = f"""{MESSAGES_CTE},
parsed AS (
  SELECT TRY_CAST(json_extract(txt, '$.transaction_id') AS BIGINT) AS transaction_id,
         "timestamp" AS received_at, "partition", "offset",
         CASE WHEN json_type(txt, '$.tx_datetime') = 'VARCHAR' THEN json_extract_string(txt, '$.tx_datetime') END AS dt_text,
         {_json_int('customer_id')} AS customer_id,
         {_json_int('terminal_id')} AS terminal_id,
         CASE WHEN json_type(txt, '$.tx_amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN TRY_CAST(json_extract(txt, '$.tx_amount') AS DOUBLE)
              WHEN json_type(txt, '$.tx_amount') = 'VARCHAR' THEN {_AMOUNT_TEXT} END AS tx_amount
  FROM flagged WHERE usable
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, "partition", "offset") AS rn
    FROM parsed) WHERE rn = 1
),
repaired AS (SELECT *, {repaired_sql('dt_text')} AS tx_datetime FROM firsts),
live AS (
SELECT p.transaction_id, p.tx_datetime, p.customer_id,
       {_first_valid_terminal('p.terminal_id', 'h.terminal_id', 'd.most_freq_terminal')} AS terminal_id,
       {_first_valid_amount('p.tx_amount', 'h.median_amount', 'd.median_amount')} AS tx_amount,
       p.received_at, strftime(p.tx_datetime, '%Y-%m') AS month_year
FROM repaired p LEFT JOIN profile_history h ON p.customer_id = h.customer_id CROSS JOIN fill_defaults d
)"""

STREAM_CLEAN_SQL = f"WITH {STREAM_CLEAN_CTES} SELECT * FROM live"

STREAM_FEATURE_LOOKUP_SQL = f"""{SNAPSHOT_CTES},{STREAM_CLEAN_CTES},
keyed AS (
  SELECT l.transaction_id, l.customer_id,
         (SELECT max(as_of) FROM snap WHERE as_of <= coalesce(l.tx_datetime, l.received_at)) AS snapshot_as_of
  FROM live l
)
SELECT k.transaction_id, k.customer_id, k.snapshot_as_of,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN coalesce(s.count_7d, 0) END AS count_7d,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN s.mean_amount_7d END AS mean_amount_7d,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN coalesce(s.count_30d, 0) END AS count_30d,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN s.mean_amount_30d END AS mean_amount_30d
FROM keyed k LEFT JOIN snapshots s ON s.as_of = k.snapshot_as_of AND s.customer_id = k.customer_id"""

STREAM_QUARANTINE_SQL = f"""WITH {MESSAGES_CTE}
SELECT topic, "partition" AS partition, "offset" AS offset, "timestamp" AS timestamp, raw_text AS value_text
FROM flagged WHERE NOT usable"""

STREAM_PEAK_RATE_SQL = """WITH per_second AS (
  SELECT date_trunc('second', "timestamp") AS second, count(*) AS n FROM tx_messages GROUP BY 1
),
ranked AS (
  SELECT CAST(second AS DATE) AS day, second, n,
         row_number() OVER (PARTITION BY CAST(second AS DATE) ORDER BY n DESC, second) AS rn,
         sum(n) OVER (PARTITION BY CAST(second AS DATE)) AS messages
  FROM per_second
)
SELECT day, CAST(messages AS BIGINT) AS messages, n AS peak_count, second AS peak_second FROM ranked WHERE rn = 1"""

STREAM_LATE_ARRIVALS_SQL = f"""WITH {MESSAGES_CTE},
timed AS (
  SELECT "timestamp", CASE WHEN json_type(txt) = 'OBJECT' AND json_type(txt, '$.tx_datetime') = 'VARCHAR'
                           THEN json_extract_string(txt, '$.tx_datetime') END AS dt_text FROM checked
),
delays AS (SELECT CAST("timestamp" AS DATE) AS day, epoch_us("timestamp") - epoch_us({repaired_sql('dt_text')}) AS delay FROM timed)
SELECT day, count(*) AS messages, count(delay) AS timed_messages, count(*) FILTER (WHERE delay > 3600000000) AS late_messages,
       max(delay) / 1e6 AS max_delay_seconds FROM delays GROUP BY day"""

STREAM_FEATURE_REFRESH_SQL = f"""WITH arrived AS ({STREAM_CLEAN_SQL}), history AS ({CLEAN_TRAINING_SQL}),
active AS (
  SELECT customer_id, tx_datetime, tx_amount FROM history WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL
  UNION ALL SELECT customer_id, tx_datetime, tx_amount FROM arrived WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL
),
snap AS (SELECT range AS as_of FROM range(TIMESTAMP '2023-09-02', TIMESTAMP '2023-09-16', INTERVAL 1 DAY))
SELECT s.as_of, a.customer_id,
       count(*) FILTER (WHERE a.tx_datetime >= s.as_of - INTERVAL 7 DAY) AS count_7d,
       avg(a.tx_amount) FILTER (WHERE a.tx_datetime >= s.as_of - INTERVAL 7 DAY) AS mean_amount_7d,
       count(*) AS count_30d, avg(a.tx_amount) AS mean_amount_30d, max(a.tx_datetime) AS last_tx_at
FROM snap s JOIN active a ON a.tx_datetime >= s.as_of - INTERVAL 30 DAY AND a.tx_datetime < s.as_of
GROUP BY s.as_of, a.customer_id"""

STREAM_VELOCITY_FEATURES_SQL = f"""WITH arrived AS ({STREAM_CLEAN_SQL}), history AS ({CLEAN_TRAINING_SQL}),
known AS (
  SELECT customer_id, tx_datetime, terminal_id, tx_amount, received_at FROM arrived
  UNION ALL SELECT customer_id, tx_datetime, terminal_id, tx_amount, TIMESTAMP '0001-01-01' FROM history
),
earlier AS (
  SELECT a.transaction_id, k.*, k.tx_datetime >= a.tx_datetime - INTERVAL 1 HOUR AS in_hour
  FROM arrived a JOIN known k ON k.customer_id = a.customer_id AND k.received_at < a.received_at
    AND k.tx_datetime BETWEEN a.tx_datetime - INTERVAL 24 HOUR AND a.tx_datetime - INTERVAL 1 SECOND
),
sums AS (
  SELECT transaction_id, count(*) FILTER (WHERE in_hour) AS count_1h, sum(tx_amount) FILTER (WHERE in_hour) AS amount_1h,
         count(*) AS count_1d, sum(tx_amount) AS amount_1d, count(DISTINCT terminal_id) AS terminals_1d, max(tx_datetime) AS last_at
  FROM earlier GROUP BY transaction_id
)
SELECT a.transaction_id, a.customer_id, a.tx_datetime,
       CASE WHEN known_row THEN coalesce(count_1h, 0) END AS count_1h, CASE WHEN known_row THEN coalesce(amount_1h, 0.0) END AS amount_1h,
       CASE WHEN known_row THEN coalesce(count_1d, 0) END AS count_1d, CASE WHEN known_row THEN coalesce(amount_1d, 0.0) END AS amount_1d,
       CASE WHEN known_row THEN coalesce(terminals_1d, 0) END AS terminals_1d,
       (epoch_us(a.tx_datetime) - epoch_us(last_at)) // 1000000 AS seconds_since_last
FROM (SELECT *, customer_id IS NOT NULL AND tx_datetime IS NOT NULL AS known_row FROM arrived) a LEFT JOIN sums USING (transaction_id)"""
