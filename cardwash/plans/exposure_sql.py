"""SQL (DuckDB dialect) for the exposure reports."""

from __future__ import annotations

from cardwash.plans.cleaning_sql import CLEAN_CHAIN

PLACED_CTES = f"""{CLEAN_CHAIN},
placed AS (SELECT * FROM clean WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL AND tx_datetime IS NOT NULL)"""

COMMON_PURCHASE_POINTS_SQL = f"""{PLACED_CTES},
victims AS (SELECT customer_id, min(tx_datetime) AS first_fraud FROM placed WHERE tx_fraud = 1 GROUP BY customer_id),
hits AS (
  SELECT DISTINCT p.terminal_id, p.customer_id FROM placed p JOIN victims v ON p.customer_id = v.customer_id
  WHERE p.tx_datetime <= v.first_fraud - INTERVAL 1 SECOND AND p.tx_datetime >= v.first_fraud - INTERVAL 30 DAY
),
hit_counts AS (SELECT terminal_id, count(*) AS victims FROM hits GROUP BY terminal_id)
SELECT h.terminal_id, h.victims, count(DISTINCT p.customer_id) AS customers, h.victims / count(DISTINCT p.customer_id) AS victim_share,
       count(DISTINCT p.customer_id) FILTER (WHERE p.customer_id NOT IN (SELECT customer_id FROM victims)) AS unharmed_customers
FROM hit_counts h JOIN placed p ON h.terminal_id = p.terminal_id GROUP BY h.terminal_id, h.victims"""

REIDENTIFICATION_RISK_SQL = f"""{PLACED_CTES},
points AS (
  SELECT time_precision, terminal_id, date_trunc(time_precision, tx_datetime) AS t,
         count(DISTINCT customer_id) AS n, min(customer_id) AS customer_id
  FROM placed, (VALUES ('hour'), ('day'), ('month')) AS v(time_precision) GROUP BY ALL
)
SELECT time_precision, count(*) AS points, count(*) FILTER (WHERE n = 1) AS single_points,
       (SELECT count(DISTINCT customer_id) FROM placed) AS customers,
       count(DISTINCT customer_id) FILTER (WHERE n = 1) AS exposed_customers,
       count(DISTINCT customer_id) FILTER (WHERE n = 1) / (SELECT count(DISTINCT customer_id) FROM placed) AS exposed_share
FROM points GROUP BY time_precision"""

FRAUD_EPISODES_SQL = f"""{CLEAN_CHAIN},
decisions AS (
  SELECT transaction_id, min(scored_at) FILTER (WHERE decision = 1) AS model_at, arg_max(decision, (scored_at, request_id)) AS decision
  FROM prediction_log GROUP BY transaction_id
),
reports AS (
  SELECT transaction_id, min(received_at) AS customer_at FROM feedback
  WHERE lower(trim(verdict, ' ' || chr(9))) = 'fraud' GROUP BY transaction_id
),
frauds AS (
  SELECT c.customer_id, c.tx_datetime, CAST(round(c.tx_amount, 2) AS DECIMAL(18,2)) AS amount, model_at, customer_at,
         coalesce(decision, 0) <> 1 AS lost,
         coalesce(c.tx_datetime > lag(c.tx_datetime) OVER (PARTITION BY c.customer_id ORDER BY c.tx_datetime) + INTERVAL 7 DAY, true) AS begins
  FROM clean c LEFT JOIN decisions d ON d.transaction_id = c.transaction_id LEFT JOIN reports r ON r.transaction_id = c.transaction_id
  WHERE c.tx_fraud = 1 AND c.customer_id IS NOT NULL AND c.tx_datetime IS NOT NULL
),
numbered AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY customer_id ORDER BY tx_datetime RANGE UNBOUNDED PRECEDING) AS episode FROM frauds
),
noticed AS (
  SELECT *, min(least(model_at, customer_at)) OVER (PARTITION BY customer_id, episode) AS noticed_at FROM numbered
)
SELECT customer_id, min(tx_datetime) AS started_at, max(tx_datetime) AS ended_at, count(*) AS fraud_tx, noticed_at,
       CASE WHEN min(model_at) = noticed_at THEN 'model' WHEN noticed_at IS NOT NULL THEN 'customer' END AS noticed_by,
       coalesce(sum(amount) FILTER (WHERE lost), 0) AS lost_amount,
       coalesce(sum(amount) FILTER (WHERE lost AND tx_datetime > noticed_at), 0) AS avoidable_amount
FROM noticed GROUP BY customer_id, episode, noticed_at"""

# The rows and times of a release; the tokens depend on a secret.
SHARED_TIMES_SQL = f"""{PLACED_CTES},
by_hour AS (SELECT *, date_trunc('hour', tx_datetime) AS t, terminal_id AS place FROM placed),
hours AS (SELECT place, t FROM by_hour GROUP BY ALL HAVING count(DISTINCT customer_id) >= 5),
by_day AS (SELECT * REPLACE (date_trunc('day', tx_datetime) AS t) FROM by_hour ANTI JOIN hours USING (place, t)),
days AS (SELECT place, t FROM by_day GROUP BY ALL HAVING count(DISTINCT customer_id) >= 5),
by_month AS (SELECT * REPLACE (date_trunc('month', tx_datetime) AS t) FROM by_day ANTI JOIN days USING (place, t)),
months AS (SELECT place, t FROM by_month GROUP BY ALL HAVING count(DISTINCT customer_id) >= 5),
shown AS (
  SELECT 'hour' AS time_precision, * FROM by_hour SEMI JOIN hours USING (place, t)
  UNION ALL SELECT 'day', * FROM by_day SEMI JOIN days USING (place, t)
  UNION ALL SELECT 'month', * FROM by_month SEMI JOIN months USING (place, t)
)
SELECT time_precision, CAST(t AS TIMESTAMP) AS shown_time, tx_amount, tx_fraud, tx_fraud_scenario FROM shown"""
