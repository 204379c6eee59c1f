"""SQL (DuckDB dialect) for the monitoring, feedback and feature reports.

Written from the definitions with plain single-node constructs (running sums
with ``lag``, range windows over raw rows, a range join for snapshots), so
they check the distributed formulations of the Spark jobs.
"""

from __future__ import annotations

from cardwash.plans.cleaning_sql import CLEAN_CHAIN, CLEAN_INCREMENTAL_SQL, PROFILE_ROWS_SQL, repaired_sql

LABELED_CTES = f"""{CLEAN_CHAIN},
reqs AS (SELECT DISTINCT ON (request_id) * FROM prediction_log),
labels AS (
  SELECT transaction_id, min(tx_fraud) AS label FROM clean GROUP BY transaction_id
  HAVING min(tx_fraud) = max(tx_fraud)
),
lp AS (
  SELECT r.request_id, r.transaction_id, r.model_version, r.scored_at, r.score, r.threshold, r.decision, l.label
  FROM reqs r JOIN labels l ON r.transaction_id = l.transaction_id
),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY scored_at DESC, request_id DESC) AS rn
    FROM prediction_log) WHERE rn = 1
),
per_score AS (
  SELECT model_version, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM lp GROUP BY model_version, score
),
cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER (PARTITION BY model_version) AS p_all, sum(neg) OVER (PARTITION BY model_version) AS n_all
  FROM per_score
  WINDOW w AS (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
confusion AS (
  SELECT model_version, score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
         CAST(n_all - fp AS BIGINT) AS tn, CAST(p_all - tp AS BIGINT) AS fn,
         CASE WHEN n_all > 0 THEN fp / n_all END AS fpr,
         CASE WHEN (p_all - tp) + (n_all - fp) > 0 THEN (p_all - tp) / ((p_all - tp) + (n_all - fp)) END AS miss_rate,
         CASE WHEN p_all + n_all > 0 THEN 100.0 * (p_all - tp) / (p_all + n_all) END AS fn_per_100
  FROM cum
),
decided AS (
  SELECT c.month_year, c.tx_fraud, c.tx_amount, l.decision
  FROM clean c JOIN latest l ON c.transaction_id = l.transaction_id
)"""

LABELED_PREDICTIONS_SQL = f"{LABELED_CTES} SELECT * FROM lp"

LATEST_PREDICTION_SQL = f"{LABELED_CTES} SELECT * FROM latest"

CLASS_WEIGHTS_SQL = f"""{LABELED_CTES}
SELECT model_version, count(*) AS row_count, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 0) / count(*) AS alpha_pos,
       count(*) FILTER (WHERE label = 1) / count(*) AS alpha_neg
FROM lp GROUP BY model_version"""

FOCAL_LOSS_SQL = f"""{LABELED_CTES},
cw AS (
  SELECT model_version, count(*) FILTER (WHERE label = 0) / count(*) AS alpha_pos,
         count(*) FILTER (WHERE label = 1) / count(*) AS alpha_neg FROM lp GROUP BY model_version
),
terms AS (
  SELECT lp.model_version, lp.label,
         CASE WHEN label = 1 THEN least(greatest(score, 1e-7), 1 - 1e-7)
              ELSE 1 - least(greatest(score, 1e-7), 1 - 1e-7) END AS p_t,
         CASE WHEN label = 1 THEN cw.alpha_pos ELSE cw.alpha_neg END AS alpha_t
  FROM lp JOIN cw ON lp.model_version = cw.model_version
)
SELECT model_version, count(*) AS row_count, avg(-alpha_t * pow(1 - p_t, 2) * ln(p_t)) AS focal_loss,
       avg(-ln(p_t)) AS log_loss
FROM terms GROUP BY model_version"""

AUC_METRICS_SQL = f"""{LABELED_CTES},
pts AS (
  SELECT *, tp / p_all AS rec, tp / (tp + fp) AS prec,
         lag(tp / p_all, 1, 0) OVER o AS prev_rec, lag(tp / (tp + fp)) OVER o AS prev_prec
  FROM cum WINDOW o AS (PARTITION BY model_version ORDER BY score DESC)
)
SELECT model_version, CAST(p_all + n_all AS BIGINT) AS row_count, CAST(p_all AS BIGINT) AS positives,
       CASE WHEN p_all > 0 AND n_all > 0 THEN sum(pos * ((n_all - fp) + 0.5 * neg)) / (p_all * n_all) END AS roc_auc,
       CASE WHEN p_all > 0 AND n_all > 0 THEN sum((rec - prev_rec) * (prec + coalesce(prev_prec, prec)) / 2) END AS pr_auc
FROM pts GROUP BY model_version, p_all, n_all"""

CONFUSION_BY_THRESHOLD_SQL = f"""{LABELED_CTES}
SELECT *, coalesce(fpr <= 0.05 AND miss_rate <= 0.02, false) AS meets_targets FROM confusion"""

SELECT_THRESHOLD_SQL = f"""{LABELED_CTES},
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY threshold DESC) AS rn FROM confusion
    WHERE fpr <= 0.05 AND miss_rate <= 0.02) WHERE rn = 1
)
SELECT m.model_version, b.threshold, b.tp, b.fp, b.tn, b.fn, b.fpr, b.miss_rate, b.fn_per_100,
       b.threshold IS NOT NULL AS met
FROM (SELECT DISTINCT model_version FROM lp) m LEFT JOIN best b ON m.model_version = b.model_version"""

MONTHLY_FRAUD_LOSS_SQL = f"""{LABELED_CTES}
SELECT month_year, count(*) AS scored_tx, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_tx,
       count(*) FILTER (WHERE tx_fraud = 1 AND decision = 0) AS missed_tx,
       CAST(coalesce(sum(CAST(round(tx_amount, 2) AS DECIMAL(18,2))) FILTER (WHERE tx_fraud = 1 AND decision = 0), 0)
            AS DECIMAL(18,2)) AS missed_amount,
       coalesce(sum(CAST(round(tx_amount, 2) AS DECIMAL(18,2))) FILTER (WHERE tx_fraud = 1 AND decision = 0), 0)
            > 500000 AS over_cap
FROM decided GROUP BY month_year"""

MONTHLY_TARGETS_SQL = f"""{LABELED_CTES},
m AS (
  SELECT month_year, count(*) AS n,
         count(*) FILTER (WHERE decision = 1 AND tx_fraud = 0) AS fp,
         count(*) FILTER (WHERE decision = 0 AND tx_fraud = 0) AS tn,
         count(*) FILTER (WHERE decision = 0 AND tx_fraud = 1) AS fn,
         CAST(coalesce(sum(CAST(round(tx_amount, 2) AS DECIMAL(18,2))) FILTER (WHERE tx_fraud = 1 AND decision = 0), 0)
              AS DECIMAL(18,2)) AS missed_amount
  FROM decided GROUP BY month_year
)
SELECT month_year, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr,
       CASE WHEN fn + tn > 0 THEN fn / (fn + tn) END AS miss_rate,
       CASE WHEN n > 0 THEN 100.0 * fn / n END AS fn_per_100, missed_amount,
       coalesce(CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END <= 0.05, true) AS fpr_ok,
       coalesce(CASE WHEN fn + tn > 0 THEN fn / (fn + tn) END <= 0.02, true) AS miss_ok,
       missed_amount <= 500000 AS loss_ok
FROM m"""

FEEDBACK_CTES = f"""{LABELED_CTES},
fb AS (SELECT DISTINCT ON (feedback_id) * FROM feedback),
counted AS (
  SELECT * FROM (
    SELECT transaction_id, feedback_id, received_at,
           CASE lower(trim(verdict, ' ' || chr(9))) WHEN 'fraud' THEN 1 WHEN 'legit' THEN 0 END AS lab
    FROM fb) WHERE lab IS NOT NULL
),
win AS (
  SELECT * FROM (
    SELECT transaction_id, lab, received_at, count(*) OVER (PARTITION BY transaction_id) AS cnt,
           row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, feedback_id DESC) AS rn
    FROM counted) WHERE rn = 1
),
txs AS (SELECT transaction_id, max(tx_fraud) AS tx_fraud, min(month_year) AS month_year FROM clean GROUP BY transaction_id),
merged AS (
  SELECT t.transaction_id, t.tx_fraud, w.lab AS feedback_label, coalesce(w.lab, t.tx_fraud) AS label,
         w.received_at AS feedback_at, CAST(coalesce(w.cnt, 0) AS BIGINT) AS feedback_count, t.month_year
  FROM txs t LEFT JOIN win w ON t.transaction_id = w.transaction_id
)"""

MERGE_FEEDBACK_SQL = f"""{FEEDBACK_CTES}
SELECT transaction_id, tx_fraud, feedback_label, label, feedback_at, feedback_count FROM merged"""

FEEDBACK_OUTCOMES_SQL = f"""{FEEDBACK_CTES}
SELECT m.month_year,
       count(*) FILTER (WHERE l.decision = 1 AND m.feedback_label = 1) AS blocked_confirmed,
       count(*) FILTER (WHERE l.decision = 1 AND m.feedback_label = 0) AS blocked_disputed,
       count(*) FILTER (WHERE l.decision = 0 AND m.feedback_label = 1) AS passed_reported,
       count(*) FILTER (WHERE l.decision = 0 AND m.feedback_label = 0) AS passed_confirmed
FROM merged m JOIN latest l ON m.transaction_id = l.transaction_id
WHERE m.feedback_label IS NOT NULL GROUP BY m.month_year"""


def _trailing(key: str, days: int, what: str) -> str:
    frame = f"PARTITION BY {key} ORDER BY epoch RANGE BETWEEN {days * 86400} PRECEDING AND 1 PRECEDING"
    return f"CASE WHEN {key} IS NOT NULL THEN {what} OVER ({frame}) END"


BUILD_FEATURES_SQL = f"""{CLEAN_CHAIN},
timed AS (SELECT *, CAST(epoch(tx_datetime) AS BIGINT) AS epoch FROM clean WHERE tx_datetime IS NOT NULL)
SELECT transaction_id, customer_id, terminal_id, tx_datetime, tx_amount,
       hour(tx_datetime) AS hour, isodow(tx_datetime) AS weekday,
       {_trailing('customer_id', 1, 'count(*)')} AS cust_count_1d,
       {_trailing('customer_id', 1, 'avg(tx_amount)')} AS cust_mean_amount_1d,
       {_trailing('customer_id', 7, 'count(*)')} AS cust_count_7d,
       {_trailing('customer_id', 7, 'avg(tx_amount)')} AS cust_mean_amount_7d,
       {_trailing('customer_id', 30, 'count(*)')} AS cust_count_30d,
       {_trailing('customer_id', 30, 'avg(tx_amount)')} AS cust_mean_amount_30d,
       {_trailing('terminal_id', 1, 'count(*)')} AS term_count_1d,
       {_trailing('terminal_id', 7, 'count(*)')} AS term_count_7d,
       {_trailing('terminal_id', 30, 'count(*)')} AS term_count_30d
FROM timed"""

SNAPSHOT_CTES = f"""{CLEAN_CHAIN},
snap AS (SELECT range AS as_of FROM range(TIMESTAMP '2023-03-02', TIMESTAMP '2023-09-02', INTERVAL 1 DAY)),
active AS (SELECT customer_id, tx_datetime, tx_amount FROM clean WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL),
snapshots AS (
  SELECT s.as_of, a.customer_id,
         count(*) FILTER (WHERE a.tx_datetime >= s.as_of - INTERVAL 7 DAY) AS count_7d,
         avg(a.tx_amount) FILTER (WHERE a.tx_datetime >= s.as_of - INTERVAL 7 DAY) AS mean_amount_7d,
         count(*) AS count_30d, avg(a.tx_amount) AS mean_amount_30d, max(a.tx_datetime) AS last_tx_at
  FROM snap s JOIN active a ON a.tx_datetime >= s.as_of - INTERVAL 30 DAY AND a.tx_datetime < s.as_of
  GROUP BY s.as_of, a.customer_id
)"""

FEATURE_SNAPSHOT_SQL = f"{SNAPSHOT_CTES} SELECT * FROM snapshots"

FEATURE_ASOF_LOOKUP_SQL = f"""{SNAPSHOT_CTES},
reqs AS (SELECT DISTINCT ON (request_id) request_id, transaction_id, customer_id, scored_at FROM prediction_log),
keyed AS (SELECT r.*, (SELECT max(as_of) FROM snap WHERE as_of <= r.scored_at) AS snapshot_as_of FROM reqs r)
SELECT k.request_id, k.transaction_id, k.customer_id, k.scored_at, k.snapshot_as_of,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN coalesce(s.count_7d, 0) END AS count_7d,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN s.mean_amount_7d END AS mean_amount_7d,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN coalesce(s.count_30d, 0) END AS count_30d,
       CASE WHEN k.customer_id IS NOT NULL AND k.snapshot_as_of IS NOT NULL THEN s.mean_amount_30d END AS mean_amount_30d
FROM keyed k LEFT JOIN snapshots s ON s.as_of = k.snapshot_as_of AND s.customer_id = k.customer_id"""

MODEL_DRIFT_SQL = """WITH reqs AS (
  SELECT DISTINCT ON (request_id) model_version, CAST("scored_at" AS DATE) AS day, scored_at, score FROM prediction_log
),
ranked AS (
  SELECT model_version, day, score, row_number() OVER (PARTITION BY model_version, day ORDER BY score) AS rn,
         count(*) OVER (PARTITION BY model_version, day) AS n FROM reqs
),
trained AS (
  SELECT model_version, score, row_number() OVER (PARTITION BY model_version ORDER BY score) AS rn,
         count(*) OVER (PARTITION BY model_version) AS n FROM reqs WHERE scored_at < TIMESTAMP '2023-07-01'
),
deciles AS (SELECT CAST(range AS INT) AS decile FROM range(1, 10)),
limits AS (SELECT model_version, decile, score FROM trained, deciles WHERE rn = (decile * n + 9) // 10)
SELECT r.model_version, r.day, d.decile, r.n AS requests, r.score, l.score AS training_score,
       CASE WHEN l.score IS NOT NULL THEN (
         SELECT count(*) FROM reqs q WHERE q.model_version = r.model_version AND q.day = r.day AND q.score <= l.score) / r.n END AS share_below
FROM ranked r JOIN deciles d ON r.rn = (d.decile * r.n + 9) // 10
LEFT JOIN limits l ON l.model_version = r.model_version AND l.decile = d.decile"""

PROMOTE_MODEL_SQL = f"""{LABELED_CTES},
last_scores AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, transaction_id ORDER BY scored_at DESC, request_id DESC) AS rn
                 FROM lp) WHERE rn = 1
),
shared AS (
  SELECT c.model_version AS candidate, c.label, c.score, c.decision, d.score AS own_score, d.decision AS own_decision
  FROM last_scores c JOIN last_scores d ON c.transaction_id = d.transaction_id AND d.model_version = 'fraud-lr-1.4.0'
  WHERE c.model_version <> 'fraud-lr-1.4.0'
),
sides AS (
  SELECT candidate, 'new' AS side, score, label FROM shared UNION ALL SELECT candidate, 'own', own_score, label FROM shared
),
steps AS (SELECT candidate, side, score, sum(label) AS pos, sum(1 - label) AS neg FROM sides GROUP BY ALL),
curve AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER p AS p_all, sum(neg) OVER p AS n_all
  FROM steps WINDOW w AS (PARTITION BY candidate, side ORDER BY score DESC ROWS UNBOUNDED PRECEDING), p AS (PARTITION BY candidate, side)
),
areas AS (
  SELECT candidate, side,
         CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN sum(pos * (n_all - fp + neg / 2)) / (max(p_all) * max(n_all)) END AS roc,
         CASE WHEN max(p_all) > 0 AND max(n_all) > 0 THEN sum(pos / p_all * (tp / (tp + fp) +
              CASE WHEN tp + fp > pos + neg THEN (tp - pos) / (tp + fp - pos - neg) ELSE tp / (tp + fp) END) / 2) END AS pr
  FROM curve GROUP BY candidate, side
)
SELECT v.candidate, (SELECT count(*) FROM shared s WHERE s.candidate = v.candidate) AS transactions,
       (SELECT count(*) FROM shared s WHERE s.candidate = v.candidate AND label = 1) AS frauds,
       a.roc AS roc_auc, b.roc AS deployed_roc_auc, a.pr AS pr_auc, b.pr AS deployed_pr_auc,
       (SELECT count(*) FROM shared s WHERE s.candidate = v.candidate AND decision = 1 AND own_decision = 0) AS newly_blocked,
       (SELECT count(*) FROM shared s WHERE s.candidate = v.candidate AND decision = 0 AND own_decision = 1) AS newly_passed,
       coalesce(a.roc - b.roc > 0.000001 AND a.pr - b.pr > 0.000001, false) AS promote
FROM (SELECT DISTINCT model_version AS candidate FROM prediction_log WHERE model_version <> 'fraud-lr-1.4.0') v
LEFT JOIN areas a ON a.candidate = v.candidate AND a.side = 'new' LEFT JOIN areas b ON b.candidate = v.candidate AND b.side = 'own'"""

SCORE_NEW_FILES_SQL = f"""WITH fresh AS ({CLEAN_INCREMENTAL_SQL}), snaps AS ({FEATURE_SNAPSHOT_SQL}),
known AS (
  SELECT f.*, s.mean_amount_30d FROM fresh f LEFT JOIN snaps s ON s.customer_id = f.customer_id
    AND s.as_of = least(date_trunc('day', f.tx_datetime), TIMESTAMP '2023-09-01')
  WHERE f.tx_datetime IS NOT NULL
),
scored AS (
  SELECT *, 1 / (1 + exp(-(-6 + coalesce(ln(1 + tx_amount), 0) - 0.4 * coalesce(ln(1 + mean_amount_30d), 0)
              + CASE WHEN hour(tx_datetime) < 6 OR hour(tx_datetime) >= 22 THEN 1.5 ELSE 0 END))) AS score FROM known
)
SELECT transaction_id, customer_id, tx_datetime, tx_amount, source_file, 'given-1' AS model_version, score, 0.3::DOUBLE AS threshold,
       CASE WHEN score >= 0.3 THEN 1 ELSE 0 END AS decision FROM scored"""

_KNOWN_ROWS = PROFILE_ROWS_SQL.replace("WHERE tx_datetime", f"WHERE {repaired_sql('tx_datetime')} < TIMESTAMP '2023-08-01' AND tx_datetime")
_KNOWN_FEATURES = BUILD_FEATURES_SQL.replace(PROFILE_ROWS_SQL, _KNOWN_ROWS).replace("SELECT transaction_id, customer_id, terminal_id, tx_datetime, tx_amount,\n       hour", "SELECT tx_fraud, transaction_id, customer_id, terminal_id, tx_datetime, tx_amount,\n       hour")

RETRAINING_SET_SQL = f"""WITH features AS MATERIALIZED ({_KNOWN_FEATURES}),
verdicts AS (
  SELECT * FROM (
    SELECT transaction_id, lab, row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, feedback_id DESC) AS rn
    FROM (SELECT *, CASE lower(trim(verdict, ' ' || chr(9))) WHEN 'fraud' THEN 1 WHEN 'legit' THEN 0 END AS lab FROM feedback)
    WHERE lab IS NOT NULL AND received_at < TIMESTAMP '2023-08-01') WHERE rn = 1
),
frauds AS (SELECT terminal_id, tx_datetime FROM features WHERE tx_fraud = 1)
SELECT f.* EXCLUDE (tx_fraud),
       CASE WHEN terminal_id IS NOT NULL THEN (
         SELECT count(*) FROM frauds x WHERE x.terminal_id = f.terminal_id
           AND x.tx_datetime BETWEEN f.tx_datetime - INTERVAL 37 DAY AND f.tx_datetime - INTERVAL 7 DAY) END AS term_fraud_30d,
       coalesce(v.lab, f.tx_fraud) AS label
FROM features f LEFT JOIN verdicts v ON f.transaction_id = v.transaction_id"""

THRESHOLD_BACKTEST_SQL = f"""{LABELED_CTES},
tx_amounts AS (SELECT transaction_id, max(tx_amount) AS amount FROM clean GROUP BY transaction_id),
rows AS (
  SELECT lp.model_version, strftime(scored_at, '%Y-%m') AS month, score, label,
         CASE WHEN label = 1 THEN coalesce(CAST(round(amount, 2) AS DECIMAL(18,2)), 0) ELSE 0 END AS loss
  FROM lp JOIN tx_amounts USING (transaction_id)
),
steps AS (
  SELECT model_version, month, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg, sum(loss) AS loss
  FROM rows GROUP BY ALL
),
curve AS (
  SELECT model_version, month, score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(loss) OVER w AS saved
  FROM steps WINDOW w AS (PARTITION BY model_version, month ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
),
months AS (SELECT model_version, month, sum(pos) AS p, sum(neg) AS n, sum(loss) AS loss FROM steps GROUP BY ALL),
candidates AS (SELECT model_version, score, min(month) AS since FROM steps GROUP BY ALL),
tried AS (SELECT c.*, m.month, m.p, m.n, m.loss FROM candidates c JOIN months m USING (model_version)),
counted AS (
  SELECT t.model_version, t.score, t.since, t.month, coalesce(k.fp, 0) AS fp, t.n - coalesce(k.fp, 0) AS tn, t.p - coalesce(k.tp, 0) AS fn,
         t.loss - coalesce(k.saved, 0) AS missed
  FROM tried t ASOF LEFT JOIN curve k ON k.model_version = t.model_version AND k.month = t.month AND t.score <= k.score
),
judged AS (
  SELECT *, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr, CASE WHEN fn + tn > 0 THEN fn / (fn + tn) END AS miss_rate,
         coalesce(fpr <= 0.05, true) AND coalesce(miss_rate <= 0.02, true) AND missed <= 500000 AS passes
  FROM counted
),
safe AS (
  SELECT m.model_version, m.month, j.score FROM months m JOIN judged j ON j.model_version = m.model_version AND j.month < m.month
  GROUP BY ALL HAVING bool_and(j.passes) AND min(j.since) < m.month
),
chosen AS (SELECT model_version, month, max(score) AS threshold FROM safe GROUP BY ALL)
SELECT m.model_version, m.month, CAST(m.p + m.n AS BIGINT) AS requests, c.threshold, j.fpr, j.miss_rate,
       CAST(j.missed AS DECIMAL(18,2)) AS missed_amount, j.passes AS held
FROM months m LEFT JOIN chosen c ON c.model_version = m.model_version AND c.month = m.month
LEFT JOIN judged j ON j.model_version = m.model_version AND j.month = m.month AND j.score = c.threshold"""
