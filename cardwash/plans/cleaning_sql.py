"""SQL (DuckDB dialect) stating what the cleaning queries return.

Each query runs over the stored tables registered as views under their own
names (``raw_transactions``, ``prediction_log``, ...). They are independent
statements of the rules, written straight from the definitions, and serve as
oracles in the tests: DuckDB evaluates them and the Spark jobs must agree.
"""

from __future__ import annotations


def _int(column: str, sql_type: str) -> str:
    text = f"trim({column}, ' ' || chr(9))"
    return (
        f"CASE WHEN regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
        f"THEN TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)', 1) AS {sql_type}) END"
    )


def _amount(column: str) -> str:
    text = f"trim({column}, ' ' || chr(9))"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return (
        f"CASE WHEN regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$') "
        f"AND NOT isinf({value}) AND NOT isnan({value}) THEN {value} END"
    )


TIME_PATTERN = "'^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( ([0-9]{1,2}):([0-9]{1,2})(:([0-9]{1,2})(\\.[0-9]+)?)?)?$'"


def repaired_sql(column: str) -> str:
    """Repaired timestamp of a time text column."""
    def grp(i: int) -> str:
        return f"regexp_extract({column}, {TIME_PATTERN}, {i})"

    def clock(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif({grp(i)}, '') AS INTEGER), 0)"

    day = f"TRY_CAST({grp(1)} || '-' || {grp(2)} || '-' || {grp(3)} AS DATE)"
    seconds = f"({clock(5)} * 3600 + {clock(6)} * 60 + {clock(8)})"
    return (
        f"CASE WHEN regexp_matches({column}, {TIME_PATTERN}) "
        f"THEN CAST({day} AS TIMESTAMP) + to_seconds({seconds}) END"
    )


def typed_cte(source: str = "raw_transactions") -> str:
    """CTE ``typed``: the rows of ``source`` typed by the declared schema."""
    return f"""
typed AS (
  SELECT {_int('transaction_id', 'BIGINT')} AS transaction_id,
         tx_datetime,
         {_int('customer_id', 'BIGINT')} AS customer_id,
         {_int('terminal_id', 'BIGINT')} AS terminal_id,
         {_amount('tx_amount')} AS tx_amount,
         {_int('tx_time_seconds', 'BIGINT')} AS tx_time_seconds,
         {_int('tx_time_days', 'INTEGER')} AS tx_time_days,
         {_int('tx_fraud', 'INTEGER')} AS tx_fraud,
         {_int('tx_fraud_scenario', 'INTEGER')} AS tx_fraud_scenario,
         source_file
  FROM {source}
)"""


TYPED_SQL = typed_cte()

DEDUP_SQL = """
dedup AS (
  SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds,
         tx_time_days, tx_fraud, tx_fraud_scenario, min(source_file) AS source_file
  FROM typed
  GROUP BY ALL
)"""

PROFILE_ROWS_SQL = f"""
prow AS (
  SELECT transaction_id, {repaired_sql('tx_datetime')} AS tx_datetime, customer_id, terminal_id, tx_amount,
         tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario, source_file
  FROM dedup
  WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL AND tx_fraud IS NOT NULL
    AND tx_fraud_scenario IS NOT NULL
)"""

PROFILES_SQL = """
amounts AS (
  SELECT customer_id, tx_amount FROM prow
  WHERE tx_amount IS NOT NULL AND NOT isnan(tx_amount) AND tx_amount > 0
),
cust_amounts AS (
  SELECT customer_id, avg(tx_amount) AS average_amount, quantile_disc(tx_amount, 0.5) AS median_amount
  FROM amounts WHERE customer_id IS NOT NULL GROUP BY customer_id
),
term_counts AS (
  SELECT customer_id, terminal_id, count(*) AS tx_count FROM prow
  WHERE customer_id IS NOT NULL AND terminal_id IS NOT NULL AND terminal_id >= 0
  GROUP BY customer_id, terminal_id
),
modal AS (
  SELECT customer_id, terminal_id, tx_count FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY tx_count DESC, terminal_id) AS rn
    FROM term_counts) WHERE rn = 1 AND tx_count > 1
),
cprof AS (
  SELECT coalesce(a.customer_id, m.customer_id) AS customer_id, a.average_amount, a.median_amount, m.terminal_id
  FROM cust_amounts a FULL OUTER JOIN modal m ON a.customer_id = m.customer_id
),
gterm AS (
  SELECT terminal_id, count(*) AS tx_count FROM prow
  WHERE terminal_id IS NOT NULL AND terminal_id >= 0 GROUP BY terminal_id
),
gprof AS (
  SELECT (SELECT terminal_id FROM gterm ORDER BY tx_count DESC, terminal_id LIMIT 1) AS most_freq_terminal,
         (SELECT avg(tx_amount) FROM amounts) AS average_amount,
         (SELECT quantile_disc(tx_amount, 0.5) FROM amounts) AS median_amount
)"""


def _first_valid_terminal(*candidates: str) -> str:
    whens = " ".join(f"WHEN {c} IS NOT NULL AND {c} >= 0 THEN {c}" for c in candidates)
    return f"CASE {whens} END"


def _first_valid_amount(*candidates: str) -> str:
    whens = " ".join(f"WHEN {c} IS NOT NULL AND NOT isnan({c}) AND {c} > 0 THEN {c}" for c in candidates)
    return f"CASE {whens} END"


CLEAN_SQL = f"""
clean AS (
  SELECT p.transaction_id, p.tx_datetime, p.customer_id,
         {_first_valid_terminal('p.terminal_id', 'c.terminal_id', 'g.most_freq_terminal')} AS terminal_id,
         {_first_valid_amount('p.tx_amount', 'c.median_amount', 'g.median_amount')} AS tx_amount,
         p.tx_time_seconds, p.tx_time_days, p.tx_fraud, p.tx_fraud_scenario,
         strftime(p.tx_datetime, '%Y-%m') AS month_year,
         CASE WHEN p.terminal_id >= 0 THEN 'kept' WHEN c.terminal_id >= 0 THEN 'customer'
              WHEN g.most_freq_terminal >= 0 THEN 'global' ELSE 'unfilled' END AS terminal_source,
         CASE WHEN p.tx_amount > 0 AND NOT isnan(p.tx_amount) THEN 'kept'
              WHEN c.median_amount > 0 AND NOT isnan(c.median_amount) THEN 'customer'
              WHEN g.median_amount > 0 AND NOT isnan(g.median_amount) THEN 'global' ELSE 'unfilled' END AS amount_source
  FROM prow p LEFT JOIN cprof c ON p.customer_id = c.customer_id CROSS JOIN gprof g
)"""

CLEAN_CHAIN = f"WITH {TYPED_SQL},{DEDUP_SQL},{PROFILE_ROWS_SQL},{PROFILES_SQL},{CLEAN_SQL}"

CAST_TO_SCHEMA_SQL = f"WITH {TYPED_SQL} SELECT * FROM typed"

DEDUP_ROWS_SQL = f"WITH {TYPED_SQL},{DEDUP_SQL} SELECT * FROM dedup"

TRAINING_ROWS_SQL = f"""WITH {TYPED_SQL},{DEDUP_SQL}
SELECT * FROM dedup WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL AND tx_fraud IS NOT NULL
  AND tx_fraud_scenario IS NOT NULL"""

REPAIR_TIMESTAMP_SQL = f"""SELECT transaction_id, source_file, tx_datetime, {repaired_sql('tx_datetime')} AS repaired
FROM raw_transactions"""

CLEAN_TRAINING_SQL = f"""{CLEAN_CHAIN}
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
       tx_fraud, tx_fraud_scenario, month_year FROM clean"""

MONTHLY_CLEAN_TOTALS_SQL = f"""{CLEAN_CHAIN}
SELECT month_year, count(*) AS tx_count, CAST(sum(CAST(round(tx_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
FROM clean GROUP BY month_year"""

FILL_SOURCE_COUNTS_SQL = f"""{CLEAN_CHAIN}
SELECT month_year, count(*) AS row_count,
  count(*) FILTER (WHERE terminal_source = 'kept') AS terminal_kept,
  count(*) FILTER (WHERE terminal_source = 'customer') AS terminal_from_customer,
  count(*) FILTER (WHERE terminal_source = 'global') AS terminal_from_global,
  count(*) FILTER (WHERE terminal_source = 'unfilled') AS terminal_unfilled,
  count(*) FILTER (WHERE amount_source = 'kept') AS amount_kept,
  count(*) FILTER (WHERE amount_source = 'customer') AS amount_from_customer,
  count(*) FILTER (WHERE amount_source = 'global') AS amount_from_global,
  count(*) FILTER (WHERE amount_source = 'unfilled') AS amount_unfilled
FROM clean GROUP BY month_year"""

LABEL_BALANCE_SQL = f"""{CLEAN_CHAIN}
SELECT month_year, tx_fraud_scenario, count(*) AS row_count, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows,
       CAST(sum(CAST(round(tx_amount, 2) AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM clean GROUP BY month_year, tx_fraud_scenario"""

CUSTOMER_TERMINAL_COUNTS_SQL = f"{CLEAN_CHAIN} SELECT * FROM term_counts"

CUSTOMER_MODAL_TERMINAL_SQL = f"{CLEAN_CHAIN} SELECT * FROM modal"

GLOBAL_MODAL_TERMINAL_SQL = f"""{CLEAN_CHAIN}
SELECT (SELECT terminal_id FROM gterm ORDER BY tx_count DESC, terminal_id LIMIT 1) AS most_freq_terminal,
       coalesce((SELECT max(tx_count) FROM gterm), 0) AS tx_count"""

CUSTOMER_PROFILE_SQL = f"{CLEAN_CHAIN} SELECT customer_id, average_amount, median_amount, terminal_id FROM cprof"

GLOBAL_PROFILE_SQL = f"{CLEAN_CHAIN} SELECT * FROM gprof"

TIME_SPLIT_SQL = f"""{CLEAN_CHAIN}
SELECT transaction_id, tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
       tx_fraud, tx_fraud_scenario, month_year,
       CASE WHEN tx_datetime < TIMESTAMP '2023-07-01 00:00:00' THEN 'train'
            WHEN tx_datetime < TIMESTAMP '2023-08-01 00:00:00' THEN 'valid' ELSE 'test' END AS split
FROM clean WHERE tx_datetime IS NOT NULL"""

PEAK_TRANSACTION_RATE_SQL = f"""{CLEAN_CHAIN},
per_second AS (
  SELECT date_trunc('second', tx_datetime) AS second, count(*) AS n FROM clean
  WHERE tx_datetime IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT CAST(second AS DATE) AS day, second, n,
         row_number() OVER (PARTITION BY CAST(second AS DATE) ORDER BY n DESC, second) AS rn,
         sum(n) OVER (PARTITION BY CAST(second AS DATE)) AS day_count
  FROM per_second
)
SELECT day, CAST(day_count AS BIGINT) AS day_count, n AS peak_count, second AS peak_second FROM ranked WHERE rn = 1"""

INVALID_VALUE_REPORT_SQL = f"""WITH {TYPED_SQL},
per_file AS (
  SELECT source_file, count(*) AS row_count FROM raw_transactions GROUP BY source_file
),
distinct_rows AS (
  SELECT source_file, count(*) AS n FROM (
    SELECT DISTINCT source_file, transaction_id, tx_datetime, customer_id, terminal_id, tx_amount,
           tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario FROM raw_transactions)
  GROUP BY source_file
),
flags AS (
  SELECT source_file,
    count(*) FILTER (WHERE tx_datetime = 'tx_datetime') AS header_rows,
    count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
    count(*) FILTER (WHERE {repaired_sql('tx_datetime')} IS NULL) AS bad_timestamp,
    count(*) FILTER (WHERE terminal_id IS NULL OR terminal_id < 0) AS invalid_terminal,
    count(*) FILTER (WHERE tx_amount IS NULL OR isnan(tx_amount) OR tx_amount <= 0) AS invalid_amount,
    count(*) FILTER (WHERE tx_fraud IS NULL OR tx_fraud_scenario IS NULL) AS missing_label
  FROM typed GROUP BY source_file
)
SELECT p.source_file, p.row_count, p.row_count - d.n AS duplicate_rows, f.header_rows, f.null_customer,
       f.bad_timestamp, f.invalid_terminal, f.invalid_amount, f.missing_label
FROM per_file p JOIN distinct_rows d USING (source_file) JOIN flags f USING (source_file)"""

TRAINING_DROP_REPORT_SQL = f"""WITH {TYPED_SQL},{DEDUP_SQL}
SELECT (SELECT count(*) FROM raw_transactions) AS raw_rows,
       (SELECT count(*) FROM raw_transactions) - (SELECT count(*) FROM dedup) AS duplicates_removed,
       count(*) FILTER (WHERE tx_datetime IS NULL) AS null_time_text,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE tx_fraud IS NULL) AS null_fraud,
       count(*) FILTER (WHERE tx_fraud_scenario IS NULL) AS null_scenario,
       count(*) FILTER (WHERE tx_datetime IS NOT NULL AND customer_id IS NOT NULL AND tx_fraud IS NOT NULL
                        AND tx_fraud_scenario IS NOT NULL) AS kept_rows
FROM dedup"""

DUPLICATE_ID_CONFLICTS_SQL = f"""WITH {TYPED_SQL}
SELECT transaction_id, versions, copies, files FROM (
  SELECT transaction_id,
         count(DISTINCT (tx_datetime, customer_id, terminal_id, tx_amount, tx_time_seconds, tx_time_days,
                         tx_fraud, tx_fraud_scenario)) AS versions,
         count(*) AS copies, count(DISTINCT source_file) AS files
  FROM typed WHERE transaction_id IS NOT NULL GROUP BY transaction_id)
WHERE versions > 1"""

FILE_MONTH_SQL = ("CASE WHEN regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '20[0-9]{2}-[01]?[0-9]') "
                  "THEN regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(20[0-9]{2})-([01]?[0-9])', 1) || '-' || "
                  "lpad(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '(20[0-9]{2})-([01]?[0-9])', 2), 2, '0') END")

CROSS_MONTH_ROWS_SQL = f"""SELECT * FROM (
  SELECT transaction_id, source_file, {FILE_MONTH_SQL} AS file_month,
         strftime({repaired_sql('tx_datetime')}, '%Y-%m') AS row_month,
         {repaired_sql('tx_datetime')} AS repaired
  FROM raw_transactions)
WHERE file_month IS NOT NULL AND row_month IS NOT NULL AND file_month <> row_month"""

LATE_FILE_ROWS_SQL = f"""WITH dated AS (
  SELECT source_file,
         TRY_CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '20[0-9]{{2}}-[0-9]{{1,2}}-[0-9]{{1,2}}', 0) AS DATE) AS file_date,
         CAST({repaired_sql('tx_datetime')} AS DATE) AS row_date
  FROM raw_transactions
)
SELECT source_file, file_date, count(*) AS row_count,
       count(*) FILTER (WHERE row_date < file_date) AS late_rows,
       CAST(max(CASE WHEN row_date < file_date THEN file_date - row_date END) AS INTEGER) AS max_days_late
FROM dated WHERE file_date IS NOT NULL GROUP BY source_file, file_date"""


# --- listing and incremental cleaning -------------------------------------------------

BASE_NAME = "regexp_extract(key, '([^/]*)$', 1)"
MONTH_IN_NAME = "'20[0-9]{2}-[01]?[0-9]'"


def _normalised_month(text: str) -> str:
    return (f"CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{1,2}}$') THEN "
            f"split_part({text}, '-', 1) || '-' || lpad(split_part({text}, '-', 2), 2, '0') ELSE {text} END")


LISTING_CTES = f"""
raw_files AS (
  SELECT key, {BASE_NAME} AS base_name, regexp_extract({BASE_NAME}, {MONTH_IN_NAME}, 0) AS month_text, size
  FROM bucket_objects WHERE starts_with(key, 'raw/') AND regexp_matches({BASE_NAME}, {MONTH_IN_NAME})
),
cleaned AS (
  SELECT DISTINCT {_normalised_month("regexp_extract(key, '(^|/)month_year=([^/]*)(/|$)', 2)")} AS month_key
  FROM bucket_objects WHERE starts_with(key, 'clean/') AND regexp_matches(key, '(^|/)month_year=([^/]*)(/|$)')
),
new_files AS (
  SELECT key, {_normalised_month('month_text')} AS month_key, size FROM raw_files
  WHERE {_normalised_month('month_text')} NOT IN (SELECT month_key FROM cleaned)
),
raw_new AS (
  SELECT * FROM raw_transactions WHERE source_file IN (SELECT key FROM new_files)
)"""

FILE_MONTH_KEYS_SQL = f"""WITH {LISTING_CTES}
SELECT key, base_name, month_text, {_normalised_month('month_text')} AS month_key FROM raw_files"""

DISCOVER_NEW_FILES_SQL = f"WITH {LISTING_CTES} SELECT key, month_key, size FROM new_files"

READ_NEW_FILES_SQL = f"WITH {LISTING_CTES} SELECT * FROM raw_new"

PROFILE_COVERAGE_SQL = f"""WITH {LISTING_CTES},{typed_cte('raw_new')}
SELECT source_file, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_customer,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM profile_history)) AS in_history,
       count(*) FILTER (WHERE customer_id IS NOT NULL
                        AND customer_id NOT IN (SELECT customer_id FROM profile_history)) AS not_in_history
FROM typed GROUP BY source_file"""

INCREMENTAL_ROWS_SQL = f"""
prow AS (
  SELECT transaction_id, {repaired_sql('tx_datetime')} AS tx_datetime, customer_id, terminal_id, tx_amount,
         tx_time_seconds, tx_time_days, tx_fraud, tx_fraud_scenario, source_file
  FROM typed
)"""


def _incremental_sql(batch_first: bool) -> str:
    terminals = ["p.terminal_id"] + (["c.terminal_id", "g.most_freq_terminal"] if batch_first else []) + [
        "h.terminal_id", "d.most_freq_terminal"]
    amounts = ["p.tx_amount"] + (["c.median_amount", "g.median_amount"] if batch_first else []) + [
        "h.median_amount", "d.median_amount"]
    return f"""WITH {LISTING_CTES},{typed_cte('raw_new')},{INCREMENTAL_ROWS_SQL},{PROFILES_SQL}
SELECT p.transaction_id, p.tx_datetime, p.customer_id,
       {_first_valid_terminal(*terminals)} AS terminal_id,
       {_first_valid_amount(*amounts)} AS tx_amount,
       p.tx_time_seconds, p.tx_time_days, p.tx_fraud, p.tx_fraud_scenario,
       strftime(p.tx_datetime, '%Y-%m') AS month_year, p.source_file
FROM prow p
LEFT JOIN cprof c ON p.customer_id = c.customer_id
CROSS JOIN gprof g
LEFT JOIN profile_history h ON p.customer_id = h.customer_id
CROSS JOIN fill_defaults d"""


CLEAN_INCREMENTAL_SQL = _incremental_sql(batch_first=True)

CLEAN_INCREMENTAL_HISTORY_ONLY_SQL = _incremental_sql(batch_first=False)

REFRESH_PROFILE_STORE_SQL = f"""{CLEAN_CHAIN}
SELECT coalesce(n.customer_id, h.customer_id) AS customer_id,
       CASE WHEN n.customer_id IS NOT NULL THEN n.average_amount ELSE h.average_amount END AS average_amount,
       CASE WHEN n.customer_id IS NOT NULL THEN n.median_amount ELSE h.median_amount END AS median_amount,
       CASE WHEN n.customer_id IS NOT NULL THEN n.terminal_id ELSE h.terminal_id END AS terminal_id,
       n.customer_id IS NOT NULL AS from_new
FROM profile_history h FULL OUTER JOIN cprof n ON h.customer_id = n.customer_id"""

# Populations behind the sketch statistics, for rank checks: the valid amounts
# of the profile rows per customer, and the distinct requests' latencies.
VALID_AMOUNTS_SQL = f"""{CLEAN_CHAIN} SELECT customer_id, tx_amount FROM amounts"""

REQUEST_LATENCIES_SQL = """SELECT model_version, CAST("scored_at" AS DATE) AS day, latency_ms
FROM (SELECT DISTINCT ON (request_id) * FROM prediction_log)"""

FILL_DRIFT_SQL = f"""WITH {LISTING_CTES},{typed_cte('raw_new')},
dated AS (SELECT t.*, n.month_key FROM typed t JOIN new_files n ON t.source_file = n.key),
med AS (
  SELECT month_key, customer_id, quantile_disc(tx_amount, 0.5) AS median_amount FROM dated
  WHERE customer_id IS NOT NULL AND tx_amount > 0 AND NOT isnan(tx_amount) GROUP BY ALL
),
used AS (
  SELECT month_key, customer_id, terminal_id, count(*) AS n FROM dated WHERE customer_id IS NOT NULL AND terminal_id >= 0 GROUP BY ALL
),
modal AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month_key, customer_id ORDER BY n DESC, terminal_id) AS rn FROM used)
  WHERE rn = 1 AND n > 1
),
prof AS (SELECT month_key, customer_id, median_amount, terminal_id FROM med FULL JOIN modal USING (month_key, customer_id)),
seen AS (
  SELECT p.*, h.customer_id AS known,
         CASE WHEN h.median_amount > 0 AND NOT isnan(h.median_amount) THEN p.median_amount / h.median_amount - 1 END AS change,
         CASE WHEN h.terminal_id >= 0 THEN p.terminal_id <> h.terminal_id END AS moved
  FROM prof p LEFT JOIN profile_history h ON p.customer_id = h.customer_id
)
SELECT m.month_key, count(s.customer_id) AS batch_customers, count(s.known) AS known_customers, count(s.change) AS medians_compared,
       avg(s.change) AS mean_change, avg(abs(s.change)) AS mean_abs_change, count(s.moved) AS terminals_compared,
       count(*) FILTER (WHERE s.moved) AS terminals_changed
FROM (SELECT DISTINCT month_key FROM dated) m LEFT JOIN seen s ON m.month_key = s.month_key GROUP BY m.month_key"""

FILL_BACKTEST_SQL = f"""WITH {TYPED_SQL},{DEDUP_SQL},{PROFILE_ROWS_SQL},
timed AS (
  SELECT strftime(tx_datetime, '%Y-%m') AS month_year, customer_id, CASE WHEN terminal_id >= 0 THEN terminal_id END AS terminal_id,
         CASE WHEN tx_amount > 0 THEN tx_amount END AS tx_amount
  FROM prow WHERE tx_datetime IS NOT NULL
),
months AS (SELECT DISTINCT month_year AS m FROM timed),
known AS (SELECT m, timed.* FROM months JOIN timed ON month_year < m),
own_amounts AS (SELECT m, customer_id, quantile_disc(tx_amount, 0.5) AS amount FROM known WHERE tx_amount IS NOT NULL GROUP BY ALL),
all_amounts AS (SELECT m, quantile_disc(tx_amount, 0.5) AS amount FROM known WHERE tx_amount IS NOT NULL GROUP BY ALL),
own_terminals AS (
  SELECT m, customer_id, terminal_id FROM known WHERE terminal_id IS NOT NULL GROUP BY m, customer_id, terminal_id HAVING count(*) > 1
  QUALIFY row_number() OVER (PARTITION BY m, customer_id ORDER BY count(*) DESC, terminal_id) = 1
),
all_terminals AS (
  SELECT m, terminal_id FROM known WHERE terminal_id IS NOT NULL GROUP BY m, terminal_id
  QUALIFY row_number() OVER (PARTITION BY m ORDER BY count(*) DESC, terminal_id) = 1
)
SELECT t.month_year, count(t.terminal_id) AS terminals,
       count(*) FILTER (WHERE t.terminal_id = coalesce(ot.terminal_id, gt.terminal_id)) AS terminal_hits,
       count(*) FILTER (WHERE t.terminal_id = gt.terminal_id) AS global_hits, count(t.tx_amount) AS amounts,
       avg(abs(t.tx_amount - coalesce(oa.amount, ga.amount))) AS mean_error, avg(abs(t.tx_amount - ga.amount)) AS global_mean_error
FROM timed t
LEFT JOIN own_amounts oa ON oa.m = t.month_year AND oa.customer_id = t.customer_id
LEFT JOIN own_terminals ot ON ot.m = t.month_year AND ot.customer_id = t.customer_id
LEFT JOIN all_amounts ga ON ga.m = t.month_year LEFT JOIN all_terminals gt ON gt.m = t.month_year
WHERE t.month_year > (SELECT min(m) FROM months) GROUP BY t.month_year"""
