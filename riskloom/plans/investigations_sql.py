"""Reference SQL (DuckDB dialect) for the jobs that look into fraud, decisions and the landed feed."""

from riskloom.operators.current_sql import AMOUNT_SQL, CURRENT_DECISIONS_CTE, CURRENT_TXNS_CTE
from riskloom.operators.features_sql import FEATURE_TABLE_SQL
from riskloom.schemas import FEATURE_COLUMNS

# The decision that took effect: the earliest per transaction.
_FIRST_DECISIONS = """first_decisions AS (
  SELECT transaction_id, arg_min(decision, (scored_at, risk_score, decision)) AS decision
  FROM (SELECT *, CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS scored_at FROM risk_decisions) GROUP BY transaction_id)"""

COMPROMISED_MERCHANTS_SQL = f"""WITH {CURRENT_TXNS_CTE},
cards AS (
  SELECT m.merchant_id, m.merchant_name, v.customer_id, bool_or(EXISTS (
      SELECT 1 FROM current_txns f WHERE f.customer_id = v.customer_id AND f.is_fraud = 1
        AND f.merchant_id IS DISTINCT FROM v.merchant_id AND f.transaction_time > v.transaction_time
        AND f.transaction_time <= v.transaction_time + INTERVAL 720 HOUR)) AS hit
  FROM current_txns v JOIN card_merchants m USING (merchant_id)
  WHERE v.is_fraud = 0 AND v.customer_id IS NOT NULL GROUP BY ALL),
counts AS (SELECT merchant_id, merchant_name, count(*) AS cards, count(*) FILTER (hit) AS hit_cards FROM cards GROUP BY ALL)
SELECT *, 100.0 * hit_cards / cards AS hit_pct,
  (hit_cards / cards) / nullif((SELECT sum(hit_cards) / sum(cards) FROM counts), 0) AS lift FROM counts"""

FRAUD_EPISODES_SQL = f"""WITH {CURRENT_TXNS_CTE}, {_FIRST_DECISIONS},
frauds AS (SELECT t.*, decision = 'BLOCK' AS blocked FROM current_txns t LEFT JOIN first_decisions USING (transaction_id)
           WHERE is_fraud = 1 AND customer_id IS NOT NULL),
gaps AS (SELECT *, coalesce(transaction_time > lag(transaction_time) OVER w + INTERVAL 24 HOUR, true) AS starts
         FROM frauds WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_time)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY transaction_time ROWS UNBOUNDED PRECEDING) AS episode FROM gaps),
blocks AS (SELECT *, min(transaction_time) FILTER (blocked) OVER (PARTITION BY customer_id, episode) AS first_block_at FROM numbered)
SELECT customer_id, min(transaction_time) AS started_at, max(transaction_time) AS ended_at, count(*) AS txn_count, sum(amount) AS fraud_amount,
  any_value(first_block_at) AS first_block_at,
  (epoch_us(any_value(first_block_at)) - epoch_us(min(transaction_time))) / 6e7 AS minutes_to_block,
  coalesce(sum(amount) FILTER (first_block_at IS NULL OR transaction_time < first_block_at), 0) AS amount_before_block
FROM blocks GROUP BY customer_id, episode"""

_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, week, round(CASE WHEN isfinite({c}::DOUBLE) THEN coalesce({c}, 0) ELSE 0 END::DOUBLE, 6) AS value FROM weeks"
    for c in FEATURE_COLUMNS)

FEATURE_DRIFT_SQL = f"""WITH ft AS MATERIALIZED ({FEATURE_TABLE_SQL}),
weeks AS (SELECT *, date_diff('day', (SELECT min(transaction_time)::DATE FROM ft), transaction_time::DATE) // 7 AS week FROM ft),
cells AS MATERIALIZED ({_VALUES}),
edges AS (SELECT feature, list_distinct(quantile_disc(value, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9])) AS edges
          FROM cells WHERE week < 4 GROUP BY feature),
binned AS (SELECT feature, CASE WHEN week >= 4 THEN week END AS week, len(list_filter(edges, lambda e: e < value)) AS bin, count(*) AS n
           FROM cells JOIN edges USING (feature) GROUP BY ALL),
shares AS (SELECT *, greatest(n / sum(n) OVER (PARTITION BY feature, week), 0.0001) AS share FROM binned),
totals AS (SELECT feature, week, sum(n)::BIGINT AS txn_count FROM binned WHERE week IS NOT NULL GROUP BY ALL),
grid AS (SELECT feature, week, txn_count, unnest(range(len(edges) + 1)) AS bin FROM totals JOIN edges USING (feature))
SELECT grid.feature, grid.week::INT AS week, txn_count, sum((coalesce(q.share, 0.0001) - coalesce(p.share, 0.0001)) * ln(coalesce(q.share, 0.0001) / coalesce(p.share, 0.0001))) AS psi
FROM grid LEFT JOIN (SELECT feature, bin, share FROM shares WHERE week IS NULL) p USING (feature, bin) LEFT JOIN shares q USING (feature, week, bin)
GROUP BY grid.feature, grid.week, txn_count"""

FRAUD_LOSS_REPORT_SQL = f"""WITH {CURRENT_TXNS_CTE}, {_FIRST_DECISIONS},
rows AS (SELECT t.*, coalesce(decision, '') AS decision FROM current_txns t LEFT JOIN first_decisions USING (transaction_id) WHERE is_fraud IN (0, 1))
SELECT date_trunc('week', transaction_time)::DATE AS week_start, count(*) FILTER (is_fraud = 1) AS fraud_count,
  coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount,
  coalesce(sum(amount) FILTER (is_fraud = 1 AND decision = 'BLOCK'), 0) AS blocked_amount,
  coalesce(sum(amount) FILTER (is_fraud = 1 AND decision = 'REVIEW'), 0) AS review_amount,
  coalesce(sum(amount) FILTER (is_fraud = 1 AND decision = 'ALLOW'), 0) AS allowed_amount,
  coalesce(sum(amount) FILTER (is_fraud = 1 AND decision = ''), 0) AS undecided_amount,
  count(*) FILTER (is_fraud = 0 AND decision = 'BLOCK') AS legit_blocked_count,
  coalesce(sum(amount) FILTER (is_fraud = 0 AND decision = 'BLOCK'), 0) AS legit_blocked_amount
FROM rows GROUP BY ALL"""

REVIEW_QUEUE_SQL = f"""WITH {CURRENT_TXNS_CTE}, {CURRENT_DECISIONS_CTE}
SELECT d.transaction_id, decision, risk_score, customer_id, amount, transaction_time, merchant_name,
  CASE WHEN t.merchant_category IS NOT NULL THEN array_to_string(list_transform(
    regexp_extract_all(replace(regexp_replace(lower(t.merchant_category), '^\\s+|\\s+$', '', 'g'), '_', ' '), '[a-z]+|[^a-z]+'),
    lambda run: upper(run[1]) || run[2:]), '') END AS category,
  CASE WHEN len(rule_flags) > 0 THEN array_to_string(rule_flags, ', ') ELSE '—' END AS flags
FROM current_decisions d LEFT JOIN current_txns t USING (transaction_id) LEFT JOIN card_merchants m ON m.merchant_id = t.merchant_id
WHERE decision IN ('REVIEW', 'BLOCK')"""

RULE_IMPACT_SQL = f"""WITH {CURRENT_TXNS_CTE}, {CURRENT_DECISIONS_CTE},
rules(rule_flag, points) AS (VALUES ('IMPOSSIBLE_TRAVEL', 30), ('RAPID_SUCCESSION', 15), ('HIGH_RISK_MERCHANT', 10),
  ('AMOUNT_ZSCORE_EXTREME', 20), ('LARGE_NEW_MERCHANT_TXN', 20), ('VELOCITY_BURST_1H', 25)),
fired AS (
  SELECT r.rule_flag, r.points, t.is_fraud,
    (SELECT sum(o.points) FROM rules o WHERE list_contains(d.rule_flags, o.rule_flag)) AS total,
    60 * (CASE WHEN isnan(xgb_probability) THEN 0 ELSE xgb_probability END)::DECIMAL(12, 6)
    + 40 * (CASE WHEN isnan(anomaly_score) THEN 0 ELSE anomaly_score END)::DECIMAL(12, 6) AS model
  FROM current_decisions d JOIN rules r ON list_contains(d.rule_flags, r.rule_flag) LEFT JOIN current_txns t USING (transaction_id)),
scores AS (SELECT *, round_even(model + least(total, 40), 0) AS whole, round_even(model + least(total - points, 40), 0) AS without FROM fired),
tips AS (SELECT *, (whole >= 35 AND without < 35) OR (whole >= 70 AND without < 70) AS tips FROM scores)
SELECT rule_flag, count(tips) AS fired, count(*) FILTER (tips) AS decisive, count(*) FILTER (tips AND is_fraud = 1) AS decisive_fraud,
  count(*) FILTER (tips AND is_fraud = 0) AS decisive_legit
FROM rules LEFT JOIN tips USING (rule_flag) GROUP BY rule_flag"""

LANDING_QUALITY_SQL = f"""WITH versions AS (SELECT *, count(*) AS n FROM card_txns GROUP BY ALL),
judged AS (SELECT *, ingested_at > min(ingested_at) OVER (PARTITION BY transaction_id) AS corrects, {AMOUNT_SQL} AS parsed FROM versions)
SELECT ingested_at::DATE AS day, sum(n)::BIGINT AS landed_rows, sum(n - 1)::BIGINT AS copies, count(*) FILTER (corrects) AS corrections,
  count(*) FILTER (parsed = 0 AND NOT coalesce(regexp_full_match(trim(amount), '-?0+(\\.0+)?'), false)) AS bad_amounts,
  count(*) FILTER (customer_id IS NULL OR merchant_id IS NULL) AS missing_ids,
  count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS missing_places, count(*) FILTER (is_fraud IS NULL) AS unlabelled,
  count(*) FILTER (merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM card_merchants)) AS unknown_merchants,
  count(*) FILTER (ingested_at > transaction_time + INTERVAL 24 HOUR) AS late_rows
FROM judged GROUP BY ALL"""
