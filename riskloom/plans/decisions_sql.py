"""Reference SQL (DuckDB dialect) for the decision-log jobs, used by the tests."""

from riskloom.operators.current_sql import CURRENT_DECISIONS_CTE, CURRENT_TXNS_CTE, LABELLED_DECISIONS_CTE

_DEC = "WITH " + CURRENT_DECISIONS_CTE + "\n"
_BOTH = "WITH " + CURRENT_TXNS_CTE + "," + CURRENT_DECISIONS_CTE + "\n"
_LAB = "WITH " + LABELLED_DECISIONS_CTE

# Distinct probabilities with class counts and descending running totals.
_RUNNING = _LAB + """,
sc AS (SELECT xgb_probability AS score, count(*) FILTER (WHERE label = 1) AS pos,
              count(*) FILTER (WHERE label <> 1) AS neg FROM labelled GROUP BY 1),
rt AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
              sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM sc)
"""

_CONF = """count(*) FILTER (WHERE xgb_probability <= 0.5 AND label <> 1) AS tn,
  count(*) FILTER (WHERE xgb_probability > 0.5 AND label <> 1) AS fp,
  count(*) FILTER (WHERE xgb_probability <= 0.5 AND label = 1) AS fn,
  count(*) FILTER (WHERE xgb_probability > 0.5 AND label = 1) AS tp"""

DECISION_COUNTS_SQL = _DEC + """SELECT count(*) AS total, count(*) FILTER (WHERE decision = 'ALLOW') AS allow_count,
  count(*) FILTER (WHERE decision = 'REVIEW') AS review_count, count(*) FILTER (WHERE decision = 'BLOCK') AS block_count,
  coalesce(100.0 * count(*) FILTER (WHERE decision = 'BLOCK') / nullif(count(*), 0), 0) AS block_rate_pct
FROM current_decisions"""

DAILY_KPIS_SQL = _DEC + """SELECT CAST(scored_at AS DATE) AS day, count(*) AS total,
  count(*) FILTER (WHERE decision = 'BLOCK') AS blocked,
  100.0 * count(*) FILTER (WHERE decision = 'BLOCK') / count(*) AS block_rate_pct,
  avg(risk_score) AS avg_risk_score, count(*) FILTER (WHERE risk_score >= 35) AS high_risk_count
FROM current_decisions GROUP BY 1"""

LATEST_FEED_SQL = _DEC + """SELECT row_number() OVER (ORDER BY scored_at DESC, transaction_id DESC)::INT AS feed_rank,
  transaction_id, risk_score, decision, scored_at
FROM current_decisions ORDER BY scored_at DESC, transaction_id DESC LIMIT 50"""

TOP_FLAGGED_CATEGORIES_SQL = _BOTH + """SELECT row_number() OVER (ORDER BY flagged DESC, category)::INT AS rank,
  category, flagged FROM (
  SELECT lower(trim(t.merchant_category)) AS category, count(*) AS flagged
  FROM current_decisions d JOIN current_txns t USING (transaction_id)
  WHERE d.decision IN ('REVIEW', 'BLOCK') AND t.merchant_category IS NOT NULL GROUP BY 1)
ORDER BY flagged DESC, category LIMIT 3"""

BOOSTER_ONLY_DECISION_SQL = _DEC + """SELECT transaction_id, round_even(100 * xgb_probability, 0)::INT AS booster_score,
  CASE WHEN round_even(100 * xgb_probability, 0) >= 70 THEN 'BLOCK'
       WHEN round_even(100 * xgb_probability, 0) >= 35 THEN 'REVIEW' ELSE 'ALLOW' END AS booster_decision
FROM current_decisions"""

CUSTOMER_RISK_SUMMARY_SQL = _BOTH + """SELECT t.customer_id, count(*) AS decisions,
  count(*) FILTER (WHERE d.decision = 'REVIEW') AS review_count,
  count(*) FILTER (WHERE d.decision = 'BLOCK') AS block_count, max(d.risk_score) AS max_score,
  count(*) FILTER (WHERE t.is_fraud = 1) AS fraud_count, avg(d.risk_score) AS avg_score
FROM current_decisions d JOIN current_txns t USING (transaction_id)
WHERE t.customer_id IS NOT NULL GROUP BY 1"""

RULE_HIT_SUMMARY_SQL = _BOTH + """, f AS (
  SELECT DISTINCT d.transaction_id, unnest(d.rule_flags) AS rule_flag FROM current_decisions d)
SELECT f.rule_flag, count(*) AS hits, 100.0 * count(*) / (SELECT count(*) FROM current_decisions) AS hit_pct,
  count(*) FILTER (WHERE t.is_fraud = 1) AS fraud_hits
FROM f LEFT JOIN current_txns t USING (transaction_id) GROUP BY 1"""

SCORE_HISTOGRAM_SQL = _LAB + """,
mm AS (SELECT min(anomaly_score) AS m, max(anomaly_score) AS mx, (max(anomaly_score) - min(anomaly_score)) / 80 AS w
       FROM labelled),
b AS (SELECT label::INT AS is_fraud,
             CASE WHEN w = 0 THEN 0 ELSE least(79, floor((anomaly_score - m) / w)) END::INT AS bin, m, w
      FROM labelled, mm)
SELECT is_fraud, bin, any_value(m) + bin * any_value(w) AS bin_start, count(*) AS n,
  CASE WHEN any_value(w) = 0 THEN NULL
       ELSE count(*) / (sum(count(*)) OVER (PARTITION BY is_fraud) * any_value(w)) END AS density
FROM b GROUP BY 1, 2"""

ROC_AUC_SQL = _RUNNING + """SELECT CASE WHEN max(P) > 0 AND max(N) > 0
  THEN sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc,
  coalesce(max(P), 0)::BIGINT AS positives, coalesce(max(N), 0)::BIGINT AS negatives FROM rt"""

AVERAGE_PRECISION_SQL = _RUNNING + """SELECT CASE WHEN max(P) > 0 THEN sum(pos / P * tp / (tp + fp)) END
  AS average_precision FROM rt"""

CONFUSION_MATRIX_SQL = _LAB + "SELECT " + _CONF + " FROM labelled"

FALSE_POSITIVE_RATE_SQL = _LAB + ", c AS (SELECT " + _CONF + """ FROM labelled)
SELECT fp, tn, fp / nullif(tn + fp, 0) AS false_positive_rate FROM c"""

ROC_CURVE_SQL = _RUNNING + """SELECT score AS threshold, fp / nullif(N, 0) AS fpr, tp / nullif(P, 0) AS tpr FROM rt
UNION ALL SELECT NULL, 0.0, 0.0"""

PR_CURVE_SQL = _RUNNING + """SELECT score AS threshold, tp / (tp + fp) AS precision, tp / nullif(P, 0) AS recall FROM rt"""

EVAL_METRICS_SQL = _RUNNING + """, c AS (SELECT """ + _CONF + """ FROM labelled),
a AS (SELECT sum(pos * (N - fp + 0.5 * neg)) / (max(P) * max(N)) AS auc,
             sum(pos / P * tp / (tp + fp)) AS ap FROM rt),
m AS (SELECT c.*, a.*, coalesce(tp / nullif(tp + fp, 0), 0) AS pr, coalesce(tp / nullif(tp + fn, 0), 0) AS rc FROM c, a)
SELECT round_even(auc, 4) AS roc_auc, round_even(ap, 4) AS pr_auc, round_even(pr, 4) AS fraud_precision,
  round_even(rc, 4) AS fraud_recall, round_even(coalesce(2 * pr * rc / nullif(pr + rc, 0), 0), 4) AS fraud_f1,
  [[tn, fp], [fn, tp]] AS confusion_matrix FROM m"""

THRESHOLD_CALIBRATION_SQL = _LAB + """,
s AS (SELECT t.threshold,
        count(*) FILTER (WHERE risk_score >= t.threshold AND label = 1) AS tp,
        count(*) FILTER (WHERE risk_score >= t.threshold AND label <> 1) AS fp,
        count(*) FILTER (WHERE risk_score < t.threshold AND label = 1) AS fn
      FROM range(10, 90, 2) t(threshold), labelled GROUP BY 1),
p AS (SELECT threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM s),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM p)
SELECT threshold::INT AS threshold, precision, recall, f1,
  (row_number() OVER (ORDER BY f1 DESC, threshold) = 1)::INT AS is_best FROM f"""
