"""Reference SQL (DuckDB dialect) for the transaction jobs.

Each constant states what one job returns, over views named after the
source tables; the tests run it next to the Spark job and compare.
"""

from riskloom.operators.current_sql import CURRENT_TXNS_CTE
from riskloom.operators.features_sql import FEATURE_TABLE_SQL

_CUR = "WITH " + CURRENT_TXNS_CTE + "\n"
_FT = f"({FEATURE_TABLE_SQL}) ft"

# Stand-in model and rules as SQL over a feature row.
_STANDIN = """
  CASE WHEN coalesce(impossible_travel, 0) = 1 THEN 0.95::DOUBLE WHEN coalesce(is_high_risk_merchant, 0) = 1 THEN 0.40::DOUBLE ELSE 0.02::DOUBLE END AS p,
  CASE WHEN coalesce(impossible_travel, 0) = 1 THEN 0.90::DOUBLE WHEN coalesce(is_high_risk_merchant, 0) = 1 THEN 0.30::DOUBLE ELSE 0.10::DOUBLE END AS a,
  list_filter([
    CASE WHEN coalesce(impossible_travel, 0) = 1 THEN 'IMPOSSIBLE_TRAVEL' END,
    CASE WHEN coalesce(is_rapid_succession, 0) = 1 THEN 'RAPID_SUCCESSION' END,
    CASE WHEN coalesce(is_high_risk_merchant, 0) = 1 THEN 'HIGH_RISK_MERCHANT' END,
    CASE WHEN coalesce(amount_zscore, 0) > 5 THEN 'AMOUNT_ZSCORE_EXTREME' END,
    CASE WHEN coalesce(is_new_merchant, 0) = 1 AND coalesce(amount, 0) > 50000 THEN 'LARGE_NEW_MERCHANT_TXN' END,
    CASE WHEN coalesce(txn_count_1h, 0) > 10 THEN 'VELOCITY_BURST_1H' END], lambda x: x IS NOT NULL) AS rule_flags,
  (CASE WHEN coalesce(impossible_travel, 0) = 1 THEN 30 ELSE 0 END
   + CASE WHEN coalesce(is_rapid_succession, 0) = 1 THEN 15 ELSE 0 END
   + CASE WHEN coalesce(is_high_risk_merchant, 0) = 1 THEN 10 ELSE 0 END
   + CASE WHEN coalesce(amount_zscore, 0) > 5 THEN 20 ELSE 0 END
   + CASE WHEN coalesce(is_new_merchant, 0) = 1 AND coalesce(amount, 0) > 50000 THEN 20 ELSE 0 END
   + CASE WHEN coalesce(txn_count_1h, 0) > 10 THEN 25 ELSE 0 END)::INT AS rule_points"""

_SCORED = f"""(
  SELECT *, least(rule_points, 40)::INT AS capped_points,
         100.0::DOUBLE * (0.6::DOUBLE * p + 0.4::DOUBLE * a) AS base_score,
         least(100, round_even(100.0::DOUBLE * (0.6::DOUBLE * p + 0.4::DOUBLE * a) + least(rule_points, 40), 0))::INT AS risk_score
  FROM (SELECT *, {_STANDIN} FROM {_FT})
) sc"""

_TIER = ("CASE WHEN risk_score BETWEEN 0 AND 34 THEN 'ALLOW' WHEN risk_score BETWEEN 35 AND 69 THEN 'REVIEW' "
         "WHEN risk_score BETWEEN 70 AND 100 THEN 'BLOCK' ELSE 'REVIEW' END")

TRANSACTION_INGEST_SQL = _CUR + """SELECT transaction_id, customer_id, merchant_id, amount, transaction_time,
  merchant_category, latitude, longitude, is_fraud FROM current_txns"""

CLEAN_AMOUNT_SQL = _CUR + "SELECT transaction_id, amount_text, amount FROM current_txns"

FEATURE_BUILD_SQL = FEATURE_TABLE_SQL

CALENDAR_FEATURES_SQL = f"SELECT transaction_id, hour, day_of_week, is_weekend, is_night FROM {_FT}"

VELOCITY_FEATURES_SQL = f"""SELECT transaction_id, txn_count_1h, txn_amount_sum_1h, txn_count_6h, txn_amount_sum_6h,
  txn_count_24h, txn_amount_sum_24h FROM {_FT}"""

AMOUNT_DEVIATION_SQL = f"""SELECT transaction_id, cust_mean_amount, cust_std_amount, amount_zscore,
  amount_ratio_to_mean FROM {_FT}"""

MERCHANT_AMOUNT_DEVIATION_SQL = f"SELECT transaction_id, merch_mean, merch_std, amount_zscore_merchant FROM {_FT}"

GEO_FEATURES_SQL = f"SELECT transaction_id, geo_distance_km, travel_speed_kmh, impossible_travel FROM {_FT}"

MERCHANT_NOVELTY_SQL = f"SELECT transaction_id, is_high_risk_merchant, cust_merch_freq, is_new_merchant FROM {_FT}"

TIME_GAP_FEATURES_SQL = f"SELECT transaction_id, mins_since_last_txn, is_rapid_succession FROM {_FT}"

FEATURE_MATRIX_SQL = f"""SELECT transaction_id, is_fraud, [
  coalesce(amount::DOUBLE, 0), coalesce(hour::DOUBLE, 0), coalesce(day_of_week::DOUBLE, 0), coalesce(is_weekend::DOUBLE, 0),
  coalesce(is_night::DOUBLE, 0), coalesce(txn_count_1h::DOUBLE, 0), coalesce(txn_amount_sum_1h::DOUBLE, 0),
  coalesce(txn_count_6h::DOUBLE, 0), coalesce(txn_amount_sum_6h::DOUBLE, 0), coalesce(txn_count_24h::DOUBLE, 0),
  coalesce(txn_amount_sum_24h::DOUBLE, 0), coalesce(amount_zscore, 0), coalesce(amount_ratio_to_mean, 0),
  coalesce(amount_zscore_merchant, 0), coalesce(geo_distance_km, 0), coalesce(travel_speed_kmh, 0),
  coalesce(impossible_travel::DOUBLE, 0), coalesce(is_high_risk_merchant::DOUBLE, 0), coalesce(cust_merch_freq::DOUBLE, 0),
  coalesce(is_new_merchant::DOUBLE, 0), coalesce(mins_since_last_txn, 0), coalesce(is_rapid_succession::DOUBLE, 0)
  ] AS features FROM {_FT}"""

CUSTOMER_AMOUNT_STATS_SQL = _CUR + """SELECT customer_id, count(*) AS txn_count, avg(amount) AS mean_amount,
  stddev_samp(amount) AS std_amount FROM current_txns WHERE customer_id IS NOT NULL GROUP BY 1"""

MERCHANT_AMOUNT_STATS_SQL = _CUR + """SELECT merchant_id, count(*) AS txn_count, avg(amount) AS mean_amount,
  stddev_samp(amount) AS std_amount FROM current_txns WHERE merchant_id IS NOT NULL GROUP BY 1"""

PAIR_COUNTS_SQL = _CUR + """SELECT customer_id, merchant_id, count(*) AS txn_count FROM current_txns
  WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2"""

LABEL_PREVALENCE_SQL = _CUR + """SELECT count(*) AS total_rows, count(is_fraud) AS labelled_rows,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_rows,
  100.0 * count(*) FILTER (WHERE is_fraud = 1) / nullif(count(is_fraud), 0) AS fraud_pct FROM current_txns"""

LABELLED_ROWS_SQL = _CUR + "SELECT transaction_id, is_fraud FROM current_txns WHERE is_fraud IS NOT NULL"

HOURLY_VOLUME_SQL = _CUR + """SELECT h.hour::INT AS hour,
  count(t.transaction_id) FILTER (WHERE t.is_fraud = 0) AS legit_count,
  count(t.transaction_id) FILTER (WHERE t.is_fraud = 1) AS fraud_count,
  count(t.transaction_id) FILTER (WHERE t.is_fraud IS NULL) AS unlabelled_count
FROM range(24) h(hour) LEFT JOIN current_txns t ON hour(t.transaction_time AT TIME ZONE 'UTC') = h.hour
GROUP BY 1"""

FRAUD_RATE_BY_CATEGORY_SQL = _CUR + """SELECT lower(trim(merchant_category)) AS category, count(*) AS txn_count,
  count(is_fraud) AS labelled_count, count(*) FILTER (WHERE is_fraud = 1) AS fraud_count,
  100.0 * count(*) FILTER (WHERE is_fraud = 1) / nullif(count(is_fraud), 0) AS fraud_rate_pct
FROM current_txns GROUP BY 1"""

MERCHANT_FRAUD_SUMMARY_SQL = _CUR + """SELECT m.merchant_id, m.merchant_name, m.merchant_category,
  count(t.transaction_id) AS txn_count, coalesce(sum(t.amount), 0) AS amount_sum,
  count(*) FILTER (WHERE t.is_fraud = 1) AS fraud_count, count(t.is_fraud) AS labelled_count,
  100.0 * count(*) FILTER (WHERE t.is_fraud = 1) / nullif(count(t.is_fraud), 0) AS fraud_rate_pct
FROM card_merchants m LEFT JOIN current_txns t ON t.merchant_id = m.merchant_id
GROUP BY 1, 2, 3"""

RULE_FLAGS_SQL = f"SELECT transaction_id, rule_flags, rule_points, capped_points FROM {_SCORED}"

ENSEMBLE_SCORE_SQL = f"SELECT transaction_id, base_score, capped_points, risk_score FROM {_SCORED}"

RULE_SCORING_SQL = f"""SELECT transaction_id, risk_score, {_TIER} AS decision, p AS xgb_probability,
  a AS anomaly_score, rule_flags FROM {_SCORED}"""

DECISION_TIERS_SQL = f"""SELECT {_TIER} AS decision, count(*) AS rows, sum(risk_score)::BIGINT AS score_sum,
  count(*) FILTER (WHERE is_fraud = 1) AS fraud_labels FROM {_SCORED} GROUP BY 1"""

_SWEEP = f"""(
  SELECT t.threshold,
    count(*) FILTER (WHERE risk_score >= t.threshold AND is_fraud = 1) AS tp,
    count(*) FILTER (WHERE risk_score >= t.threshold AND is_fraud <> 1) AS fp,
    count(*) FILTER (WHERE risk_score < t.threshold AND is_fraud = 1) AS fn
  FROM range(10, 90, 2) t(threshold), {_SCORED}
  WHERE is_fraud IS NOT NULL GROUP BY 1
)"""

THRESHOLD_SWEEP_SQL = f"""SELECT threshold::INT AS threshold, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM (SELECT threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
             coalesce(tp / nullif(tp + fn, 0), 0) AS recall FROM {_SWEEP})"""

BEST_THRESHOLD_SQL = f"""SELECT * FROM ({THRESHOLD_SWEEP_SQL}) ORDER BY f1 DESC, threshold LIMIT 1"""
