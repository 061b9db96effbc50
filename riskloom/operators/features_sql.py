"""Reference SQL (DuckDB dialect) for the feature table, used by the tests."""

from riskloom.operators.current_sql import CURRENT_TXNS_CTE

# All behavioural features over the current transactions.
FEATURE_TABLE_SQL = "WITH " + CURRENT_TXNS_CTE + """,
t AS (
  SELECT *, epoch_us(transaction_time) AS us, floor(epoch_us(transaction_time) / 1000000)::BIGINT AS sec
  FROM current_txns
),
v AS (
  SELECT t.*,
    count(*) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) AS c1,
    coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING), 0) AS s1,
    count(*) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING) AS c6,
    coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 21600 PRECEDING AND 1 PRECEDING), 0) AS s6,
    count(*) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING) AS c24,
    coalesce(sum(amount) OVER (PARTITION BY customer_id ORDER BY sec RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING), 0) AS s24,
    count(*) OVER (PARTITION BY customer_id, sec ORDER BY us, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ct,
    coalesce(sum(amount) OVER (PARTITION BY customer_id, sec ORDER BY us, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS st,
    lag(us) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS prev_us,
    lag(latitude) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS prev_lat,
    lag(longitude) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS prev_lon,
    lag(1) OVER (PARTITION BY customer_id ORDER BY us, transaction_id) AS has_prev
  FROM t
),
cs AS (SELECT customer_id, avg(amount) AS m, stddev_samp(amount) AS s FROM t WHERE customer_id IS NOT NULL GROUP BY 1),
ms AS (SELECT merchant_id, avg(amount) AS m, stddev_samp(amount) AS s FROM t WHERE merchant_id IS NOT NULL GROUP BY 1),
pc AS (SELECT customer_id, merchant_id, count(*) AS n FROM t
       WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL GROUP BY 1, 2),
g AS (
  SELECT v.*,
    CASE WHEN customer_id IS NULL THEN NULL ELSE has_prev END AS hp,
    cs.m AS cm, coalesce(cs.s, 1.0) AS csd, ms.m AS mm, coalesce(ms.s, 1.0) AS msd, pc.n AS freq
  FROM v LEFT JOIN cs USING (customer_id) LEFT JOIN ms USING (merchant_id)
         LEFT JOIN pc USING (customer_id, merchant_id)
),
h AS (
  SELECT g.*,
    CASE WHEN hp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
              AND prev_lat IS NOT NULL AND prev_lon IS NOT NULL
         THEN 6371.0 * 2 * atan2(sqrt(pow(sin(radians(latitude - prev_lat) / 2), 2)
                + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2)),
                sqrt(1 - (pow(sin(radians(latitude - prev_lat) / 2), 2)
                + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin(radians(longitude - prev_lon) / 2), 2))))
         ELSE 0.0 END AS dist,
    CASE WHEN hp IS NULL THEN 1.0 WHEN us = prev_us THEN 0.001 ELSE (us - prev_us) / 3.6e9 END AS hours,
    CASE WHEN hp IS NULL THEN 9999.0 ELSE (us - prev_us) / 6.0e7 END AS mins
  FROM g
)
SELECT transaction_id, customer_id, merchant_id, amount, transaction_time, merchant_category,
  latitude, longitude, is_fraud,
  hour(transaction_time AT TIME ZONE 'UTC')::INT AS hour,
  (isodow(transaction_time AT TIME ZONE 'UTC') - 1)::INT AS day_of_week,
  (isodow(transaction_time AT TIME ZONE 'UTC') >= 6)::INT AS is_weekend,
  (hour(transaction_time AT TIME ZONE 'UTC') >= 22 OR hour(transaction_time AT TIME ZONE 'UTC') <= 5)::INT AS is_night,
  CASE WHEN customer_id IS NULL THEN 0 ELSE c1 + ct END::FLOAT AS txn_count_1h,
  CASE WHEN customer_id IS NULL THEN 0 ELSE s1 + st END::FLOAT AS txn_amount_sum_1h,
  CASE WHEN customer_id IS NULL THEN 0 ELSE c6 + ct END::FLOAT AS txn_count_6h,
  CASE WHEN customer_id IS NULL THEN 0 ELSE s6 + st END::FLOAT AS txn_amount_sum_6h,
  CASE WHEN customer_id IS NULL THEN 0 ELSE c24 + ct END::FLOAT AS txn_count_24h,
  CASE WHEN customer_id IS NULL THEN 0 ELSE s24 + st END::FLOAT AS txn_amount_sum_24h,
  cm AS cust_mean_amount, csd AS cust_std_amount,
  CASE WHEN cm IS NULL OR csd = 0 THEN 0.0 ELSE (amount - cm) / csd END AS amount_zscore,
  amount / CASE WHEN cm = 0 THEN 1.0 ELSE cm END AS amount_ratio_to_mean,
  mm AS merch_mean, msd AS merch_std,
  CASE WHEN mm IS NULL OR msd = 0 THEN 0.0 ELSE (amount - mm) / msd END AS amount_zscore_merchant,
  dist AS geo_distance_km, dist / hours AS travel_speed_kmh, (dist / hours > 900)::INT AS impossible_travel,
  coalesce(lower(merchant_category) IN ('gambling', 'crypto', 'wire_transfer', 'money_order', 'prepaid_card', 'adult'), false)::INT
    AS is_high_risk_merchant,
  freq AS cust_merch_freq, coalesce(freq = 1, false)::INT AS is_new_merchant,
  mins AS mins_since_last_txn, (mins < 2)::INT AS is_rapid_succession
FROM h
"""
