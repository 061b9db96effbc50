"""Reference SQL (DuckDB dialect) for the profile jobs, used by the tests."""

from riskloom.operators.features_sql import FEATURE_TABLE_SQL
from riskloom.schemas import PROFILE_MEASURES

# One behavioural profile per card over its feature rows.
CUSTOMER_PROFILES_SQL = f"""SELECT customer_id, avg(amount) AS avg_txn_amount,
  coalesce(stddev_samp(amount), 0) AS std_txn_amount, sum(amount) AS total_spend_30d,
  count(*) AS txn_frequency_30d, avg(is_night) AS night_txn_ratio, avg(is_weekend) AS weekend_txn_ratio,
  count(DISTINCT merchant_id) AS unique_merchants, count(DISTINCT merchant_category) AS unique_categories,
  avg(geo_distance_km) AS avg_geo_distance, avg(is_high_risk_merchant) AS high_risk_category_ratio,
  max(amount) AS max_single_txn
FROM ({FEATURE_TABLE_SQL}) ft WHERE customer_id IS NOT NULL GROUP BY customer_id"""

# Each measure standardised with the population spread over all profiles.
STANDARDIZE_SQL = ("SELECT customer_id, " + ", ".join(
    f"CASE WHEN stddev_pop(coalesce({m}, 0)::DOUBLE) OVER () = 0 THEN 0.0 ELSE "
    f"(coalesce({m}, 0)::DOUBLE - avg(coalesce({m}, 0)::DOUBLE) OVER ()) / stddev_pop(coalesce({m}, 0)::DOUBLE) OVER () END AS {m}"
    for m in PROFILE_MEASURES) + f" FROM ({CUSTOMER_PROFILES_SQL}) p")
