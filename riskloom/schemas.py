"""Fixed schemas and column lists shared by every job."""

from pyspark.sql import types as T

# Landed card transactions, as they arrive (amount is text).
LANDED_TXN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("transaction_time", T.TimestampType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("is_fraud", T.IntegerType()),
    T.StructField("ingested_at", T.TimestampType()),
])

# Columns a transaction table must carry; is_fraud and ingested_at are optional.
REQUIRED_TXN_COLUMNS = (
    "transaction_id", "customer_id", "merchant_id", "amount",
    "transaction_time", "merchant_category", "latitude", "longitude",
)

# Clean transaction table: one row per current transaction.
CLEAN_TXN_COLUMNS = (
    "transaction_id", "customer_id", "merchant_id", "amount", "transaction_time",
    "merchant_category", "latitude", "longitude", "is_fraud",
)

MERCHANT_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("merchant_category", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("onboarded_at", T.TimestampType()),
])

DECISION_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("risk_score", T.IntegerType()),
    T.StructField("decision", T.StringType()),
    T.StructField("xgb_probability", T.DoubleType()),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("rule_flags", T.ArrayType(T.StringType())),
    T.StructField("timestamp", T.StringType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("arrival_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# The 22 model inputs, in the order the models are fitted on.
FEATURE_COLUMNS = (
    "amount", "hour", "day_of_week", "is_weekend", "is_night",
    "txn_count_1h", "txn_amount_sum_1h",
    "txn_count_6h", "txn_amount_sum_6h",
    "txn_count_24h", "txn_amount_sum_24h",
    "amount_zscore", "amount_ratio_to_mean",
    "amount_zscore_merchant",
    "geo_distance_km", "travel_speed_kmh", "impossible_travel",
    "is_high_risk_merchant", "cust_merch_freq", "is_new_merchant",
    "mins_since_last_txn", "is_rapid_succession",
)

# Output columns of the feature table, in order.
FEATURE_TABLE_COLUMNS = CLEAN_TXN_COLUMNS + (
    "hour", "day_of_week", "is_weekend", "is_night",
    "txn_count_1h", "txn_amount_sum_1h", "txn_count_6h", "txn_amount_sum_6h",
    "txn_count_24h", "txn_amount_sum_24h",
    "cust_mean_amount", "cust_std_amount", "amount_zscore", "amount_ratio_to_mean",
    "merch_mean", "merch_std", "amount_zscore_merchant",
    "geo_distance_km", "travel_speed_kmh", "impossible_travel",
    "is_high_risk_merchant", "cust_merch_freq", "is_new_merchant",
    "mins_since_last_txn", "is_rapid_succession",
)

# The 11 per-card profile measures used for segmentation, in order.
PROFILE_MEASURES = (
    "avg_txn_amount", "std_txn_amount", "total_spend_30d", "txn_frequency_30d",
    "night_txn_ratio", "weekend_txn_ratio", "unique_merchants", "unique_categories",
    "avg_geo_distance", "high_risk_category_ratio", "max_single_txn",
)
