"""Jobs over the landed transactions: ingest, features and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import reports
from riskloom.operators.current import current_landed
from riskloom.operators.rules import decision_column, score_rows, with_rules
from riskloom.plans.materialize import clean_table, feature_table, write_and_read
from riskloom.schemas import FEATURE_COLUMNS, FEATURE_TABLE_COLUMNS
from riskloom.session import scratch_path, table_path
from riskloom.sources.store import landed_to_store_rows, read_store, upsert_batch
from riskloom.sources.tables import read_landed_transactions, read_merchants


def ingest_transactions(spark: SparkSession, source: str, store: str, batch_id: str = "initial",
                        fmt: str = "parquet") -> DataFrame:
    """Upsert the landed transactions at ``source`` into the store at ``store``.

    The source is read with the fixed landing schema (failing with the list
    of missing required columns), reduced to its current rows and written as
    batch ``batch_id``. Rerunning with the same batch id replaces that batch,
    and landing rows again changes nothing: the latest ingested_at wins.
    Returns the store's current rows.
    """
    landed = read_landed_transactions(spark, source, fmt)
    upsert_batch(landed_to_store_rows(landed), store, batch_id)
    return read_store(spark, store)


def transaction_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Clean transaction table: one row per current transaction, amount coerced."""
    store = scratch_path(spark, "txn_store")
    return ingest_transactions(spark, table_path(base, "card_txns"), store)


def clean_amount(spark: SparkSession, base: str) -> DataFrame:
    """Landed amount text next to its numeric value, per current transaction."""
    from riskloom.functions import parse_amount
    landed = read_landed_transactions(spark, table_path(base, "card_txns"))
    cur = current_landed(landed.select("transaction_id", "amount", "ingested_at"))
    return cur.select("transaction_id", F.col("amount").alias("amount_text"),
                      parse_amount("amount").alias("amount"))


def feature_build(spark: SparkSession, base: str) -> DataFrame:
    """The feature table (written as Parquet to the shared folder, read back)."""
    return feature_table(spark, base)


def _features(spark, base, *cols) -> DataFrame:
    return feature_table(spark, base).select("transaction_id", *cols)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "hour", "day_of_week", "is_weekend", "is_night")


def velocity_features(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "txn_count_1h", "txn_amount_sum_1h", "txn_count_6h",
                     "txn_amount_sum_6h", "txn_count_24h", "txn_amount_sum_24h")


def amount_deviation(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "cust_mean_amount", "cust_std_amount", "amount_zscore",
                     "amount_ratio_to_mean")


def merchant_amount_deviation(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "merch_mean", "merch_std", "amount_zscore_merchant")


def geo_features(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "geo_distance_km", "travel_speed_kmh", "impossible_travel")


def merchant_novelty(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "is_high_risk_merchant", "cust_merch_freq", "is_new_merchant")


def time_gap_features(spark: SparkSession, base: str) -> DataFrame:
    return _features(spark, base, "mins_since_last_txn", "is_rapid_succession")


def feature_vectors(features: DataFrame, *others: str) -> DataFrame:
    """transaction_id, is_fraud, any other columns named, and the 22 model inputs as an array (null as 0)."""
    return features.select(
        "transaction_id", "is_fraud", *others,
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURE_COLUMNS]).alias("features"))


def feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    return feature_vectors(feature_table(spark, base))


def customer_amount_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.amount_stats(clean_table(spark, base), "customer_id")


def merchant_amount_stats(spark: SparkSession, base: str) -> DataFrame:
    return reports.amount_stats(clean_table(spark, base), "merchant_id")


def pair_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.pair_counts(clean_table(spark, base))


def label_prevalence(spark: SparkSession, base: str) -> DataFrame:
    return reports.label_prevalence(clean_table(spark, base))


def labelled_rows(spark: SparkSession, base: str) -> DataFrame:
    return reports.labelled_rows(clean_table(spark, base))


def hourly_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.hourly_volume(feature_table(spark, base))


def fraud_rate_by_category(spark: SparkSession, base: str) -> DataFrame:
    return reports.fraud_rate_by_category(clean_table(spark, base))


def merchant_fraud_summary(spark: SparkSession, base: str) -> DataFrame:
    merchants = read_merchants(spark, table_path(base, "card_merchants"))
    return reports.merchant_fraud_summary(clean_table(spark, base), merchants)


# ---- rules and the stand-in score over the feature table -------------------

def rule_flags(spark: SparkSession, base: str) -> DataFrame:
    """Which rules fire per feature row, raw points and capped boost."""
    return with_rules(feature_table(spark, base)).select(
        "transaction_id", "rule_flags", "rule_points", "capped_points")


def ensemble_score(spark: SparkSession, base: str) -> DataFrame:
    """Stand-in model blend, capped rule boost and the final risk score."""
    from riskloom.operators.rules import base_score
    scored = score_rows(feature_table(spark, base))
    return scored.select("transaction_id",
                         base_score(F.col("xgb_probability"), F.col("anomaly_score")).alias("base_score"),
                         "capped_points", "risk_score")


def rule_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Decision fields for every current transaction with the stand-in model; the
    decisions table (the six fields plus the ISO scoring time) is written too."""
    scored = score_rows(feature_table(spark, base)).select(
        "transaction_id", "risk_score", "decision", "xgb_probability", "anomaly_score", "rule_flags")
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    table = write_and_read(scored.withColumn("timestamp", stamp), scratch_path(spark, "rule_decisions"))
    return table.drop("timestamp")


def decision_tiers(spark: SparkSession, base: str) -> DataFrame:
    """Rows, score sum and fraud labels per decision tier of the stand-in score."""
    scored = score_rows(feature_table(spark, base))
    return (scored.groupBy(decision_column(F.col("risk_score")).alias("decision"))
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.sum("risk_score").cast("long").alias("score_sum"),
                       F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_labels")))


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    """Precision / recall / F1 of stand-in scores at thresholds 10..88."""
    from riskloom.operators.evaluation import threshold_sweep as sweep
    return sweep(score_rows(feature_table(spark, base)), "risk_score", "is_fraud")


def best_threshold(spark: SparkSession, base: str) -> DataFrame:
    from riskloom.operators.evaluation import best_threshold as best
    return best(threshold_sweep(spark, base))


def write_feature_table(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Build features of ``base`` and write them to ``out`` (Parquet)."""
    return write_and_read(feature_table(spark, base).select(*FEATURE_TABLE_COLUMNS), out)




def point_in_time_features(spark: SparkSession, base: str) -> DataFrame:
    """The feature table with card and merchant statistics and pair counts taken
    from earlier transactions only (no look-ahead), for leak-free training."""
    from riskloom.operators.features import build_features
    return build_features(clean_table(spark, base), point_in_time=True)
