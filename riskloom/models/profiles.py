"""Per-card behavioural profiles and their standardisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.schemas import PROFILE_MEASURES


def _profile_aggs(distinct):
    return [
        F.avg("amount").alias("avg_txn_amount"),
        F.coalesce(F.stddev_samp("amount"), F.lit(0.0)).alias("std_txn_amount"),
        F.sum("amount").alias("total_spend_30d"),
        F.count(F.lit(1)).alias("txn_frequency_30d"),
        F.avg("is_night").cast("double").alias("night_txn_ratio"),
        F.avg("is_weekend").cast("double").alias("weekend_txn_ratio"),
        distinct("merchant_id").alias("unique_merchants"),
        distinct("merchant_category").alias("unique_categories"),
        F.avg("geo_distance_km").alias("avg_geo_distance"),
        F.avg("is_high_risk_merchant").cast("double").alias("high_risk_category_ratio"),
        F.max("amount").alias("max_single_txn"),
    ]


def customer_profiles(features: DataFrame) -> DataFrame:
    """One profile per card over all its feature rows (exact distinct counts)."""
    return (features.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(*_profile_aggs(lambda c: F.count_distinct(F.col(c)))))


def approx_customer_profiles(features: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Profiles with HyperLogLog sketch distinct counts (bounded memory per card).

    The sketches keep exact coupon lists while a card has few distinct values,
    so small counts are exact; larger ones carry about 0.8 % relative error at
    the default size (2^14 buckets). Sketches merge, so partial aggregation
    combines them map-side.
    """
    def distinct(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_config_k)).cast("long")
    return (features.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(*_profile_aggs(distinct)))


def measure_moments(profiles: DataFrame, measures=PROFILE_MEASURES) -> dict:
    """Mean and population standard deviation of each measure (nulls as 0).

    A fixed number of scalars (two per measure), gathered in one aggregate.
    """
    filled = [F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in measures]
    row = profiles.agg(*[F.avg(c).alias(f"m_{m}") for c, m in zip(filled, measures)],
                       *[F.stddev_pop(c).alias(f"s_{m}") for c, m in zip(filled, measures)]).first()
    return {m: (row[f"m_{m}"] or 0.0, row[f"s_{m}"] or 0.0) for m in measures}


def standardize(profiles: DataFrame, moments: dict | None = None, key: str = "customer_id",
                measures=PROFILE_MEASURES) -> DataFrame:
    """z = (x - mean) / population std per measure; 0 where the spread is 0."""
    moments = moments or measure_moments(profiles, measures)
    cols = []
    for m in measures:
        mean, std = moments[m]
        x = F.coalesce(F.col(m).cast("double"), F.lit(0.0))
        cols.append((F.lit(0.0) if std == 0 else (x - F.lit(mean)) / F.lit(std)).alias(m))
    return profiles.select(key, *cols)
