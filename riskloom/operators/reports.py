"""Aggregate reports over transactions and the decision log.

All reports are grouped aggregates (partial aggregation happens map-side,
so hot keys are combined before the shuffle) or single-row summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import clean_category
from riskloom.operators.rules import booster_only


def _pct(num, den):
    return F.try_divide(F.lit(100.0) * num, den)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def amount_stats(clean: DataFrame, key: str) -> DataFrame:
    """Per non-null key: txn_count, mean_amount, std_amount (sample)."""
    return (clean.where(F.col(key).isNotNull())
                 .groupBy(key)
                 .agg(F.count(F.lit(1)).alias("txn_count"),
                      F.avg("amount").alias("mean_amount"),
                      F.stddev_samp("amount").alias("std_amount")))


def pair_counts(clean: DataFrame) -> DataFrame:
    """Transactions per (customer_id, merchant_id), both present."""
    return (clean.where(F.col("customer_id").isNotNull() & F.col("merchant_id").isNotNull())
                 .groupBy("customer_id", "merchant_id")
                 .agg(F.count(F.lit(1)).alias("txn_count")))


def label_prevalence(clean: DataFrame) -> DataFrame:
    """One row: total, labelled and fraud rows, fraud share of labelled rows in %."""
    out = clean.agg(F.count(F.lit(1)).alias("total_rows"),
                    F.count("is_fraud").alias("labelled_rows"),
                    _count_if(F.col("is_fraud") == 1).alias("fraud_rows"))
    return out.withColumn("fraud_pct", _pct(F.col("fraud_rows"), F.col("labelled_rows")))


def labelled_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("is_fraud").isNotNull()).select("transaction_id", "is_fraud")


def hourly_volume(features: DataFrame) -> DataFrame:
    """24 rows, one per UTC hour, legitimate / fraud / unlabelled counts."""
    spark = features.sparkSession
    counts = (features.groupBy("hour")
                      .agg(_count_if(F.col("is_fraud") == 0).alias("legit_count"),
                           _count_if(F.col("is_fraud") == 1).alias("fraud_count"),
                           _count_if(F.col("is_fraud").isNull()).alias("unlabelled_count")))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(F.broadcast(counts), "hour", "left")
                 .select("hour", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("legit_count", "fraud_count", "unlabelled_count")]))


def fraud_rate_by_category(clean: DataFrame) -> DataFrame:
    """Per trimmed, lower-cased category: counts and fraud rate of labelled rows."""
    out = (clean.withColumn("category", clean_category("merchant_category"))
                .groupBy("category")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.count("is_fraud").alias("labelled_count"),
                     _count_if(F.col("is_fraud") == 1).alias("fraud_count")))
    return out.withColumn("fraud_rate_pct", _pct(F.col("fraud_count"), F.col("labelled_count")))


def merchant_fraud_summary(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every directory merchant with its volume, value and labelled fraud rate.

    Transactions are aggregated per merchant first; only the small aggregate
    meets the directory.
    """
    per = (clean.where(F.col("merchant_id").isNotNull())
                .groupBy("merchant_id")
                .agg(F.count(F.lit(1)).alias("txn_count"),
                     F.sum("amount").alias("amount_sum"),
                     _count_if(F.col("is_fraud") == 1).alias("fraud_count"),
                     F.count("is_fraud").alias("labelled_count")))
    out = merchants.select("merchant_id", "merchant_name", "merchant_category").join(per, "merchant_id", "left")
    return out.select(
        "merchant_id", "merchant_name", "merchant_category",
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        F.coalesce("labelled_count", F.lit(0)).cast("long").alias("labelled_count"),
        _pct(F.col("fraud_count"), F.col("labelled_count")).alias("fraud_rate_pct"))


def decision_counts(decisions: DataFrame) -> DataFrame:
    """One row: total, per-decision counts and block rate in % (0 when empty)."""
    out = decisions.agg(F.count(F.lit(1)).alias("total"),
                        _count_if(F.col("decision") == "ALLOW").alias("allow_count"),
                        _count_if(F.col("decision") == "REVIEW").alias("review_count"),
                        _count_if(F.col("decision") == "BLOCK").alias("block_count"))
    return out.withColumn("block_rate_pct",
                          F.coalesce(_pct(F.col("block_count"), F.col("total")), F.lit(0.0)))


def daily_kpis(decisions: DataFrame) -> DataFrame:
    """Per UTC scoring day: decisions, blocks, block rate, mean score, high-risk count."""
    # UTC calendar day from epoch seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("scored_at")) / 86400).cast("int"))
    out = (decisions.groupBy(day.alias("day"))
                    .agg(F.count(F.lit(1)).alias("total"),
                         _count_if(F.col("decision") == "BLOCK").alias("blocked"),
                         F.avg("risk_score").alias("avg_risk_score"),
                         _count_if(F.col("risk_score") >= 35).alias("high_risk_count")))
    return out.select("day", "total", "blocked",
                      _pct(F.col("blocked"), F.col("total")).alias("block_rate_pct"),
                      "avg_risk_score", "high_risk_count")


def latest_decisions(decisions: DataFrame, n: int = 50) -> DataFrame:
    """The n newest decisions (scoring time, then transaction_id, descending).

    A top-n: each task keeps its own best n and only those are merged.
    """
    top = decisions.orderBy(F.col("scored_at").desc(), F.col("transaction_id").desc()).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("scored_at").desc(), F.col("transaction_id").desc()))
         .alias("feed_rank"),
        "transaction_id", "risk_score", "decision", "scored_at")


def top_flagged_categories(decisions: DataFrame, clean: DataFrame, n: int = 3) -> DataFrame:
    """The n categories with most REVIEW or BLOCK decisions, ties by name."""
    flagged = decisions.where(F.col("decision").isin("REVIEW", "BLOCK")).select("transaction_id")
    cats = clean.select("transaction_id", clean_category("merchant_category").alias("category"))
    per = (flagged.join(cats, "transaction_id")
                  .where(F.col("category").isNotNull())
                  .groupBy("category").agg(F.count(F.lit(1)).alias("flagged")))
    top = per.orderBy(F.col("flagged").desc(), F.col("category").asc()).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.col("flagged").desc(), F.col("category").asc()))
                      .alias("rank"), "category", "flagged")


def customer_risk_summary(decisions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per card: decisions, reviews, blocks, highest and mean score, fraud labels."""
    joined = decisions.join(clean.select("transaction_id", "customer_id", "is_fraud"), "transaction_id")
    return (joined.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id")
                  .agg(F.count(F.lit(1)).alias("decisions"),
                       _count_if(F.col("decision") == "REVIEW").alias("review_count"),
                       _count_if(F.col("decision") == "BLOCK").alias("block_count"),
                       F.max("risk_score").alias("max_score"),
                       _count_if(F.col("is_fraud") == 1).alias("fraud_count"),
                       F.avg("risk_score").alias("avg_score")))


def rule_hit_summary(decisions: DataFrame, clean: DataFrame) -> DataFrame:
    """Per flag text: decisions carrying it, share of all decisions, fraud among them."""
    labels = clean.select("transaction_id", "is_fraud")
    d = decisions.join(labels, "transaction_id", "left")
    hits = (d.select("transaction_id", "is_fraud", F.explode(F.array_distinct("rule_flags")).alias("rule_flag"))
             .groupBy("rule_flag")
             .agg(F.count(F.lit(1)).alias("hits"),
                  _count_if(F.col("is_fraud") == 1).alias("fraud_hits")))
    # The number of decisions is one scalar; it enters the plan as a literal.
    total = decisions.count()
    return hits.select("rule_flag", "hits", _pct(F.col("hits"), F.lit(total)).alias("hit_pct"), "fraud_hits")


def booster_only_decisions(decisions: DataFrame) -> DataFrame:
    """Score and tier from the classifier probability alone, per decision."""
    score, dec = booster_only(F.col("xgb_probability"))
    return decisions.select("transaction_id", score.alias("booster_score"), dec.alias("booster_decision"))
