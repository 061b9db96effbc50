"""Reports on what the scoring engine did to fraud and to customers, and on the feed it depends on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.columns import is_amount, trimmed
from riskloom.operators.current import scoring_time
from riskloom.operators.rules import ANOMALY_WEIGHT, CLASSIFIER_WEIGHT, DEFAULT_RULES, RULE_POINTS_CAP

DAY_US = 86_400_000_000


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY_US).cast("int"))


def first_decisions(decisions: DataFrame) -> DataFrame:
    """One decision per transaction_id: the earliest by scoring time, the one that took effect."""
    scored_at = scoring_time("timestamp")
    fields = [c for c in decisions.columns if c != "transaction_id"]
    first = F.min(F.struct(scored_at.isNull(), scored_at.alias("scored_at"), *fields)).alias("_first")
    return decisions.groupBy("transaction_id").agg(first).select("transaction_id", *[f"_first.{c}" for c in fields])


def fraud_loss_report(txns: DataFrame, first: DataFrame) -> DataFrame:
    """Per week, confirmed fraud by what the engine first decided, and the legitimate spending it blocked."""
    rows = txns.where(F.col("is_fraud").isin(0, 1)).join(first.select("transaction_id", "decision"), "transaction_id", "left")
    fraud, decision = F.col("is_fraud") == 1, F.coalesce("decision", F.lit(""))
    amount = F.col("amount").try_cast("decimal(28,6)")

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("double")

    wrongly = ~fraud & (decision == "BLOCK")
    return rows.groupBy(F.trunc(utc_day("transaction_time"), "week").alias("week_start")).agg(
        F.count(F.when(fraud, 1)).alias("fraud_count"), total(fraud).alias("fraud_amount"),
        total(fraud & (decision == "BLOCK")).alias("blocked_amount"), total(fraud & (decision == "REVIEW")).alias("review_amount"),
        total(fraud & (decision == "ALLOW")).alias("allowed_amount"),
        total(fraud & ~decision.isin("BLOCK", "REVIEW", "ALLOW")).alias("undecided_amount"),
        F.count(F.when(wrongly, 1)).alias("legit_blocked_count"), total(wrongly).alias("legit_blocked_amount"))


def title_case(text: Column) -> Column:
    """Trimmed text with underscores as spaces; each run of letters a-z starts in upper case."""
    runs = F.regexp_extract_all(F.lower(F.translate(trimmed(text), "_", " ")), F.lit("[a-z]+|[^a-z]+"), 0)
    return F.array_join(F.transform(runs, lambda run: F.concat(F.upper(F.substring(run, 1, 1)), F.substring(run, 2, 2**31 - 1))), "")


def review_queue(decisions: DataFrame, txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Every REVIEW or BLOCK decision with its card, amount, merchant and readable reasons.

    No decision is lost because its transaction, card or merchant is unknown.
    """
    flags = F.array_join("rule_flags", ", ")
    return decisions.where(F.col("decision").isin("REVIEW", "BLOCK")).join(txns, "transaction_id", "left") \
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id", "left") \
        .select("transaction_id", "decision", "risk_score", "customer_id", "amount", "transaction_time", "merchant_name",
                title_case(F.col("merchant_category")).alias("category"), F.when(F.size("rule_flags") > 0, flags).otherwise("—").alias("flags"))


def rule_impact(decisions: DataFrame, txns: DataFrame) -> DataFrame:
    """Per business rule, how many decisions it tips into a stricter tier, and which of those were fraud or legitimate.

    Scores are reckoned anew in exact decimals with and without the rule's
    points, all other flags of the decision kept.
    """
    def exact(name: str, weight: float) -> Column:
        return F.coalesce(F.nanvl(name, F.lit(0.0)).try_cast("decimal(20,10)"), F.lit(0)) * F.lit(str(round(100 * weight))).cast("decimal(3,0)")

    model = exact("xgb_probability", CLASSIFIER_WEIGHT) + exact("anomaly_score", ANOMALY_WEIGHT)
    points = {rule.name: F.when(F.array_contains("rule_flags", rule.name), rule.points).otherwise(0) for rule in DEFAULT_RULES}
    rows = decisions.withColumns({"_model": model, "_points": sum(points.values(), F.lit(0))}) \
        .join(txns.select("transaction_id", "is_fraud"), "transaction_id", "left")

    def tier(all_points: Column) -> Column:
        score = F.least(F.lit(100), F.bround(F.col("_model") + F.least(all_points, F.lit(RULE_POINTS_CAP)), 0))
        return F.when(score >= 70, 2).when(score >= 35, 1).otherwise(0)

    fired = F.array(*[F.when(F.array_contains("rule_flags", rule.name), F.struct(
        F.lit(rule.name).alias("rule_flag"), (tier(F.col("_points") - rule.points) < tier(F.col("_points"))).alias("tips"))) for rule in DEFAULT_RULES])
    counts = rows.select("is_fraud", F.explode(F.array_compact(fired)).alias("_fired")).select("is_fraud", "_fired.*") \
        .groupBy("rule_flag").agg(F.count("*").alias("fired"), *[F.count(F.when(F.col("tips") & which, 1)).alias(name) for name, which in (
            ("decisive", F.lit(True)), ("decisive_fraud", F.col("is_fraud") == 1), ("decisive_legit", F.col("is_fraud") == 0))])
    rules = decisions.sparkSession.createDataFrame([(rule.name,) for rule in DEFAULT_RULES], "rule_flag string")
    return rules.join(counts, "rule_flag", "left").fillna(0)


def landing_quality(landed: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per landing day: rows, exact copies, and what is wrong with the rows that are no copies."""
    distinct = landed.groupBy(*landed.columns).agg(F.count("*").alias("landed"))
    # Versions of a transaction are few; a hot id is reduced to its first landing before it is joined.
    first = distinct.groupBy("transaction_id").agg(F.min("ingested_at").alias("first_landed"))
    rows = distinct.join(first, "transaction_id").join(F.broadcast(merchants.select("merchant_id", F.lit(True).alias("known"))), "merchant_id", "left")

    late = F.unix_micros("ingested_at") - F.unix_micros("transaction_time") > DAY_US
    faults = {
        "corrections": F.col("ingested_at") > F.col("first_landed"),
        "bad_amounts": ~is_amount("amount"),
        "missing_ids": F.col("customer_id").isNull() | F.col("merchant_id").isNull(),
        "missing_places": F.col("latitude").isNull() | F.col("longitude").isNull(),
        "unlabelled": F.col("is_fraud").isNull(),
        "unknown_merchants": F.col("merchant_id").isNotNull() & F.col("known").isNull(),
        "late_rows": late,
    }
    return rows.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.sum("landed").alias("landed_rows"), F.sum(F.col("landed") - 1).alias("copies"),
        *[F.count(F.when(condition, 1)).alias(name) for name, condition in faults.items()])
