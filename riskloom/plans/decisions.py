"""Jobs over the decision log of the deployed scoring engine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import evaluation, reports
from riskloom.plans.materialize import clean_table, decisions_table, write_and_read
from riskloom.session import scratch_path


def labelled_decisions(spark: SparkSession, base: str) -> DataFrame:
    """Current decisions with the fraud label of their current transaction.

    Decisions without a labelled current transaction are left out.
    """
    labels = clean_table(spark, base).select("transaction_id", F.col("is_fraud").alias("label"))
    return (decisions_table(spark, base).join(labels, "transaction_id")
            .where(F.col("label").isNotNull()))


def decision_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.decision_counts(decisions_table(spark, base))


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_kpis(decisions_table(spark, base))


def latest_feed(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_decisions(decisions_table(spark, base), 50)


def top_flagged_categories(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_flagged_categories(decisions_table(spark, base), clean_table(spark, base), 3)


def booster_only_decision(spark: SparkSession, base: str) -> DataFrame:
    return reports.booster_only_decisions(decisions_table(spark, base))


def customer_risk_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_risk_summary(decisions_table(spark, base), clean_table(spark, base))


def rule_hit_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.rule_hit_summary(decisions_table(spark, base), clean_table(spark, base))


def score_histogram(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.score_histogram(labelled_decisions(spark, base), "anomaly_score", "label", 80)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.roc_auc(labelled_decisions(spark, base))


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.average_precision(labelled_decisions(spark, base))


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_counts(labelled_decisions(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.classification_report(labelled_decisions(spark, base))


def false_positive_rate(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.false_positive_rate(labelled_decisions(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.roc_curve(labelled_decisions(spark, base))


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.pr_curve(labelled_decisions(spark, base))


def eval_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The metrics record of the logged probabilities, also written as JSON."""
    metrics = evaluation.metrics_record(labelled_decisions(spark, base))
    return write_and_read_json(metrics, scratch_path(spark, "eval_metrics"))


def write_and_read_json(df: DataFrame, path: str) -> DataFrame:
    """Write a small record table as JSON (one file) and return it re-read as written."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def threshold_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Threshold sweep over the logged risk scores, best-F1 row marked; the table and
    the best threshold are written."""
    sweep = evaluation.threshold_sweep(labelled_decisions(spark, base), "risk_score", "label")
    table = write_and_read(evaluation.mark_best(sweep), scratch_path(spark, "calibration"))
    # The chosen threshold is also reported on its own, as a one-row JSON record.
    table.where("is_best = 1").coalesce(1).write.mode("overwrite").json(scratch_path(spark, "best_threshold"))
    return table
