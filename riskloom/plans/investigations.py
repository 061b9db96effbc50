"""Jobs that look into fraud, the engine's decisions and the data they rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift, engine_reports, investigations
from riskloom.plans.materialize import clean_table, decisions_table, feature_table, write_and_read
from riskloom.plans.transactions import feature_vectors
from riskloom.session import scratch_path, table_path
from riskloom.sources.tables import read_decisions, read_landed_transactions, read_merchants


def _merchants(spark: SparkSession, base: str) -> DataFrame:
    return read_merchants(spark, table_path(base, "card_merchants"))


def _first_decisions(spark: SparkSession, base: str) -> DataFrame:
    return engine_reports.first_decisions(read_decisions(spark, table_path(base, "risk_decisions")))


def compromised_merchants(spark: SparkSession, base: str) -> DataFrame:
    """Merchants whose cards soon show fraud elsewhere more often than usual."""
    return investigations.compromised_merchants(clean_table(spark, base), _merchants(spark, base))


def fraud_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each card's runs of fraud, how long they took and how much was lost before the first block."""
    return investigations.fraud_episodes(clean_table(spark, base), _first_decisions(spark, base))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stability index of each model feature per week, against the first four weeks."""
    rows = feature_vectors(feature_table(spark, base), "transaction_time")
    return drift.feature_drift(rows, lambda table: write_and_read(table, scratch_path(spark, "drift")))


def fraud_loss_report(spark: SparkSession, base: str) -> DataFrame:
    """Weekly money in confirmed fraud by what the engine decided, and legitimate spending it blocked."""
    return engine_reports.fraud_loss_report(clean_table(spark, base), _first_decisions(spark, base))


def review_queue(spark: SparkSession, base: str) -> DataFrame:
    """The analysts' work list: REVIEW and BLOCK decisions with readable reasons."""
    return engine_reports.review_queue(decisions_table(spark, base), clean_table(spark, base), _merchants(spark, base))


def rule_impact(spark: SparkSession, base: str) -> DataFrame:
    """How many decisions each business rule tips into a stricter tier."""
    return engine_reports.rule_impact(decisions_table(spark, base), clean_table(spark, base))


def landing_quality(spark: SparkSession, base: str) -> DataFrame:
    """Copies, corrections, late rows and faults of the landed feed per landing day."""
    landed = read_landed_transactions(spark, table_path(base, "card_txns"))
    return engine_reports.landing_quality(landed, _merchants(spark, base))
