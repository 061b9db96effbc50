"""Streaming jobs over a data folder: each runs its stream to completion over
the files available now and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans.models import _memo, saved_models
from riskloom.session import scratch_path
from riskloom.streaming import ingest, outcomes, requests as srq


def _source(base: str, name: str) -> str:
    # A one-file glob: the streaming file source needs a folder or a pattern.
    return f"{base}/{name[:-1]}[{name[-1]}].parquet"


def _scored_requests(spark: SparkSession, base: str) -> str:
    def run():
        out = scratch_path(spark, "request_stream")
        srq.run_request_scoring(spark, _source(base, "risk_requests"), out, f"{out}/_checkpoint")
        return out
    return _memo(spark, base, "request_stream", run)


def stream_request_scoring(spark: SparkSession, base: str) -> DataFrame:
    return srq.decisions(spark, _scored_requests(spark, base))


def stream_model_scoring(spark: SparkSession, base: str) -> DataFrame:
    """The request stream scored with the saved trained models, as ``model_request_scoring`` does for a table."""
    out = scratch_path(spark, "model_stream")
    srq.run_model_scoring(spark, _source(base, "risk_requests"), out, f"{out}/_checkpoint", saved_models(spark, base))
    return spark.read.parquet(f"{out}/decisions")


def stream_decision_counters(spark: SparkSession, base: str) -> DataFrame:
    return srq.counters(spark, _scored_requests(spark, base))


def stream_latest_feed(spark: SparkSession, base: str) -> DataFrame:
    return srq.feed(spark, _scored_requests(spark, base))


def stream_decision_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Frauds stopped and missed, and legitimate transactions held up, per day of the first decision."""
    out = scratch_path(spark, "outcome_stream")
    outcomes.run_decision_outcomes(spark, _source(base, "risk_decisions"), _source(base, "card_txns"), f"{out}/daily", f"{out}/_checkpoint")
    return outcomes.daily_outcomes(spark, f"{out}/daily")


def stream_transaction_ingest(spark: SparkSession, base: str) -> DataFrame:
    store = scratch_path(spark, "txn_stream_store")
    ingest.run_transaction_ingest(spark, _source(base, "card_txns"), store, f"{store}/_checkpoint")
    return ingest.clean_from_store(spark, store)


def stream_feature_build(spark: SparkSession, base: str) -> DataFrame:
    """Velocity, travel and gap features computed on the landed-transaction stream."""
    from riskloom.streaming import features as sf
    out = scratch_path(spark, "stream_features")
    sf.run_stream_features(spark, _source(base, "card_txns"), out, f"{out}_checkpoint")
    return spark.read.parquet(out)
