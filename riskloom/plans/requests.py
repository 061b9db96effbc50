"""Jobs over the scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.saved import decision_reasons as explain
from riskloom.operators import requests as rq
from riskloom.plans.materialize import write_and_read
from riskloom.plans.models import saved_models, typical_values
from riskloom.schemas import FEATURE_COLUMNS
from riskloom.session import scratch_path, table_path
from riskloom.sources.tables import read_requests


def _requests(spark, base) -> DataFrame:
    """Scoring requests, dealt out to all tasks: parsing the bodies is costly, and a file may come as one piece."""
    return read_requests(spark, table_path(base, "risk_requests")).repartition("arrival_id")


def validate_requests(spark: SparkSession, base: str) -> DataFrame:
    """Validity and reason per request; rejected requests are written to a quarantine table."""
    validated = rq.validate(_requests(spark, base))
    rq.rejected(validated).write.parquet(scratch_path(spark, "quarantine"))
    return write_and_read(validated.select("arrival_id", "transaction_id", "valid", "reason"),
                          scratch_path(spark, "validation"))


def request_defaults(spark: SparkSession, base: str) -> DataFrame:
    return rq.request_defaults(_requests(spark, base))


def score_scrub(spark: SparkSession, base: str) -> DataFrame:
    return rq.scrub_vectors(rq.request_defaults(_requests(spark, base)))


def request_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Decisions for valid requests (first arrival per transaction); rejected requests go
    to a quarantine table and the decisions are written as a table."""
    # Validation is recomputed for the two outputs: cheaper than caching the
    # wide parsed-field table.
    validated = rq.validate(_requests(spark, base))
    rq.rejected(validated).write.parquet(scratch_path(spark, "quarantine"))
    return write_and_read(rq.score_validated(validated), scratch_path(spark, "request_decisions"))


def _model_inputs(validated: DataFrame) -> DataFrame:
    return rq.scrubbed(rq.first_arrivals(rq.with_defaults(validated)))


def model_request_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Decisions for valid requests from the saved classifier and forest plus the rules.

    Models are loaded from their saved form, and trained first only if none is
    saved. Rejected requests go to a quarantine table with their reason.
    """
    validated = rq.validate(_requests(spark, base))
    rq.rejected(validated).write.parquet(scratch_path(spark, "quarantine"))
    return write_and_read(saved_models(spark, base).score(_model_inputs(validated)).select(*rq.DECISION_OUTPUT),
                          scratch_path(spark, "model_decisions"))


def decision_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Why requests were sent to review or blocked: the features that raised their scores, with points."""
    models, rows = saved_models(spark, base), _model_inputs(rq.validate(_requests(spark, base)))
    flagged = write_and_read(models.score(rows).where(F.col("decision") != "ALLOW").select("transaction_id", *FEATURE_COLUMNS),
                             scratch_path(spark, "flagged_requests"))
    return explain(models, flagged, typical_values(spark, base))


def quarantine_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected scoring requests per reason, with their share of all requests."""
    return rq.quarantine_summary(_requests(spark, base))
