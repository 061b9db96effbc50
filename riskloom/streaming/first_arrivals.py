"""Recognise client retries on the request stream through keyed state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(requests: DataFrame) -> DataFrame:
    """The first arrival per transaction_id of a stream that comes in arrival order; run it in update mode.

    The state holds one row per transaction and never expires, since a client
    may retry at any time; earlier output is never read again. All rows of a
    micro-batch share its time, also when it is replayed: a transaction that
    was seen at one time only is new.
    """
    payload = [c for c in requests.columns if c not in ("transaction_id", "arrival_id")]
    seen = requests.withColumn("_seen", F.current_timestamp()).groupBy("transaction_id").agg(
        F.min(F.struct("arrival_id", *payload)).alias("_first"), F.min("_seen").alias("_since"), F.max("_seen").alias("_latest"))
    return seen.where("_since = _latest").select(*[c if c == "transaction_id" else f"_first.{c}" for c in requests.columns])
