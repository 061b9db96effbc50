"""Current rows of append-only logs.

Landed transactions and the decision log both receive exact copies and later
corrections. The current row of a key is its latest version; copies count
once. Both are computed with one grouped aggregate, so copies of a hot key
collapse map-side before any shuffle and no key is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import parse_amount
from riskloom.schemas import CLEAN_TXN_COLUMNS


def _latest_per_key(df: DataFrame, key: str, order_cols: list[str], payload: list[str]) -> DataFrame:
    # max over a struct compares field by field: the ordering columns first,
    # then the payload, so ties between differing rows resolve the same way
    # on every run and partitioning.
    packed = F.struct(*[F.col(c) for c in order_cols + [p for p in payload if p not in order_cols]])
    return (df.groupBy(key)
              .agg(F.max(packed).alias("_latest"))
              .select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload]))


def current_landed(landed: DataFrame) -> DataFrame:
    """One landed row per transaction_id: the one with the latest ingested_at.

    Amount stays as landed text; ``ingested_at`` is kept.
    """
    payload = [c for c in landed.columns if c != "transaction_id"]
    return _latest_per_key(landed, "transaction_id", ["ingested_at"], payload)


def clean_transactions(landed: DataFrame) -> DataFrame:
    """Current transactions with the amount coerced to a number.

    Columns: the clean transaction schema (ingested_at dropped). Text columns
    keep their landed values.
    """
    cur = current_landed(landed)
    return cur.select(
        *[parse_amount("amount").alias("amount") if c == "amount" else F.col(c)
          for c in CLEAN_TXN_COLUMNS])


def scoring_time(ts_text) -> "F.Column":
    """ISO-8601 scoring time text (``...Z``) as a timestamp."""
    col = F.col(ts_text) if isinstance(ts_text, str) else ts_text
    return F.try_to_timestamp(col)


def current_decisions(decisions: DataFrame) -> DataFrame:
    """One decision per transaction_id: the latest by parsed scoring time.

    Adds ``scored_at`` (timestamp) next to the original columns.
    """
    with_ts = decisions.withColumn("scored_at", scoring_time("timestamp"))
    payload = [c for c in with_ts.columns if c != "transaction_id"]
    return _latest_per_key(with_ts, "transaction_id", ["scored_at"], payload)
