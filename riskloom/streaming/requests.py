"""Streaming request scoring with live counters and a live feed.

Requests are read as a stream of Parquet files (fixed schema) and validated;
rejects go to a quarantine table with their reason. Of valid requests, keyed
state lets only the first arrival per transaction_id through, however much
later a retry comes. They are scored with the rules and the stand-in model or
saved models, and are appended to the decisions table. The running
decision counters and the latest-50 feed (with a latest-100 score history)
are advanced from the previous epoch's tables. All outputs are keyed by
epoch, and progress is checkpointed, so a stop and restart neither loses nor
repeats a decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.models.saved import ScoringModels
from riskloom.operators import requests as rq
from riskloom.operators.rules import score_rows
from riskloom.schemas import REQUEST_SCHEMA
from riskloom.streaming.first_arrivals import first_arrivals
from riskloom.streaming.sinks import epoch_path, read_before, read_latest, write_epoch, write_once

COUNTER_COLUMNS = ("total", "allow_count", "review_count", "block_count")
FEED_SIZE = 50
HISTORY_SIZE = 100


def request_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Requests as a stream (fixed schema, no inference), dealt out to all tasks.

    Parsing the bodies is the costly part, and a file may come as one piece.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source).repartition("arrival_id")


def _latest(df: DataFrame, n: int) -> DataFrame:
    # A bounded top-n (n rows per task at most, then n overall).
    top = df.orderBy(F.col("arrival_id").desc()).limit(n)
    return top.withColumn("feed_rank", F.row_number().over(Window.orderBy(F.col("arrival_id").desc())))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests with their 22 features, retries included."""
    return rq.scrubbed(rq.with_defaults(rq.validate(requests), keep=("received_at",)))


def process_batch(firsts: DataFrame, epoch_id: int, out: str) -> None:
    """Write new decisions and bring the counters, the feed and the score history up to date."""
    spark = firsts.sparkSession
    write_epoch(firsts, f"{out}/decisions", epoch_id)
    decided = spark.read.schema(firsts.schema).parquet(epoch_path(f"{out}/decisions", epoch_id))

    counts = decided.agg(F.count(F.lit(1)).alias("total"),
                         F.count(F.when(F.col("decision") == "ALLOW", 1)).alias("allow_count"),
                         F.count(F.when(F.col("decision") == "REVIEW", 1)).alias("review_count"),
                         F.count(F.when(F.col("decision") == "BLOCK", 1)).alias("block_count")).first()
    before = read_latest(spark, f"{out}/counters", epoch_id)
    prev = before.first() if before is not None else None
    totals = [int(counts[c]) + (int(prev[c]) if prev else 0) for c in COUNTER_COLUMNS]
    rate = 100.0 * totals[3] / totals[0] if totals[0] else 0.0
    write_epoch(spark.createDataFrame([(*totals, rate)], "total long, allow_count long, review_count long, "
                                      "block_count long, block_rate_pct double"), f"{out}/counters", epoch_id)

    cols = ["transaction_id", "arrival_id", "received_at", "risk_score", "decision"]
    for name, size in (("feed", FEED_SIZE), ("history", HISTORY_SIZE)):
        kept = read_latest(spark, f"{out}/{name}", epoch_id)
        pool = decided.select(*cols)
        if kept is not None:
            pool = pool.unionByName(kept.select(*cols))
        write_epoch(_latest(pool, size).select("feed_rank", *cols), f"{out}/{name}", epoch_id)


def _run(*writers) -> None:
    """Start streams side by side and wait until each has processed what is available now."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    for query in queries:
        query.awaitTermination()


def _quarantine(requests: DataFrame, out: str, checkpoint: str):
    return (rq.quarantine(requests).writeStream.format("parquet")
            .option("path", f"{out}/quarantine").option("checkpointLocation", f"{checkpoint}/quarantine"))


def run_request_scoring(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Process all available requests (availableNow) and stop; rerun to continue."""
    requests = request_stream(spark, source, files_per_batch)
    # Scored before retries are told apart: a decision is a far smaller state than a request.
    decided = score_rows(valid_requests(requests)).select(*rq.DECISION_OUTPUT, "received_at")
    _run(_quarantine(requests, out, checkpoint),
         first_arrivals(decided).writeStream.outputMode("update").foreachBatch(lambda df, eid: process_batch(df, eid, out))
         .option("checkpointLocation", f"{checkpoint}/decisions"))


def run_model_scoring(spark: SparkSession, source: str, out: str, checkpoint: str, models: ScoringModels,
                      files_per_batch: int | None = None) -> None:
    """Like ``run_request_scoring``, but with saved models, which are fixed for this run.

    First arrivals are written to a table of accepted requests. A second
    stream scores that table and appends the decisions by a file sink, which
    commits each batch once, so earlier ones keep their scores whatever models
    a later run brings. It starts when the first has committed all its batches.
    """
    requests = request_stream(spark, source, files_per_batch)
    firsts, accepted = first_arrivals(valid_requests(requests)), f"{out}/accepted"
    _run(_quarantine(requests, out, checkpoint),
         firsts.writeStream.outputMode("update").foreachBatch(lambda df, eid: write_once(df, accepted, eid))
         .option("checkpointLocation", f"{checkpoint}/accepted"))
    _run(models.score(spark.readStream.schema(firsts.schema).parquet(f"{accepted}/epoch=*")).select(*rq.DECISION_OUTPUT)
         .writeStream.format("parquet").option("path", f"{out}/decisions").option("checkpointLocation", f"{checkpoint}/decisions"))


def decisions(spark: SparkSession, out: str) -> DataFrame:
    df = read_before(spark, f"{out}/decisions")
    return df.select(*rq.DECISION_OUTPUT)


def counters(spark: SparkSession, out: str) -> DataFrame:
    df = read_latest(spark, f"{out}/counters")
    if df is None:
        return spark.createDataFrame([(0, 0, 0, 0, 0.0)], "total long, allow_count long, review_count long, "
                                     "block_count long, block_rate_pct double")
    return df


def feed(spark: SparkSession, out: str, name: str = "feed") -> DataFrame:
    df = read_latest(spark, f"{out}/{name}")
    return df.select(F.col("feed_rank").cast("int"), "transaction_id", "arrival_id", "received_at",
                     "risk_score", "decision")
