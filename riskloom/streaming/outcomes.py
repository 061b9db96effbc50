"""How the engine's decisions turned out, day by day, while fraud labels still come in.

Decisions and landed transactions are read as two streams; either may come
first. State per transaction holds its decisions and labels with the time of
the micro-batch that brought them. When its outcome changes, it moves from one
count of its day to another, so the daily table is kept up to date with sums of
small changes. Repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.current import scoring_time
from riskloom.schemas import DECISION_SCHEMA, LANDED_TXN_SCHEMA
from riskloom.streaming.sinks import read_latest, write_epoch

OUTCOMES = ("stopped_frauds", "missed_frauds", "false_alarms", "passed", "pending")
DAY_US = 86_400_000_000


def outcome(decision: Column, label: Column) -> Column:
    """What became of a decision: REVIEW and BLOCK hold a transaction up, and the label says whether rightly."""
    held_up = decision.isin("REVIEW", "BLOCK")
    return F.when(label == 1, F.when(held_up, "stopped_frauds").otherwise("missed_frauds")) \
        .when(label == 0, F.when(held_up, "false_alarms").otherwise("passed")).otherwise("pending")


def _place(rows: Column) -> Column:
    """Day and outcome of a transaction's first decision under its latest label; null without a decision."""
    first = F.array_min(F.transform(F.filter(rows, lambda r: r["decision"].isNotNull()), lambda r: F.struct(r["at"], r["decision"])))
    latest = F.array_max(F.transform(F.filter(rows, lambda r: r["decision"].isNull()), lambda r: F.struct(r["at"], r["label"])))
    return F.when(first.isNotNull(), F.struct(F.floor(F.unix_micros(first["at"]) / DAY_US).alias("day"),
                                              outcome(first["decision"], latest["label"]).alias("outcome")))


def outcome_changes(decisions: DataFrame, landed: DataFrame) -> DataFrame:
    """A stream of (``day``, ``outcome``, ``change``), to be run in update mode: each transaction leaves its old outcome and joins its new one."""
    events = decisions.select("transaction_id", scoring_time("timestamp").alias("at"), "decision", F.lit(None).cast("int").alias("label")) \
        .union(landed.select("transaction_id", "ingested_at", F.lit(None).cast("string"), F.coalesce("is_fraud", F.lit(-1))))
    # All rows of a micro-batch share its time, also when it is replayed.
    known = events.withColumn("seen", F.current_timestamp()).groupBy("transaction_id").agg(
        F.collect_set(F.struct("at", "decision", "label", "seen")).alias("rows"), F.max("seen").alias("now"))
    places = known.select(_place(F.filter("rows", lambda r: r["seen"] != F.col("now"))).alias("before"), _place(F.col("rows")).alias("after"))
    moves = F.array(*[F.struct(F.col(name).alias("place"), F.lit(change).cast("long").alias("change")) for name, change in (("before", -1), ("after", 1))])
    return places.where("NOT before <=> after").select(F.explode(moves).alias("move")).where("move.place IS NOT NULL") \
        .select("move.place.day", "move.place.outcome", "move.change")


def _add_up(changes: DataFrame, epoch_id: int, out: str) -> None:
    before = read_latest(changes.sparkSession, out, epoch_id)
    counts = changes if before is None else changes.unionByName(before)
    write_epoch(counts.groupBy("day", "outcome").agg(F.sum("change").alias("change")), out, epoch_id)


def run_decision_outcomes(spark: SparkSession, decisions: str, landed: str, out: str, checkpoint: str, files_per_batch: int = 1000) -> None:
    """Process what is available of both streams and stop; rerun to continue."""
    streams = [spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
               for schema, source in ((DECISION_SCHEMA, decisions), (LANDED_TXN_SCHEMA, landed))]
    outcome_changes(*streams).writeStream.outputMode("update").foreachBatch(lambda changes, epoch_id: _add_up(changes, epoch_id, out)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def daily_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The daily table: decisions by outcome, with the precision and recall of holding transactions up."""
    counts = read_latest(spark, out)
    if counts is None:
        counts = spark.createDataFrame([], "day long, outcome string, change long")
    days = counts.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(*[
        F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("change"))), F.lit(0)).alias(name) for name in OUTCOMES])
    stopped = F.col("stopped_frauds")
    share = lambda other: F.coalesce(F.try_divide(stopped, stopped + F.col(other)), F.lit(0.0)).cast("double")
    return days.where(" + ".join(OUTCOMES) + " > 0").withColumns({"precision": share("false_alarms"), "recall": share("missed_frauds")})
