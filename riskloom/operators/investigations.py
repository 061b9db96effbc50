"""Where fraud comes from and how it runs: compromised merchants and fraud episodes.

One card may hold a large share of all rows, so ordered work runs over (card,
day) partitions. A small table with a few rows per card and day carries over
what other days contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
# Fraud this long after a visit counts against the merchant; frauds of a card this far apart still form one episode.
FOLLOW_UP_US = 30 * DAY_US
EPISODE_GAP = "24 hours"


def _next_frauds(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``f1``, the next fraud after each row, and ``f2``, the next one at another merchant than ``f1``.

    ``rows`` have _us, merchant_id and fraud (a struct of both; null for rows
    that are no fraud). Between them the two answer, for any merchant, which
    fraud comes next elsewhere. A fraud at the very time of a visit is not after it.
    """
    order = Window.partitionBy(*keys).orderBy((-2 * F.col("_us") - F.col("fraud").isNull().cast("int")), "merchant_id")
    later = F.last("fraud", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    turns = F.when(F.col("fraud").isNotNull() & ~F.col("f1.merchant_id").eqNullSafe(F.col("merchant_id")), F.col("f1"))
    return rows.withColumn("f1", later).withColumn("f2", F.last(turns, ignorenulls=True).over(order))


def compromised_merchants(txns: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per merchant, the cards used there and those that saw fraud elsewhere within 30 days.

    A merchant whose share of such cards is far above the usual one
    (``lift``) may have leaked card data. Only each visit's next fraud
    elsewhere is looked up; visits and frauds are never paired.
    """
    rows = txns.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "merchant_id", "is_fraud", F.unix_micros("transaction_time").alias("_us")) \
        .withColumn("day", F.floor(F.col("_us") / DAY_US))
    frauds = rows.where("is_fraud = 1").withColumn("fraud", F.struct("_us", "merchant_id"))
    known = merchants.select("merchant_id", "merchant_name")
    # Of several visits on a day the first and the last decide.
    visits = rows.where("is_fraud = 0").join(known.select("merchant_id"), "merchant_id").groupBy("customer_id", "merchant_id", "day") \
        .agg(F.array_distinct(F.array(F.min("_us"), F.max("_us"))).alias("times")).select("customer_id", "merchant_id", "day", F.explode("times").alias("_us"))

    # Across days: each day's first fraud at each of the first two merchants is enough to look ahead from earlier days.
    first = frauds.groupBy("customer_id", "day", "merchant_id").agg(F.min("_us").alias("_us"))
    first = first.withColumn("n", F.row_number().over(Window.partitionBy("customer_id", "day").orderBy("_us", "merchant_id"))).where("n <= 2")
    days = visits.select("customer_id", "day").distinct().select(
        "customer_id", "day", F.lit(None).cast("string").alias("merchant_id"), ((F.col("day") + 1) * DAY_US - 1).alias("_us"))
    ahead = first.drop("n").withColumn("fraud", F.struct("_us", "merchant_id")).unionByName(days, allowMissingColumns=True)
    ahead = _next_frauds(ahead, ["customer_id"]).where("fraud is null").select("customer_id", "day", F.col("f1").alias("f3"), F.col("f2").alias("f4"))

    same_day = visits.unionByName(frauds.drop("is_fraud"), allowMissingColumns=True)
    seen = _next_frauds(same_day, ["customer_id", "day"]).where("fraud is null").join(ahead, ["customer_id", "day"])
    elsewhere = F.coalesce(*[F.when(~F.col(f"{f}.merchant_id").eqNullSafe(F.col("merchant_id")), F.col(f"{f}._us")) for f in ("f1", "f2", "f3", "f4")])
    hit = F.coalesce(elsewhere - F.col("_us") <= FOLLOW_UP_US, F.lit(False))
    counts = seen.groupBy("merchant_id", "customer_id").agg(F.max(hit).alias("hit")) \
        .groupBy("merchant_id").agg(F.count("*").alias("cards"), F.count(F.when(F.col("hit"), 1)).alias("hit_cards"))
    usual = counts.agg((F.sum("hit_cards") / F.sum("cards")).alias("usual"))
    share = F.col("hit_cards") / F.col("cards")
    # One row with the usual share; it is 0 where no merchant has a hit.
    return counts.join(F.broadcast(known), "merchant_id").join(F.broadcast(usual)).select(
        "merchant_id", "merchant_name", "cards", "hit_cards", (100 * share).alias("hit_pct"), F.try_divide(share, "usual").alias("lift"))


def fraud_episodes(txns: DataFrame, first_decisions: DataFrame) -> DataFrame:
    """Runs of one card's frauds, each within 24 hours of the one before, and what was lost before the first block.

    Episodes are session windows, which merge before the shuffle. The amount
    before a block is the difference of two running totals of the card.
    """
    amount = F.col("amount").try_cast("decimal(28,6)")
    frauds = txns.where((F.col("is_fraud") == 1) & F.col("customer_id").isNotNull()) \
        .join(first_decisions.select("transaction_id", "decision"), "transaction_id", "left") \
        .select("customer_id", "transaction_time", amount.alias("amount"), (F.col("decision") == "BLOCK").alias("blocked"),
                F.unix_micros("transaction_time").alias("_us")).withColumn("day", F.floor(F.col("_us") / DAY_US))

    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = frauds.groupBy("customer_id", "day").agg(F.sum("amount").alias("total")) \
        .select("customer_id", "day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("days_before"))
    within = Window.partitionBy("customer_id", "day").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    frauds = frauds.withColumn("today", F.coalesce(F.sum("amount").over(within), F.lit(0))).join(days, ["customer_id", "day"]) \
        .withColumn("before", F.col("days_before") + F.col("today"))

    block_time = F.when(F.col("blocked"), F.col("transaction_time"))
    return frauds.groupBy("customer_id", F.session_window("transaction_time", EPISODE_GAP).alias("episode")) \
        .agg(F.min("transaction_time").alias("started_at"), F.max("transaction_time").alias("ended_at"), F.count("*").alias("txn_count"),
             F.sum("amount").alias("total"), F.min(block_time).alias("first_block_at"),
             F.min_by("before", block_time).alias("at_block"), F.min_by("before", "transaction_time").alias("at_start")) \
        .select("customer_id", "started_at", "ended_at", "txn_count", F.col("total").cast("double").alias("fraud_amount"), "first_block_at",
                ((F.unix_micros("first_block_at") - F.unix_micros("started_at")) / 6e7).alias("minutes_to_block"),
                F.coalesce(F.col("at_block") - F.col("at_start"), F.col("total")).cast("double").alias("amount_before_block"))
