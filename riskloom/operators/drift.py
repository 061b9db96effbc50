"""How far the model features have moved from their early distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.schemas import FEATURE_COLUMNS

BASELINE_WEEKS, BINS = 4, 10
# Shares below this count as this much, so an empty bin gives a finite index.
LEAST_SHARE = 0.0001
DAY_SECONDS = 86_400


def _long(rows: DataFrame) -> DataFrame:
    """One row per feature, with its value rounded to 6 decimals."""
    values = F.array(*[F.struct(F.lit(name).alias("feature"), (F.round(F.col("features")[i], 6) + 0.0).alias("value"))
                       for i, name in enumerate(FEATURE_COLUMNS)])
    return rows.select("week", F.inline(values))


def quantile_edges(values: DataFrame, store, bins: int = BINS) -> DataFrame:
    """Per feature, ``edges``: the smallest values that at least 1/bins, 2/bins, ... of its rows do not exceed.

    Exact, and for all features in one pass: equal values are counted, the
    counts are sorted in range partitions, and running totals continue from
    partition to partition. ``store`` writes a table and reads it back.
    """
    counts = store(values.groupBy("feature", "value").agg(F.count("*").alias("n")))
    dealt = store(counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("feature", "part").agg(F.sum("n").alias("in_part"))
    feature = Window.partitionBy("feature")
    parts = parts.select("feature", "part", (F.sum("in_part").over(feature.orderBy("part")) - F.col("in_part")).alias("before"),
                         F.sum("in_part").over(feature).alias("total"))
    running = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "part").orderBy("value"))
    ranked = dealt.join(F.broadcast(parts), ["feature", "part"]).withColumn("upto", running)
    # A value is an edge for every k whose share of the rows is first reached at it.
    reached = F.floor(F.col("upto") * bins / F.col("total")), F.floor((F.col("upto") - F.col("n")) * bins / F.col("total"))
    return ranked.where((reached[0] > reached[1]) & (reached[1] < bins - 1)) \
        .groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("edges"))


def feature_drift(rows: DataFrame, store) -> DataFrame:
    """Population stability index of each feature and week after the first four.

    ``rows`` has transaction_time and the array of model features. Weeks are whole
    7-day spans from midnight (UTC) of the first day.
    """
    second = F.unix_seconds("transaction_time")
    start = rows.agg(F.min(second)).first()[0] or 0
    week = F.floor((second - start // DAY_SECONDS * DAY_SECONDS) / (7 * DAY_SECONDS)).cast("int")
    rows = rows.withColumn("week", week)
    values = _long(rows)
    edges = quantile_edges(values.where(F.col("week") < BASELINE_WEEKS), store)

    # At most one row per feature: small.
    binned = values.join(F.broadcast(edges), "feature").withColumn("bin", F.size(F.filter("edges", lambda edge: edge < F.col("value"))))
    period = F.when(F.col("week") >= BASELINE_WEEKS, F.col("week"))
    counts = binned.groupBy("feature", period.alias("week"), "bin").agg(F.count("*").alias("n"))
    counts = counts.withColumn("share", F.greatest(F.col("n") / F.sum("n").over(Window.partitionBy("feature", "week")), F.lit(LEAST_SHARE)))
    weeks = counts.where("week is not null").groupBy("feature", "week").agg(F.sum("n").alias("txn_count"))
    grid = weeks.join(edges, "feature").select("feature", "week", "txn_count", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin"))
    early = counts.where("week is null").select("feature", "bin", F.col("share").alias("p"))
    p, q = F.coalesce("p", F.lit(LEAST_SHARE)), F.coalesce("share", F.lit(LEAST_SHARE))
    return grid.join(early, ["feature", "bin"], "left").join(counts.select("feature", "week", "bin", "share"), ["feature", "week", "bin"], "left") \
        .groupBy("feature", "week", "txn_count").agg(F.sum((q - p) * F.log(q / p)).alias("psi")) \
        .select("feature", "week", "txn_count", "psi")
