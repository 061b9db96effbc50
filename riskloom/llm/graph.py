"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import scratch_path


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows after a round trip through the shared folder, which ends their lineage."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of an edge list (``a``, ``b``) can reach, as (``node``, ``component``).

    Alternates the large-star and small-star steps: each node hands its
    smallest neighbour to its larger, then to its smaller neighbours, until
    every component is a star around its smallest node. Every step is a
    grouped minimum and a join, so no component is ever gathered in one place.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).head()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select("least", F.explode(F.array("a", "b")).alias("a")).where("a <> least")
        edges = stored(small.select("a", F.col("least").alias("b")).distinct(), "edges")
