"""Merkle manifest: one digest for a whole dataset, and a proof for each record that it belongs to it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.words import documents, in_remainder
from riskloom.session import scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels of a tree that one window partition computes; it holds 2 to this power nodes.
BLOCK_LEVELS = 10
#: One in so many documents is altered before it is checked against the manifest.
ALTERED = 7


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts), 256)


def leaf(fields: list[Column]) -> Column:
    """A record's digest: each field with its UTF-8 length before it, or a dash if null, so no two records look alike."""
    values = [field.cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values])


def fold(leaf_digest: Column, path: Column) -> Column:
    """The root that a leaf leads to along its ``path`` of siblings."""
    return F.aggregate(path, leaf_digest, lambda own, step: digest(step["left"], own, step["right"]))


def prove(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Build a tree over the leaves of each group, and one over the groups' roots.

    ``leaves`` has a ``digest`` column. Within a group they stand in the given
    order (rows that tie by digest); every two neighbours become the digest of
    both, a last one left over the digest of itself, until one is left: the
    group's ``subroot``. The subroots, null group first, lead to ``root`` in
    the same way. ``path`` lists what ``fold`` needs to get from the leaf to
    the root: an array of (``left``, ``right``), empty text where there is no
    sibling.

    A group may hold any share of the rows: they are numbered in range
    partitions and hashed in blocks of 1,024. An empty table gives no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves, most = numbered(leaves.withColumn("tree", key), [*order, "digest"])
    own = _tree(leaves, most)

    tops, groups = numbered(own.where("slot = 0").select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest")),
                             ["member"])
    tops = _tree(tops, groups).select(F.col("member").alias("tree"), F.col("top").alias("root"), F.col("path").alias("upper_path"))
    return own.join(tops, "tree").withColumn("path", F.concat("path", "upper_path")).withColumnRenamed("top", "subroot") \
        .drop("tree", "slot", "nodes", "upper_path")


def numbered(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Add each row's ``slot`` within its ``tree``, from 0, and the tree's number of ``nodes``; also return the largest such number.

    Rows are sorted in range partitions, whose row counts then say where each partition's slots begin.
    """
    spark, paths = leaves.sparkSession, [scratch_path(leaves.sparkSession, name) for name in ("manifest-leaves", "manifest-order")]
    leaves.write.parquet(paths[0])
    spark.read.parquet(paths[0]).repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
        .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.spark_partition_id()).write.parquet(paths[1])
    rows = spark.read.parquet(paths[1])
    tree = Window.partitionBy("tree")
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    most = parts.agg(F.coalesce(F.max("nodes"), F.lit(0))).first()[0]
    return rows.join(parts, ["tree", "part"]).withColumn("slot", F.col("row") + F.col("shift")).drop("row", "part", "shift"), most


def _tree(nodes: DataFrame, most: int) -> DataFrame:
    """Add each node's ``path`` to the top of its tree, and the ``top``; trees have at most ``most`` nodes."""
    size = 1 << BLOCK_LEVELS
    own = _block_levels(nodes.withColumn("block", F.floor(F.col("slot") / size)))
    if most <= size:
        return own.drop("block")
    blocks = own.where(F.col("slot") % size == 0).select(
        "tree", F.col("block").alias("slot"), F.ceil(F.col("nodes") / size).alias("nodes"), F.col("top").alias("digest"))
    above = _tree(blocks, -(-most // size)).select("tree", F.col("slot").alias("block"), F.col("path").alias("above"), F.col("top").alias("last"))
    return own.join(above, ["tree", "block"]).withColumns({"path": F.concat("path", "above"), "top": F.col("last")}).drop("block", "above", "last")


def _block_levels(nodes: DataFrame) -> DataFrame:
    """Hash each block's nodes level by level, with windows over rows that never move.

    A node of level n stands in the row of its first leaf, so its siblings are
    2^n rows away. Rows between carry no node of that level; at the end they
    take over the steps of the nodes above them.
    """
    block = Window.partitionBy("tree", "block").orderBy("slot")

    def climb(rows: DataFrame, level: int) -> DataFrame:
        span, own = 1 << level, F.col(f"node{level}")
        first = F.col("slot") % (2 * span) == 0
        goes_on = F.col("nodes") > span
        rows = rows.withColumns({"left": F.when(~first, F.lag(own, span).over(block)), "right": F.when(first, F.lead(own, span).over(block))})
        left, right = F.coalesce("left", F.lit("")), F.coalesce("right", F.lit(""))
        return rows.withColumns({
            f"step{level}": F.when(own.isNotNull() & goes_on, F.struct(left.alias("left"), right.alias("right"))),
            f"node{level + 1}": F.when(first, F.when(goes_on, digest(own, right)).otherwise(own))}).drop("left", "right", f"node{level}")

    levels = range(BLOCK_LEVELS)
    rows = reduce(climb, levels, nodes.withColumn("node0", F.col("digest")))
    above = [F.last(f"step{level}", ignorenulls=True).over(block) for level in levels]
    return rows.withColumns({"path": F.array_compact(F.array(*above)), "top": F.last(f"node{BLOCK_LEVELS}", ignorenulls=True).over(block)}) \
        .drop(*[f"step{level}" for level in levels], f"node{BLOCK_LEVELS}")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and whether each still matches it after one in seven had its n_chars altered."""
    fields = [F.col(name) for name in FIELDS]
    altered = [F.col(name) + 1 if name == "n_chars" else F.col(name) for name in FIELDS]
    leaves = documents(spark, folder).select("doc_id", "lang", leaf(fields).alias("digest"),
                                             F.when(in_remainder("doc_id", ALTERED, 0), leaf(altered)).alias("altered"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    return prove(leaves, "lang", ["doc_id"]) \
        .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest(siblings).alias("proof_sha256"),
                fold(F.coalesce("altered", "digest"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
