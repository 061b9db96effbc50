"""Repeatable stratified splits and folds.

Rows are ordered within their class by a seeded 64-bit hash of their key.
The rank of a row in that order is computed without gathering a class in
one task: hash values are cut into ranges by their top bits, each range is
ranked in its own task, and a small table of range sizes supplies offsets.
The result depends only on the keys and the seed, not on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42
# Hash ranges per class; each range is ranked in one task.
DEFAULT_RANGES_BITS = 12


def _placed(df: DataFrame, key: str, group: str, seed: int, range_bits: int) -> DataFrame:
    """Add each row's hash ``_h`` and range ``_r``, the range's size ``_rn``, the rows before it ``_off`` and the group's size ``_n``."""
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranged = (df.withColumn("_h", h)
                .withColumn("_r", F.shiftrightunsigned(F.col("_h").bitwiseXOR(F.lit(-(1 << 63))), 64 - range_bits)))
    sizes = ranged.groupBy(group, "_r").agg(F.count(F.lit(1)).alias("_rn"))
    before = Window.partitionBy(group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(group)
    # At most (groups x 2^range_bits) rows.
    offsets = sizes.select(group, "_r", "_rn",
                           F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_off"),
                           F.sum("_rn").over(whole).alias("_n"))
    return ranged.join(F.broadcast(offsets), [group, "_r"])


def _ranked(placed: DataFrame, key: str, group: str) -> DataFrame:
    within = Window.partitionBy(group, "_r").orderBy("_h", key)
    return placed.withColumn("_rank", F.col("_off") + F.row_number().over(within)).drop("_h", "_r", "_rn", "_off")


def hash_rank(df: DataFrame, key: str, group: str, seed: int = SEED,
              range_bits: int = DEFAULT_RANGES_BITS) -> DataFrame:
    """Add ``_rank`` (1-based, per ``group``, ordered by hash then key) and ``_n`` (group size)."""
    return _ranked(_placed(df, key, group, seed, range_bits), key, group)


def stratified_split(features: DataFrame, label: str = "is_fraud", test_share: float = 0.2,
                     seed: int = SEED, key: str = "transaction_id", range_bits: int = DEFAULT_RANGES_BITS) -> DataFrame:
    """Labelled rows with ``split`` = 'test' for exactly ceil(share * n) rows of each class.

    Those are the first by hash. Only the range in which a class's test rows
    end has to be ranked, so all other rows stay where they are.
    """
    placed = _placed(features.where(F.col(label).isNotNull()), key, label, seed, range_bits)
    n_test, end = F.ceil(F.col("_n") * F.lit(test_share)), F.col("_off") + F.col("_rn")
    cut = (F.col("_off") < n_test) & (end > n_test)

    def named(rows: DataFrame, last) -> DataFrame:
        return rows.withColumn("split", F.when(last <= n_test, "test").otherwise("train")).drop("_h", "_r", "_rn", "_off", "_rank", "_n")

    return named(placed.where(~cut), end).unionByName(named(_ranked(placed.where(cut), key, label), F.col("_rank")))


def assign_folds(train: DataFrame, folds: int = 5, label: str = "is_fraud", seed: int = SEED,
                 key: str = "transaction_id") -> DataFrame:
    """Training rows with ``fold`` 0..folds-1; per class, fold sizes differ by at most one."""
    ranked = hash_rank(train, key, label, seed + 1)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(folds)).cast("int")).drop("_rank", "_n")


def class_weight(train: DataFrame, label: str = "is_fraud") -> DataFrame:
    """negatives, positives and pos_weight = negatives / positives (100 with no positives)."""
    row = train.agg(F.count(F.when(F.col(label) == 0, 1)).alias("negatives"),
                    F.count(F.when(F.col(label) == 1, 1)).alias("positives"))
    return row.withColumn("pos_weight", F.when(F.col("positives") == 0, F.lit(100.0))
                          .otherwise(F.col("negatives") / F.col("positives")))


def calibration_sample(split: DataFrame, n: int = 500) -> DataFrame:
    """The n earliest test rows (time, then id): a distributed top-n."""
    return (split.where(F.col("split") == "test")
                 .orderBy("transaction_time", "transaction_id").limit(n)
                 .select("transaction_id", "transaction_time", "is_fraud"))
