"""A keyed transaction store with upsert by merge-on-read.

The store is a folder of Parquet batches, ``batch=<id>``. An upsert writes
its rows as one batch (rewriting the same batch id replaces it, so a batch
replayed after a failure lands once). Reading resolves the current row of
each transaction_id over all batches: the latest ``ingested_at`` wins, exact
copies count once. ``compact_into`` writes the current rows as a new one-batch store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.current import current_landed
from riskloom.schemas import CLEAN_TXN_COLUMNS

STORE_COLUMNS = CLEAN_TXN_COLUMNS + ("ingested_at",)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _batches(spark: SparkSession, store: str) -> list[str]:
    fs, root = _hadoop_fs(spark, store)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("batch=") and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(name)
    return sorted(out)


def upsert_batch(rows: DataFrame, store: str, batch_id: str) -> None:
    """Write clean rows (with ingested_at) as batch ``batch_id`` of the store."""
    (rows.select(*STORE_COLUMNS)
         .write.mode("overwrite").parquet(f"{store}/batch={batch_id}"))


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Current rows of the store (clean columns), or None when empty."""
    names = _batches(spark, store)
    if not names:
        return None
    raw = spark.read.parquet(*[f"{store}/{n}" for n in names])
    return current_landed(raw.select(*STORE_COLUMNS)).select(*CLEAN_TXN_COLUMNS)


def compact_into(spark: SparkSession, store: str, target: str) -> None:
    """Write the store's current rows as a single batch of a new store at ``target``."""
    names = _batches(spark, store)
    if names:
        raw = spark.read.parquet(*[f"{store}/{n}" for n in names]).select(*STORE_COLUMNS)
        upsert_batch(current_landed(raw), target, "compacted")


def landed_to_store_rows(landed: DataFrame) -> DataFrame:
    """Landed rows reduced to their current version, amount coerced."""
    from riskloom.functions import parse_amount
    cur = current_landed(landed)
    return cur.select(*[parse_amount("amount").alias("amount") if c == "amount" else F.col(c)
                        for c in STORE_COLUMNS])
