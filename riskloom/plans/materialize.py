"""Shared derived tables, written once per session and read back.

Writing a derived table to the shared folder cuts its lineage: later stages
read Parquet (with column pruning and filter pushdown) instead of redoing
the deduplication and window work, and a lost executor costs at most a
re-read, never a recomputation of the whole chain.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.current import clean_transactions, current_decisions
from riskloom.operators.features import build_features
from riskloom.operators.joins import release_lookups
from riskloom.session import scratch_path, table_path
from riskloom.sources.tables import read_decisions, read_landed_transactions

_LOCK = threading.RLock()
_WRITTEN: dict = {}


def source_stamp(spark: SparkSession, path: str) -> tuple | None:
    """Bytes, files and last change of a table's storage, or None if it does not exist; new or rewritten files change it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(where):
        return None
    content = store.getContentSummary(where)
    return content.getLength(), content.getFileCount(), store.getFileStatus(where).getModificationTime()


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return a reader of it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _once(spark: SparkSession, base: str, name: str, source: str, build) -> DataFrame:
    key = (spark.sparkContext.applicationId, base, name, source_stamp(spark, source))
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            path = scratch_path(spark, name)
            build().write.mode("overwrite").parquet(path)
            release_lookups()
            _WRITTEN[key] = path
    return spark.read.parquet(path)


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    """Current transactions of ``base``/card_txns, amounts coerced."""
    src = table_path(base, "card_txns")
    return _once(spark, base, "clean_txns", src,
                 lambda: clean_transactions(read_landed_transactions(spark, src)))


def feature_table(spark: SparkSession, base: str) -> DataFrame:
    """The feature table of the current transactions of ``base``."""
    src = table_path(base, "card_txns")
    return _once(spark, base, "features", src, lambda: build_features(clean_table(spark, base)))


def decisions_table(spark: SparkSession, base: str) -> DataFrame:
    """Current decisions of ``base``/risk_decisions (latest per transaction)."""
    src = table_path(base, "risk_decisions")
    return _once(spark, base, "current_decisions", src,
                 lambda: current_decisions(read_decisions(spark, src)))
