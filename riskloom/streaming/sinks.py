"""Epoch-keyed sinks for ``foreachBatch``.

A micro-batch writes its output under ``<table>/epoch=<id>`` with overwrite,
so a batch that is replayed after a failure (same id, same input, as the
checkpoint guarantees) replaces its own earlier, possibly partial, output
and nothing is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _complete_epochs(spark: SparkSession, table: str) -> list[str]:
    """Folders of the epochs whose write was committed; a crash can leave others behind."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/epoch=*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [mark.getPath().getParent().toString() for mark in found or []]


def epoch_path(table: str, epoch_id: int) -> str:
    return f"{table}/epoch={epoch_id:012d}"


def write_epoch(df: DataFrame, table: str, epoch_id: int) -> None:
    df.write.mode("overwrite").parquet(epoch_path(table, epoch_id))


def write_once(df: DataFrame, table: str, epoch_id: int) -> None:
    """Write an epoch, unless an earlier attempt at it was completed: its files may have been read since."""
    if epoch_path(table, epoch_id).rsplit("/", 1)[1] in {path.rsplit("/", 1)[1] for path in _complete_epochs(df.sparkSession, table)}:
        # The stream's state is only saved when its rows are computed.
        df.write.format("noop").mode("overwrite").save()
    else:
        write_epoch(df, table, epoch_id)


def read_before(spark: SparkSession, table: str, epoch_id: int | None = None) -> DataFrame | None:
    """All complete epochs of a table (before ``epoch_id`` when given), or None if there are none."""
    paths = [p for p in _complete_epochs(spark, table) if epoch_id is None or int(p.rsplit("=", 1)[1]) < epoch_id]
    return spark.read.option("basePath", table).parquet(*paths) if paths else None


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest epoch of a table (before ``before`` when given)."""
    df = read_before(spark, table, before)
    if df is None:
        return None
    last = df.agg(F.max("epoch")).first()[0]
    return None if last is None else df.where(F.col("epoch") == last).drop("epoch")
