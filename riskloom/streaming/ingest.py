"""Streaming transaction ingest into the keyed transaction store.

Landed transactions are read as a stream of Parquet files with the fixed
landing schema. Each micro-batch is reduced to its current rows and written
as store batch ``epoch-<id>``; a replayed epoch overwrites its own batch. The
store resolves the latest ingested_at per transaction_id on read, so late
and corrected rows are always taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.schemas import LANDED_TXN_SCHEMA
from riskloom.sources.store import landed_to_store_rows, read_store, upsert_batch


def run_transaction_ingest(spark: SparkSession, source: str, store: str, checkpoint: str,
                           files_per_batch: int | None = None):
    reader = spark.readStream.schema(LANDED_TXN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (reader.parquet(source).writeStream
         .foreachBatch(lambda df, eid: upsert_batch(landed_to_store_rows(df), store, f"epoch-{eid:012d}"))
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return q


def clean_from_store(spark: SparkSession, store: str) -> DataFrame:
    return read_store(spark, store)
