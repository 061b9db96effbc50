"""Shards of nearly equal size, cut from the key order of all records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.words import documents
from riskloom.session import scratch_path

SHARDS = 40
#: What a record takes besides its text, in bytes.
RECORD_BYTES = 16
#: Ranges per shard at least and records per range at most, on average; sampled keys per range.
SHARD_RANGES, RANGE_ROWS, RANGE_SAMPLES = 10, 5_000_000, 32

_KEY = ("text_key", "id_key", "tie")
_KEYS = "array<struct<text_key: long, id_key: long, tie: int>>"


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place every record (``doc_id``, ``text``) in one of ``shards`` shards with nearly equal sums of sizes.

    Records are put in the order of a key that keeps equal texts together, and
    each shard takes an equal share of that order by size, so a shard differs
    from the average by less than its two outermost records. To do this
    without a global sort, keys are sampled with chances in proportion to
    size, their quantiles become the borders of many ranges, and each range is
    ordered in a task of its own. A range that would overfill its shard is
    divided at the record where the shard is full.

    Adds ``size``, ``text_crc32``, ``shard`` and ``slot`` (the place in the
    shard, from 0). A null text counts as empty. However many copies a text
    has, ranges can part them; repeated rows are separate records. An empty
    table gives no rows. The result depends neither on the sample nor on how
    the rows are partitioned.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = _stored(docs.select(
        "doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), F.xxhash64("doc_id").alias("id_key"), (F.rand(11) * (1 << 31)).cast("int").alias("tie")), "shard-records")

    count, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(shards * SHARD_RANGES, count // RANGE_ROWS)
    ranged = records.withColumn("range", _range_of(F.struct(*_KEY), _splitters(records, total, ranges)))

    order = Window.partitionBy("range").orderBy(*_KEY)
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in ("bytes", "rows")])
    middle = F.col("bytes_before") + F.col("bytes_up_to") - F.col("size") / 2
    placed = _stored(
        ranged.withColumns({"bytes_up_to": F.sum("size").over(order), "row": F.row_number().over(order)})
        .join(F.broadcast(before), "range")
        .select("doc_id", "size", "text_crc32", F.floor(middle * shards / total).cast("int").alias("shard"),
                (F.col("rows_before") + F.col("row")).alias("place")), "shard-places")

    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _splitters(records: DataFrame, total: int, ranges: int) -> Column:
    """The quantiles of a sample of keys, as a constant sorted array; large records are drawn in proportion more often."""
    draws = F.floor(F.col("size") * (ranges * RANGE_SAMPLES / total) + F.rand(12)).cast("int")
    sample = records.select(F.explode(F.array_repeat(F.struct(*_KEY), draws)).alias("key")).agg(F.array_sort(F.collect_list("key")).alias("keys"))
    borders = sample.select(F.to_json(F.filter("keys", lambda key, i: i % RANGE_SAMPLES == RANGE_SAMPLES - 1))).first()[0]
    return F.from_json(F.lit(borders), _KEYS)


def _range_of(key: Column, splitters: Column) -> Column:
    """How many splitters lie at or below the key, by binary search."""
    def step(low: Column, width: Column) -> Column:
        return F.when((low + width <= F.size(splitters)) & (F.get(splitters, low + width - 1) <= key), low + width).otherwise(low)

    widths = F.array(*[F.lit(1 << bit) for bit in reversed(range(24))])
    return F.aggregate(widths, F.lit(0), step)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard out of 40, with nearly equal bytes in each."""
    return shard(documents(spark, folder)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
