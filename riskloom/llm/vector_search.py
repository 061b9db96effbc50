"""Exact top-k search by inner product on a bit-sliced index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in one index block and queries compared with it at a time: both bound a task's memory.
BLOCK_ROWS, BLOCK_QUERIES = 1 << 15, 128
LEVELS, TOP, QUERY_EVERY = 1024, 10, 100


def quantised(vector: Column, levels: int = LEVELS) -> Column:
    """floor(levels * x) of each component; null where a component is null, NaN or infinite."""
    exact = F.transform(vector, lambda x: F.floor(levels * x.cast("double")))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, exact)


def nearest(vectors: DataFrame, queries: DataFrame, key: str, vector: str, top: int = TOP) -> DataFrame:
    """The ``top`` vectors with the highest integer inner product for each query.

    ``vector`` is an array<bigint>. The index stores, for blocks of vectors,
    one bitmap per component and binary digit. A query adds these bitmaps,
    weighted by its own digits, with bitwise arithmetic; from the highest
    digit of the sums downwards, rows are taken or given up together until
    ``top`` are left, and only rows that tie at the boundary are told apart,
    by the smaller key. Every query meets every block: the small groups of
    queries are copied to the blocks, never the bitmaps to the queries.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. A query is
    never compared with its own key. Rows with a null key or vector take no
    part, nor do pairs of different dimensions. Of queries with equal keys the
    smallest vector counts; vectors with equal keys are separate candidates.
    """
    usable = lambda rows: rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("x")).where(
        "id is not null and x is not null")
    vectors, queries = usable(vectors), usable(queries).groupBy("id").agg(F.min("x").alias("x"))
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    parts = -(-queries.count() // BLOCK_QUERIES) or 1
    index = vectors.repartition(blocks).mapInArrow(
        _index, "width int, ids binary, low binary, slices binary").withColumn("block", F.spark_partition_id())
    asked = queries.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")) \
        .agg(F.collect_list(F.struct("id", "x")).alias("queries")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row["width"], row["ids"], row["low"], row["slices"])
                found = [(q["id"], *hit) for q in row["queries"] if len(q["x"]) == block.width
                         for hit in block.top(q["id"], np.array(q["x"], np.int64), top)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * 3)],
                                                 names=["query_id", "vec_id", "score"])

    pairs = asked.repartition(blocks * parts, "block", "part").join(index, "block").select("width", "ids", "low", "slices", "queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.mapInArrow(search, "query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top) \
        .select("query_id", "rank", "vec_id", "score")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bitmaps of one partition's vectors, in order of their keys; a row for each dimension met."""
    ids, vectors = [], []
    for batch in batches:
        ids += batch.column(0).to_pylist()
        vectors += batch.column(1).to_pylist()
    widths = np.array([len(v) for v in vectors])
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        keys = np.array([ids[i] for i in own], np.int64)
        order = np.argsort(keys, kind="stable")
        matrix = np.array([vectors[own[i]] for i in order], np.int64).reshape(len(own), width)
        low = matrix.min(axis=0)
        digits = max(1, int((matrix - low).max(initial=0)).bit_length())
        padded = np.zeros((width, -(-len(own) // 64) * 64), np.int64)
        padded[:, :len(own)] = (matrix - low).T
        slices = np.stack([np.packbits((padded >> d & 1).astype(bool), axis=1, bitorder="little") for d in range(digits)], 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array([width], pa.int32()), *[pa.array([a.tobytes()], pa.binary()) for a in (keys[order], low, slices)]],
            names=["width", "ids", "low", "slices"])


class _Block:
    def __init__(self, width: int, ids: bytes, low: bytes, slices: bytes):
        self.width, self.ids, self.low = width, np.frombuffer(ids, np.int64), np.frombuffer(low, np.int64)
        words = -(-len(self.ids) // 64)
        plain = np.frombuffer(slices, np.uint64).reshape(width, -1, words) if width else np.zeros((0, 1, words), np.uint64)
        self.slices = {1: plain, -1: ~plain}
        self.highest = (1 << plain.shape[1]) - 1
        self.rows = np.packbits(np.arange(64 * words) < len(self.ids), bitorder="little").view(np.uint64)

    def top(self, own: int, query: np.ndarray, count: int) -> list[tuple[int, int]]:
        """Keys and scores of the best rows, except those whose key is the query's own."""
        sums = self._weighted_sum(query)
        open_rows, taken = self.rows.copy(), np.zeros_like(self.rows)
        for i in range(*np.searchsorted(self.ids, [own, own + 1])):
            open_rows[i >> 6] &= ~(np.uint64(1) << np.uint64(i & 63))
        for digit in reversed(sums):
            more = taken | (open_rows & digit)
            size = int(np.bitwise_count(more).sum())
            if size > count:
                open_rows &= digit
            else:
                taken, open_rows = more, open_rows & ~digit
        places = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
        sure = places(taken)
        chosen = np.append(sure, places(open_rows)[:count - len(sure)])
        # A negative weight was added as its size times the complement, which is too much by a constant.
        constant = int(query @ self.low) + int(query[query < 0].sum()) * self.highest
        return [(int(self.ids[i]), constant + sum((int(s[i >> 6]) >> int(i & 63) & 1) << d for d, s in enumerate(sums)))
                for i in chosen]

    def _weighted_sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Binary digits, lowest first, of each row's sum of its digits weighted by the query's sizes."""
        width = (int(np.abs(query).sum()) * self.highest).bit_length()
        sums = list(np.zeros((width, len(self.rows)), np.uint64))
        carry, half, both = (np.empty_like(self.rows) for _ in range(3))
        for weight, plain, flipped in zip(query.tolist(), self.slices[1], self.slices[-1]):
            addend, size, shift = plain if weight > 0 else flipped, abs(weight), 0
            while size:
                if size & 1:
                    carry[:] = 0
                    for d in range(shift, width):
                        total = sums[d]
                        if d - shift < len(addend):
                            np.bitwise_xor(total, addend[d - shift], out=half)
                            np.bitwise_and(total, addend[d - shift], out=both)
                            np.bitwise_xor(half, carry, out=total)
                            np.bitwise_and(half, carry, out=carry)
                            np.bitwise_or(carry, both, out=carry)
                        elif carry.any():
                            np.bitwise_and(total, carry, out=both)
                            np.bitwise_xor(total, carry, out=total)
                            carry, both = both, carry
                        else:
                            break
                size >>= 1
                shift += 1
        return sums


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("x"))
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0), "vec_id", "x") \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
