"""Packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.words import documents, piece_ids

SEQUENCE_TOKENS = 4096
END_ID = 2
_FLUSH_BYTES = 8 << 20


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Harmonic packing: the size classes are the reciprocals capacity/1,
    capacity/2, capacity/4, ..., and a bin of class capacity/k takes exactly k
    pieces. A document is cut along the binary digits of its length, so every
    piece fills its place and full bins hold no padding. Each task fills bins
    of its own; when it ends, the pieces left in its open bins go together,
    largest first, into further full sequences, and what remains into at most
    one sequence of each smaller power of two. Sequences therefore never need
    padding and no shuffle takes place.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens`` (with the end token), ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    bytes. A null or empty text is the end token alone; equal rows are packed
    as separate documents; other columns of ``docs`` are ignored.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _Bins(capacity, TaskContext.get().partitionId() << 33)
        codes, end = piece_ids(tokenizer_path), end_id.to_bytes(4, "little")
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            for doc_id, ids in zip(batch.column(0).to_pylist(), codes.encoded(texts)):
                bins.add(doc_id, b"".join(ids) + end)
                if bins.ready_bytes > _FLUSH_BYTES:
                    yield bins.take(types)
        bins.close()
        yield bins.take(types)

    schema = T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
        T.StructField("ids", T.BinaryType())])
    from pyspark.sql.pandas.types import to_arrow_schema
    types = to_arrow_schema(schema)
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


class _Bins:
    """One task's bins: an open bin for each size class, and the finished rows."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open = {1 << k: [] for k in range(capacity.bit_length())}
        self.rows: list[tuple] = []
        self.ready_bytes = 0

    def add(self, doc_id, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            size = min(self.capacity, 1 << (total - start).bit_length() - 1)
            pieces = self.open[size]
            pieces.append((doc_id, start, size, total, ids[4 * start: 4 * (start + size)]))
            start += size
            if len(pieces) * size == self.capacity:
                self._finish(pieces)
                self.open[size] = []

    def close(self) -> None:
        """Place what the open bins hold: sizes fall, so each power of two is met exactly."""
        left = [piece for size in sorted(self.open, reverse=True) for piece in self.open[size]]
        tokens, run, filled = sum(piece[2] for piece in left), [], 0
        for piece in left:
            run.append(piece)
            filled += piece[2]
            if filled == min(self.capacity, 1 << tokens.bit_length() - 1):
                self._finish(run)
                tokens, run, filled = tokens - filled, [], 0
        self.open = {}

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, size, total, ids in pieces:
            self.rows.append((doc_id, start, size, total, self.sequence, offset, ids))
            offset += size
        self.sequence += 1
        self.ready_bytes += 4 * offset

    def take(self, types: pa.Schema) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [()] * len(types)
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, types)], schema=types)
        self.rows, self.ready_bytes = [], 0
        return batch


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(documents(spark, folder), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
