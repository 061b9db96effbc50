"""Mixing of document sources to target weights, block by block."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.graph import stored
from riskloom.llm.manifest import numbered
from riskloom.llm.words import documents, utf8

#: Words in a block, words in an output shard, documents whose places one task works out, and places that one task fills.
BLOCK_WORDS, SHARD_WORDS, GROUP_DOCS, TASK_PLACES = 256, 50_000_000, 5_000, 100_000
#: Weights of the sources in code-point order, repeating; the mix's size and a source's cap, in times of what there is.
WEIGHTS, TOTAL_SHARE, MOST_REPEATS = (5, 2, 1), 1.5, 2

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_SLOTS = "source_key string, shard long, block long, pass int, words int"


def with_targets(sources: DataFrame, weights: tuple = WEIGHTS, total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add ``target``, the words to take from each source: by weight, but at most ``most_repeats`` times its ``source_size``.

    Sources get the weights in code-point order, null last. What a capped
    source cannot take is shared by weight among the others. Only the words
    per unit of weight pass through the driver; it rises until no more
    sources are capped.
    """
    ranked, _ = numbered(sources.withColumns({"tree": F.lit(""), "unnamed": F.col("source").isNull()}), ["unnamed", "source"])
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("slot") % len(weights) + 1).cast("int"))
    ranked, most = ranked.withColumn("weight", weight), F.col("source_size") * most_repeats
    left = total_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    unit, capped = 0.0, -1
    while True:
        full = F.col("weight") * unit > most
        now, taken, open_weight = ranked.agg(F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, most)), F.lit(0)),
                                             F.sum(F.when(~full, F.col("weight")))).first()
        if now == capped or not open_weight:
            return ranked.withColumn("target", F.when(full, most).otherwise(F.col("weight") * unit).cast("double")).drop("tree", "nodes", "slot", "unnamed", "weight")
        unit, capped = (left - taken) / open_weight, now


@dataclass
class Mixture:
    """``rows``: the documents; ``places``: where the words of each begin in its source; ``slots``: which block each place of each shard takes."""

    rows: DataFrame
    places: DataFrame
    slots: DataFrame
    sources: DataFrame
    block_words: int

    def _taken(self) -> DataFrame:
        """What the mix takes from each document, as runs of words: ``uid``, ``pass``, ``start`` and ``length``."""
        size, begin, block = self.block_words, F.col("begin"), F.col("block")
        within = self.places.where("size > 0").withColumn("block", F.explode(F.sequence(
            F.call_function("div", begin, F.lit(size)), F.call_function("div", begin + F.col("size") - 1, F.lit(size)))))
        start, end = F.greatest(begin, block * size), F.least(begin + F.col("size"), block * size + F.col("words"))
        return within.join(self.slots, ["source_key", "block"]).where(end > start) \
            .select("uid", "pass", (start - begin).alias("start"), (end - start).alias("length"))

    def shares(self) -> DataFrame:
        """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted) per document."""
        taken = self._taken().groupBy("uid").agg(F.sum("length").alias("taken"))
        return self.places.join(taken, "uid", "left").join(self.sources, "source_key") \
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))

    def texts(self, columns: list[str]) -> DataFrame:
        """The mixed documents: a row with the given columns for each unbroken passage that the mix takes from a text.

        A block taken twice gives its words in two rows, so a document that is
        taken twice as a whole appears as two whole rows.
        """
        chosen = self._taken().groupBy("uid").agg(F.sort_array(F.collect_list(F.struct("pass", "start", "length"))).alias("chosen"))
        schema = T.StructType([self.rows.schema["row"].dataType[name] for name in columns])
        types, text_at = to_arrow_schema(schema), columns.index("text")

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own, texts = [], []
                for i, (text, size, pieces) in enumerate(zip(utf8(batch.column(text_at)), *(
                        batch.column(name).to_pylist() for name in ("mixed size", "mixed pieces")))):
                    for start, end in _passages(pieces):
                        own.append(i)
                        texts.append(text if end - start == size else _words(text, start, end))
                rows = batch.take(pa.array(own, pa.int64()))
                parts = [pa.array(texts, pa.binary()).cast(pa.string()) if i == text_at else rows.column(i) for i in range(len(types))]
                yield pa.RecordBatch.from_arrays([p.cast(t.type) for p, t in zip(parts, types)], schema=types)

        return self.rows.join(chosen, "uid").select(
            *[F.col("row")[name].alias(name) for name in columns], F.col("size").alias("mixed size"),
            F.col("chosen").alias("mixed pieces")).mapInArrow(cut, schema)


def _passages(pieces: list[dict]) -> Iterator[tuple[int, int]]:
    """Neighbouring pieces of the same pass, joined."""
    start = end = last = None
    for piece in pieces:
        if piece["pass"] != last or piece["start"] != end:
            if last is not None:
                yield start, end
            start, last = piece["start"], piece["pass"]
        end = piece["start"] + piece["length"]
    yield start, end


def _words(text: bytes, start: int, end: int) -> bytes:
    spans = [word.span() for word in _WORD.finditer(text)]
    return text[spans[start][0]:spans[end - 1][1]]


@F.arrow_udf(T.LongType())
def _word_count(texts: pa.Array) -> pa.Array:
    return pa.array([len(text.split()) for text in utf8(texts)], pa.int64())


def mix(docs: DataFrame, keep: list[str], block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 17) -> Mixture:
    """Mix documents (``doc_id``, ``text``, ``source``) so that each source's words come near its target.

    The words of a source, its documents in the order of a hash, are cut into
    blocks. The number of places that a source has in the mix follows from its
    target, one multinomial draw spreads them over the shards, and a
    pseudorandom permutation of the source's block numbers says which block
    each place takes: all of them once before any is taken again. The last
    place takes only as many words as the target still lacks, so small sources
    come near theirs too.

    ``keep`` lists the columns stored for ``texts``. The result depends on the
    documents alone, not on how they are partitioned. A null or empty text has
    no words and is never taken; equal rows are separate documents.
    """
    spark = docs.sparkSession
    source_key = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("null"))
    rows = stored(docs.select(F.struct(*keep).alias("row"), "doc_id", F.col("source").cast("string"), source_key.alias("source_key"),
                              _word_count(F.col("text").cast("string")).alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("order"),
                              F.xxhash64("text").alias("tie")).withColumn("uid", F.monotonically_increasing_id()), "mix-documents")

    # Groups of documents are laid end to end: each begins where the earlier ones of its source end.
    groups = max(1, rows.count() // GROUP_DOCS)
    grouped = rows.drop("row").withColumn("group", F.pmod("order", F.lit(groups)))
    earlier = F.sum("n").over(Window.partitionBy("source_key").orderBy("group")) - F.col("n")
    offsets = grouped.groupBy("source_key", "group").agg(F.sum("size").alias("n")).select("source_key", "group", earlier.alias("offset"))
    inside = F.sum("size").over(Window.partitionBy("source_key", "group").orderBy("order", "doc_id", "tie", "size")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    places = stored(grouped.withColumn("inside", inside).join(offsets, ["source_key", "group"])
                    .select("uid", "doc_id", "source_key", "size", (F.col("offset") + F.col("inside")).alias("begin")), "mix-places")

    sources = stored(with_targets(rows.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))), "mix-sources")
    size, target = F.col("source_size"), F.round("target").cast("long")
    blocks, rest = F.ceil(size / block_words), target % size
    plan = sources.where("source_size > 0").select(
        "source_key", blocks.alias("blocks"), (F.call_function("div", target, size) * blocks + F.ceil(rest / block_words)).alias("places"),
        F.when(rest % block_words > 0, rest % block_words).otherwise(block_words).alias("last"))
    total, count = plan.join(sources, "source_key").agg(F.coalesce(F.sum("target"), F.lit(0)), F.coalesce(F.sum("places"), F.lit(0))).first()
    shards = max(1, round(total / shard_words))

    def draw(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            for source, own, places, last in group.itertuples(index=False):
                counts = np.random.default_rng([seed, *source.encode()]).multinomial(places, np.full(shards, 1 / shards))
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"source_key": source, "blocks": own, "places": places, "last": last, "shard": used,
                                    "first": (np.cumsum(counts) - counts)[used], "count": counts[used]})

    def fill(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups:
            for source, own, places, last, shard, first, count in group.itertuples(index=False):
                for start in range(first, first + count, 1 << 20):
                    place = np.arange(start, min(start + (1 << 20), first + count))
                    yield pd.DataFrame({"source_key": source, "shard": shard, "block": permuted(place % own, own, [seed, *source.encode()]),
                                        "pass": place // own, "words": np.where(place == places - 1, last, block_words)})

    slots = plan.mapInPandas(draw, "source_key string, blocks long, places long, last long, shard long, first long, count long") \
        .repartition(max(1, count // TASK_PLACES)).mapInPandas(fill, _SLOTS)
    return Mixture(rows, places, slots, sources, block_words)


def permuted(numbers: np.ndarray, size: int, seed: list[int]) -> np.ndarray:
    """A pseudorandom permutation of 0 to size - 1, applied to the numbers.

    Four Feistel rounds permute the next power of four; numbers that leave the
    range are permuted again until they are back in it.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask, keys = (np.uint64(1) << half) - np.uint64(1), np.random.default_rng(seed).integers(1, 1 << 63, 4, np.uint64)
    result, out = numbers.astype(np.uint64), np.ones(len(numbers), bool)
    while out.any():
        left, right = result[out] >> half, result[out] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ (mixed >> np.uint64(40)) & mask
        result[out] = left << half | right
        out = result >= size
    return result.astype(np.int64)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return mix(documents(spark, folder), keep=["doc_id"]).shares()
