"""Corpus-trained language model scores of whole documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.graph import stored
from riskloom.llm.recurrent import RecurrentModel
from riskloom.llm.words import documents, in_remainder, utf8

#: Words that the network tells apart, and words at most whose counts every task holds; the counts of all others are joined.
NETWORK_WORDS, COMMON_WORDS = 2_047, 500_000
#: Rounds after which the tasks' networks are averaged, tokens for each network, and its steps in a round at least.
ROUNDS, SHARD_TOKENS, LEAST_UPDATES = 2, 800_000, 60
#: Text whose words share a dictionary, in bytes; a longer text has its own.
BATCH_BYTES = 8 << 20

#: The token after the last word; no word holds a space.
_END = b" "
#: Parameters averaged in one group, and networks averaged at once.
_PART, _NETWORKS = 1 << 11, 64


@dataclass
class Vocabulary:
    """Hashes and training counts of the most common tokens, most frequent first, and totals over all tokens."""

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self):
        self.order = np.argsort(self.hashes)

    @property
    def network_counts(self) -> np.ndarray:
        return self.counts[:NETWORK_WORDS]

    @property
    def frequent(self) -> int:
        """Number of tokens that the network tells apart, which is also its id for any rarer one."""
        return len(self.network_counts)

    @property
    def rare_tokens(self) -> int:
        return self.tokens - int(self.network_counts.sum())

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place among the common tokens, or their number if it is not one of them."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        found = self.order[np.searchsorted(self.hashes, hashes, sorter=self.order).clip(max=len(self.hashes) - 1)]
        return np.where(self.hashes[found] == hashes, found, len(self.hashes))


class _Places(dict):
    """Numbers words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def tokenized(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``, ``learn``) as tokens: their words, A-Z in lower case, and one end token each.

    A row holds a batch of documents: the hashes of its distinct ``words``, all
    documents' ``tokens`` as places in that list, and each one's ``length``,
    ``doc_id`` and the training ``round`` that it belongs to (null: none).
    """
    types = {"doc_id": docs.schema["doc_id"].dataType, "round": T.IntegerType(), "length": T.IntegerType()}
    schema = T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in types.items()]).add("words", "binary").add("tokens", "binary")
    arrow = to_arrow_schema(schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch.column(2))
            size = np.cumsum([len(text) for text in texts]) // BATCH_BYTES
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(size)) + 1), len(texts)]):
                places = _Places()
                split_texts = ([*text.lower().split(), _END] for text in texts[start:end])
                tokens = [np.fromiter(map(places.__getitem__, words), "<u4", len(words)) for words in split_texts]
                words = np.fromiter(map(xxhash.xxh3_64_intdigest, places), "<u8", len(places))
                own = batch.slice(start, end - start)
                row = [own.column(0).to_pylist(), own.column(1).to_pylist(), [len(t) for t in tokens],
                       words.tobytes(), b"".join(t.tobytes() for t in tokens)]
                yield pa.RecordBatch.from_arrays([pa.array([value], field.type) for value, field in zip(row, arrow)], schema=arrow)

    turn = F.pmod(F.xxhash64(F.xxhash64(F.coalesce("text", F.lit("")), F.lit(7))), F.lit(ROUNDS)).cast("int")
    return docs.select("doc_id", F.when(F.col("learn"), turn), F.col("text").cast("string")).mapInArrow(split, schema)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Document ids, rounds (-1: none), lengths, word hashes and tokens of each stored batch."""
    for batch in batches:
        for i in range(batch.num_rows):
            docs, rounds, lengths = (batch.column(name)[i].values for name in ("doc_id", "round", "length"))
            words, tokens = (np.frombuffer(batch.column(name)[i].as_buffer(), kind) for name, kind in (("words", "<u8"), ("tokens", "<u4")))
            yield docs, pc.fill_null(rounds, -1).to_numpy(), lengths.to_numpy(), words, tokens


def token_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in the training documents, as (``token`` hash, ``n``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rounds, lengths, words, tokens in _batches(batches):
            n = np.bincount(tokens[np.repeat(rounds >= 0, lengths)], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words[n > 0].view(np.int64)), pa.array(n[n > 0])], names=["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The totals and, whole count by whole count, as many of the most common tokens as COMMON_WORDS allows."""
    ranked = counts.groupBy("n").count().select("n", F.sum("count").over(Window.orderBy(F.desc("n"))).alias("words"))
    least = ranked.where(F.col("words") <= COMMON_WORDS).agg(F.min("n")).first()[0]
    top = counts.where(F.col("n") >= F.lit(least)).toPandas().sort_values(["n", "token"], ascending=[False, True])
    total = counts.agg(F.sum("n"), F.count("*")).head()
    return Vocabulary(top["token"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64), total[0] or 0, total[1])


def train(texts: DataFrame, known: Vocabulary) -> np.ndarray:
    """Parameters of a recurrent network trained on all training documents.

    A hash of the text deals the documents to the rounds. In each, every task
    trains a network on its share; then their parameters are averaged, weighted
    by tokens, and all go on from there.
    """
    flat = RecurrentModel(known.network_counts, known.rare_tokens).flat
    shards = max(1, round(known.tokens / ROUNDS / SHARD_TOKENS))
    for turn in range(ROUNDS):
        def encode(batches: Iterator[pa.RecordBatch], turn=turn) -> Iterator[pa.RecordBatch]:
            for _, rounds, lengths, words, tokens in _batches(batches):
                ids, ends = np.minimum(known.places(words), known.frequent).astype("<u2")[tokens], np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([pa.array([ids[ends[i] - lengths[i]: ends[i]].tobytes() for i in np.flatnonzero(rounds == turn)],
                                                           pa.binary())], names=["ids"])

        def learn(groups: Iterator[pd.DataFrame], start=flat) -> Iterator[pd.DataFrame]:
            texts = [np.frombuffer(ids, "<u2").astype(np.int64) for group in groups for ids in group["ids"]]
            if texts:
                model = RecurrentModel(known.network_counts, known.rare_tokens, flat=start.copy())
                model.train(texts, LEAST_UPDATES, rate=0.04)
                for at in range(0, len(model.flat), _PART):
                    yield pd.DataFrame({"at": [at], "some": [TaskContext.get().partitionId() // _NETWORKS], "weight": [sum(map(len, texts))],
                                        "values": [model.flat[at:at + _PART].tobytes()]})

        def average(group: pd.DataFrame) -> pd.DataFrame:
            values = np.stack([np.frombuffer(v, np.float32) for v in group["values"]])
            mean = np.average(values, axis=0, weights=group["weight"]).astype(np.float32)
            return pd.DataFrame({"at": group["at"][:1], "weight": group["weight"].sum(), "values": [mean.tobytes()]})

        parts = texts.mapInArrow(encode, "ids binary").repartition(shards) \
            .mapInPandas(learn, "at long, some long, weight long, values binary") \
            .groupBy("at", "some").applyInPandas(average, "at long, weight long, values binary") \
            .groupBy("at").applyInPandas(average, "at long, weight long, values binary").orderBy("at").collect()
        flat = np.frombuffer(b"".join(bytes(p["values"]) for p in parts), np.float32) if parts else flat
    return flat


def score(docs: DataFrame) -> DataFrame:
    """Score documents (``doc_id``, ``text``) with a model of those among them whose ``learn`` is true.

    Tokens are the words, A-Z in lower case, and one end. The network gives the
    probability of each frequent token, or that a rarer one comes, with its
    state carried through the whole document; the rarer token itself follows
    the training counts plus one. The counts cover all training documents:
    those of common tokens are at hand in every task, all others are joined.

    Per document: ``n_tokens``, ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (a unigram model with counts plus one) and
    ``score``, both log10 probabilities. A null or empty text is the end token
    alone; equal rows are scored separately; without training documents all
    tokens are unknown.
    """
    texts = stored(tokenized(docs), "tokenized-texts")
    counts = stored(token_counts(texts), "token-counts")
    known = vocabulary(counts)
    flat = train(texts, known)
    schema = T.StructType([docs.schema["doc_id"]]).add("n_tokens", "long").add("n_known", "long").add("common", "double") \
        .add("rare", "double").add("network", "double").add("tail", T.ArrayType(T.LongType()))
    types = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, frequent, limit = RecurrentModel(known.network_counts, known.rare_tokens, flat=flat), known.frequent, len(known.counts)
        logs = np.append(np.log10(known.counts + 1.0), 0)
        rare_logs = np.append(np.zeros(frequent), logs[frequent:] - rare_total)
        for ids, _, lengths, words, tokens in _batches(batches):
            word_places = known.places(words)
            places, ends = word_places[tokens], np.cumsum(lengths)
            far = places == limit

            def sums(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values, ends - lengths)

            network = model.score(np.split(np.minimum(places, frequent), ends[:-1])) / math.log(10)
            n_far = sums(far.astype(np.int64))
            tail = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_far)), pa.int32()), pa.array(words[tokens[far]].view(np.int64)))
            columns = [ids, lengths, lengths - n_far, sums(logs[places]), sums(rare_logs[places]), network, tail]
            yield pa.RecordBatch.from_arrays([(c if isinstance(c, pa.Array) else pa.array(c)).cast(t.type) for c, t in zip(columns, types)], schema=types)

    rare_total = math.log10(known.rare_tokens + known.distinct - known.frequent + 1)
    scored = stored(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "network-scores")
    tail = scored.select("row", F.explode("tail").alias("token")).groupBy("row", "token").agg(F.count("*").alias("times")) \
        .join(counts, "token").groupBy("row").agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    found, logs = F.coalesce("found", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    base = math.log10(known.tokens + known.distinct + 1)
    return scored.join(tail, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("common") + logs - F.col("n_tokens") * base).alias("base_score"), (F.col("network") + F.col("rare") + logs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document, learned from the documents outside the held-out seventh."""
    held_out = in_remainder("doc_id", 7, 2)
    return score(documents(spark, folder).select("doc_id", "text", (~held_out).alias("learn"))) \
        .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
