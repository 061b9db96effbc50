"""Quality classifier: logistic regression on hashed word n-grams."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import MEMO_WORDS, documents, in_remainder, labelled, utf8

#: Number of hashed features, a power of two.
BUCKETS = 1 << 18
#: Labelled rows that a classifier is fitted on at most; beyond it, those with the smallest key hashes.
MOST_LABELLED = 20_000
#: A text counts as good from this score on.
GOOD_FROM = 0.3

_TOKEN = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")
_REPEAT, _MIX = 0x9E3779B1, np.uint32(0x85EBCA6B)


class _TokenHashes(dict):
    def __missing__(self, token: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[token] = value = zlib.crc32(token)
        return value


@lru_cache(maxsize=1)
def _token_hashes() -> _TokenHashes:
    return _TokenHashes()


def ngram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and weights of a text's word and punctuation n-grams of one and two.

    A token that follows itself counts as one common "repeat" bigram, whatever
    the token. Weights are damped counts scaled to length 1, so long and short
    texts are alike; an empty text has no features.
    """
    tokens = _TOKEN.findall(text)
    one = np.fromiter(map(_token_hashes().__getitem__, tokens), np.uint32, len(tokens))
    two = (one[:-1] * _MIX) ^ (one[1:] >> np.uint32(3))
    two[one[:-1] == one[1:]] = _REPEAT
    buckets, counts = np.unique(np.concatenate([one, two]) & np.uint32(BUCKETS - 1), return_counts=True)
    weights = np.sqrt(counts)
    return buckets.astype(np.int64), weights / max(1e-9, np.sqrt(counts.sum()))


class FollowTheLeader:
    """Logistic regression with per-coordinate follow-the-regularised-leader updates."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def update(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
        w = self.weights(at)
        gradient = (_sigmoid(w @ x) - label) * x
        squares = gradient * gradient
        self.z[at] += gradient - (np.sqrt(self.n[at] + squares) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += squares


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(rows: DataFrame, key: str, text: str, label: str, most: int = MOST_LABELLED,
        least_updates: int = 60_000) -> np.ndarray:
    """Train on labelled rows (label 0 or 1); the last weight is the intercept.

    Rows with a null label are left out. Updates run one row after another, in
    the order of a hash of the key, over at most ``most`` rows: a fixed size
    whatever the table's. They repeat over the rows until ``least_updates`` are
    done. Rows with equal keys are all used. Without any row all weights are 0,
    and every text scores 0.5.
    """
    order = F.xxhash64(F.col(key).cast("string"), F.col(text))
    sample = rows.where(F.col(label).isNotNull()).select(
        order.alias("position"), F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
    chosen = sample.select("position").orderBy("position").limit(most).agg(F.max("position")).head()[0]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_features(text) for text in utf8(batch.column(2))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([b.astype("<i4").tobytes() for b, _ in found], pa.binary()),
                 pa.array([v.astype("<f4").tobytes() for _, v in found], pa.binary())],
                names=["position", "label", "buckets", "weights"])

    def train(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["position", "label", "buckets", "weights"]), *groups])
        rows = rows.sort_values(["position", "label"])
        model = FollowTheLeader()
        for _ in range(-(-least_updates // max(1, len(rows)))):
            for label, buckets, weights in zip(rows["label"], rows["buckets"], rows["weights"]):
                model.update(np.frombuffer(buckets, "<i4"), np.frombuffer(weights, "<f4"), label)
        yield pd.DataFrame({"weights": [model.weights().astype("<f4").tobytes()]})

    if chosen is None:
        return np.zeros(BUCKETS + 1, np.float32)
    encoded = sample.where(F.col("position") <= chosen).mapInArrow(
        features, "position long, label int, buckets binary, weights binary")
    trained = encoded.repartition(1).mapInPandas(train, "weights binary").head()
    return np.frombuffer(trained[0], "<f4")


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability of label 1: the sparse dot product of a text's features with the weights.

    A null or empty text scores as the intercept alone.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = []
        for one in utf8(texts):
            buckets, values = ngram_features(one)
            sums.append(weights[buckets] @ values + weights[-1])
        return pa.array(_sigmoid(np.array(sums, float)), pa.float64())

    return score(text)


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents outside the held-out fifth."""
    docs = documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_remainder("doc_id", 5, 0)).select("doc_id", "quality")
    weights = fit(labelled(docs, labels, MOST_LABELLED), "doc_id", "text", "quality")
    return docs.select("doc_id", in_remainder("doc_id", 5, 0).alias("held_out"),
                       quality_score(F.col("text"), weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
