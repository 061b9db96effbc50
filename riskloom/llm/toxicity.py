"""Toxicity classifier: boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import MEMO_WORDS, documents, in_remainder, utf8
from riskloom.llm.words import labelled as with_labels
from riskloom.session import scratch_path

#: A text counts as toxic from this score on.
TOXIC_FROM = 0.3
#: Labelled documents that a classifier is fitted on at most.
MOST_LABELLED = 20_000
#: Terms that a lexicon holds at most, and how clearly (in standard errors) each must mark toxic texts.
LEXICON_TERMS, CLEAR_FROM = 5_000, 3.0
#: Words between an insult and a second-person pronoun that still count as near.
NEAR_WORDS = 5

SECOND_PERSON = frozenset("""
    you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros
""".encode().split())
_DISGUISES = bytes.maketrans(b"013457@$!", b"oieastasi")
_EDGES = bytes(range(33, 48)) + b":;<=>?[\\]^_`{|}~"
_INNER = re.compile(rb"[^\W\d_][\d*@$!.#_-]+[^\W\d_]")
_ADDRESS = re.compile(rb"[@/:]|\.\w")


def terms(word: bytes) -> list[bytes]:
    """What a lexicon may hold of a lower-case word: the word, and its stems of four and five letters."""
    word = word.strip(_EDGES)
    return [word] + [word[:n] + b"~" for n in (4, 5) if len(word) > n] if word else []


def learn_lexicon(labelled: DataFrame, text: str, label: str) -> dict[bytes, float]:
    """Terms that mark texts with label 1, with their log odds ratios, from counts over all labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for one, toxic in zip(utf8(batch.column(0)), batch.column(1).to_pylist()):
                seen[toxic].update({term for word in set(one.lower().split()) for term in terms(word)})
            found = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), *[pa.array([seen[k][t] for t in found], pa.int64()) for k in (1, 0)]],
                names=["term", "toxic", "clean"])

    rows = labelled.select(F.col(text), F.col(label).cast("int"))
    totals = labelled.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).head()
    odds = lambda name, total: F.log((F.col(name) + 0.5) / (total - F.col(name) + 0.5))
    ratio = odds("toxic", totals[0]) - odds("clean", totals[1])
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    clear = rows.mapInArrow(count, "term binary, toxic long, clean long").groupBy("term") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")) \
        .select("term", ratio.alias("ratio"), (ratio / error).alias("clarity")).where(F.col("clarity") >= CLEAR_FROM)
    return {bytes(r.term): r.ratio for r in clear.orderBy(F.desc("clarity"), "term").limit(LEXICON_TERMS).collect()}


class _Marks(dict):
    """For each lower-case word: its lexicon weight, whether it addresses the reader, whether it is disguised."""

    def __init__(self, lexicon: dict[bytes, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> tuple[float, bool, bool]:
        if len(self) >= MEMO_WORDS:
            self.clear()
        weigh = lambda form: max((self.lexicon.get(term, 0.0) for term in terms(form)), default=0.0)
        disguised = bool(_INNER.search(word)) and not _ADDRESS.search(word)
        weight = weigh(word) or disguised and weigh(re.sub(rb"[^\w]", b"", word.translate(_DISGUISES)))
        self[word] = value = None if not (weight or disguised or word.strip(_EDGES) in SECOND_PERSON) else (
            float(weight), word.strip(_EDGES) in SECOND_PERSON, disguised)
        return value


def features(text: bytes, marks: _Marks) -> list[float]:
    """Dense features of one text; all are 0 for an empty one."""
    words = text.lower().split()
    if not words:
        return [0.0] * 11
    found = [(i, mark) for i, mark in enumerate(map(marks.__getitem__, words)) if mark]
    insults = [(i, mark[0]) for i, mark in found if mark[0]]
    readers = np.array([i for i, mark in found if mark[1]])
    at = np.searchsorted(readers, [i for i, _ in insults]) if len(readers) else []
    near = sum(min(abs(int(r) - i) for r in readers[max(0, a - 1): a + 1]) <= NEAR_WORDS for a, (i, _) in zip(at, insults))
    weights = [weight for _, weight in insults]
    size, count = len(text), len(words)
    capitals = size - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return [len(insults) / count, float(np.log1p(len(insults))), float(np.log1p(len({words[i] for i, _ in insults}))),
            sum(weights) / count, max(weights, default=0.0), near / count, float(np.log1p(near)), capitals / size,
            (size - len(text.translate(None, b"!?"))) / size, (size - len(text.translate(None, _EDGES))) / size,
            sum(mark[2] for _, mark in found) / count]


def feature_vector(text: Column, lexicon: dict[bytes, float]) -> Column:
    @F.arrow_udf("array<double>")
    def extract(texts: pa.Array) -> pa.Array:
        marks = _Marks(lexicon)
        return pa.array([features(one, marks) for one in utf8(texts)], pa.list_(pa.float64()))

    return array_to_vector(extract(text))


@dataclass
class ToxicityModel:
    """A fitted classifier; without rows of both labels it gives every text ``prior``."""

    lexicon: dict[bytes, float]
    prior: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """One row per document: ``row`` holds its columns, ``score`` the calibrated probability of label 1."""
        rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.prior))
        scored = self.trees.transform(rows.withColumn("features", feature_vector(F.col(f"row.{text}"), self.lexicon)))
        margin = scored.select("row", vector_to_array("rawPrediction")[1].alias("margin"))
        return self.calibration.transform(margin).select("row", "score")


def fit(labelled: DataFrame, key: str, text: str, label: str) -> ToxicityModel:
    """Fit on labelled rows (label 0 or 1; null labels are left out).

    The lexicon and three quarters of the tree rows come from the labelled
    texts; the other quarter, by a hash of the key, calibrates the margins.
    """
    spark = labelled.sparkSession
    labelled = labelled.where(F.col(label).isNotNull())
    lexicon = learn_lexicon(labelled, text, label)
    path = scratch_path(spark, "toxicity-features")
    labelled.select(F.col(label).cast("double").alias("label"), feature_vector(F.col(text), lexicon).alias("features"),
                    (F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(4)) == 0).alias("calibrates")) \
        .write.parquet(path)
    table = spark.read.parquet(path)
    counts = table.agg(F.count("*"), F.sum("label"), F.count_if("calibrates"),
                       F.sum(F.when(F.col("calibrates"), F.col("label")))).head()
    rows, toxic = counts[0], counts[1] or 0.0
    if not 0 < toxic < rows:
        return ToxicityModel(lexicon, toxic / rows if rows else 0.0)
    table = table.coalesce(-(-rows // 50_000))
    split = 0 < (counts[3] or 0) < counts[2] and toxic > counts[3]
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.4, seed=11).fit(table.where("not calibrates") if split else table)
    margins = trees.transform(table.where("calibrates") if split else table) \
        .select("label", vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(margins)
    return ToxicityModel(lexicon, toxic / rows, trees, calibration)


def fit_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """Learn from the labelled documents outside the held-out quarter."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~in_remainder("doc_id", 4, 2)).select("doc_id", "toxic")
    return fit(with_labels(docs.select("doc_id", "text"), labels, MOST_LABELLED), "doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = documents(spark, folder).select("doc_id", "text")
    return fit_on_labels(spark, docs, folder).score(docs).select(
        "row.doc_id", in_remainder("row.doc_id", 4, 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
