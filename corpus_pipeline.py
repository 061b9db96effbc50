"""From raw documents to packed training sequences, in stages that each read what the one before wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import mixing, near_duplicates, packing, repetition, toxicity
from riskloom.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return docs.where(repetition.passes(repetition.repetition(F.col("text"))))


def drop_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a classifier trained on the labelled documents finds toxic."""
    model = toxicity.fit_on_labels(spark, docs, sf_dir)
    return model.score(docs).where(F.col("score") < toxicity.TOXIC_FROM).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the sources to their target weights; n_chars follows the passage taken."""
    mixed = mixing.mix(docs, docs.columns).texts(docs.columns)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the passages and pack them into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("toxicity", drop_toxic_texts),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
