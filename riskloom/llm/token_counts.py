"""Token counts of whole texts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.words import documents, piece_ids

CONTEXT_TOKENS = 512


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, without begin, end or other added tokens.

    Only the counts leave the Python workers. A null or empty text has 0
    tokens. The file must be readable under the same path on every executor.
    """

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        whole = pc.fill_null(texts, "").to_pylist()
        return pa.array([sum(map(len, ids)) // 4 for ids in piece_ids(tokenizer_path).encoded(whole)], pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it overflows a 512-token context."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = documents(spark, folder).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), path).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
