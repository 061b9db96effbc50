"""Sources, sinks and saved models read back exactly what was written."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.sources.tables import MissingColumnsError, read_landed_transactions


def test_csv_source_round_trip(spark, sf0001):
    landed = read_landed_transactions(spark, os.path.join(sf0001, "card_txns.parquet"))
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "txns")
    (landed.withColumn("transaction_time", F.date_format("transaction_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
           .withColumn("ingested_at", F.date_format("ingested_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
           .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(out))
    back = read_landed_transactions(spark, out, fmt="csv")
    assert back.schema == landed.schema
    # Empty amount text reads back as null from CSV; everything else is identical.
    norm = lambda df: df.withColumn("amount", F.when(F.col("amount") == "", None).otherwise(F.col("amount")))
    assert norm(back).exceptAll(norm(landed)).count() == 0 and norm(landed).exceptAll(norm(back)).count() == 0


def test_csv_missing_columns_listed(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "bad")
    spark.createDataFrame([("T1", "5.00")], "transaction_id string, amount string").write.option(
        "header", True).csv(out)
    with pytest.raises(MissingColumnsError) as e:
        read_landed_transactions(spark, out, fmt="csv")
    for c in ("customer_id", "merchant_id", "transaction_time", "merchant_category", "latitude", "longitude"):
        assert c in str(e.value)


def _rows(spark, n, seed):
    rng = np.random.default_rng(seed)
    data = [(f"R{i}", int(i % 10 == 0), [float(x) for x in rng.normal(3 * (i % 10 == 0), 1, 22)])
            for i in range(n)]
    return spark.createDataFrame(data, "transaction_id string, is_fraud int, features array<double>")
