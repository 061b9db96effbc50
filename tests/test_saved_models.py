"""Scoring with saved models: batch, stream, restart and retraining, on made-up requests and training rows."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskloom.models.saved import decision_reasons
from riskloom.streaming import requests as srq


def _requests(spark, first, bodies):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(first + i, t, b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)],
                                 "arrival_id long, received_at timestamp, body string")


def _body(i, **more):
    return {"transaction_id": f"T{i}", "customer_id": "C1", "amount": 900.0 if i % 3 == 0 else 10.0, "impossible_travel": i % 2} | more


def test_requests_of_one_file_are_parsed_in_several_tasks(spark, tmp_path):
    from riskloom.plans import requests as jobs
    _requests(spark, 1, [_body(i) for i in range(40)]).coalesce(1).write.parquet(f"{tmp_path}/risk_requests.parquet")
    tasks = []

    def count(batch, epoch_id):
        tasks.append(batch.select(F.spark_partition_id()).distinct().count())

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        count(jobs._requests(spark, str(tmp_path)), 0)
        srq.request_stream(spark, f"{tmp_path}/risk_requests.parquet").writeStream.foreachBatch(count) \
            .option("checkpointLocation", f"{tmp_path}/progress").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) == 2 and min(tasks) > 1
