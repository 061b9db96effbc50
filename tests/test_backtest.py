"""Walk-forward backtest on made-up transactions whose fraud pattern is known."""

import datetime as dt

import numpy as np
import pytest

from riskloom.models.backtest import walk_forward, with_spans

SCHEMA = "transaction_id string, transaction_time timestamp, is_fraud int, features array<double>"
START = dt.datetime(2024, 1, 1)


def _rows(spark, fraud_of):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(601):
        x = draw.normal(size=3).tolist()
        rows.append((f"T{i}", START + dt.timedelta(hours=i), fraud_of(i, x), x))
    return spark.createDataFrame(rows, SCHEMA)


def test_borders_belong_to_the_later_span(spark):
    spans = {r.transaction_id: r.span for r in with_spans(_rows(spark, lambda i, x: 0)).collect()}
    assert [spans[f"T{i}"] for i in (0, 99, 100, 199, 200, 499, 500, 600)] == [0, 0, 1, 1, 2, 4, 5, 5]
    assert {r.span for r in with_spans(_rows(spark, lambda i, x: 0).limit(1)).collect()} == {5}


def test_each_fold_is_tested_on_what_follows_its_training(spark):
    # The sign of the pattern flips in the last sixth: only a model that saw the future could score it well.
    rows = _rows(spark, lambda i, x: int((x[0] if i < 500 else -x[0]) > 1) if i >= 100 else 0)
    got = {r.fold: r for r in walk_forward(rows, settings={"trees": 20, "depth": 3}).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert [got[f].train_rows for f in range(1, 6)] == [100, 200, 300, 400, 500]
    assert [got[f].test_rows for f in range(1, 6)] == [100, 100, 100, 100, 101]
    assert got[1].roc_auc is None and got[1].average_precision is None and got[1].test_frauds > 0
    assert all(got[f].roc_auc > 0.9 for f in (2, 3, 4)) and got[5].roc_auc < 0.5
