"""Model operators against brute-force versions on small rows built here (made up for the tests)."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.models import  split
from riskloom.operators import evaluation


def _rows(spark, n_neg, n_pos, width=4, seed=0):
    rng = np.random.default_rng(seed)
    data = [(f"N{i}", 0, [float(x) for x in rng.normal(0, 1, width)]) for i in range(n_neg)]
    data += [(f"P{i}", 1, [float(x) for x in rng.normal(3, 1, width)]) for i in range(n_pos)]
    return spark.createDataFrame(data, "transaction_id string, is_fraud int, features array<double>")


def test_stratified_split_exact_and_repeatable(spark):
    df = _rows(spark, 503, 17)
    a = split.stratified_split(df).groupBy("is_fraud", "split").count().collect()
    got = {(r.is_fraud, r.split): r["count"] for r in a}
    assert got[(0, "test")] == math.ceil(0.2 * 503) and got[(1, "test")] == math.ceil(0.2 * 17)
    x = {r.transaction_id: r.split for r in split.stratified_split(df.repartition(7)).collect()}
    y = {r.transaction_id: r.split for r in split.stratified_split(df.coalesce(1)).collect()}
    assert x == y


@pytest.mark.parametrize("bits", [1, 3, 12])
def test_split_ranks_only_the_rows_around_its_border(spark, monkeypatch, bits):
    df = _rows(spark, 203, 17).union(_rows(spark, 100, 17))
    expected = split.hash_rank(df, "transaction_id", "is_fraud").selectExpr("transaction_id", "if(_rank <= ceil(_n * 0.2D), 'test', 'train') AS split")
    ranked, rank = [], split._ranked
    monkeypatch.setattr(split, "_ranked", lambda rows, *names: ranked.append(rows.count()) or rank(rows, *names))
    got = split.stratified_split(df, range_bits=bits)
    assert got.columns == ["is_fraud", "transaction_id", "features", "split"]
    assert sorted(got.select("transaction_id", "split").collect()) == sorted(expected.collect())
    assert ranked[0] <= {1: 337, 3: 120, 12: 4}[bits]


def test_folds_balanced(spark):
    folds = split.assign_folds(_rows(spark, 103, 11)).groupBy("is_fraud", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in folds if r.is_fraud == cls]
        assert max(sizes) - min(sizes) <= 1


def _brute_silhouette(X, L):
    n = len(X)
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1))
    s = []
    for i in range(n):
        own = L == L[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, L == c].mean() for c in set(L) if c != L[i])
        s.append((b - a) / max(a, b))
    return float(np.mean(s))


def _brute_dbscan(X, eps, m):
    D = np.sqrt(((X[:, None] - X[None]) ** 2).sum(-1)) <= eps
    core = D.sum(1) >= m
    lab = -np.ones(len(X), int)
    c = 0
    for i in range(len(X)):
        if core[i] and lab[i] < 0:
            stack = [i]
            lab[i] = c
            while stack:
                j = stack.pop()
                for k in np.flatnonzero(D[j] & core):
                    if lab[k] < 0:
                        lab[k] = c
                        stack.append(k)
            c += 1
    return core, lab, D


def test_auc_and_average_precision_brute_force(spark):
    rng = np.random.default_rng(5)
    s = np.round(rng.random(300), 2)
    y = (rng.random(300) < s * 0.5).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"xgb_probability": s, "label": y}))
    auc = evaluation.roc_auc(df).first().roc_auc
    pos, neg = s[y == 1], s[y == 0]
    brute = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert abs(auc - brute) < 1e-12
    ap = evaluation.average_precision(df).first().average_precision
    ts = np.unique(s)[::-1]
    prev, total = 0.0, 0.0
    for t in ts:
        pred = s >= t
        r = (pred & (y == 1)).sum() / (y == 1).sum()
        p = (pred & (y == 1)).sum() / pred.sum()
        total += (r - prev) * p
        prev = r
    assert abs(ap - total) < 1e-12


def test_metrics_golden_matrix(spark):
    rows = [(0.1, 0)] * 71285 + [(0.9, 0)] * 67 + [(0.1, 1)] * 4 + [(0.9, 1)] * 159
    df = spark.createDataFrame(rows, "xgb_probability double, label int")
    m = evaluation.metrics_record(df).first()
    assert (m.fraud_precision, m.fraud_recall, m.fraud_f1) == (0.7035, 0.9755, 0.8175)
    assert m.confusion_matrix == [[71285, 67], [4, 159]]


def test_approx_profiles_close_and_exact_when_small(spark, sf001):
    from riskloom.plans import models
    exact = {r.customer_id: r for r in models.customer_profiles(spark, sf001).collect()}
    approx = {r.customer_id: r for r in models.approx_customer_profiles(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for c, e in exact.items():
        a = approx[c]
        for m in ("unique_merchants", "unique_categories"):
            if e[m] <= 10:
                assert a[m] == e[m]
            else:
                assert abs(a[m] - e[m]) <= 0.05 * e[m]
        assert a.txn_frequency_30d == e.txn_frequency_30d and a.max_single_txn == e.max_single_txn


def test_segment_fraud_rates_against_pandas(spark, sf001):
    from riskloom.operators.current_sql import CURRENT_DECISIONS_CTE, CURRENT_TXNS_CTE
    from riskloom.plans import models
    from tests.compare import duck
    seg = models.kmeans_segments(spark, sf001).select("customer_id", "segment_label").toPandas()
    joined = duck(sf001).execute("WITH " + CURRENT_TXNS_CTE + "," + CURRENT_DECISIONS_CTE + """
        SELECT t.customer_id, d.decision, d.risk_score, t.is_fraud
        FROM current_decisions d JOIN current_txns t USING (transaction_id)""").df().merge(seg, on="customer_id")
    want = joined.groupby("segment_label").agg(
        cards=("customer_id", "nunique"), decisions=("decision", "size"),
        block=("decision", lambda d: (d == "BLOCK").mean() * 100), avg=("risk_score", "mean"),
        fraud=("is_fraud", lambda f: int((f == 1).sum())))
    got = models.segment_fraud_rates(spark, sf001).toPandas().set_index("segment_label")
    assert set(got.index) == set(want.index)
    for k, w in want.iterrows():
        g = got.loc[k]
        assert (g.cards, g.decisions, g.fraud_count) == (w.cards, w.decisions, w.fraud)
        assert abs(g.block_pct - w.block) < 1e-9 and abs(g.avg_risk_score - w.avg) < 1e-9
