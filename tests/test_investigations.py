"""Fraud episodes, compromised merchants, drift and reports on small made-up tables full of ties and borders."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from riskloom.operators.drift import quantile_edges
from riskloom.operators.engine_reports import title_case
from riskloom.plans import investigations, investigations_sql
from riskloom.schemas import DECISION_SCHEMA, LANDED_TXN_SCHEMA, MERCHANT_SCHEMA
from tests.compare import duck, assert_same

JOBS = ("compromised_merchants", "fraud_episodes", "feature_drift", "fraud_loss_report", "review_queue", "rule_impact", "landing_quality")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Few cards and merchants, times on whole half-days, so gaps of exactly 24 and 720 hours and equal times abound."""
    draw, start, path = random.Random(9), datetime(2024, 1, 1), tmp_path_factory.mktemp("tables")
    flags = ["IMPOSSIBLE_TRAVEL", "RAPID_SUCCESSION", "HIGH_RISK_MERCHANT", "VELOCITY_BURST_1H", "OLD_RULE"]
    txns, decisions = [], []
    for i in range(1500):
        time = start + timedelta(hours=12 * draw.randrange(150))
        txns.append((f"T{i}", draw.choice(["A"] * 5 + ["B", "C", "D", None]), draw.choice(["M1", "M1", "M2", "M3", "M9", None]),
                     draw.choice(["10.00", "-3.50", "abc", " 7.25 ", None, "0"]), time, draw.choice(["wire_transfer", "WIRE_TRANSFER ", "e-shop", None]),
                     1.0, draw.choice([2.0, None]), draw.choice([0] * 12 + [1, None]), time + timedelta(hours=draw.choice([0, 24, 25]))))
        for n in range(draw.choice([0, 1, 1, 2])):
            score, p = draw.choice([(10, "ALLOW"), (50, "REVIEW"), (90, "BLOCK")]), draw.choice([0.1, 0.35, 0.5833, 0.9])
            decisions.append((f"T{i}", *score, p, draw.choice([0.0, 0.5, 0.3334]), draw.sample(flags, draw.randrange(4)),
                              f"{(time + timedelta(hours=n)).isoformat()}Z"))
    txns += txns[:40] + [(*t[:3], "99.99", *t[4:9], t[9] + timedelta(hours=1)) for t in txns[40:80]]
    decisions += decisions[:30] + [("T_UNKNOWN", 95, "BLOCK", 0.9, 0.9, [], "2024-02-01T00:00:00Z")]
    merchants = [(f"M{i}", f"Shop {i}", "grocery", 0.0, 0.0, start) for i in range(1, 5)]
    for name, rows, schema in (("card_txns", txns, LANDED_TXN_SCHEMA), ("risk_decisions", decisions, DECISION_SCHEMA),
                               ("card_merchants", merchants, MERCHANT_SCHEMA)):
        spark.createDataFrame(rows, schema).coalesce(1).toPandas().to_parquet(path / f"{name}.parquet", coerce_timestamps="us")
    (path / "risk_requests.parquet").write_bytes((path / "card_merchants.parquet").read_bytes())
    return str(path)


@pytest.mark.parametrize("job", JOBS)
def test_borders_and_ties_match_reference_sql(spark, folder, job):
    assert_same(getattr(investigations, job)(spark, folder), duck(folder), getattr(investigations_sql, f"{job.upper()}_SQL"))


def test_quantile_edges_are_exact(spark):
    draw = random.Random(1)
    values = {"a": [draw.randrange(5) for _ in range(97)], "b": [draw.random() for _ in range(1000)], "c": [3.0]}
    rows = spark.createDataFrame([(name, float(v)) for name, own in values.items() for v in own], "feature string, value double").repartition(7)
    got = {r.feature: r.edges for r in quantile_edges(rows, lambda table: table.cache()).collect()}
    for name, own in values.items():
        own = sorted(map(float, own))
        assert got[name] == sorted({own[-(-k * len(own) // 10) - 1] for k in range(1, 10)})


def test_title_case(spark):
    texts = {"wire_transfer": "Wire Transfer", " WIRE_TRANSFER\t": "Wire Transfer", "e-shop 24h": "E-Shop 24H", "": "", None: None}
    table = spark.createDataFrame([(t,) for t in texts], "t string").select("t", title_case(F.col("t")).alias("title"))
    assert {r.t: r.title for r in table.collect()} == texts
