"""Hand-built rows at the edges of each operator (all data below is made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from riskloom.functions import parse_amount
from riskloom.operators.current import clean_transactions
from riskloom.operators.features import build_features
from riskloom.operators.rules import decision_column, risk_score, score_rows
from riskloom.schemas import LANDED_TXN_SCHEMA
from riskloom.sources.tables import MissingColumnsError, check_required_columns

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def _landed(spark, rows):
    full = []
    for i, r in enumerate(rows):
        d = dict(transaction_id=f"T{i:03d}", customer_id="C1", merchant_id="M1", amount="10.00",
                 transaction_time=T0, merchant_category="grocery", latitude=0.0, longitude=0.0,
                 is_fraud=0, ingested_at=T0)
        d.update(r)
        full.append(tuple(d[f.name] for f in LANDED_TXN_SCHEMA.fields))
    return spark.createDataFrame(full, LANDED_TXN_SCHEMA)


def test_parse_amount(spark):
    texts = [" 12.00 ", "-40.5", "12,50", "1 200.00", "abc", "NaN", "", None, "1650.391941", "--"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount("t")).collect()]
    assert got == [12.0, -40.5, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1650.391941, 0.0]


def test_required_columns_named():
    with pytest.raises(MissingColumnsError) as e:
        check_required_columns(["transaction_id", "amount"])
    assert "customer_id" in str(e.value) and "longitude" in str(e.value)


def test_latest_version_wins_and_copies_once(spark):
    later = T0 + dt.timedelta(hours=1)
    rows = [dict(transaction_id="A", amount="5.00"), dict(transaction_id="A", amount="5.00"),
            dict(transaction_id="A", amount="7.00", ingested_at=later)]
    out = clean_transactions(_landed(spark, rows)).collect()
    assert len(out) == 1 and out[0]["amount"] == 7.0


def _features(spark, rows):
    return {r["transaction_id"]: r for r in build_features(clean_transactions(_landed(spark, rows))).collect()}


def test_velocity_window_edges(spark):
    s = lambda x: T0 + dt.timedelta(seconds=x)
    rows = [dict(transaction_time=s(0)), dict(transaction_time=s(0)),           # same second twice
            dict(transaction_time=s(3600)), dict(transaction_time=s(21600)),
            dict(transaction_time=s(86400)), dict(transaction_time=s(86400 + 119))]
    f = _features(spark, rows)
    assert f["T000"]["txn_count_1h"] == 0 and f["T001"]["txn_count_1h"] == 1
    assert f["T002"]["txn_count_1h"] == 2            # exactly 3600 s back counts
    assert f["T003"]["txn_count_6h"] == 3 and f["T003"]["txn_count_1h"] == 0
    assert f["T004"]["txn_count_24h"] == 4           # rows exactly 86400 s back still count
    assert f["T005"]["txn_count_24h"] == 3           # 86519 s: the two rows at 0 s fall out
    assert f["T005"]["txn_count_1h"] == 1
    assert f["T005"]["is_rapid_succession"] == 1 and abs(f["T005"]["mins_since_last_txn"] - 119 / 60) < 1e-9
    assert f["T001"]["mins_since_last_txn"] == 0 and f["T000"]["mins_since_last_txn"] == 9999


def test_previous_row_across_quiet_days(spark):
    rows = [dict(transaction_time=T0, latitude=0.0, longitude=0.0),
            dict(transaction_time=T0 + dt.timedelta(days=5), latitude=0.0, longitude=1.0)]
    f = _features(spark, rows)
    assert f["T001"]["mins_since_last_txn"] == 5 * 24 * 60
    assert abs(f["T001"]["geo_distance_km"] - 111.19492664455873) < 1e-6


def test_null_card_and_constant_amounts(spark):
    rows = [dict(customer_id=None), dict(customer_id="C2"), dict(customer_id="C2")]
    f = _features(spark, rows)
    assert f["T000"]["cust_std_amount"] == 1.0 and f["T000"]["amount_zscore"] == 0.0
    assert f["T000"]["cust_mean_amount"] is None and f["T000"]["cust_merch_freq"] is None
    assert f["T001"]["cust_std_amount"] == 0.0 and f["T001"]["amount_zscore"] == 0.0


def test_high_risk_category_case(spark):
    rows = [dict(merchant_category="GAMBLING"), dict(merchant_category="adult"),
            dict(merchant_category="gambling "), dict(merchant_category=None)]
    f = _features(spark, rows)
    assert [f[k]["is_high_risk_merchant"] for k in sorted(f)] == [1, 1, 0, 0]


def test_half_even_and_tiers(spark):
    df = spark.createDataFrame([(34.5,), (35.5,), (69.5,), (70.0,), (130.0,)], "x double")
    out = df.select(risk_score(F.lit(0.0), F.lit(0.0), F.col("x")).alias("s")).select(
        "s", decision_column(F.col("s")).alias("d")).collect()
    assert [(r.s, r.d) for r in out] == [(34, "ALLOW"), (36, "REVIEW"), (70, "BLOCK"), (70, "BLOCK"),
                                         (100, "BLOCK")]
    assert spark.range(1).select(decision_column(F.lit(-1)).alias("d")).first().d == "REVIEW"


def test_worked_examples(spark):
    rows = [
        dict(amount=85000.0, amount_zscore=4.2, impossible_travel=1, txn_count_1h=8.0, is_new_merchant=1,
             is_high_risk_merchant=1, is_rapid_succession=1),
        dict(amount=850.0, amount_zscore=0.3, impossible_travel=0, txn_count_1h=1.0, is_new_merchant=0,
             is_high_risk_merchant=0, is_rapid_succession=0),
        dict(amount=45000.0, amount_zscore=3.1, impossible_travel=0, txn_count_1h=5.0, is_new_merchant=1,
             is_high_risk_merchant=1, is_rapid_succession=1),
    ]
    cols = ["amount", "amount_zscore", "impossible_travel", "txn_count_1h", "is_new_merchant",
            "is_high_risk_merchant", "is_rapid_succession"]
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                               "amount double, amount_zscore double, impossible_travel int, txn_count_1h double, "
                               "is_new_merchant int, is_high_risk_merchant int, is_rapid_succession int")
    out = score_rows(df).collect()
    assert out[0].rule_flags == ["IMPOSSIBLE_TRAVEL", "RAPID_SUCCESSION", "HIGH_RISK_MERCHANT",
                                 "LARGE_NEW_MERCHANT_TXN"]
    assert out[0].rule_points == 75 and out[0].capped_points == 40
    assert out[1].rule_flags == [] and out[1].rule_points == 0
    assert out[2].rule_flags == ["RAPID_SUCCESSION", "HIGH_RISK_MERCHANT"] and out[2].rule_points == 25
    assert all(0 <= r.risk_score <= 100 for r in out)
