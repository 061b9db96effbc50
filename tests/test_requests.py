"""Request validation and defaults on hand-written bodies (made up for the tests)."""

import datetime as dt

from riskloom.operators import requests as rq

BODIES = [
    ('{"transaction_id": "T1", "customer_id": "C1", "amount": 10.5}', None),
    ('{"transaction_id": "T2", "customer_id": "C1", "amount": "12.5", "amount_zscore": NaN}', None),
    ('{"transaction_id": "T3", "customer_id": "C1", "amount": 10', "malformed"),
    ('[1, 2]', "malformed"),
    ('{"customer_id": "C1", "amount": 10}', "missing_transaction_id"),
    ('{"transaction_id": 5, "customer_id": "C1", "amount": 10}', "missing_transaction_id"),
    ('{"transaction_id": "T4", "amount": 10}', "missing_customer_id"),
    ('{"transaction_id": "T5", "customer_id": "C1", "amount": null}', "missing_amount"),
    ('{"transaction_id": "T6", "customer_id": "C1", "amount": 0}', "bad_amount"),
    ('{"transaction_id": "T7", "customer_id": "C1", "amount": -3}', "bad_amount"),
    ('{"transaction_id": "T8", "customer_id": "C1", "amount": "abc"}', "bad_amount"),
    ('{"transaction_id": "T9", "customer_id": "C1", "amount": 5, "hour": 1.5}', "bad_field"),
    ('{"transaction_id": "T10", "customer_id": "C1", "amount": 5, "merchant_id": 7}', "bad_field"),
    ('{"transaction_id": "T11", "customer_id": "C1", "amount": 5, "txn_count_1h": "x"}', "bad_field"),
    ('{"transaction_id": "T12", "customer_id": "C1", "amount": 5, "extra": [1]}', None),
]


def _requests(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i + 1, t, b) for i, (b, _) in enumerate(BODIES)],
                                 "arrival_id long, received_at timestamp, body string")


def test_reasons(spark):
    got = {r.arrival_id: r.reason for r in rq.validation_report(_requests(spark)).collect()}
    assert [got[i + 1] for i in range(len(BODIES))] == [r for _, r in BODIES]


def test_defaults(spark):
    rows = {r.transaction_id: r for r in rq.request_defaults(_requests(spark)).collect()}
    t1 = rows["T1"]
    assert (t1.merchant_id, t1.merchant_category, t1.amount_ratio_to_mean, t1.cust_merch_freq) == (
        "MERCH_001", "general", 1.0, 1)
    assert t1.mins_since_last_txn == 9999.0 and t1.hour is None and t1.txn_count_1h == 0.0
    assert rows["T2"].amount == 12.5 and rows["T2"].amount_zscore != rows["T2"].amount_zscore
    scrubbed = rq.scrub_vectors(rq.request_defaults(_requests(spark))).collect()
    assert all(all(v == v for v in r.features) for r in scrubbed)


def test_of_a_repeated_key_the_last_value_counts(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = '{"transaction_id": "T1", "customer_id": "C1", "amount": 1, "x": {"a": 1, "a": 2}, "amount": 7}'
    requests = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), body)], "arrival_id long, received_at timestamp, body string")
    assert [(r.transaction_id, r.amount) for r in rq.request_defaults(requests).collect()] == [("T1", 7.0)]
