"""Streams equal the batch jobs, across several micro-batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq

from riskloom.operators import requests as rq
from riskloom.operators.current import clean_transactions
from riskloom.sources.tables import read_landed_transactions, read_requests
from riskloom.streaming import ingest, requests as srq
from tests.conftest import data_root


def _split_files(src, folder, parts, sort_col):
    table = pq.read_table(src).sort_by(sort_col)
    step = (table.num_rows + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_request_stream_restart_equals_batch(spark):
    base = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="stream-test-")
    src_all = os.path.join(work, "all")
    _split_files(os.path.join(base, "risk_requests.parquet"), src_all, 4, "arrival_id")
    live = os.path.join(work, "live")
    os.makedirs(live)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    files = sorted(os.listdir(src_all))
    # First run sees two files, then the stream stops; the restart sees the rest.
    for f in files[:2]:
        os.link(os.path.join(src_all, f), os.path.join(live, f))
    srq.run_request_scoring(spark, live, out, ck, files_per_batch=1)
    for f in files[2:]:
        os.link(os.path.join(src_all, f), os.path.join(live, f))
    srq.run_request_scoring(spark, live, out, ck, files_per_batch=1)

    batch = rq.score_requests(read_requests(spark, os.path.join(base, "risk_requests.parquet")))
    key = lambda r: (r.transaction_id, r.arrival_id, r.risk_score, r.decision, r.xgb_probability,
                     r.anomaly_score, tuple(r.rule_flags))
    b_rows = sorted(key(r) for r in batch.collect())
    s_rows = sorted(key(r) for r in srq.decisions(spark, out).collect())
    assert s_rows == b_rows

    c = srq.counters(spark, out).first()
    kinds = [r[3] for r in b_rows]
    assert (c.total, c.allow_count, c.review_count, c.block_count) == (
        len(kinds), kinds.count("ALLOW"), kinds.count("REVIEW"), kinds.count("BLOCK"))
    feed = srq.feed(spark, out).orderBy("feed_rank").collect()
    top = sorted(b_rows, key=lambda r: -r[1])[:50]
    assert [r.transaction_id for r in feed] == [r[0] for r in top]


def test_transaction_stream_equals_batch(spark):
    base = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="ingest-test-")
    src = os.path.join(work, "src")
    _split_files(os.path.join(base, "card_txns.parquet"), src, 3, "ingested_at")
    store, ck = os.path.join(work, "store"), os.path.join(work, "ck")
    ingest.run_transaction_ingest(spark, src, store, ck, files_per_batch=1)
    ingest.run_transaction_ingest(spark, src, store, ck, files_per_batch=1)   # rerun: nothing new
    streamed = ingest.clean_from_store(spark, store)
    batch = clean_transactions(read_landed_transactions(spark, os.path.join(base, "card_txns.parquet")))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_feature_stream_equals_batch_on_ordered_input(spark):
    import numpy as np
    import pyarrow as pa

    from riskloom.operators.current import current_landed
    from riskloom.operators.features import build_features
    from riskloom.streaming import features as sf

    base = os.path.join(data_root(), "sf0.01")
    landed = read_landed_transactions(spark, os.path.join(base, "card_txns.parquet"))
    cur = current_landed(landed).toPandas().sort_values(["transaction_time", "transaction_id"])
    for c in ("transaction_time", "ingested_at"):
        cur[c] = cur[c].dt.tz_localize("UTC")
    work = tempfile.mkdtemp(prefix="feature-stream-test-")
    src = os.path.join(work, "src")
    os.makedirs(src)
    step = (len(cur) + 3) // 4
    for i in range(4):
        pq.write_table(pa.Table.from_pandas(cur.iloc[i * step:(i + 1) * step], preserve_index=False),
                       os.path.join(src, f"p{i}.parquet"), coerce_timestamps="us")
    sf.run_stream_features(spark, src, os.path.join(work, "out"), os.path.join(work, "ck"), files_per_batch=1)
    s = spark.read.parquet(os.path.join(work, "out")).toPandas().set_index("transaction_id").sort_index()
    b = build_features(clean_transactions(landed)).toPandas().set_index("transaction_id").sort_index()
    assert len(s) == len(b)
    for c in ("txn_count_1h", "txn_amount_sum_1h", "txn_count_6h", "txn_amount_sum_6h", "txn_count_24h",
              "txn_amount_sum_24h", "geo_distance_km", "travel_speed_kmh", "impossible_travel",
              "mins_since_last_txn", "is_rapid_succession"):
        assert np.allclose(s[c].astype(float), b.loc[s.index, c].astype(float), rtol=1e-6, atol=1e-6), c


def test_feature_stream_drops_rows_a_day_late(spark):
    import datetime as dt

    from riskloom.schemas import LANDED_TXN_SCHEMA
    from riskloom.streaming import features as sf

    work = tempfile.mkdtemp(prefix="late-test-")
    t0 = dt.datetime(2024, 1, 10)
    # Made-up rows: the second file carries one row 30 h behind the newest event time and one 2 h behind.
    first = [("A1", "C1", "M1", "10.00", t0, "grocery", 1.0, 1.0, 0, t0)]
    second = [("A2", "C1", "M1", "11.00", t0 - dt.timedelta(hours=30), "grocery", 1.0, 1.0, 0, t0),
              ("A3", "C1", "M1", "12.00", t0 - dt.timedelta(hours=2), "grocery", 1.0, 1.0, 0, t0)]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, LANDED_TXN_SCHEMA).coalesce(1).write.parquet(os.path.join(work, "src", f"b{i}"))
    src = os.path.join(work, "src", "b*")
    out = os.path.join(work, "out")
    sf.run_stream_features(spark, src, out, os.path.join(work, "ck"), files_per_batch=1)
    ids = {r.transaction_id for r in spark.read.parquet(out).collect()}
    assert ids == {"A1", "A3"}


def test_late_row_is_measured_from_the_transaction_before_it(spark):
    import datetime as dt

    from riskloom.schemas import LANDED_TXN_SCHEMA
    from riskloom.streaming import features as sf

    work = tempfile.mkdtemp(prefix="late-place-test-")
    t0 = dt.datetime(2024, 1, 10)
    # Made-up rows: the late one of the second file comes a minute after A1, 50 degrees away, and before A2.
    first = [("A1", "C1", "M1", "10.00", t0, "grocery", 0.0, 0.0, 0, t0),
             ("A2", "C1", "M1", "10.00", t0 + dt.timedelta(hours=1), "grocery", 0.0, 0.0, 0, t0)]
    second = [("A3", "C1", "M1", "12.00", t0 + dt.timedelta(minutes=1), "grocery", 0.0, 50.0, 0, t0)]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, LANDED_TXN_SCHEMA).coalesce(1).write.parquet(os.path.join(work, "src", f"b{i}"))
    out = os.path.join(work, "out")
    sf.run_stream_features(spark, os.path.join(work, "src", "b*"), out, os.path.join(work, "ck"), files_per_batch=1)
    late = spark.read.parquet(out).where("transaction_id = 'A3'").first()
    assert 5500 < late.geo_distance_km < 5600 and late.impossible_travel == 1 and late.mins_since_last_txn == 1.0


def test_decision_outcomes_in_any_order(spark):
    import duckdb

    from riskloom.streaming import outcomes

    base, work = os.path.join(data_root(), "odd"), tempfile.mkdtemp(prefix="outcomes-test-")
    _split_files(os.path.join(base, "risk_decisions.parquet"), os.path.join(work, "decisions"), 3, "timestamp")
    _split_files(os.path.join(base, "card_txns.parquet"), os.path.join(work, "txns"), 2, "ingested_at")
    for _ in range(2):   # the second run finds nothing new
        outcomes.run_decision_outcomes(spark, f"{work}/decisions", f"{work}/txns", f"{work}/out", f"{work}/ck", files_per_batch=1)
    got = sorted(tuple(r) for r in outcomes.daily_outcomes(spark, f"{work}/out").collect())
    want = duckdb.sql(f"""WITH first AS (
        SELECT transaction_id, min(t) AS t, arg_min(decision, (t, decision)) AS decision
        FROM (SELECT *, CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS t FROM '{base}/risk_decisions.parquet') GROUP BY 1),
      labels AS (SELECT transaction_id, arg_max(coalesce(is_fraud, -1), (ingested_at, coalesce(is_fraud, -1))) AS label
                 FROM '{base}/card_txns.parquet' GROUP BY 1),
      rows AS (SELECT t::DATE AS day, decision IN ('REVIEW', 'BLOCK') AS held, label FROM first LEFT JOIN labels USING (transaction_id))
      SELECT day, count(*) FILTER (held AND label = 1) AS a, count(*) FILTER (NOT held AND label = 1) AS b,
        count(*) FILTER (held AND label = 0) AS c, count(*) FILTER (NOT held AND label = 0) AS d,
        count(*) FILTER (coalesce(label, -1) = -1), coalesce(a / nullif(a + c, 0), 0.0), coalesce(a / nullif(a + b, 0), 0.0) FROM rows GROUP BY 1""").fetchall()
    assert got == sorted(want)


def test_outcomes_of_many_transactions_need_no_python_per_key(spark):
    from riskloom.schemas import DECISION_SCHEMA, LANDED_TXN_SCHEMA
    from riskloom.streaming import outcomes

    tables = [spark.readStream.schema(schema).parquet(os.path.join(data_root(), "sf0.01", f"{name}[s].parquet"))
              for schema, name in ((DECISION_SCHEMA, "risk_decision"), (LANDED_TXN_SCHEMA, "card_txn"))]
    plan = outcomes.outcome_changes(*tables)._jdf.queryExecution().logical().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_retries_are_told_apart_without_python_per_key(spark):
    requests = srq.request_stream(spark, os.path.join(data_root(), "sf0.01", "risk_request[s].parquet"))
    plan = srq.first_arrivals(srq.valid_requests(requests))._jdf.queryExecution().logical().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_a_replayed_batch_keeps_what_was_written(spark, tmp_path):
    from riskloom.streaming.sinks import read_before, write_once
    for value in (1, 2):
        write_once(spark.createDataFrame([(value,)], "value int"), f"{tmp_path}/table", 0)
    assert [r.value for r in read_before(spark, f"{tmp_path}/table").collect()] == [1]
