"""A made-up table where one card holds a third of all rows and one merchant a half.

Feature results must not depend on how hot keys are split: they are compared
with the DuckDB reference SQL, with lookups broadcast and shuffled, and with
short window chunks.
"""

import os
import time
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.operators.current import clean_transactions
from riskloom.operators.features import build_features
from riskloom.operators.features_sql import FEATURE_TABLE_SQL
from riskloom.sources.tables import read_landed_transactions
from tests.compare import assert_same


@pytest.fixture(scope="module")
def skewed_folder():
    rng = np.random.default_rng(11)
    t0 = pd.Timestamp("2024-01-01", tz="UTC")
    rows = []
    n = 3000
    for i in range(n):
        hot = i % 3 == 0
        card = "C_HOT" if hot else (None if i % 97 == 0 else f"C{rng.integers(0, 40):03d}")
        merchant = "M_BIG" if i % 2 == 0 else f"M{rng.integers(0, 60):03d}"
        # The hot card has bursts: several rows in the same second and 20 s apart.
        sec = int(rng.integers(0, 4 * 86400)) if not hot else int((i // 9) * 400 + (i % 9 // 3) * 20)
        rows.append(dict(transaction_id=f"T{i:05d}", customer_id=card, merchant_id=merchant,
                         amount=f"{rng.uniform(1, 500):.2f}",
                         transaction_time=t0 + pd.Timedelta(seconds=sec),
                         merchant_category=["grocery", "GAMBLING", "crypto ", None][i % 4],
                         latitude=float(rng.uniform(-60, 60)), longitude=float(rng.uniform(-170, 170)),
                         is_fraud=int(i % 50 == 0), ingested_at=t0 + pd.Timedelta(seconds=sec + 5)))
    df = pd.DataFrame(rows)
    df = pd.concat([df, df.iloc[:300]], ignore_index=True)  # exact copies
    folder = tempfile.mkdtemp(prefix="skew-")
    pq.write_table(pa.Table.from_pandas(df, preserve_index=False), os.path.join(folder, "card_txns.parquet"),
                   coerce_timestamps="us")
    return folder


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute(f"CREATE VIEW card_txns AS SELECT * FROM read_parquet('{folder}/card_txns.parquet')")
    return con


@pytest.mark.parametrize("broadcast_rows,chunk", [(2_000_000, 86400), (0, 86400), (0, 1800)])
def test_hot_keys_match_reference(spark, skewed_folder, broadcast_rows, chunk):
    clean = clean_transactions(read_landed_transactions(spark, os.path.join(skewed_folder, "card_txns.parquet")))
    out = build_features(clean, max_broadcast_rows=broadcast_rows, chunk_seconds=chunk)
    assert_same(out, _duck(skewed_folder), FEATURE_TABLE_SQL)


@pytest.mark.parametrize("chunk", [86400, 3600])
def test_point_in_time_statistics_brute_force(spark, skewed_folder, chunk):
    clean = clean_transactions(read_landed_transactions(spark, os.path.join(skewed_folder, "card_txns.parquet")))
    got = build_features(clean, point_in_time=True, chunk_seconds=chunk).toPandas()
    df = got.sort_values(["transaction_time", "transaction_id"]).reset_index(drop=True)
    seen_card, seen_pair, seen_merch = {}, {}, {}
    for r in df.itertuples():
        prev = seen_card.get(r.customer_id, []) if r.customer_id is not None else None
        if prev is None:
            assert r.cust_mean_amount is None or np.isnan(r.cust_mean_amount)
            assert r.cust_std_amount == 1.0 and r.amount_zscore == 0.0 and pd.isna(r.cust_merch_freq)
        else:
            mean = np.mean(prev) if prev else None
            std = np.std(prev, ddof=1) if len(prev) > 1 else 1.0
            assert (mean is None and pd.isna(r.cust_mean_amount)) or abs(r.cust_mean_amount - mean) < 1e-6
            assert abs(r.cust_std_amount - std) < 1e-5
            if r.merchant_id is not None:
                assert r.cust_merch_freq == seen_pair.get((r.customer_id, r.merchant_id), 0) + 1
            prev.append(r.amount)
            seen_card[r.customer_id] = prev
            if r.merchant_id is not None:
                seen_pair[(r.customer_id, r.merchant_id)] = seen_pair.get((r.customer_id, r.merchant_id), 0) + 1
        if r.merchant_id is not None:
            mp = seen_merch.setdefault(r.merchant_id, [])
            assert (not mp and pd.isna(r.merch_mean)) or (mp and abs(r.merch_mean - np.mean(mp)) < 1e-6)
            mp.append(r.amount)


def _one_card(spark, rows, seconds, amounts):
    """Made-up transactions of one card at one merchant, one every ``seconds``."""
    amount = F.element_at(F.array(*[F.lit(float(a)) for a in amounts]), (F.least(F.col("id"), F.lit(len(amounts) - 1)) + 1).cast("int"))
    return spark.range(rows).select(
        F.format_string("TXN_%09d", "id").alias("transaction_id"), F.lit("CUST_A").alias("customer_id"), F.lit("MERCH_A").alias("merchant_id"),
        amount.alias("amount"), F.timestamp_seconds(1704067200 + F.col("id") * seconds).alias("transaction_time"),
        F.lit("grocery").alias("merchant_category"), F.lit(1.0).alias("latitude"), F.lit(1.0).alias("longitude"), F.lit(0).alias("is_fraud"))


def test_velocity_of_a_card_with_100000_rows_in_a_day(spark):
    start = time.monotonic()
    got = build_features(_one_card(spark, 100_000, 0.8, [2.5])).select(
        F.max("txn_count_1h").alias("n1"), F.max("txn_amount_sum_1h").alias("s1"), F.max("txn_count_24h").alias("n24")).first()
    # Whole seconds count: an hour back from a row hold 3,600 / 0.8 earlier rows, and up to one more.
    assert 4500 <= got.n1 <= 4502 and got.s1 == 2.5 * got.n1 and got.n24 == 99_999
    assert time.monotonic() - start < 60


def test_equal_earlier_amounts_have_no_spread(spark):
    for chunk in (86400, 3600):
        clean = _one_card(spark, 6, 1800, [10.10, 10.10, 10.10, 500.0, 0.3, 0.1])
        got = {r.transaction_id[-1]: r for r in build_features(clean, point_in_time=True, chunk_seconds=chunk).collect()}
        assert got["3"].amount_zscore == 0.0 and got["3"].cust_std_amount == 0.0 and got["3"].merch_std == 0.0
        assert got["5"].cust_std_amount == pytest.approx(np.std([10.1, 10.1, 10.1, 500, 0.3], ddof=1))


def test_full_rows_are_joined_to_card_and_merchant_figures_only(spark, sf0001, monkeypatch):
    """A table of all card-merchant pairs would outgrow a broadcast, and full rows would be shuffled once more."""
    from riskloom.operators import features
    from riskloom.plans.materialize import clean_table

    sizes, join = [], features.lookup_join
    monkeypatch.setattr(features, "lookup_join", lambda big, small, *rest: sizes.append(small.count()) or join(big, small, *rest))
    clean = clean_table(spark, sf0001)
    features.build_features(clean)
    assert sorted(sizes) == sorted(clean.select(key).where(f"{key} is not null").distinct().count() for key in ("customer_id", "merchant_id"))


def test_running_figures_need_no_join(spark, sf0001):
    from riskloom.operators.features import running_before, with_time_keys
    from riskloom.plans.materialize import clean_table

    rows = running_before(with_time_keys(clean_table(spark, sf0001)), ["customer_id"])
    assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
