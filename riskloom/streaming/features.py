"""Velocity, travel and gap features on the transaction stream.

Landed transactions are read as a stream with an event-time watermark of 24
hours (the longest look-back): rows whose transaction_time is more than 24 h
behind the latest event time seen are dropped. Per card, the stateful step
keeps the card's last 24 h of (time, id, amount, place), its latest transaction
included; each new row's features are computed against what is known about the card
when the row arrives, with the same rules as the batch features (whole
seconds, same-second rows earlier in card order counted). Emitted features
are never revised by later rows. Card state expires 24 h of event time after
the card's latest transaction.

Rows without a card are keyed by their own transaction id, so they carry no
history (velocity 0, no previous transaction), as in the batch features. A
transaction id the card already holds (an exact copy or a later re-landing
within the 24 h window) is not scored again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from riskloom.functions import parse_amount
from riskloom.operators.features import IMPOSSIBLE_SPEED_KMH, NO_PREVIOUS_MINUTES, RAPID_MINUTES, VELOCITY_WINDOWS
from riskloom.schemas import LANDED_TXN_SCHEMA

LOOKBACK_SECONDS = 86400
EARTH_RADIUS_KM = 6371.0

OUTPUT_SCHEMA = (
    "transaction_id string, customer_id string, transaction_time timestamp, "
    "txn_count_1h float, txn_amount_sum_1h float, txn_count_6h float, txn_amount_sum_6h float, "
    "txn_count_24h float, txn_amount_sum_24h float, geo_distance_km double, travel_speed_kmh double, "
    "impossible_travel int, mins_since_last_txn double, is_rapid_succession int")
STATE_SCHEMA = "us array<long>, id array<string>, amount array<double>, latitude array<double>, longitude array<double>"
_OUT_COLS = [c.split()[0] for c in OUTPUT_SCHEMA.split(", ")]


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = (np.sin(np.radians(lat2 - lat1) / 2) ** 2
         + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2)
    return EARTH_RADIUS_KM * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def _card_step(key, batches, state):
    if state.hasTimedOut:
        state.remove()
        return
    rows = pd.concat(list(batches), ignore_index=True)
    wm_us = state.getCurrentWatermarkMs() * 1000
    rows = rows[rows["_us"] >= wm_us]
    if rows.empty:
        return
    us, ids, amounts, lats, lons = state.get if state.exists else ([], [], [], [], [])
    hist = pd.DataFrame({"_us": np.asarray(us, dtype=np.int64), "transaction_id": list(ids),
                         "amount": np.asarray(amounts, dtype=float), "_new": False,
                         "latitude": np.asarray(lats, dtype=float), "longitude": np.asarray(lons, dtype=float)})
    # A transaction id already known to the card (a copy or a re-landing) adds nothing;
    # within the batch the latest landing of an id is taken.
    rows = rows.sort_values("ingested_at", kind="mergesort").drop_duplicates("transaction_id", keep="last")
    rows = rows[~rows["transaction_id"].isin(set(ids))]
    if rows.empty:
        return
    new = rows.assign(_new=True)
    both = pd.concat([hist, new[hist.columns.tolist() + [c for c in new.columns if c not in hist.columns]]],
                     ignore_index=True)
    both = both.sort_values(["_us", "transaction_id"], kind="mergesort").reset_index(drop=True)
    us = both["_us"].to_numpy(dtype=np.int64)
    sec = np.floor_divide(us, 1_000_000)
    amt = both["amount"].to_numpy(dtype=float)
    csum = np.concatenate([[0.0], np.cumsum(amt)])
    pos = np.arange(len(both))
    out = {}
    for label, secs in VELOCITY_WINDOWS:
        lo = np.searchsorted(sec, sec - secs, side="left")
        out[f"txn_count_{label}"] = (pos - lo).astype(np.float32)
        out[f"txn_amount_sum_{label}"] = (csum[pos] - csum[lo]).astype(np.float32)

    # Previous transaction in card order: the row before.
    prev_us = np.concatenate([[0], us[:-1]]).astype(np.int64)
    lat, lon = (both[c].to_numpy(dtype=float) for c in ("latitude", "longitude"))
    prev_lat, prev_lon = (np.concatenate([[np.nan], c[:-1]]) for c in (lat, lon))
    has_prev = pos > 0

    coords = ~(np.isnan(lat) | np.isnan(lon) | np.isnan(prev_lat) | np.isnan(prev_lon))
    with np.errstate(invalid="ignore"):
        dist = np.where(has_prev & coords, np.nan_to_num(_haversine(prev_lat, prev_lon, lat, lon)), 0.0)
    gap = (us - prev_us).astype(float)
    hours = np.where(~has_prev, 1.0, np.where(gap == 0, 0.001, gap / 3.6e9))
    speed = dist / hours
    mins = np.where(~has_prev, NO_PREVIOUS_MINUTES, gap / 6.0e7)

    res = pd.DataFrame(out)
    res["geo_distance_km"] = dist
    res["travel_speed_kmh"] = speed
    res["impossible_travel"] = (speed > IMPOSSIBLE_SPEED_KMH).astype(np.int32)
    res["mins_since_last_txn"] = mins
    res["is_rapid_succession"] = (mins < RAPID_MINUTES).astype(np.int32)
    res["transaction_id"] = both["transaction_id"].to_numpy()
    res["customer_id"] = both["customer_id"].to_numpy() if "customer_id" in both else None
    res["transaction_time"] = both["transaction_time"].to_numpy() if "transaction_time" in both else None
    emitted = res[both["_new"].to_numpy()]

    keep = us >= int(us.max()) - LOOKBACK_SECONDS * 1_000_000
    state.update((us[keep].tolist(), both["transaction_id"][keep].astype(str).tolist(), amt[keep].tolist(),
                  lat[keep].tolist(), lon[keep].tolist()))
    state.setTimeoutTimestamp(int(us.max() // 1000) + LOOKBACK_SECONDS * 1000)
    yield emitted[_OUT_COLS]


def stream_features(landed_stream: DataFrame) -> DataFrame:
    """Streaming feature rows (OUTPUT_SCHEMA) from a stream of landed transactions."""
    rows = (landed_stream
            .withWatermark("transaction_time", f"{LOOKBACK_SECONDS} seconds")
            .select("transaction_id", "customer_id", "transaction_time",
                    parse_amount("amount").alias("amount"), "latitude", "longitude", "ingested_at",
                    F.unix_micros("transaction_time").alias("_us"),
                    F.coalesce(F.col("customer_id"), F.concat(F.lit("\u0000"), F.col("transaction_id")))
                     .alias("_card")))
    return rows.groupBy("_card").applyInPandasWithState(
        _card_step, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def run_stream_features(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None):
    """Run the feature stream over the files available now into a Parquet table at ``out``."""
    reader = spark.readStream.schema(LANDED_TXN_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    q = (stream_features(reader.parquet(source)).writeStream
         .format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint)
         .outputMode("append")
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    return q
