"""Behavioural features of card transactions.

Input is the clean transaction table (one row per current transaction). The
features are, per card (``customer_id``), counted over its whole history:

* calendar: hour, day of week (Monday 0), weekend and night flags;
* velocity: count and amount of the card's earlier transactions in the last
  1, 6 and 24 hours;
* deviation: z-score and ratio of the amount against the card's and the
  merchant's mean and spread;
* travel: distance and speed from the card's previous transaction;
* novelty: high-risk category flag, card-merchant pair frequency;
* gaps: minutes since the card's previous transaction.

Scale design. A single card may hold a large share of all rows, so nothing
is partitioned by card alone. Ordered features run over (card, time chunk)
windows, a day by default: each row is sent to its own chunk and, narrowed,
as context to the chunks a 24-hour look-back can reach (the next day by
default; shorter chunks split a hot card further). The previous transaction
of a chunk's first row comes from a small per-(card, chunk) table of last
rows. A card's count with each merchant travels to its chunks as rows of
their own, so the full rows are shuffled once, whatever the number of pairs.
Other whole-history statistics are grouped aggregates (combined map-side)
joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import epoch_second, haversine_km, high_risk_flag
from riskloom.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from riskloom.schemas import FEATURE_TABLE_COLUMNS

DAY_SECONDS = 86400
# Look-back windows of the velocity features, label and length in seconds.
VELOCITY_WINDOWS = (("1h", 3600), ("6h", 21600), ("24h", 86400))
# Travel faster than this (km/h) between consecutive card uses is impossible.
IMPOSSIBLE_SPEED_KMH = 900
# A gap shorter than this many minutes is rapid succession.
RAPID_MINUTES = 2
# Minutes reported when a card has no previous transaction.
NO_PREVIOUS_MINUTES = 9999.0


def with_time_keys(df: DataFrame) -> DataFrame:
    """Add _us (epoch microseconds), _sec (whole seconds) and _day (UTC day number)."""
    return (df.withColumn("_us", F.unix_micros("transaction_time"))
              .withColumn("_sec", epoch_second("transaction_time"))
              .withColumn("_day", F.floor(F.col("_sec") / DAY_SECONDS).cast("long")))


def calendar_columns(sec_col: str = "_sec") -> list:
    """hour, day_of_week (Monday 0), is_weekend, is_night from epoch seconds (UTC)."""
    sec = F.col(sec_col)
    hour = (F.pmod(sec, F.lit(DAY_SECONDS)) / 3600).cast("int")
    # Day 0 of the epoch (1970-01-01) was a Thursday, weekday 3.
    dow = F.pmod(F.floor(sec / DAY_SECONDS) + 3, F.lit(7)).cast("int")
    return [
        hour.alias("hour"),
        dow.alias("day_of_week"),
        (dow >= 5).cast("int").alias("is_weekend"),
        ((hour >= 22) | (hour <= 5)).cast("int").alias("is_night"),
    ]


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Append the four calendar columns of ``transaction_time`` in UTC."""
    keyed = df if "_sec" in df.columns else with_time_keys(df)
    out = keyed.select("*", *calendar_columns())
    return out if "_sec" in df.columns else out.drop("_us", "_sec", "_day")


def _ordered_card_features(keyed: DataFrame, chunk_seconds: int = DAY_SECONDS, pairs: bool = False) -> DataFrame:
    """Velocity columns and the previous transaction, for rows that have a card.

    ``keyed`` holds full rows with time keys. Returns those rows plus the six
    velocity columns and _prev_us, _prev_lat, _prev_lon, _has_prev; with
    ``pairs``, also cust_merch_freq, the card's transactions with the merchant.
    Partitioned by (customer_id, _chunk) on output.

    Window partitions are (card, time chunk of ``chunk_seconds``); each row is
    also sent, narrowed, to the following ceil(24 h / chunk) chunks as context.
    """
    longest = max(secs for _, secs in VELOCITY_WINDOWS)
    spread = -(-longest // chunk_seconds)
    keyed = keyed.withColumn("_day", F.floor(F.col("_sec") / chunk_seconds).cast("long"))

    # Last transaction of each (card, chunk); each chunk then carries the last
    # transaction of the card's most recent earlier active chunk.
    last_of_day = (keyed.groupBy("customer_id", "_day")
                        .agg(F.max(F.struct("_us", "transaction_id", "latitude", "longitude"))
                             .alias("_last")))
    carry = (last_of_day
             .withColumn("_carry", F.lag("_last").over(Window.partitionBy("customer_id").orderBy("_day")))
             .select("customer_id", F.col("_day").alias("_chunk"), "_carry"))

    # Each row is a target in its own chunk and a narrow context row in the next ones.
    targets = keyed.withColumn("_ctx", F.lit(0)).withColumn("_chunk", F.col("_day"))
    context = (keyed.select("customer_id", "_sec", "_day", "amount")
                    .withColumn("_ctx", F.explode(F.sequence(F.lit(1), F.lit(spread))))
                    .withColumn("_chunk", F.col("_day") + F.col("_ctx")))
    rows = targets.unionByName(context.drop("_day"), allowMissingColumns=True)
    if pairs:
        rows = rows.unionByName(_pair_rows(keyed), allowMissingColumns=True)

    part = ["customer_id", "_chunk"]
    by_sec = Window.partitionBy(*part).orderBy("_sec")
    in_order = Window.partitionBy(*part).orderBy("_sec", "_us", "transaction_id")
    same_sec_before = (Window.partitionBy(*part, "_sec").orderBy("_us", "transaction_id")
                             .rowsBetween(Window.unboundedPreceding, -1))

    # A window's total is the running total up to the row minus the one up to
    # the window's start. Both only ever grow, so a busy card takes linear
    # time; decimals make the difference exact. Earlier rows of the same
    # second count too (card order: time, then id).
    exact = F.coalesce(F.col("amount").try_cast("decimal(28,6)"), F.lit(0).cast("decimal(28,6)"))

    def running(frame) -> tuple[Column, Column]:
        return F.count("_sec").over(frame), F.coalesce(F.sum(exact).over(frame), F.lit(0))

    before = running(by_sec.rangeBetween(Window.unboundedPreceding, -1))
    ties = running(same_sec_before)
    velocity = []
    for label, secs in VELOCITY_WINDOWS:
        expired = running(by_sec.rangeBetween(Window.unboundedPreceding, -secs - 1))
        velocity += [(b + t - e).cast("float").alias(f"{kind}_{label}")
                     for kind, b, t, e in zip(("txn_count", "txn_amount_sum"), before, ties, expired)]

    # The row-ordered window comes first: its sort (card, chunk, second, time,
    # id) also serves the range frames and the same-second frame, so the rows
    # are sorted once.
    lagged = rows.select(
        "*",
        F.lag("_us").over(in_order).alias("_w_prev_us"),
        F.lag("latitude").over(in_order).alias("_w_prev_lat"),
        F.lag("longitude").over(in_order).alias("_w_prev_lon"),
        F.lag("_ctx").over(in_order).alias("_w_ctx"))
    windowed = lagged.select("*", *velocity)
    if pairs:
        # The pair's own row has its count.
        count = F.max("_pair_n").over(Window.partitionBy(*part, "merchant_id"))
        windowed = windowed.where(F.col("_ctx") <= 0).withColumn("cust_merch_freq", F.when(F.col("merchant_id").isNotNull(), count)).drop("_pair_n")
    windowed = windowed.where(F.col("_ctx") == 0)

    # Joined on the window's own partitioning keys: no reshuffle of the rows.
    joined = windowed.join(carry, part, "left")
    # Only rows of the chunk itself have their place; what came before them is the carried row.
    found = F.coalesce(F.col("_w_ctx") == 0, F.lit(False))
    return (joined
            .withColumn("_prev_us", F.when(found, F.col("_w_prev_us")).otherwise(F.col("_carry._us")))
            .withColumn("_prev_lat", F.when(found, F.col("_w_prev_lat")).otherwise(F.col("_carry.latitude")))
            .withColumn("_prev_lon", F.when(found, F.col("_w_prev_lon")).otherwise(F.col("_carry.longitude")))
            .withColumn("_has_prev", found | F.col("_carry").isNotNull())
            .drop("_carry", "_ctx", "_chunk", "_w_prev_us", "_w_prev_lat", "_w_prev_lon", "_w_ctx"))


def _travel_and_gap_columns() -> list:
    """geo, speed, gap columns from the previous-row columns."""
    has_prev = F.col("_has_prev")
    coords = (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
              & F.col("_prev_lat").isNotNull() & F.col("_prev_lon").isNotNull())
    dist = F.when(has_prev & coords,
                  F.nanvl(haversine_km("_prev_lat", "_prev_lon", "latitude", "longitude"), F.lit(0.0))
                  ).otherwise(F.lit(0.0))
    gap_us = (F.col("_us") - F.col("_prev_us")).cast("double")
    hours = (F.when(~has_prev, F.lit(1.0))
              .when(gap_us == 0, F.lit(0.001))
              .otherwise(gap_us / 3.6e9))
    speed = dist / hours
    mins = F.when(~has_prev, F.lit(NO_PREVIOUS_MINUTES)).otherwise(gap_us / 6.0e7)
    return [
        dist.alias("geo_distance_km"),
        speed.alias("travel_speed_kmh"),
        (speed > IMPOSSIBLE_SPEED_KMH).cast("int").alias("impossible_travel"),
        mins.alias("mins_since_last_txn"),
        (mins < RAPID_MINUTES).cast("int").alias("is_rapid_succession"),
    ]


def _exact_mean(amount: str) -> Column:
    """The mean, exactly 0 when the amounts cancel out; a sum of doubles can miss that by a rounding error."""
    exact = F.col(amount).try_cast("decimal(28,6)")
    return F.when((F.sum(exact) == 0) & (F.count(exact) == F.count(amount)), F.lit(0.0)).otherwise(F.avg(amount))


def _pair_rows(keyed: DataFrame) -> DataFrame:
    """For each chunk (``_day``) in which a card used a merchant, a row with their count over all time, marked by _ctx = -1."""
    daily = keyed.where(F.col("merchant_id").isNotNull()).groupBy("customer_id", "merchant_id", "_day").agg(F.count("*").alias("_n"))
    return daily.select("customer_id", "merchant_id", F.sum("_n").over(Window.partitionBy("customer_id", "merchant_id")).alias("_pair_n"),
                        F.col("_day").alias("_chunk"), F.lit(-1).alias("_ctx"))


def _card_lookup(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("customer_id").agg(
        _exact_mean("amount").alias("cust_mean_amount"),
        F.stddev_samp("amount").alias("_cust_std"))


def _merchant_lookup(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("merchant_id").isNotNull())
                .groupBy("merchant_id")
                .agg(F.avg("amount").alias("merch_mean"),
                     F.stddev_samp("amount").alias("_merch_std")))


def running_before(df: DataFrame, keys: list, chunk_seconds: int = DAY_SECONDS) -> DataFrame:
    """Count, mean and sample spread of ``amount`` over earlier rows of the same key.

    "Earlier" is card order (time, then transaction id). Computed without
    gathering a key in one task: per (key, time chunk) figures give each chunk
    what came before it (a window over the small key-chunk table), and rows
    merge that with the running figures of their own chunk. The former reach a
    chunk as a row of its own, so no join shuffles the rows again. Squared deviations
    are merged around the means, so equal amounts have a spread of exactly 0.
    Adds _bn, _mean (null without earlier rows) and _std (null with fewer than two).
    """
    t = df.withColumn("_pc", F.floor(F.col("_sec") / chunk_seconds).cast("long")).withColumn("_row", F.lit(1))
    exact = F.col("amount").try_cast("decimal(28,6)")
    n, zero = F.count("_row"), F.lit(0.0)
    figures = {"n": n, "s": F.sum(exact), "m2": F.var_pop("amount") * n, "lo": F.min("amount"), "hi": F.max("amount")}

    chunks = t.groupBy(*keys, "_pc").agg(*[c.alias(f"_{name}") for name, c in figures.items()])
    in_order = Window.partitionBy(*keys).orderBy("_pc")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # Chunk means are taken relative to the first one, which keeps the squares small.
    start = F.first(F.col("_s") / F.col("_n")).over(in_order).cast("double")
    chunks = chunks.withColumn("_d", (F.col("_s") / F.col("_n")).cast("double") - start)
    n1, d1 = F.sum("_n").over(before), F.sum(F.col("_n") * F.col("_d")).over(before)
    squares = F.sum(F.col("_m2") + F.col("_n") * F.col("_d") * F.col("_d")).over(before)
    offsets = chunks.select(*keys, "_pc", F.struct(n1.alias("_n1"), F.sum("_s").over(before).alias("_s1"),
                                                   F.greatest(zero, squares - d1 * d1 / n1).alias("_m1"),
                                                   F.min("_lo").over(before).alias("_lo1"), F.max("_hi").over(before).alias("_hi1")).alias("_before"))

    within = (Window.partitionBy(*keys, "_pc").orderBy("_sec", "_us", "transaction_id")
                    .rowsBetween(Window.unboundedPreceding, -1))
    own = {"n": n.over(within), "s": F.sum(exact).over(within), "m2": F.var_pop("amount").over(within) * n.over(within),
           "lo": F.min("amount").over(within), "hi": F.max("amount").over(within)}
    ran = t.unionByName(offsets, allowMissingColumns=True) \
        .select("*", *[c.alias(f"_{name}2") for name, c in own.items()], F.max("_before").over(Window.partitionBy(*keys, "_pc")).alias("_chunk_before"))
    joined = ran.where("_row = 1").select("*", "_chunk_before.*").drop("_row", "_before", "_chunk_before")

    n1, n2 = F.coalesce("_n1", F.lit(0)), F.col("_n2")
    total = (F.coalesce("_s1", F.lit(0)) + F.coalesce("_s2", F.lit(0))).cast("double")
    gap = F.when((n1 > 0) & (n2 > 0), F.col("_s1").cast("double") / n1 - F.col("_s2").cast("double") / n2).otherwise(zero)
    m2 = F.coalesce("_m1", zero) + F.coalesce("_m22", zero) + gap * gap * n1 * n2 / F.greatest(n1 + n2, F.lit(1))
    equal = F.least("_lo1", "_lo2") == F.greatest("_hi1", "_hi2")
    return (joined.withColumn("_bn", n1 + n2)
                  .withColumn("_mean", F.when(n1 + n2 > 0, total / (n1 + n2)))
                  .withColumn("_std", F.when(n1 + n2 > 1, F.when(equal, zero).otherwise(F.sqrt(m2 / (n1 + n2 - 1)))))
                  .drop("_pc", *[f"_{name}2" for name in own], "_n1", "_s1", "_m1", "_lo1", "_hi1"))


def _zscore(amount, mean, std) -> "F.Column":
    return (F.when(mean.isNull() | std.isNull() | (std == 0), F.lit(0.0))
             .otherwise((amount - mean) / std))


def build_features(clean: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                   chunk_seconds: int = DAY_SECONDS, point_in_time: bool = False) -> DataFrame:
    """The feature table: clean columns plus all behavioural features.

    ``clean`` is one row per current transaction (see clean_transactions).
    By default statistics cover all rows, past and future alike, so each
    row's values do not depend on the order rows landed in. With
    ``point_in_time`` the card and merchant statistics use only earlier rows
    (card order) and the pair frequency counts this row and earlier ones, so
    training rows carry no look-ahead.
    """
    if point_in_time:
        return _point_in_time_features(clean, chunk_seconds)
    t = with_time_keys(clean)
    keyed = t.where(F.col("customer_id").isNotNull())
    unkeyed = t.where(F.col("customer_id").isNull())

    ordered = _ordered_card_features(keyed, chunk_seconds, pairs=True)
    carded = lookup_join(ordered, _card_lookup(keyed), "customer_id", "left", max_broadcast_rows)
    carded = carded.withColumn("cust_std_amount", F.coalesce(F.col("_cust_std"), F.lit(1.0))).drop("_cust_std")

    # Rows without a card: no history, no card statistics.
    lone = unkeyed.select(
        "*",
        *[F.lit(0.0).cast("float").alias(f"{kind}_{label}")
          for label, _ in VELOCITY_WINDOWS for kind in ("txn_count", "txn_amount_sum")],
        F.lit(None).cast("long").alias("_prev_us"),
        F.lit(None).cast("double").alias("_prev_lat"),
        F.lit(None).cast("double").alias("_prev_lon"),
        F.lit(False).alias("_has_prev"),
        F.lit(None).cast("double").alias("cust_mean_amount"),
        F.lit(1.0).alias("cust_std_amount"),
        F.lit(None).cast("long").alias("cust_merch_freq"))
    rows = carded.unionByName(lone)

    merchants = _merchant_lookup(t)
    rows = lookup_join(rows, merchants, "merchant_id", "left", max_broadcast_rows)
    rows = rows.withColumn("merch_std", F.coalesce(F.col("_merch_std"), F.lit(1.0)))

    amount = F.col("amount")
    mean = F.col("cust_mean_amount")
    out = rows.select(
        "*",
        *calendar_columns(),
        _zscore(amount, mean, F.col("cust_std_amount")).alias("amount_zscore"),
        (amount / F.when(mean == 0, F.lit(1.0)).otherwise(mean)).alias("amount_ratio_to_mean"),
        _zscore(amount, F.col("merch_mean"), F.col("merch_std")).alias("amount_zscore_merchant"),
        *_travel_and_gap_columns(),
        high_risk_flag("merchant_category").alias("is_high_risk_merchant"),
        F.coalesce(F.col("cust_merch_freq") == 1, F.lit(False)).cast("int").alias("is_new_merchant"),
    )
    return out.select(*FEATURE_TABLE_COLUMNS)


def _point_in_time_features(clean: DataFrame, chunk_seconds: int) -> DataFrame:
    t = with_time_keys(clean)
    keyed = t.where(F.col("customer_id").isNotNull())
    unkeyed = t.where(F.col("customer_id").isNull())
    ordered = _ordered_card_features(keyed, chunk_seconds)
    lone = unkeyed.select(
        "*",
        *[F.lit(0.0).cast("float").alias(f"{kind}_{label}")
          for label, _ in VELOCITY_WINDOWS for kind in ("txn_count", "txn_amount_sum")],
        F.lit(None).cast("long").alias("_prev_us"), F.lit(None).cast("double").alias("_prev_lat"),
        F.lit(None).cast("double").alias("_prev_lon"), F.lit(False).alias("_has_prev"))
    rows = ordered.unionByName(lone)

    def known(df: DataFrame, key: str, mean: str, std: str) -> DataFrame:
        has_key = F.col(key).isNotNull()
        return (df.withColumn(mean, F.when(has_key, F.col("_mean")))
                  .withColumn(std, F.coalesce(F.when(has_key, F.col("_std")), F.lit(1.0)))
                  .drop("_bn", "_mean", "_std"))

    card = known(running_before(rows, ["customer_id"], chunk_seconds), "customer_id", "cust_mean_amount", "cust_std_amount")
    pair = running_before(card, ["customer_id", "merchant_id"], chunk_seconds)
    pair = (pair.withColumn("cust_merch_freq", F.when(F.col("customer_id").isNotNull()
                                                      & F.col("merchant_id").isNotNull(), F.col("_bn") + 1))
                .drop("_bn", "_mean", "_std"))
    out = known(running_before(pair, ["merchant_id"], chunk_seconds), "merchant_id", "merch_mean", "merch_std")
    amount, mean = F.col("amount"), F.col("cust_mean_amount")
    out = out.select(
        "*",
        *calendar_columns(),
        _zscore(amount, mean, F.col("cust_std_amount")).alias("amount_zscore"),
        (amount / F.when(mean == 0, F.lit(1.0)).otherwise(mean)).alias("amount_ratio_to_mean"),
        _zscore(amount, F.col("merch_mean"), F.col("merch_std")).alias("amount_zscore_merchant"),
        *_travel_and_gap_columns(),
        high_risk_flag("merchant_category").alias("is_high_risk_merchant"),
        F.coalesce(F.col("cust_merch_freq") == 1, F.lit(False)).cast("int").alias("is_new_merchant"),
    )
    return out.select(*FEATURE_TABLE_COLUMNS)
