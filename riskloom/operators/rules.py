"""Business rules, the ensemble score and decision tiers.

Rules are data: an ordered list of (name, condition, points). Conditions
are Spark columns over feature rows, so the same rule set scores a batch
table, a request table or a stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _f(name: str) -> Column:
    # A null feature counts as 0, so a rule on a missing value never fires.
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0))


@dataclass(frozen=True)
class Rule:
    name: str
    condition: Callable[[], Column]
    points: int


# The six business rules in evaluation order: name, condition, points.
DEFAULT_RULES = (
    Rule("IMPOSSIBLE_TRAVEL", lambda: _f("impossible_travel") == 1, 30),
    Rule("RAPID_SUCCESSION", lambda: _f("is_rapid_succession") == 1, 15),
    Rule("HIGH_RISK_MERCHANT", lambda: _f("is_high_risk_merchant") == 1, 10),
    Rule("AMOUNT_ZSCORE_EXTREME", lambda: _f("amount_zscore") > 5, 20),
    Rule("LARGE_NEW_MERCHANT_TXN", lambda: (_f("is_new_merchant") == 1) & (_f("amount") > 50000), 20),
    Rule("VELOCITY_BURST_1H", lambda: _f("txn_count_1h") > 10, 25),
)

# Rules can add at most this many points to the model score.
RULE_POINTS_CAP = 40
# Blend weights of classifier probability and anomaly score.
CLASSIFIER_WEIGHT = 0.60
ANOMALY_WEIGHT = 0.40
# Decision tiers: name, lowest and highest score; other scores are REVIEW.
DECISION_TIERS = (("ALLOW", 0, 34), ("REVIEW", 35, 69), ("BLOCK", 70, 100))


def rule_flags_column(rules=DEFAULT_RULES) -> Column:
    """Names of the rules that fire, in rule order (empty array if none)."""
    return F.array_compact(F.array(*[F.when(r.condition(), F.lit(r.name)) for r in rules]))


def rule_points_column(rules=DEFAULT_RULES) -> Column:
    """Sum of the points of the rules that fire."""
    total = F.lit(0)
    for r in rules:
        total = total + F.when(r.condition(), F.lit(r.points)).otherwise(F.lit(0))
    return total.cast("int")


def capped(points: Column, cap: int = RULE_POINTS_CAP) -> Column:
    return F.least(points, F.lit(cap)).cast("int")


def base_score(p: Column, a: Column) -> Column:
    """0-100 blend of classifier probability p and anomaly score a."""
    return F.lit(100.0) * (F.lit(CLASSIFIER_WEIGHT) * p + F.lit(ANOMALY_WEIGHT) * a)


def risk_score(p: Column, a: Column, capped_points: Column) -> Column:
    """min(100, round-half-even(base + capped points)) as int."""
    return F.least(F.lit(100.0), F.bround(base_score(p, a) + capped_points, 0)).cast("int")


def decision_column(score: Column) -> Column:
    """ALLOW / REVIEW / BLOCK tier of a score; anything outside the tiers is REVIEW."""
    out = None
    for name, lo, hi in DECISION_TIERS:
        cond = score.between(lo, hi)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit("REVIEW"))


def stand_in_model() -> tuple[Column, Column]:
    """Fixed classifier probability and anomaly score, used where no trained
    model is wanted (rule checks, calibration, request replay):
    0.95 / 0.90 for impossible travel, else 0.40 / 0.30 for a high-risk
    merchant, else 0.02 / 0.10."""
    travel = _f("impossible_travel") == 1
    risky = _f("is_high_risk_merchant") == 1
    p = F.when(travel, F.lit(0.95)).when(risky, F.lit(0.40)).otherwise(F.lit(0.02))
    a = F.when(travel, F.lit(0.90)).when(risky, F.lit(0.30)).otherwise(F.lit(0.10))
    return p, a


def with_rules(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Append rule_flags, rule_points and capped_points."""
    return (df.withColumn("rule_flags", rule_flags_column(rules))
              .withColumn("rule_points", rule_points_column(rules))
              .withColumn("capped_points", capped(F.col("rule_points"))))


def score_rows(df: DataFrame, p: Column | None = None, a: Column | None = None,
               rules=DEFAULT_RULES) -> DataFrame:
    """Append the decision fields: risk_score, decision, xgb_probability,
    anomaly_score, rule_flags (plus rule_points, capped_points).

    ``p`` and ``a`` default to the stand-in model.
    """
    if p is None or a is None:
        p, a = stand_in_model()
    out = (with_rules(df, rules)
           .withColumn("xgb_probability", p.cast("double"))
           .withColumn("anomaly_score", a.cast("double")))
    out = out.withColumn("risk_score", risk_score(F.col("xgb_probability"), F.col("anomaly_score"),
                                                  F.col("capped_points")))
    return out.withColumn("decision", decision_column(F.col("risk_score")))


def booster_only(p: Column) -> tuple[Column, Column]:
    """Score and decision from the classifier probability alone."""
    score = F.bround(p * 100.0, 0).cast("int")
    dec = F.when(score >= 70, "BLOCK").when(score >= 35, "REVIEW").otherwise("ALLOW")
    return score, dec
