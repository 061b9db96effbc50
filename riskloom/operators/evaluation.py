"""Evaluation of scores against fraud labels.

Curves and areas need running totals over scores in descending order. They
are computed on the table of distinct scores (one row per score with its
positive and negative counts) with a distributed prefix sum: scores are cut
into ranges at approximate quantiles, each range is summed in its own task,
and the small table of range totals supplies each range's offset. No step
gathers all scores in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Alert thresholds swept by calibration: 10, 12, ..., 88.
SWEEP_THRESHOLDS = tuple(range(10, 90, 2))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def score_counts(labelled: DataFrame, score: str, label: str) -> DataFrame:
    """One row per distinct score: pos and neg counts."""
    return (labelled.groupBy(F.col(score).alias("score"))
                    .agg(_count_if(F.col(label) == 1).alias("pos"),
                         _count_if(F.col(label) != 1).alias("neg")))


def descending_running_totals(counts: DataFrame, ranges: int = 64) -> DataFrame:
    """Add tp, fp (pos/neg at scores >= this one) and P, N (class totals).

    ``counts`` has one row per distinct score. Scores are split into about
    ``ranges`` contiguous ranges at approximate quantiles; per-range totals
    (at most ``ranges`` rows, broadcast) give each range its offset.
    """
    counts = counts.withColumn("_key", -F.col("score").cast("double"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile("_key", probs, 0.001))) if ranges > 1 else []
    cuts = cuts or [0.0]  # nothing to rank
    splits = [float("-inf")] + [c for c in cuts if c not in (float("-inf"), float("inf"))] + [float("inf")]
    b = Bucketizer(splits=splits, inputCol="_key", outputCol="_range", handleInvalid="keep")
    ranged = b.transform(counts)

    totals = ranged.groupBy("_range").agg(F.sum("pos").alias("_rp"), F.sum("neg").alias("_rn"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # At most `ranges` rows: the offsets table is small by construction.
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_rp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_rn").over(before), F.lit(0)).alias("_on"),
        F.sum("_rp").over(everything).alias("P"),
        F.sum("_rn").over(everything).alias("N"))

    within = Window.partitionBy("_range").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    out = (ranged.join(F.broadcast(offsets), "_range")
                 .withColumn("tp", F.col("_op") + F.sum("pos").over(within))
                 .withColumn("fp", F.col("_on") + F.sum("neg").over(within)))
    return out.drop("_key", "_range", "_op", "_on")


def roc_auc(labelled: DataFrame, score: str = "xgb_probability", label: str = "label") -> DataFrame:
    """Share of (fraud, legit) pairs ranked right, ties counting one half."""
    rt = descending_running_totals(score_counts(labelled, score, label))
    # Negatives strictly below a score: N - fp; ties add half.
    agg = rt.agg(F.sum(F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))).alias("_u"),
                 F.max("P").alias("P"), F.max("N").alias("N"))
    pn = F.coalesce(F.col("P"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    return agg.select(
        F.when((pn[0] > 0) & (pn[1] > 0), F.col("_u") / (pn[0] * pn[1])).alias("roc_auc"),
        pn[0].cast("long").alias("positives"), pn[1].cast("long").alias("negatives"))


def average_precision(labelled: DataFrame, score: str = "xgb_probability", label: str = "label") -> DataFrame:
    """Step-wise area under precision-recall: sum of (R_t - R_prev) * P_t."""
    rt = descending_running_totals(score_counts(labelled, score, label))
    agg = rt.agg(F.sum(F.col("pos") / F.col("P") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("ap"),
                 F.max("P").alias("P"))
    return agg.select(F.when(F.coalesce(F.col("P"), F.lit(0)) > 0, F.col("ap")).alias("average_precision"))


def roc_curve(labelled: DataFrame, score: str = "xgb_probability", label: str = "label") -> DataFrame:
    """All (threshold, fpr, tpr) points, plus the origin with a null threshold."""
    spark = labelled.sparkSession
    rt = descending_running_totals(score_counts(labelled, score, label))
    pts = rt.select(F.col("score").cast("double").alias("threshold"),
                    F.try_divide(F.col("fp"), F.col("N")).cast("double").alias("fpr"),
                    F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("tpr"))
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return pts.unionByName(origin)


def pr_curve(labelled: DataFrame, score: str = "xgb_probability", label: str = "label") -> DataFrame:
    """(threshold, precision, recall) at every distinct score."""
    rt = descending_running_totals(score_counts(labelled, score, label))
    return rt.select(F.col("score").cast("double").alias("threshold"),
                     (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                     F.try_divide(F.col("tp"), F.col("P")).cast("double").alias("recall"))


def confusion_counts(labelled: DataFrame, score: str = "xgb_probability", label: str = "label",
                     cut: float = 0.5) -> DataFrame:
    """One row tn, fp, fn, tp of the prediction score > cut."""
    pred = F.col(score) > cut
    y = F.col(label) == 1
    return labelled.agg(_count_if(~pred & ~y).alias("tn"), _count_if(pred & ~y).alias("fp"),
                        _count_if(~pred & y).alias("fn"), _count_if(pred & y).alias("tp"))


def _prf(tp, fp, fn):
    p = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    r = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
    return p.cast("double"), r.cast("double"), f.cast("double")


def classification_report(labelled: DataFrame, score: str = "xgb_probability", label: str = "label") -> DataFrame:
    """Legit, Fraud, accuracy, macro avg and weighted avg rows."""
    cm = confusion_counts(labelled, score, label)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p1, r1, f1 = _prf(tp, fp, fn)
    p0, r0, f0 = _prf(tn, fn, fp)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    wavg = lambda a, b: F.coalesce(F.try_divide(a * s0 + b * s1, n), F.lit(0.0)).cast("double")
    acc = F.coalesce(F.try_divide(tp + tn, n), F.lit(0.0)).cast("double")
    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row("Legit", p0, r0, f0, s0),
        row("Fraud", p1, r1, f1, s1),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f0, f1), n),
    )
    return cm.select(F.inline(rows))


def false_positive_rate(labelled: DataFrame, score: str = "xgb_probability", label: str = "label") -> DataFrame:
    cm = confusion_counts(labelled, score, label)
    return cm.select("fp", "tn", F.try_divide(F.col("fp"), F.col("tn") + F.col("fp")).cast("double")
                     .alias("false_positive_rate"))


def metrics_record(labelled: DataFrame, score: str = "xgb_probability", label: str = "label",
                   cut: float = 0.5) -> DataFrame:
    """roc_auc, pr_auc, fraud precision / recall / F1 (4 decimals, half-even) and the 2x2 matrix.

    Everything comes from one aggregate over the distinct-score table.
    """
    rt = descending_running_totals(score_counts(labelled, score, label))
    above = F.col("score") > cut
    row = rt.agg(
        F.sum(F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))).alias("_u"),
        F.sum(F.col("pos") / F.col("P") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("_ap"),
        F.coalesce(F.max("P"), F.lit(0)).alias("P"), F.coalesce(F.max("N"), F.lit(0)).alias("N"),
        F.coalesce(F.sum(F.when(above, F.col("pos"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(above, F.col("neg"))), F.lit(0)).alias("fp"))
    P, N, tp, fp = F.col("P"), F.col("N"), F.col("tp"), F.col("fp")
    fn, tn = P - tp, N - fp
    p, r, f = _prf(tp, fp, fn)
    return row.select(
        F.bround(F.when((P > 0) & (N > 0), F.col("_u") / (P * N)), 4).alias("roc_auc"),
        F.bround(F.when(P > 0, F.col("_ap")), 4).alias("pr_auc"),
        F.bround(p, 4).alias("fraud_precision"),
        F.bround(r, 4).alias("fraud_recall"),
        F.bround(f, 4).alias("fraud_f1"),
        F.array(F.array(tn.cast("long"), fp.cast("long")), F.array(fn.cast("long"), tp.cast("long")))
         .alias("confusion_matrix"))


def threshold_counts(scored: DataFrame, score: str = "risk_score", label: str = "is_fraud",
                     thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """tp, fp, fn, tn, precision, recall and F1 of ``score >= t`` for each threshold.

    Rows are first reduced to one per (score, class) with partial
    aggregation; each of those few rows then counts towards every threshold
    it reaches, and a group-by gives the true and false positives per
    threshold.
    """
    spark = scored.sparkSession
    y = F.col(label) == 1
    per = (scored.where(F.col(label).isNotNull())
                 .groupBy(F.col(score).alias("_s"), y.alias("_y"))
                 .agg(F.count(F.lit(1)).alias("_n"))).persist()
    positives, negatives = per.agg(*[F.coalesce(F.sum(F.when(c, F.col("_n"))), F.lit(0)) for c in (F.col("_y"), ~F.col("_y"))]).first()
    reached = F.filter(F.array(*[F.lit(t) for t in thresholds]), lambda t: t <= F.col("_s"))
    hits = (per.select(F.explode(reached).alias("threshold"), "_y", "_n")
               .groupBy("threshold")
               .agg(F.sum(F.when(F.col("_y"), F.col("_n"))).alias("tp"),
                    F.sum(F.when(~F.col("_y"), F.col("_n"))).alias("fp")))
    # The threshold list is a short literal: every threshold gets a row, zero hits included.
    grid = spark.createDataFrame([(int(t),) for t in thresholds], "threshold int")
    counts = grid.join(hits, "threshold", "left").select(
        "threshold", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("fp", F.lit(0)).alias("fp")) \
        .withColumns({"fn": F.lit(positives) - F.col("tp"), "tn": F.lit(negatives) - F.col("fp")})
    p, r, _ = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0)).cast("double")
    return counts.withColumns({"precision": p, "recall": r}).withColumn("f1", f1)


def threshold_sweep(scored: DataFrame, score: str = "risk_score", label: str = "is_fraud",
                    thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Precision, recall, F1 of ``score >= t`` for each threshold."""
    return threshold_counts(scored, score, label, thresholds).select("threshold", "precision", "recall", "f1")


def best_threshold(sweep: DataFrame) -> DataFrame:
    """The sweep row with the highest F1, lowest threshold on ties."""
    return sweep.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def mark_best(sweep: DataFrame) -> DataFrame:
    """The sweep with is_best = 1 on the best-F1 row (lowest threshold on ties)."""
    # The sweep has one row per threshold: a small, bounded table.
    w = Window.orderBy(F.col("f1").desc(), F.col("threshold").asc())
    return sweep.withColumn("is_best", (F.row_number().over(w) == 1).cast("int"))


def score_histogram(labelled: DataFrame, score: str = "anomaly_score", label: str = "label",
                    bins: int = 80) -> DataFrame:
    """Per class, counts and densities of the score in ``bins`` equal bins over [min, max]."""
    lo, hi = labelled.agg(F.min(score), F.max(score)).first()
    if lo is None:
        return labelled.sparkSession.createDataFrame(
            [], "is_fraud int, bin int, bin_start double, n bigint, density double")
    w = (hi - lo) / bins
    x = F.col(score)
    b = (F.lit(0) if w == 0 else F.least(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))).cast("int")
    per = labelled.groupBy(F.col(label).cast("int").alias("is_fraud"), b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    cls = Window.partitionBy("is_fraud")
    # One row per (class, bin): at most 2 * bins rows.
    return per.select(
        "is_fraud", "bin", (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_start"), "n",
        (F.col("n") / (F.sum("n").over(cls) * F.lit(w)) if w > 0 else F.lit(None).cast("double"))
        .alias("density"))
