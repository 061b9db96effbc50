"""Walk-forward estimate of a classifier's quality: train on the past, test on the period that follows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.models.booster import fit_boosters, predict
from riskloom.operators import evaluation

SPANS = 6


def with_spans(rows: DataFrame, spans: int = SPANS) -> DataFrame:
    """Add ``span``, 0 to spans - 1: equal parts of the time from the first to the last transaction.

    A row on a border belongs to the later span, the very last to the last one.
    """
    us = F.unix_micros("transaction_time")
    first, last = rows.agg(F.min(us), F.max(us)).first()
    if first is None or first == last:
        return rows.withColumn("span", F.lit(spans - 1))
    return rows.withColumn("span", F.least(F.call_function("div", (us - first) * spans, F.lit(last - first)), F.lit(spans - 1)).cast("int"))


def walk_forward(rows: DataFrame, spans: int = SPANS, settings: dict | None = None) -> DataFrame:
    """Quality on each span but the first, under a classifier fitted on all spans before it.

    ``rows`` has transaction_id, transaction_time, is_fraud and features that
    never look ahead of their own row. All classifiers are fitted side by
    side. A measure is null when the training or the test rows lack a class.
    """
    dated = with_spans(rows, spans)
    counts = {r.span: r for r in dated.groupBy("span").agg(F.count("*").alias("n"), F.sum("is_fraud").alias("frauds")).collect()}
    folds = range(1, spans)
    models = fit_boosters([dated.where(F.col("span") < fold) for fold in folds], settings=settings)

    def total(which, name: str) -> int:
        return sum(counts[s][name] for s in which if s in counts)

    result = []
    for fold, model in zip(folds, models):
        train_rows, train_frauds, test_rows, test_frauds = (total(which, name) for which in (range(fold), [fold]) for name in ("n", "frauds"))
        auc = precision = None
        if 0 < train_frauds < train_rows and 0 < test_frauds < test_rows:
            scored = predict(model, dated.where(F.col("span") == fold)).withColumnRenamed("is_fraud", "label").cache()
            auc = evaluation.roc_auc(scored, "probability", "label").first()["roc_auc"]
            precision = evaluation.average_precision(scored, "probability", "label").first()["average_precision"]
            scored.unpersist()
        result.append((fold, train_rows, test_rows, test_frauds, auc, precision))
    return rows.sparkSession.createDataFrame(
        result, "fold int, train_rows long, test_rows long, test_frauds long, roc_auc double, average_precision double")
