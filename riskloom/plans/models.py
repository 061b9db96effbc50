"""Jobs that fit, apply and evaluate the models.

Fitted artefacts (booster, forest, k-means, scalers, metrics) are written
under the shared folder; within one session a fitted model is reused by
every job that needs it. The classifier and the forest are also kept under a
stable path per data folder, from which scoring jobs of any session load them.
"""

from __future__ import annotations

import json
import math
import threading
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import booster, iforest, profiles, segments, split
from riskloom.models.backtest import walk_forward
from riskloom.models.dbscan import dbscan
from riskloom.models.saved import ScoringModels, latest_model, save_version
from riskloom.models.smote import smote
from riskloom.operators import evaluation
from riskloom.operators.drift import quantile_edges
from riskloom.plans.materialize import decisions_table, feature_table, source_stamp, write_and_read
from riskloom.plans.transactions import feature_vectors
from riskloom.schemas import FEATURE_COLUMNS
from riskloom.session import scratch_path, shared_dir, table_path

_LOCK = threading.Lock()
_KEY_LOCKS: dict = {}
_FITTED: dict = {}


def _memo(spark: SparkSession, base: str, name: str, build):
    """Build an artefact once per session and state of the data folder.

    Each artefact has its own lock, so different artefacts (say, the final
    booster and the cross-validation) can be built at the same time.
    """
    stamps = tuple(source_stamp(spark, table_path(base, table)) for table in ("card_txns", "risk_requests", "risk_decisions"))
    key = (spark.sparkContext.applicationId, base, name, stamps)
    with _LOCK:
        lock = _KEY_LOCKS.setdefault(key, threading.RLock())
    with lock:
        if key not in _FITTED:
            _FITTED[key] = build()
        return _FITTED[key]


def model_folder(spark: SparkSession, base: str, kind: str) -> str:
    """Where the versions of a model trained on the data folder ``base`` are kept."""
    return f"{shared_dir(spark)}/riskloom/models/{sha256(base.rstrip('/').encode()).hexdigest()[:16]}/{kind}"


def saved_models(spark: SparkSession, base: str) -> ScoringModels:
    """The newest saved classifier and forest; each is trained first only if none is saved."""
    paths = []
    for kind, fit in (("classifier", fitted_booster), ("forest", fitted_forest)):
        folder = model_folder(spark, base, kind)
        if latest_model(spark, folder) is None:
            fit(spark, base)
        paths.append(latest_model(spark, folder))
    return ScoringModels.load(spark, *paths)


def split_table(spark: SparkSession, base: str) -> DataFrame:
    """Labelled feature vectors with their 'train' / 'test' split, written once."""
    def build():
        vec = feature_vectors(feature_table(spark, base), "transaction_time")
        return write_and_read(split.stratified_split(vec), scratch_path(spark, "split"))
    return _memo(spark, base, "split", build)


def _part(spark, base, name) -> DataFrame:
    return split_table(spark, base).where(F.col("split") == name).drop("split")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return split_table(spark, base).select("transaction_id", "is_fraud", "split")


def fold_assignment(spark: SparkSession, base: str) -> DataFrame:
    return split.assign_folds(_part(spark, base, "train")).select("transaction_id", "is_fraud", "fold")


def class_weight(spark: SparkSession, base: str) -> DataFrame:
    return split.class_weight(_part(spark, base, "train"))


def calibration_sample(spark: SparkSession, base: str) -> DataFrame:
    return split.calibration_sample(split_table(spark, base))


def smote_oversample(spark: SparkSession, base: str) -> DataFrame:
    return smote(_part(spark, base, "train"))


# ---- booster -----------------------------------------------------------------

FOLDS = 5


def _saved_booster(spark: SparkSession, base: str, fit) -> booster.Booster:
    def build():
        model = fit()
        save_version(spark, model_folder(spark, base, "classifier"), lambda path: model.save(spark, path))
        return model
    return _memo(spark, base, "booster", build)


def fitted_booster(spark: SparkSession, base: str) -> booster.Booster:
    """The model of all training rows, fitted alone: scoring needs no other."""
    return _saved_booster(spark, base, lambda: booster.fit_booster(_part(spark, base, "train")))


def _boosters(spark: SparkSession, base: str) -> tuple[list, DataFrame]:
    """The models of the cross-validation and, last, the one of all training rows, with the folds.
    All are fitted in one job."""
    def build():
        folds = write_and_read(split.assign_folds(_part(spark, base, "train"), FOLDS), scratch_path(spark, "folds"))
        *models, final = booster.fit_boosters([folds.where(F.col("fold") != f) for f in range(FOLDS)] + [folds])
        return [*models, _saved_booster(spark, base, lambda: final)], folds
    return _memo(spark, base, "boosters", build)


def fraud_classifier(spark: SparkSession, base: str) -> DataFrame:
    return booster.predict(fitted_booster(spark, base), _part(spark, base, "test"))


def booster_training(spark: SparkSession, base: str) -> DataFrame:
    """Held-out metrics record of the booster, written as JSON beside the scores of
    the 5-fold cross-validation and the importance table."""
    write_and_read(cv_scores(spark, base), scratch_path(spark, "cv_scores"))
    write_and_read(feature_importance(spark, base), scratch_path(spark, "feature_importance"))
    scored = fraud_classifier(spark, base).withColumnRenamed("is_fraud", "label")
    metrics = evaluation.metrics_record(scored, "probability", "label")
    metrics.coalesce(1).write.mode("overwrite").json(scratch_path(spark, "metrics"))
    return metrics


def feature_importance(spark: SparkSession, base: str) -> DataFrame:
    rows = booster.feature_importance(fitted_booster(spark, base))
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def _cv_results(spark: SparkSession, base: str) -> list[tuple]:
    def run():
        models, folds = _boosters(spark, base)
        return booster.fold_quality(models[:-1], folds)
    return _memo(spark, base, "cv", run)


def cv_scores(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population spread of ROC-AUC and average precision over 5 folds."""
    res = _cv_results(spark, base)
    out = []
    for i, name in enumerate(("roc_auc", "average_precision")):
        vals = [r[i] for r in res if r[i] is not None]
        mean = sum(vals) / len(vals) if vals else None
        std = math.sqrt(sum((v - mean) ** 2 for v in vals) / len(vals)) if vals else None
        out.append((name, mean, std, len(res)))
    return spark.createDataFrame(out, "metric string, mean double, std double, folds int")


def typical_values(spark: SparkSession, base: str) -> DataFrame:
    """Per feature, the median of the legitimate training rows."""
    legitimate = _part(spark, base, "train").where("is_fraud = 0")
    values = legitimate.select(F.posexplode("features").alias("i", "value")) \
        .select(F.element_at(F.array(*map(F.lit, FEATURE_COLUMNS)), F.col("i") + 1).alias("feature"), "value")
    medians = quantile_edges(values, lambda table: write_and_read(table, scratch_path(spark, "typical")), bins=2)
    return medians.select("feature", F.col("edges")[0].alias("typical_value"))


def walk_forward_backtest(spark: SparkSession, base: str) -> DataFrame:
    """How the classifier would have done in use: trained on the past, tested on each following sixth of the time."""
    from riskloom.plans.transactions import point_in_time_features
    rows = _memo(spark, base, "past_vectors", lambda: write_and_read(
        feature_vectors(point_in_time_features(spark, base), "transaction_time").where(F.col("is_fraud").isNotNull()),
        scratch_path(spark, "past_vectors")))
    return walk_forward(rows)


# ---- isolation forest -------------------------------------------------------

def fitted_forest(spark: SparkSession, base: str) -> dict:
    def build():
        model = iforest.fit_forest(_part(spark, base, "train"))
        train_scores = iforest.score_forest(model, _part(spark, base, "train"))
        s = -F.col("raw_score")
        lo, hi = train_scores.agg(F.min(s), F.max(s)).first()
        save_version(spark, model_folder(spark, base, "forest"), lambda path: iforest.save_forest(model, path, [lo, hi]))
        model["train_range"] = [lo, hi]
        return model
    return _memo(spark, base, "forest", build)


def iforest_fit(spark: SparkSession, base: str) -> DataFrame:
    return iforest.tree_summary(fitted_forest(spark, base))


def _test_scores(spark, base) -> DataFrame:
    return _memo(spark, base, "forest_test_scores", lambda: write_and_read(
        iforest.score_forest(fitted_forest(spark, base), _part(spark, base, "test")),
        scratch_path(spark, "forest_scores")))


def iforest_score(spark: SparkSession, base: str) -> DataFrame:
    return _test_scores(spark, base)


def anomaly_clip(spark: SparkSession, base: str) -> DataFrame:
    return iforest.clip_scores(_test_scores(spark, base)).select("transaction_id", "raw_score", "anomaly_a")


def anomaly_minmax(spark: SparkSession, base: str) -> DataFrame:
    return iforest.minmax_scores(_test_scores(spark, base)).select(
        "transaction_id", "raw_score", "anomaly_b", "is_anomaly", "anomaly_pct")


def anomaly_model_training(spark: SparkSession, base: str) -> DataFrame:
    out = iforest.minmax_scores(_test_scores(spark, base))
    return out.select("transaction_id", F.col("anomaly_b").alias("anomaly_score"), "is_anomaly")


def forest_evaluation(spark: SparkSession, base: str) -> DataFrame:
    """How well the forest, trained without labels, separates fraud from legitimate held-out transactions.

    The score distribution per class is written as a table of 80 bins.
    """
    labels = _part(spark, base, "test").select("transaction_id", F.col("is_fraud").alias("label"))
    scored = anomaly_model_training(spark, base).join(labels, "transaction_id").cache()
    write_and_read(evaluation.score_histogram(scored), scratch_path(spark, "forest_histogram"))
    size = scored.agg(F.count("*").alias("test_rows"), F.count(F.when(F.col("label") == 1, 1)).alias("test_frauds"))
    # Both sides are one row.
    return evaluation.metrics_record(scored, "anomaly_score").select("roc_auc", "pr_auc").join(F.broadcast(size))


# ---- segmentation --------------------------------------------------------------

def customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    return profiles.customer_profiles(feature_table(spark, base))


def approx_customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    return profiles.approx_customer_profiles(feature_table(spark, base))


def _profiles(spark, base) -> DataFrame:
    return _memo(spark, base, "profiles", lambda: write_and_read(
        customer_profiles(spark, base), scratch_path(spark, "profiles")))


def _profile_scaler(spark, base) -> dict:
    return _memo(spark, base, "profile_scaler", lambda: profiles.measure_moments(_profiles(spark, base)))


def standardize(spark: SparkSession, base: str) -> DataFrame:
    return _memo(spark, base, "standardized", lambda: write_and_read(
        profiles.standardize(_profiles(spark, base), _profile_scaler(spark, base)),
        scratch_path(spark, "standardized")))


def _save_scaler(spark, moments: dict, path: str) -> None:
    """Profile scaler (mean and population spread per measure) as one JSON record."""
    spark.createDataFrame([(json.dumps(moments),)], "scaler string").coalesce(1).write.mode("overwrite").text(path)


def _load_scaler(spark, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def _kmeans_model(spark, base):
    def build():
        model = segments.fit_kmeans(standardize(spark, base))
        path = scratch_path(spark, "kmeans")
        model.write().overwrite().save(f"{path}/model")
        _save_scaler(spark, _profile_scaler(spark, base), f"{path}/scaler")
        return model
    return _memo(spark, base, "kmeans", build)


def kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    return segments.kmeans_segments(standardize(spark, base), model=_kmeans_model(spark, base))


def _labelled_profiles(spark, base) -> DataFrame:
    return standardize(spark, base).join(kmeans_segments(spark, base).select("customer_id", "segment"),
                                         "customer_id")


def silhouette(spark: SparkSession, base: str) -> DataFrame:
    return segments.silhouette(_labelled_profiles(spark, base))


def sampled_silhouette(spark: SparkSession, base: str) -> DataFrame:
    return segments.sampled_silhouette(_labelled_profiles(spark, base))


def kmeans_k_sweep(spark: SparkSession, base: str) -> DataFrame:
    return segments.k_sweep(standardize(spark, base))


def auto_k_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Every card's segment under the number of segments with the best silhouette; the model and its scaler are saved."""
    sweep = _memo(spark, base, "k_sweep", lambda: write_and_read(kmeans_k_sweep(spark, base), scratch_path(spark, "k_sweep")))
    best = sweep.where("is_best = 1").first()
    k = best["k"] if best else 2
    model, path = segments.fit_kmeans(standardize(spark, base), k), scratch_path(spark, "kmeans_auto")
    model.write().save(f"{path}/model")
    _save_scaler(spark, _profile_scaler(spark, base), f"{path}/scaler")
    return segments.kmeans_segments(standardize(spark, base), model=model) \
        .select("customer_id", F.lit(k).alias("k"), "segment", "segment_label")


def segment_changes(spark: SparkSession, base: str) -> DataFrame:
    """Cards that moved to another segment in the last 30 days, by the segmentation of the 30 days before.

    That segmentation is saved with its scaler and loaded for the newer period, never fitted again.
    """
    features = feature_table(spark, base).withColumn("day", F.floor(F.unix_seconds("transaction_time") / 86400))
    last = features.agg(F.max("day")).first()[0] or 0
    before, now = (write_and_read(profiles.customer_profiles(features.where(F.col("day").between(first, first + 29))), scratch_path(spark, "period"))
                   for first in (last - 59, last - 29))
    moments, path = profiles.measure_moments(before), scratch_path(spark, "kmeans_period")
    placed = profiles.standardize(before, moments)
    if before.isEmpty():
        return segments.changes(*[placed.select("customer_id", F.lit(0).alias("segment"))] * 2)
    segments.fit_kmeans(placed).write().save(f"{path}/model")
    _save_scaler(spark, moments, f"{path}/scaler")
    saved, scaler = segments.KMeansModel.load(f"{path}/model"), _load_scaler(spark, f"{path}/scaler")
    return segments.changes(*[segments.kmeans_segments(profiles.standardize(period, scaler), model=saved) for period in (before, now)])


def pca_2d(spark: SparkSession, base: str) -> DataFrame:
    return segments.pca_2d(standardize(spark, base))


def dbscan_outliers(spark: SparkSession, base: str) -> DataFrame:
    return _memo(spark, base, "dbscan", lambda: write_and_read(dbscan(standardize(spark, base)), scratch_path(spark, "dbscan")))


def dbscan_summary(spark: SparkSession, base: str) -> DataFrame:
    d = dbscan_outliers(spark, base)
    return d.agg(F.count_distinct(F.when(F.col("dbscan_cluster") >= 0, F.col("dbscan_cluster"))).alias("clusters"),
                 F.count(F.when(F.col("is_outlier_customer") == 1, 1)).alias("outliers"),
                 F.count(F.lit(1)).alias("customers"))


def customer_segmentation(spark: SparkSession, base: str) -> DataFrame:
    """Profiles with segment, segment_label, dbscan_cluster and outlier flag; writes the
    segment table (CSV with header) next to the models."""
    seg = kmeans_segments(spark, base).select("customer_id", "segment", "segment_label")
    db = dbscan_outliers(spark, base).select("customer_id", "dbscan_cluster", "is_outlier_customer")
    out = write_and_read(_profiles(spark, base).join(seg, "customer_id").join(db, "customer_id"),
                         scratch_path(spark, "segments"))
    out.write.mode("overwrite").option("header", True).csv(scratch_path(spark, "segments_csv"))
    summarize_segments(out).write.mode("overwrite").option("header", True).csv(
        scratch_path(spark, "segment_summary_csv"))
    return out


def summarize_segments(seg: DataFrame) -> DataFrame:
    """Customers, mean spend, mean frequency and outlier rate per segment label."""
    return (seg.groupBy("segment_label")
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.bround(F.avg("total_spend_30d"), 2).alias("avg_spend"),
                    F.bround(F.avg("txn_frequency_30d"), 2).alias("avg_frequency"),
                    F.bround(F.avg("is_outlier_customer"), 2).alias("outlier_rate")))


def segment_summary(spark: SparkSession, base: str) -> DataFrame:
    return summarize_segments(customer_segmentation(spark, base))


# ---- scoring with the trained models and the whole training run ---------------

def batch_scoring(spark: SparkSession, base: str) -> DataFrame:
    """Every current transaction scored with the saved booster, the forest
    (clipped anomaly scale) and the business rules into the decision fields."""
    scored = saved_models(spark, base).score(feature_table(spark, base))
    stamp = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return scored.select("transaction_id", "risk_score", "decision", "xgb_probability", "anomaly_score",
                         "rule_flags", stamp.alias("timestamp"))


def _held_out_scores(spark: SparkSession, base: str) -> DataFrame:
    """Risk scores and decisions of the trained models on the held-out transactions."""
    held_out = _part(spark, base, "test").select("transaction_id")
    return _memo(spark, base, "held_out_scores", lambda: write_and_read(
        saved_models(spark, base).score(feature_table(spark, base).join(held_out, "transaction_id"))
        .select("transaction_id", "is_fraud", "amount", "risk_score", "decision"), scratch_path(spark, "held_out_scores")))


def trained_score_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Alert thresholds on the trained models' scores of held-out transactions; the one with the best F1 is marked."""
    counts = evaluation.threshold_counts(_held_out_scores(spark, base))
    return write_and_read(evaluation.mark_best(counts), scratch_path(spark, "trained_calibration"))


def model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Decisions of the newly trained models against the logged engine's, on held-out transactions that both decided."""
    logged = decisions_table(spark, base).select("transaction_id", F.col("decision").alias("logged_decision"))
    amount, fraud = F.col("amount").try_cast("decimal(28,6)"), F.col("is_fraud") == 1
    return _held_out_scores(spark, base).join(logged, "transaction_id").groupBy("logged_decision", F.col("decision").alias("new_decision")).agg(
        F.count("*").alias("txn_count"), F.count(F.when(fraud, 1)).alias("fraud_count"), F.sum(amount).cast("double").alias("amount"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0)).cast("double").alias("fraud_amount"))


def training_run(spark: SparkSession, base: str) -> DataFrame:
    """Features, split, booster (model, metrics JSON, importances), forest,
    segmentation and calibration of the trained score, each written under the shared folder.
    Returns one row per artefact with its row count."""
    out = []

    def keep(name, df):
        path = scratch_path(spark, name)
        written = write_and_read(df, path)
        out.append((name, path, written.count()))

    keep("features", feature_table(spark, base))
    keep("split", stratified_split(spark, base))
    keep("metrics", booster_training(spark, base))
    keep("feature_importance", feature_importance(spark, base))
    keep("forest_trees", iforest_fit(spark, base))
    keep("anomaly_scores", anomaly_model_training(spark, base))
    keep("segments", customer_segmentation(spark, base))
    keep("segment_summary", segment_summary(spark, base))
    keep("calibration", trained_score_calibration(spark, base))
    return spark.createDataFrame(out, "artefact string, path string, rows bigint")


def segment_fraud_rates(spark: SparkSession, base: str) -> DataFrame:
    """Per customer segment: cards, decisions, review and block shares, mean risk
    score and confirmed fraud among decided transactions."""
    from riskloom.plans.materialize import clean_table
    seg = kmeans_segments(spark, base).select("customer_id", "segment_label")
    txns = clean_table(spark, base).select("transaction_id", "customer_id", "is_fraud")
    dec = decisions_table(spark, base).select("transaction_id", "decision", "risk_score")
    rows = dec.join(txns, "transaction_id").join(seg, "customer_id")
    n = F.count(F.lit(1))
    return (rows.groupBy("segment_label")
                .agg(F.count_distinct("customer_id").alias("cards"), n.alias("decisions"),
                     (F.count(F.when(F.col("decision") == "REVIEW", 1)) * 100.0 / n).alias("review_pct"),
                     (F.count(F.when(F.col("decision") == "BLOCK", 1)) * 100.0 / n).alias("block_pct"),
                     F.avg("risk_score").alias("avg_risk_score"),
                     F.count(F.when(F.col("is_fraud") == 1, 1)).alias("fraud_count")))
