"""Values of the model and report jobs, recomputed plainly from the tables they rest on."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskloom.plans import decisions, models
from riskloom.plans.materialize import feature_table


def _auc(score, label):
    ranks = pd.Series(score).rank()
    frauds = (label == 1).sum()
    return (ranks[np.asarray(label) == 1].sum() - frauds * (frauds + 1) / 2) / (frauds * (len(label) - frauds))


@pytest.fixture(scope="module")
def split(spark, sf0001):
    return models.split_table(spark, sf0001).toPandas()


def test_classification_report(spark, sf0001):
    rows = decisions.labelled_decisions(spark, sf0001).toPandas()
    got = decisions.classification_report(spark, sf0001).toPandas().set_index("label")
    guess, means = rows["xgb_probability"] > 0.5, []
    for name, value in (("Legit", 0), ("Fraud", 1)):
        own, said = rows["label"] == value, guess == bool(value)
        precision, recall = (own & said).sum() / said.sum(), (own & said).sum() / own.sum()
        means.append((precision, recall, 2 * precision * recall / (precision + recall), own.sum()))
        assert got.loc[name].tolist() == pytest.approx(list(means[-1]))
    means = np.array(means)
    assert got.loc["accuracy", "f1"] == pytest.approx((guess == (rows["label"] == 1)).mean())
    assert got.loc["macro avg"].tolist()[:3] == pytest.approx(means[:, :3].mean(axis=0).tolist())
    assert got.loc["weighted avg"].tolist()[:3] == pytest.approx(np.average(means[:, :3], axis=0, weights=means[:, 3]).tolist())


def test_class_weight_and_calibration_sample(spark, sf0001, split):
    train = split[split["split"] == "train"]["is_fraud"]
    assert tuple(models.class_weight(spark, sf0001).first()) == ((train == 0).sum(), (train == 1).sum(), pytest.approx((train == 0).sum() / (train == 1).sum()))
    earliest = split[split["split"] == "test"].sort_values(["transaction_time", "transaction_id"])["transaction_id"][:500]
    assert {r.transaction_id for r in models.calibration_sample(spark, sf0001).collect()} == set(earliest)


def test_booster_training_and_cross_validation(spark, sf0001):
    scored = models.fraud_classifier(spark, sf0001).toPandas()
    got = models.booster_training(spark, sf0001).first()
    table = pd.crosstab(scored["is_fraud"] == 1, scored["probability"] > 0.5).reindex(index=[False, True], columns=[False, True], fill_value=0)
    assert got.confusion_matrix == table.to_numpy().tolist() and got.roc_auc == round(_auc(scored["probability"], scored["is_fraud"]), 4)
    boosters, folds = models._boosters(spark, sf0001)
    areas = []
    for fold, booster in enumerate(boosters[:-1]):
        rows = folds.where(F.col("fold") == fold).select("is_fraud", booster.probability("features").alias("p")).toPandas()
        areas.append(_auc(rows["p"], rows["is_fraud"]))
    cv = {r.metric: r for r in models.cv_scores(spark, sf0001).collect()}["roc_auc"]
    assert (cv["mean"], cv["std"], cv["folds"]) == (pytest.approx(np.mean(areas)), pytest.approx(np.std(areas)), 5)


def test_segments_outliers_and_their_summary(spark, sf0001):
    table = models.customer_segmentation(spark, sf0001).toPandas()
    std = models.standardize(spark, sf0001).toPandas().set_index("customer_id")
    assert sorted(table["customer_id"]) == sorted(std.index)
    x = std.loc[table["customer_id"], list(models.profiles.PROFILE_MEASURES)].to_numpy()
    centres = np.stack([x[table["segment"] == s].mean(axis=0) for s in range(5)])
    distance = np.sqrt(((x[:, None] - centres[None]) ** 2).sum(axis=2))
    assert (distance.argmin(axis=1) == table["segment"]).all()
    near = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    dense = (near <= 0.8).sum(axis=1) >= 10
    outlier = ~((near <= 0.8) & dense[None, :]).any(axis=1)
    assert (table["is_outlier_customer"] == outlier).all()
    summary = models.dbscan_summary(spark, sf0001).first()
    assert (summary.clusters, summary.outliers, summary.customers) == (table["dbscan_cluster"][~outlier].nunique(), outlier.sum(), len(table))
    got = models.segment_summary(spark, sf0001).toPandas().set_index("segment_label")
    want = table.groupby("segment_label").agg(customers=("segment", "size"), avg_spend=("total_spend_30d", "mean"),
                                              avg_frequency=("txn_frequency_30d", "mean"), outlier_rate=("is_outlier_customer", "mean"))
    assert np.allclose(got.loc[want.index].astype(float), want, atol=0.0051)
    sampled = models.sampled_silhouette(spark, sf0001).first()
    assert (sampled.silhouette, sampled.sample_rows) == (pytest.approx(models.silhouette(spark, sf0001).first().silhouette), len(table))


def test_training_run_writes_what_it_lists(spark, sf0001):
    artefacts = {r.artefact: r for r in models.training_run(spark, sf0001).collect()}
    assert {"features", "split", "metrics", "forest_trees", "anomaly_scores", "segments", "calibration"} <= set(artefacts)
    assert all(spark.read.parquet(r.path).count() == r.rows for r in artefacts.values())
    best = spark.read.parquet(artefacts["calibration"].path).toPandas()
    assert best["is_best"].sum() == 1 and best.loc[best["is_best"] == 1, "f1"].iloc[0] == best["f1"].max()
    assert (best["tp"] + best["fn"]).nunique() == 1 and (best[["tp", "fp", "fn", "tn"]].sum(axis=1) == artefacts["anomaly_scores"].rows).all()


def test_segment_changes_use_the_earlier_centres(spark, sf0001):
    got = models.segment_changes(spark, sf0001).toPandas().set_index("customer_id")
    features = feature_table(spark, sf0001).toPandas()
    day = features["transaction_time"].dt.floor("D")
    age = (day.max() - day).dt.days
    periods = [features[age.between(*ages)] for ages in ((30, 59), (0, 29))]
    assert set(got.index) == set(periods[0]["customer_id"].dropna()) | set(periods[1]["customer_id"].dropna())
    assert set(got.index[got["segment"].isna()]) == set(got.index) - set(periods[1]["customer_id"])
    moved = got["segment"].notna() & got["previous_segment"].notna() & (got["segment"] != got["previous_segment"])
    assert (got["changed"] == moved).all()
    old, new = (models.profiles.customer_profiles(spark.createDataFrame(p.drop(columns="ingested_at", errors="ignore"))).toPandas()
                .set_index("customer_id") for p in periods)
    scale = lambda table: ((table - old.mean()) / old.std(ddof=0).replace(0, np.inf)).loc[:, list(models.profiles.PROFILE_MEASURES)]
    centres = scale(old).groupby(got["previous_segment"]).mean()
    nearest = scale(new).apply(lambda row: ((centres - row) ** 2).sum(axis=1).idxmin(), axis=1)
    assert (nearest == got["segment"].dropna().loc[nearest.index]).all()
