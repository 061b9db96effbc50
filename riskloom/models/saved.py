"""Fitted models kept under stable paths, for jobs and sessions that only score.

Each training run adds a version folder and, once the model is complete,
writes its manifest. Readers take the newest version that has one, so a run
that is still writing, or that crashed, is never loaded. Versions are never
changed: a reader keeps the models it has loaded when new ones are trained.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions import finite_or_zero
from riskloom.models import iforest
from riskloom.models.booster import Booster, load_booster
from riskloom.operators.rules import base_score, capped, rule_points_column, score_rows
from riskloom.schemas import FEATURE_COLUMNS


def _versions(spark: SparkSession, folder: str) -> list[str]:
    """Version folders with a complete manifest, oldest first."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/version=*/manifest/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(mark.getPath().getParent().getParent().toString() for mark in found or [])


def save_version(spark: SparkSession, folder: str, write: Callable[[str], None]) -> str:
    """Add a version: ``write`` puts the model at the path it is given. Returns the version's folder."""
    known = _versions(spark, folder)
    number = int(known[-1].rsplit("=", 1)[1].split("-")[0]) + 1 if known else 1
    version = f"{folder}/version={number:06d}-{uuid.uuid4().hex[:8]}"
    write(f"{version}/model")
    manifest = json.dumps({"version": number, "features": FEATURE_COLUMNS})
    spark.createDataFrame([(manifest,)], "value string").coalesce(1).write.text(f"{version}/manifest")
    return version


def latest_model(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete model, or None. Fails if it was fitted on other features."""
    known = _versions(spark, folder)
    if not known:
        return None
    manifest = json.loads(spark.read.text(f"{known[-1]}/manifest").first()[0])
    if tuple(manifest["features"]) != FEATURE_COLUMNS:
        raise ValueError(f"the model at {known[-1]} was fitted on other features")
    return f"{known[-1]}/model"


@dataclass(frozen=True)
class ScoringModels:
    """The fraud classifier and the isolation forest, as loaded from their saved form."""

    booster: Booster
    forest: dict

    @classmethod
    def load(cls, spark: SparkSession, classifier: str, forest: str) -> ScoringModels:
        return cls(load_booster(spark, classifier), iforest.load_forest(spark, forest))

    def _modelled(self, rows: DataFrame) -> tuple[DataFrame, Column, Column]:
        """Rows with working columns, the fraud probability and the anomaly score."""
        features = rows.withColumn("_x", F.array(*[finite_or_zero(c).cast("double") for c in FEATURE_COLUMNS]))
        modelled = features.withColumns({"_p": self.booster.probability("_x"), "_path": iforest.mean_path(self.forest, "_x")})
        return modelled, F.col("_p"), iforest.clipped(iforest.raw_score(self.forest, F.col("_path")))

    def score(self, rows: DataFrame) -> DataFrame:
        """Append the decision fields to rows that have the 22 features as columns.

        The score uses the unrounded probability and anomaly score; both are
        reported with 4 decimals. A row's result depends on that row alone.
        """
        scored = score_rows(*self._modelled(rows))
        return scored.withColumns({c: F.bround(c, 4) for c in ("xgb_probability", "anomaly_score")}).drop("_x", "_p", "_path")

    def exact_score(self, rows: DataFrame, name: str) -> DataFrame:
        """Append the risk score before rounding and before the limit of 100."""
        modelled, p, a = self._modelled(rows)
        return modelled.withColumn(name, base_score(p, a) + capped(rule_points_column())).drop("_x", "_p", "_path")


def decision_reasons(models: ScoringModels, decided: DataFrame, typical: DataFrame) -> DataFrame:
    """Which features raised each decision's score, and by how many points.

    A feature's points are what the score loses when that feature alone takes
    its usual value, in models and rules alike. ``decided`` has
    transaction_id and the 22 features, ``typical`` a ``feature`` and its
    ``typical_value`` per row.
    """
    swap = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in FEATURE_COLUMNS]))
    # Dealt out anew, since a small table of decisions is much work; a decision's cases stay together for their ranks.
    decided = decided.repartition("transaction_id")
    # One row per feature: small.
    cases = models.exact_score(decided, "_own").select("*", swap.alias("_swap")).select("*", "_swap.*").join(F.broadcast(typical), "feature") \
        .where("value <> typical_value")
    usual = cases.select("transaction_id", "feature", "value", "typical_value", "_own", *[
        F.when(F.col("feature") == c, F.col("typical_value")).otherwise(F.col(c)).alias(c) for c in FEATURE_COLUMNS])
    points = F.bround(F.col("_own") - F.col("_usual"), 4)
    order = Window.partitionBy("transaction_id").orderBy(F.desc("added_points"), "feature")
    # Kept rows rank first. Filtered before ranking, the models would run once for the filter and again for the points.
    return models.exact_score(usual, "_usual").withColumn("added_points", points) \
        .select("transaction_id", F.row_number().over(order).alias("rank"), "feature", "value", "typical_value", "added_points") \
        .where("added_points > 0")
