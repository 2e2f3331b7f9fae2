"""A depth-limited decision tree that imitates the sailing rule.

The label is computed from the features, so the tree's accuracy measures how
well it imitates the rule, not how safe the sea is.  Training runs on MLlib
over the train split only; scoring covers every hour.  MLlib bins continuous
features, so its splits sit near, not exactly on, the rule's limits.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.rules import DEFAULT_RULE, FEATURES, SuitabilityRule


@dataclass(frozen=True)
class TreeSettings:
    max_depth: int = 4
    seed: int = 42
    test_share: float = 0.25
    max_bins: int = 128


DEFAULT_TREE = TreeSettings()


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("_features", array_to_vector("features")).withColumn(
        "_label", F.col("rule_suitable").cast("double")
    )


def fit_tree(train: DataFrame, settings: TreeSettings = DEFAULT_TREE) -> PipelineModel:
    """Fit the tree on rows with ``features`` and ``rule_suitable``."""
    tree = DecisionTreeClassifier(
        featuresCol="_features", labelCol="_label", maxDepth=settings.max_depth, seed=settings.seed,
        maxBins=settings.max_bins, impurity="gini",
    )
    data = _vectors(train).select("_features", "_label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[tree]).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel, hours: DataFrame) -> DataFrame:
    """Add ``suitability_prob`` (class-1 probability, 4 places half-even) and
    ``predicted_suitable`` (1 above 0.5).

    A tree trained on class 0 alone has a one-element probability vector;
    its class-1 probability is 0.0.
    """
    scored = model.transform(_vectors(hours))
    probs = vector_to_array("probability")
    p1 = F.when(F.size(probs) > 1, F.element_at(probs, 2)).otherwise(F.lit(0.0))
    return (
        scored.withColumn("suitability_prob", F.bround(p1, 4))
        .withColumn("predicted_suitable", F.when(p1 > 0.5, F.lit(1)).otherwise(F.lit(0)))
        .drop("_features", "_label", "rawPrediction", "probability", "prediction")
    )


def confusion(scored_test: DataFrame) -> DataFrame:
    """Counts of (actual, predicted) over test hours, all four cells present."""
    spark = scored_test.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = scored_test.groupBy(
        F.col("rule_suitable").alias("actual"), F.col("predicted_suitable").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("count"))
    return cells.join(counts, on=["actual", "predicted"], how="left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def _ratio(a: float, b: float) -> float:
    return a / b if b else 0.0


def metrics(confusion_rows: list, train_size: int) -> dict:
    """Accuracy, per-class precision, recall, F1 and support (0 on division by
    zero), their macro and weighted means, and the split sizes."""
    c = {(r["actual"], r["predicted"]): r["count"] for r in confusion_rows}
    total = sum(c.values())
    per_class = {}
    for k in (0, 1):
        tp = c.get((k, k), 0)
        predicted = sum(v for (a, p), v in c.items() if p == k)
        support = sum(v for (a, p), v in c.items() if a == k)
        precision, recall = _ratio(tp, predicted), _ratio(tp, support)
        per_class[str(k)] = {
            "precision": precision, "recall": recall,
            "f1": _ratio(2 * precision * recall, precision + recall), "support": support,
        }
    names = ("precision", "recall", "f1")
    macro = {n: sum(per_class[k][n] for k in per_class) / 2 for n in names}
    weighted = {n: _ratio(sum(per_class[k][n] * per_class[k]["support"] for k in per_class), total) for n in names}
    return {
        "accuracy": _ratio(c.get((0, 0), 0) + c.get((1, 1), 0), total),
        "classes": per_class, "macro_avg": macro, "weighted_avg": weighted,
        "confusion": [[c.get((0, 0), 0), c.get((0, 1), 0)], [c.get((1, 0), 0), c.get((1, 1), 0)]],
        "train_size": train_size, "test_size": total,
    }


def explain(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Named feature importances to four places, then the rules as text."""
    tree = model.stages[-1]
    importances = tree.featureImportances.toArray() if tree.numFeatures else []
    rows = [("importance", name, round(float(importances[i]) if i < len(importances) else 0.0, 4), None)
            for i, name in enumerate(FEATURES)]
    rows.append(("rules", None, None, tree.toDebugString))
    return spark.createDataFrame(rows, "section string, feature string, importance double, text string")


def model_metadata(rule: SuitabilityRule = DEFAULT_RULE, settings: TreeSettings = DEFAULT_TREE) -> dict:
    return {
        "features": list(FEATURES), **rule.as_metadata(),
        "max_depth": settings.max_depth, "seed": settings.seed, "test_share": float(settings.test_share),
    }


METADATA_SCHEMA = (
    "features array<string>, max_wave_height double, max_wind_speed double, max_wind_gusts double, "
    "min_visibility double, max_precipitation double, severe_codes array<int>, max_depth int, seed int, "
    "test_share double"
)


def save_model(model: PipelineModel, path: str, spark: SparkSession, rule: SuitabilityRule = DEFAULT_RULE,
               settings: TreeSettings = DEFAULT_TREE) -> DataFrame:
    """Save the fitted model (overwriting) with its feature list and every
    rule parameter; return the metadata row."""
    model.write().overwrite().save(os.path.join(path, "model"))
    meta = model_metadata(rule, settings)
    row = spark.createDataFrame([tuple(meta[k] for k in meta)], METADATA_SCHEMA)
    row.coalesce(1).write.mode("overwrite").json(os.path.join(path, "metadata"))
    return row


def load_model(path: str, spark: SparkSession) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(os.path.join(path, "model"))
    meta = spark.read.schema(METADATA_SCHEMA).json(os.path.join(path, "metadata")).first().asDict()
    return model, json.loads(json.dumps(meta))
