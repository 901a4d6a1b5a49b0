"""Logistic regression helpers: fits with merged parameter overrides and held-out metrics."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def demo_estimator(features: str = "features", label: str = "label") -> LogisticRegression:
    """Binary L2 logistic regression with 10 iterations and regParam 0.01."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=10, regParam=0.01)


def merge_params(*maps: dict) -> dict:
    """Merge parameter maps left to right; a later value for the same parameter wins."""
    merged: dict = {}
    for m in maps:
        merged.update(m)
    return merged


def positive_probability(scored: DataFrame, probability_col: str = "probability") -> DataFrame:
    """Add ``p1``: the class-1 probability from the probability vector."""
    return scored.withColumn("p1", F.try_element_at(vector_to_array(F.col(probability_col)), F.lit(2)))


def holdout_metrics(scored: DataFrame, label: str = "label", with_auc: bool = True) -> dict:
    """Accuracy, and the exact area under the ROC curve (ties count half), of scored rows."""
    acc = scored.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("a")).first()["a"]
    out = {"accuracy": float(acc) if acc is not None else None}
    if with_auc:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="p1", labelCol=label, metricName="areaUnderROC", numBins=0
        )
        out["auc"] = float(evaluator.evaluate(scored)) if acc is not None else None
    return out
