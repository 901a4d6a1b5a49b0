"""Jobs over ``vector_rows``: logistic regression with parameter overrides and a hold-out."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.vectors import dense_vector
from wordmill.ml.logistic import demo_estimator, holdout_metrics, merge_params, positive_probability
from wordmill.operators.splits import hash_uniform
from wordmill.session import read_table, scratch_path


def training_rows(spark: SparkSession, data_dir: str, width: int = 3) -> DataFrame:
    """Rows with label exactly 0.0 or 1.0 and ``width`` finite features, as vectors."""
    rows = read_table(spark, data_dir, "vector_rows")
    finite = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = rows.where(F.col("label").isin(0.0, 1.0) & (F.size("features") == width) & finite)
    return kept.select("row_id", "label", dense_vector("features").alias("features"))


def logreg_param_override_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit A with the estimator's settings, fit B with merged overrides (maxIter 30,
    regParam 0.1, threshold 0.55, probability column ``myProbability``); score the training
    rows with both: ``row_id, fit, probability, prediction``."""
    train = training_rows(spark, data_dir)
    lr = demo_estimator()
    overrides = merge_params({lr.maxIter: 30, lr.regParam: 0.1, lr.threshold: 0.55}, {lr.probabilityCol: "myProbability"})
    model_a = lr.fit(train)
    model_b = lr.fit(train, overrides)
    scored_a = positive_probability(model_a.transform(train), "probability").select(
        "row_id", F.lit("A").alias("fit"), F.col("p1").alias("probability"), "prediction"
    )
    scored_b = positive_probability(model_b.transform(train), "myProbability").select(
        "row_id", F.lit("B").alias("fit"), F.col("p1").alias("probability"), "prediction"
    )
    return scored_a.unionByName(scored_b)


def vector_logreg_holdout(spark: SparkSession, data_dir: str, seed: int = 7, train_weight: float = 0.6) -> DataFrame:
    """``n_train, n_test, accuracy, auc`` of the demo logistic regression on a 60/40 split."""
    rows = training_rows(spark, data_dir).withColumn("__u", hash_uniform("row_id", seed))
    train = rows.where(F.col("__u") < train_weight)
    test = rows.where(F.col("__u") >= train_weight)
    model = demo_estimator().fit(train)
    scored = positive_probability(model.transform(test))
    metrics = holdout_metrics(scored)
    return spark.createDataFrame(
        [(train.count(), test.count(), metrics["accuracy"], metrics["auc"])],
        "n_train long, n_test long, accuracy double, auc double",
    )


def logreg_regularisation_choice(
    spark: SparkSession, data_dir: str, strengths: tuple[float, ...] = (0.01, 0.1, 1.0), folds: int = 3, model_dir: str | None = None
) -> DataFrame:
    """Choose the regularisation by cross-validation: ``reg_param, log_loss, auc, chosen``.

    The strength with the smallest mean log loss wins, the smaller of equal ones.  The model trained with it on all
    rows is saved to ``model_dir``, or a fresh folder beneath the checkpoint folder.
    """
    rows = training_rows(spark, data_dir).withColumn("fold", F.pmod("row_id", F.lit(folds))).persist()
    report = []
    for strength in sorted(strengths):
        estimator = LogisticRegression(regParam=strength, maxIter=500, tol=1e-10)
        losses, areas = [], []
        for fold in range(folds):
            scored = positive_probability(estimator.fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold)))
            given = F.when(F.col("label") == 1.0, F.col("p1")).otherwise(1 - F.col("p1"))
            losses.append(scored.agg(F.avg(-F.log(F.greatest(given, F.lit(1e-15))))).first()[0])
            areas.append(holdout_metrics(scored)["auc"])
        report.append((strength, sum(losses) / folds, sum(areas) / folds))
    chosen = min(report, key=lambda row: (row[1], row[0]))[0]
    final = LogisticRegression(regParam=chosen, maxIter=500, tol=1e-10).fit(rows)
    final.save(model_dir or scratch_path(spark, "logistic-model"))
    rows.unpersist()
    return spark.createDataFrame([(*row, row[0] == chosen) for row in report], "reg_param double, log_loss double, auc double, chosen boolean")
