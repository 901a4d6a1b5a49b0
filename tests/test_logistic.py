import math

from pyspark.sql import functions as F

from wordmill.functions.vectors import dense_vector
from wordmill.ml.logistic import demo_estimator, holdout_metrics, merge_params, positive_probability

# The four labelled dense vectors of the classic demo.
ROWS = [(1.0, [0.0, 1.1, 0.1]), (0.0, [2.0, 1.0, -1.0]), (0.0, [2.0, 1.3, 1.0]), (1.0, [0.0, 1.2, -0.5])]


def test_fits_with_and_without_overrides(spark):
    df = spark.createDataFrame(ROWS, "label double, features array<double>")
    df = df.withColumn("features", dense_vector("features"))
    lr = demo_estimator()
    a = lr.fit(df)
    b = lr.fit(df, merge_params({lr.maxIter: 30, lr.regParam: 0.1}, {lr.threshold: 0.55, lr.probabilityCol: "myProbability"}))
    assert lr.getMaxIter() == 10 and lr.getRegParam() == 0.01 and lr.getProbabilityCol() == "probability"
    assert b.getOrDefault("threshold") == 0.55 and b.getOrDefault("probabilityCol") == "myProbability"
    pa = [r["p1"] for r in positive_probability(a.transform(df)).collect()]
    pb = [r["p1"] for r in positive_probability(b.transform(df), "myProbability").collect()]
    assert [round(p, 2) for p in pa] == [0.95, 0.05, 0.04, 0.96]
    assert [round(p, 2) for p in pb] == [0.80, 0.20, 0.18, 0.82]


def test_auc_counts_ties_half(spark):
    rows = [(1.0, 0.9), (0.0, 0.9), (1.0, 0.8), (0.0, 0.1)]
    df = spark.createDataFrame(rows, "label double, p1 double")
    df = df.withColumn("prediction", (F.col("p1") > 0.5).cast("double"))
    m = holdout_metrics(df)
    assert math.isclose(m["auc"], (0.5 + 1 + 0 + 1) / 4)
    assert math.isclose(m["accuracy"], 0.75)
