"""Bernoulli naive Bayes over ``wide_rows``: sparse vectors with a million features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.session import checkpoint_dir, read_table

WIDTH = 1 << 20


def valid_wide_rows(rows: DataFrame, width: int = WIDTH) -> DataFrame:
    """Rows with a label 0.0 or 1.0, finite values, and as many ascending indices within the width."""
    indices, values = F.col("indices"), F.col("values")
    following = F.slice(indices, 2, F.greatest(F.size(indices), F.lit(1)))
    steps = F.zip_with(F.slice(indices, 1, F.greatest(F.size(indices) - 1, F.lit(0))), following, lambda a, b: a < b)
    fits = (
        F.col("label").isin(0.0, 1.0)
        & (F.size(indices) == F.size(values))
        & F.forall(indices, lambda i: i.isNotNull() & (i >= 0) & (i < width))
        & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.forall(steps, lambda ascending: ascending)
    )
    return rows.where(fits).select("row_id", "label", "indices", "values")


def sparse_naive_bayes_wide(spark: SparkSession, data_dir: str, width: int = WIDTH) -> DataFrame:
    """Fit on the valid rows and score them: ``row_id, label, raw_0, raw_1, prediction``.

    A feature counts as present when its value isn't zero.  A row's score starts from that of a row without
    any feature, and each present feature adds its own difference.  The differences are one row for each
    feature seen, so their number is bounded by the width and they can be broadcast: a feature that nearly
    every row has needs no shuffle of those rows.
    """
    checkpoint_dir(spark)
    rows = valid_wide_rows(read_table(spark, data_dir, "wide_rows"), width).checkpoint()
    present = rows.select("row_id", "label", F.explode(F.arrays_zip("indices", "values")).alias("e")).where("e.values != 0")
    present = present.select("row_id", "label", F.col("e.indices").alias("feature"))

    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    n = [sizes.get(float(c), 0) for c in (0, 1)]
    cells = present.groupBy("feature").agg(*[F.count_if(F.col("label") == c).alias(f"n{c}") for c in (0, 1)])
    present_log = [F.log(F.col(f"n{c}") + 1.0) - F.log(F.lit(n[c] + 2.0)) for c in (0, 1)]
    absent_log = [F.log1p(-(F.col(f"n{c}") + 1.0) / (n[c] + 2.0)) for c in (0, 1)]
    cells = cells.select("feature", *[f.alias(f"{kind}{c}") for kind, fs in (("p", present_log), ("a", absent_log)) for c, f in enumerate(fs)]).checkpoint()
    seen = cells.agg(F.count("*").alias("features"), F.sum("a0").alias("a0"), F.sum("a1").alias("a1")).first()

    gains = F.broadcast(cells.select("feature", *[(F.col(f"p{c}") - F.col(f"a{c}")).alias(f"gain{c}") for c in (0, 1)]))
    summed = present.join(gains, "feature").groupBy("row_id").agg(F.sum("gain0").alias("gain0"), F.sum("gain1").alias("gain1"))
    raws = []
    for c in (0, 1):
        base = F.log(F.lit(float(n[c]))) - F.log(F.lit(sum(n) + 2.0)) + (seen[f"a{c}"] or 0.0)
        base = base + (width - seen["features"]) * F.log1p(F.lit(-1.0 / (n[c] + 2.0)))
        raws.append((base + F.coalesce(f"gain{c}", F.lit(0.0)) if n[c] else F.lit(float("-inf"))).alias(f"raw_{c}"))
    scored = rows.select("row_id", "label").join(summed, "row_id", "left").select("row_id", "label", *raws)
    return scored.withColumn("prediction", (F.col("raw_1") > F.col("raw_0")).cast("double"))
