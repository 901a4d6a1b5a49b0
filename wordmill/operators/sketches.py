"""Approximate operators: distinct counts, quantiles and heavy hitters.

* Distinct counts use mergeable HyperLogLog sketches, so a hot group costs one sketch per task, and the
  total comes from the groups' sketches without a second look at the rows.
* Quantiles use ``percentile_approx`` (a mergeable quantile summary) with a rank accuracy
  parameter; results are values that occur in the data.
* The most frequent words come from mergeable frequency summaries (``approx_top_k``), one for each task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, key: str, value: str, precision: int = 13, out: str = "distinct") -> DataFrame:
    """Estimated distinct ``value`` per ``key`` plus one row with a null key for the whole table.

    A sketch of 2^``precision`` registers has a relative standard deviation of about 1 / 2^(``precision`` / 2).
    Values are hashed first, because the sketch itself skips empty strings; nulls don't count.
    """
    hashed = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    sketches = df.groupBy(key).agg(F.hll_sketch_agg(hashed, precision).alias("sketch"))
    by_key = sketches.select(key, F.hll_sketch_estimate("sketch").alias(out))
    whole = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(out))
    return by_key.unionByName(whole.select(F.lit(None).cast(df.schema[key].dataType).alias(key), out))


def approx_quantiles(
    df: DataFrame, value: str, probabilities: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``q, value`` rows: values whose rank is within 1/accuracy of each probability."""
    qs = [float(q) for q in probabilities]
    row = df.agg(F.percentile_approx(value, qs, accuracy).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("e")
    ).select(F.col("e.q").alias("q"), F.col("e.value").alias(value))


def approx_top_k(words: DataFrame, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent values of ``words.word`` (nulls ignored) with estimated counts.

    Each task keeps a summary of at most ``tracked`` words, and the summaries merge.  A count is off by at
    most about 3.5 / ``tracked`` of all rows, and is exact while no summary is full.
    """
    top = words.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    found = top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").cast("long"))
    return found.orderBy(F.desc("count"), F.asc("word"))
