import random
from collections import Counter

from pyspark.sql import functions as F

from wordmill.operators.sketches import approx_distinct_by, approx_quantiles, approx_top_k


def test_top_k_of_skewed_words_within_bounds(spark):
    rng = random.Random(9)
    words = [f"w{int(rng.paretovariate(1.2))}" for _ in range(60000)] + [""] * 500
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(6)
    counts = Counter(words)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [(r["word"], r["count"]) for r in approx_top_k(df, 20).collect()] == want
    for r in approx_top_k(df, 20, tracked=500).collect():
        assert abs(r["count"] - counts[r["word"]]) <= 3.5 / 500 * len(words)


def test_top_k_of_a_flat_vocabulary_needs_no_candidate_limit(spark):
    df = spark.range(300_000).selectExpr("concat('w', id) AS word")
    rows = approx_top_k(df, 20, tracked=1000).collect()
    assert all(r["count"] <= 1 + 3.5 / 1000 * 300_000 for r in rows)


def test_distinct_and_quantiles_within_bounds(spark):
    rng = random.Random(10)
    rows = [("hot" if i % 3 else f"p{i % 5}", f"x{rng.randint(0, 20000)}") for i in range(60000)]
    df = spark.createDataFrame(rows, "path string, word string")
    est = {r["path"]: r["distinct"] for r in approx_distinct_by(df, "path", "word").collect()}
    exact = {p: len({w for pp, w in rows if pp == p}) for p in {p for p, _ in rows}}
    exact[None] = len({w for _, w in rows})
    for p, n in exact.items():
        assert abs(est[p] - n) <= 0.05 * n
    values = [rng.randint(0, 1000) for _ in range(20000)]
    q = {r["q"]: r["v"] for r in approx_quantiles(spark.createDataFrame([(v,) for v in values], "v int"), "v", [0.5, 0.9, 0.99]).collect()}
    n = len(values)
    for p, v in q.items():
        below = sum(1 for x in values if x < v)
        at_or_below = sum(1 for x in values if x <= v)
        assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n
