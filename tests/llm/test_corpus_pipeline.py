"""Stages of the corpus pipeline on documents with null and repeated ids.  All texts are made up for the tests."""

import random

import corpus_pipeline


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


def test_each_row_is_judged_by_itself(spark, scratch_dir):
    rng = random.Random(5)
    copied, other, leaked, item = words(rng, 100), words(rng, 100), words(rng, 60), words(rng, 40)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = [(None, copied), (3, copied), (3, copied), (2, copied), (3, other), (None, f"{leaked} {item}"), (4, item), (4, leaked)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert {tuple(r) for r in single.collect()} == {(2, copied), *rows[4:]} and single.count() == 5
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()
    assert sorted(map(str, clean)) == sorted(map(str, docs.collect()[:5] + docs.collect()[7:]))
