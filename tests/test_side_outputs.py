"""What jobs write besides their result, and inputs that only some tables have."""

import pytest
from pyspark.sql import functions as F
from wordmill.plans import corpus, people, streams


def test_word_frequencies_are_written_and_never_over_an_existing_folder(spark, sf001, scratch_dir):
    counts = corpus.corpus_word_frequencies(spark, sf001, f"{scratch_dir}/out")
    lines = spark.read.option("lineSep", "\n").text(f"{scratch_dir}/out")
    assert lines.count() == counts.count()
    with pytest.raises(Exception, match="(?i)exist"):
        corpus.corpus_word_frequencies(spark, sf001, f"{scratch_dir}/out")


def test_written_word_frequencies_read_back_in_order(spark, sf001):
    rows = corpus.corpus_word_frequencies_text(spark, sf001).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(len(rows)))
    assert all(a["count"] >= b["count"] for a, b in zip(rows, rows[1:]))
    assert {(r["word"], r["count"]) for r in rows} == {tuple(r) for r in corpus.corpus_word_frequencies(spark, sf001).collect()}


def test_written_words_never_hold_a_line_break(spark, scratch_dir):
    # made-up lines, some holding breaks of their own
    values = ["a b\nc", "\n", "a\r\nb,1)", "(a,2) x ", "   "]
    rows = [("f", i, v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, "path string, line_no long, value string").write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    got = {r["word"]: r["count"] for r in corpus.corpus_word_frequencies_text(spark, scratch_dir).collect()}
    assert got == {"a": 1, "b": 1, "c": 1, "": 2, "a\r": 1, "b,1)": 1, "(a,2)": 1, "x": 1}


def test_streamed_word_count_reads_a_table_of_several_files(spark, sf001, scratch_dir):
    spark.read.parquet(f"{sf001}/corpus_lines.parquet").repartition(3).write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    want = {tuple(r) for r in corpus.corpus_word_frequencies(spark, sf001).collect()}
    for folder in (sf001, scratch_dir):
        assert {tuple(r) for r in streams.streaming_word_count(spark, folder).collect()} == want


def test_gender_without_any_man_still_has_two_classes(spark, scratch_dir):
    # made-up people
    df = spark.createDataFrame([(1, "Ada", 60, "F"), (2, "Eve", 70, "F")], "person_id long, name string, weight int, gender string")
    df.write.parquet(f"{scratch_dir}/people.parquet")
    assert [r["raw_1"] for r in people.people_gender_naive_bayes(spark, scratch_dir).collect()] == [float("-inf")] * 2
