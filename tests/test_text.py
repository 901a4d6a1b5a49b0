import random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import bucket, space_tokens
from wordmill.functions.text import hash_bucket, space_token_count, space_tokens as spark_tokens, split_lines, word_tokens
from wordmill.ml.token_count import TokenCount

CASES = ["", " ", "   ", "a", "a ", " a", "a  b", "a\tb", "a\r", "  lead", "x y z  ", "a b c", "ünï cödé 漢字 🙂", None]


def test_space_rule_matches_java_split(spark):
    df = spark.createDataFrame([(c,) for c in CASES], "v string")
    got = df.select("v", spark_tokens("v").alias("t"), space_token_count("v").alias("n")).collect()
    for row in got:
        want = space_tokens(row["v"])
        assert row["t"] == want, row["v"]
        assert row["n"] == (None if want is None else len(want)), row["v"]


def test_token_counts_of_documented_cases(spark):
    cases = {"": 1, " ": 0, "a ": 1, " a": 2, "a  b": 3, "a\tb": 1, "a\r": 1}
    df = spark.createDataFrame(list(cases.items()), "v string, n int")
    for row in df.select("n", space_token_count("v").alias("got")).collect():
        assert row["got"] == row["n"]


def test_split_lines_text_file_semantics(spark):
    texts = ["a\nb", "a\r\nb\rc\n", "\n\nx", "only", "", None, "end\r\n", "a\n\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["l"] for r in df.select("t", split_lines("t").alias("l")).collect()}
    assert got["a\nb"] == ["a", "b"]
    assert got["a\r\nb\rc\n"] == ["a", "b", "c"]
    assert got["\n\nx"] == ["", "", "x"]
    assert got["only"] == ["only"]
    assert got[""] == [] and got[None] == []
    assert got["end\r\n"] == ["end"]
    assert got["a\n\n"] == ["a", ""]


def test_word_tokens_are_ascii_runs(spark):
    df = spark.createDataFrame([("We'd see Größe, FOO_bar 42!",), (None,)], "t string")
    rows = df.select(word_tokens("t").alias("w")).collect()
    assert rows[0]["w"] == ["we", "d", "see", "gr", "e", "foo_bar", "42"]
    assert rows[1]["w"] is None


def test_hash_bucket_matches_python_murmur3(spark):
    rng = random.Random(5)
    alphabet = "abcdefghijklmnopqrstuvwxyzé漢🙂_0"
    tokens = ["", "a", "hello", "spam"] + [
        "".join(rng.choice(alphabet) for _ in range(rng.randint(1, 11))) for _ in range(300)
    ]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    for n in (20, 1 << 18):
        for row in df.select("t", hash_bucket("t", n).alias("b")).collect():
            assert row["b"] == bucket(row["t"], n), row["t"]


def test_unseen_text_buckets():
    assert [bucket(t, 20) for t in ["hello", "spam", "spam"]] == [8, 13, 13]


def test_token_count_stage_defaults_and_checks(spark):
    df = spark.createDataFrame([(1, "A B C "), (2, "x  y"), (3, None)], "label int, happy_pandas string")
    out = TokenCount().transform(df).orderBy("label").collect()
    assert [r["happy_panda_counts"] for r in out] == [3, 3, None]
    with pytest.raises(TypeError):
        TokenCount(inputCol="label", outputCol="n").transform(df)
    with pytest.raises(ValueError):
        TokenCount(inputCol="happy_pandas", outputCol="label").transform(df)
    with pytest.raises(ValueError):
        TokenCount(inputCol="missing", outputCol="n").transform(df)


def test_token_count_stage_saves_and_loads(spark, scratch_dir):
    stage = TokenCount(inputCol="value", outputCol="n")
    stage.save(f"{scratch_dir}/stage")
    loaded = TokenCount.load(f"{scratch_dir}/stage")
    assert loaded.getInputCol() == "value" and loaded.getOutputCol() == "n"


def test_token_count_handles_column_names_with_spaces(spark):
    df = spark.createDataFrame([("a b",)], "`my text` string")
    out = TokenCount(inputCol="my text", outputCol="n words").transform(df).first()
    assert out["n words"] == 2


def test_sparse_hashed_counts_match_python_counts(spark):
    from wordmill.ml.hashing import LegacyHashingTF

    tokens = [["a", "b", "a", "zeta", "a"], [], ["x"]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t array<string>")
    n = 1 << 18
    out = LegacyHashingTF(inputCol="t", outputCol="v", numFeatures=n).transform(df).orderBy("i").collect()
    for row, toks in zip(out, tokens):
        want = {}
        for tok in toks:
            want[bucket(tok, n)] = want.get(bucket(tok, n), 0) + 1
        got = {i: c for i, c in zip(row["v"].indices, row["v"].values)}
        assert got == {k: float(v) for k, v in want.items()}


def test_dense_hashed_counts_match_python(spark):
    from wordmill.ml.hashing import LegacyHashingTF

    tokens = [["hello", "spam", "spam"], [], ["a", "b", "c", "a"]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tokens)], "i int, t array<string>")
    out = LegacyHashingTF(inputCol="t", outputCol="v", numFeatures=20).transform(df).orderBy("i").collect()
    for row, toks in zip(out, tokens):
        want = [0.0] * 20
        for tok in toks:
            want[bucket(tok, 20)] += 1
        assert list(row["v"]) == want
