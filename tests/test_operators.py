import random
from collections import Counter

from pyspark.sql import functions as F

from wordmill.operators.counting import top_k_per_group, word_count
from wordmill.operators.indexing import sequence_number
from wordmill.operators.schema import conform
from wordmill.operators.splits import hash_split_side, hash_uniform


def test_sequence_number_dense_and_partition_free(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 5), "hot") for _ in range(300)] + [(i, f"k{i}") for i in range(200)] + [(3, "hot")] * 100
    df = spark.createDataFrame(rows, "ts int, key string")
    outs = []
    for parts in (1, 7):
        numbered = sequence_number(df.repartition(parts), ["ts", "key"], out_col="i", num_partitions=5)
        got = sorted((r["i"], r["ts"], r["key"]) for r in numbered.collect())
        assert [g[0] for g in got] == list(range(len(rows)))
        assert [(g[1], g[2]) for g in got] == sorted((t, k) for t, k in rows)
        outs.append(got)
    assert outs[0] == outs[1]


def test_sequence_number_within_groups(spark):
    rows = [("big", i) for i in range(500)] + [("small", i) for i in (5, 3, 9)]
    df = spark.createDataFrame(rows, "g string, pos int")
    numbered = sequence_number(df, ["pos"], out_col="n", group_cols=["g"], start=1, num_partitions=6)
    got = {(r["g"], r["pos"]): r["n"] for r in numbered.collect()}
    assert [got[("big", i)] for i in range(500)] == list(range(1, 501))
    assert [got[("small", p)] for p in (3, 5, 9)] == [1, 2, 3]


def test_top_k_per_group_matches_brute_force(spark):
    rng = random.Random(3)
    words = [("hot", f"w{rng.randint(0, 300)}") for _ in range(5000)] + [("cold", f"w{i % 4}") for i in range(9)]
    df = spark.createDataFrame(words, "g string, word string")
    counts = word_count(df, keys=("g",))
    ranked = top_k_per_group(counts, ["g"], [F.desc("count"), F.asc("word")], 5, shard_col="word", num_shards=16)
    got = sorted((r["g"], r["rank"], r["word"], r["count"]) for r in ranked.collect())
    want = []
    for g in ("cold", "hot"):
        c = Counter(w for gg, w in words if gg == g)
        top = sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        want += [(g, i + 1, w, n) for i, (w, n) in enumerate(top)]
    assert got == sorted(want)


def test_hash_split_is_repeatable_and_keeps_copies_together(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "msg_id")
    copies = ids.unionByName(ids.where(F.col("msg_id") % 7 == 0))
    a = copies.repartition(3).select("msg_id", hash_split_side("msg_id", 11).alias("s"))
    b = copies.repartition(9).select("msg_id", hash_split_side("msg_id", 11).alias("s"))
    assert a.distinct().count() == 20000
    assert a.distinct().exceptAll(b.distinct()).count() == 0
    share = a.distinct().where(F.col("s") == "train").count() / 20000
    assert abs(share - 0.6) < 3 * (0.24 / 20000) ** 0.5
    other = ids.select("msg_id", hash_split_side("msg_id", 12).alias("s"))
    assert other.exceptAll(a.distinct()).count() > 0
    u = ids.select(hash_uniform("msg_id", 3).alias("u")).agg(F.min("u"), F.max("u")).first()
    assert 0 <= u[0] and u[1] < 1


def test_conform_checks_types(spark):
    from pyspark.sql import types as T
    import pytest

    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
    df = spark.createDataFrame([(1, "a", 2)], "msg_id long, text string, n int")
    assert conform(df, ["msg_id", "text"], schema).columns == ["id", "text"]
    with pytest.raises(TypeError):
        conform(df, ["n", "text"], schema)
    with pytest.raises(ValueError):
        conform(df, ["missing", "text"], schema)


def test_pairs_text_sink_keeps_order_and_refuses_existing_folder(spark, scratch_dir):
    import glob

    import pytest

    from wordmill.operators.sinks import write_pairs_text
    from wordmill.plans.corpus import word_frequencies

    lines = spark.createDataFrame([(v,) for v in ["b a b", "", "c b", " a"]], "value string")
    counts = word_frequencies(lines)
    path = f"{scratch_dir}/counts"
    write_pairs_text(counts, path)
    written = []
    for part in sorted(glob.glob(f"{path}/part-*")):
        with open(part) as fh:
            written += fh.read().splitlines()
    assert written == ["(b,3)", "(,2)", "(a,2)", "(c,1)"]
    with pytest.raises(Exception):
        write_pairs_text(counts, path)


def test_first_copy_per_message_is_deterministic(spark):
    import datetime as dt

    from wordmill.plans.messages import first_copies

    t = dt.datetime(2024, 1, 1)
    # Made-up message rows: message 1 redelivered with different text, message 2 with a null text copy.
    rows = [(1, t + dt.timedelta(hours=1), "inbox", "late copy"), (1, t, "inbox", "first"),
            (2, t, "x", "b"), (2, t, "x", None), (3, t, None, "only")]
    df = spark.createDataFrame(rows, "msg_id long, ingested_at timestamp, mailbox string, text string")
    for parts in (1, 3):
        got = {r["msg_id"]: r["text"] for r in first_copies(df.repartition(parts)).collect()}
        assert got == {1: "first", 2: None, 3: "only"}
