import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import space_tokens
from tests.oracle import assert_same, duck
from wordmill.plans.messages import message_text_features
from wordmill.plans.streams import STREAMING_RECENT_WORDS_SQL
from wordmill.streaming.message_features import run_message_features
from wordmill.streaming.recent_words import run_recent_words
from wordmill.streaming.wiki_records import run_wiki_records
from wordmill.streaming.word_count import current_counts, run_word_count


def _land(spark, rows, schema, folder):
    """Drop one new Parquet file into the watched folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_word_count_survives_restart(spark, scratch_dir):
    source, ckpt, out = (os.path.join(scratch_dir, x) for x in ("src", "ckpt", "out"))
    schema = "path string, line_no long, value string"
    first = [("f", 1, "a b  a"), ("f", 2, ""), ("f", 3, "   ")]
    second = [("g", 1, "b c"), ("f", 1, "a b  a")]
    _land(spark, first, schema, source)
    run_word_count(spark, source, ckpt, out, max_files=1, compact_every=1)
    _land(spark, second, schema, source)
    run_word_count(spark, source, ckpt, out, max_files=1)
    run_word_count(spark, source, ckpt, out, max_files=1)
    got = {r["word"]: r["count"] for r in current_counts(spark, out).collect()}
    want = {}
    for _, _, v in first + second:
        for t in space_tokens(v):
            want[t] = want.get(t, 0) + 1
    assert got == want


def test_message_features_ignore_copies_across_restarts(spark, scratch_dir):
    source, ckpt, out = (os.path.join(scratch_dir, x) for x in ("src", "ckpt", "out"))
    schema = "msg_id long, mailbox string, received_at timestamp, ingested_at timestamp, sender string, text string, is_spam int"
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Made-up messages for the test; the second batch redelivers message 1.
    batch1 = [(1, "inbox", t, t, "a", "Hello spam spam", 1), (2, "inbox", t, t, None, None, None)]
    batch2 = [(1, "inbox", t, t + dt.timedelta(hours=5), "a", "Hello spam spam", 1), (3, "x", t, t, "b", "", 0)]
    _land(spark, batch1, schema, source)
    run_message_features(spark, source, ckpt, out)
    _land(spark, batch2, schema, source)
    rows = run_message_features(spark, source, ckpt, out).collect()
    assert sorted((r["msg_id"], r["bucket"], r["count"]) for r in rows) == [(1, 8, 1.0), (1, 13, 2.0)]


def _messages_in_parts(spark, data_root, folder, seed):
    """The odd messages dealt at random over five files, so that copies arrive in any order."""
    rows = spark.read.parquet(f"{data_root}/odd/messages.parquet").withColumn("part", (F.rand(seed) * 5).cast("int")).toPandas()
    os.makedirs(folder)
    for part, own in rows.groupby("part"):
        schema = pq.read_schema(f"{data_root}/odd/messages.parquet")
        pq.write_table(pa.Table.from_pandas(own.drop(columns="part"), schema=schema, preserve_index=False), f"{folder}/{part}.parquet")


@pytest.mark.parametrize("seed", [1, 2])
def test_streamed_features_equal_the_batch_job_in_any_order(spark, data_root, scratch_dir, seed):
    _messages_in_parts(spark, data_root, f"{scratch_dir}/src", seed)
    got = run_message_features(spark, f"{scratch_dir}/src", f"{scratch_dir}/ck", f"{scratch_dir}/out", max_files=1, compact_every=2)
    want = message_text_features(spark, f"{data_root}/odd")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_recent_words_equal_a_count_over_the_whole_table(spark, data_root, scratch_dir):
    _messages_in_parts(spark, data_root, f"{scratch_dir}/src", 3)
    got = run_recent_words(spark, f"{scratch_dir}/src", f"{scratch_dir}/ck", f"{scratch_dir}/out", max_files=1, compact_every=2)
    assert_same(got, duck(f"{data_root}/odd"), STREAMING_RECENT_WORDS_SQL)
    newest = spark.read.parquet(f"{scratch_dir}/out-compacted/v=3").agg(F.min("received_at").alias("a"), F.max("received_at").alias("b")).first()
    assert (newest["b"] - newest["a"]).total_seconds() <= 168 * 3600


def test_wiki_records_once_per_file(spark, scratch_dir):
    source, ckpt, out = (os.path.join(scratch_dir, x) for x in ("src", "ckpt", "out"))
    schema = "dump_file string, line_no long, line string"
    _land(spark, [("a", 1, "<page>x</page>")], schema, source)
    run_wiki_records(spark, source, ckpt, out)
    _land(spark, [("b", 1, "<page>"), ("b", 2, "y</page>")], schema, source)
    run_wiki_records(spark, source, ckpt, out)
    rows = run_wiki_records(spark, source, ckpt, out).collect()
    assert sorted(tuple(r) for r in rows) == [("a", 1, 1, "<page>x</page>"), ("b", 1, 1, "<page>\ny</page>")]


def test_wiki_records_fail_when_a_file_arrives_in_parts(spark, scratch_dir):
    # made-up export file whose second record is cut in two by the input files
    schema = "dump_file string, line_no long, line string"
    src = f"{scratch_dir}/parts"
    spark.createDataFrame([("a", 1, "<page>1</page>"), ("a", 2, "<page>2")], schema).coalesce(1).write.parquet(src)
    whole = run_wiki_records(spark, src, f"{scratch_dir}/parts-ck", f"{scratch_dir}/parts-out")
    assert [r["record"] for r in whole.collect()] == ["<page>1</page>"]
    spark.createDataFrame([("a", 3, "</page>")], schema).coalesce(1).write.mode("append").parquet(src)
    with pytest.raises(Exception, match="must arrive whole"):
        run_wiki_records(spark, src, f"{scratch_dir}/parts-ck", f"{scratch_dir}/parts-out")
