"""Hashed text features of messages as they are ingested, ignoring redelivered copies.

The copy with the earliest ``ingested_at`` stands for a message, even if it arrives after others, so the best copy
of each message so far is streaming state, kept across batches and restarts in the checkpoint.  Each batch appends the
features of the messages it touched; the latest batch of a message counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import word_tokens
from wordmill.ml.hashing import add_hashed_counts
from wordmill.streaming.common import log_writer, parquet_stream, read_log, run_available, use_rocksdb_state

MESSAGES_SCHEMA = (
    "msg_id long, mailbox string, received_at timestamp, ingested_at timestamp, "
    "sender string, text string, is_spam int"
)


def latest_features(updates: DataFrame) -> DataFrame:
    latest = updates.groupBy("msg_id").agg(F.max_by(F.struct("features", "batch"), "batch").alias("last"))
    return latest.select("msg_id", "last.*")


def start_message_features(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
    num_buckets: int = 20,
    compact_every: int = 20,
):
    use_rocksdb_state(spark)
    stream = parquet_stream(spark, source_dir, MESSAGES_SCHEMA, max_files)
    firsts = stream.groupBy("msg_id").agg(F.min(F.struct("ingested_at", "mailbox", "text")).alias("first"))

    def features(changed: DataFrame) -> DataFrame:
        tokens = changed.select("msg_id", word_tokens(F.coalesce("first.text", F.lit(""))).alias("tokens"))
        counted = add_hashed_counts(tokens, "tokens", num_buckets)
        pairs = F.arrays_zip(F.col("__wm_idx").cast("array<int>").alias("bucket"), F.col("__wm_cnt").alias("count"))
        return counted.select("msg_id", pairs.alias("features"))

    writer = (
        firsts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(log_writer(output_dir, features, latest_features, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def feature_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """``msg_id, bucket, count`` for every non-empty bucket of each message seen so far."""
    return read_log(spark, output_dir, latest_features).select("msg_id", F.inline("features"))


def run_message_features(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, **kw) -> DataFrame:
    run_available(start_message_features(spark, source_dir, checkpoint_dir, output_dir, **kw))
    return feature_table(spark, output_dir)
