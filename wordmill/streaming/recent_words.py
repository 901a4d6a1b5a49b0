"""Counts of the words in the messages of the last seven days, kept up as messages arrive.

Time is ``received_at``, and the latest message seen sets the end of the seven days.  The keys of recent messages are
streaming state, so that redelivered copies count once; the watermark drops them when they are too old.  Counts by time
are appended with each batch, and merging them drops the old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import word_tokens
from wordmill.streaming.common import log_writer, parquet_stream, read_log, run_available, use_rocksdb_state
from wordmill.streaming.message_features import MESSAGES_SCHEMA

HOURS = 168


def counts_by_time(messages: DataFrame) -> DataFrame:
    """``received_at, word, count``; a message without words gives a row without one, as it still tells the time."""
    words = messages.select("received_at", F.explode_outer(word_tokens("text")).alias("word"))
    return words.groupBy("received_at", "word").agg(F.count("word").alias("count"))


def recent_counts(counts: DataFrame) -> DataFrame:
    """The counts of the last seven days, added up; later rows can only move the start of that time forward."""
    latest = counts.agg(F.max("received_at").alias("latest"))
    recent = F.expr(f"received_at >= latest - interval {HOURS} hours")
    kept = counts.join(F.broadcast(latest), F.lit(True)).where(recent)
    return kept.groupBy("received_at", "word").agg(F.sum("count").alias("count"), F.max("batch").alias("batch"))


def start_recent_words(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
    compact_every: int = 20,
):
    use_rocksdb_state(spark)
    stream = parquet_stream(spark, source_dir, MESSAGES_SCHEMA, max_files).select("msg_id", "received_at", "text")
    # The watermark drops rows at its own time too, so it lies one second further back.
    distinct = stream.withWatermark("received_at", f"{HOURS * 3600 + 1} seconds").dropDuplicates(["msg_id", "received_at", "text"])
    writer = distinct.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        log_writer(output_dir, counts_by_time, recent_counts, compact_every)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def recent_words(spark: SparkSession, output_dir: str) -> DataFrame:
    """``word, count`` over the messages of the last seven days."""
    counts = read_log(spark, output_dir, recent_counts).where(F.col("word").isNotNull())
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def run_recent_words(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, **kw) -> DataFrame:
    run_available(start_recent_words(spark, source_dir, checkpoint_dir, output_dir, **kw))
    return recent_words(spark, output_dir)
