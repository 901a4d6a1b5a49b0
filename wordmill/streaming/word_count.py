"""Running word counts over a stream of corpus lines.

The count per word is streaming state (kept in the checkpoint folder), and every
micro-batch writes the words whose totals changed, tagged with the batch id.  The current
table is, per word, the row of the latest batch: :func:`current_counts`.  The updates are merged
from time to time, so reading the table doesn't slow down as batches add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import space_tokens
from wordmill.streaming.common import log_writer, parquet_stream, read_log, run_available, use_rocksdb_state

LINES_SCHEMA = "path string, line_no long, value string"


def latest_counts(updates: DataFrame) -> DataFrame:
    latest = updates.groupBy("word").agg(F.max(F.struct("batch", "count")).alias("last"))
    return latest.select("word", "last.count", "last.batch")


def start_word_count(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
    compact_every: int = 20,
):
    """Start the streaming word count; returns the running query."""
    use_rocksdb_state(spark)
    lines = parquet_stream(spark, source_dir, LINES_SCHEMA, max_files)
    counts = lines.select(F.explode(space_tokens("value")).alias("word")).groupBy("word").count()
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(log_writer(output_dir, lambda b: b.select("word", F.col("count").cast("long")), latest_counts, compact_every))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current count of every word: the value written by the latest batch."""
    return read_log(spark, output_dir, latest_counts).select("word", "count")


def run_word_count(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, **kw) -> DataFrame:
    """Process all input available now, then return the current counts."""
    run_available(start_word_count(spark, source_dir, checkpoint_dir, output_dir, **kw))
    return current_counts(spark, output_dir)
