"""Streaming jobs run over a data folder until all present input is processed.

The table in the data folder, one file or a folder of them, is the stream source; progress, state and output live in
fresh folders under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordmill.plans.messages import MESSAGE_TEXT_FEATURES_SQL
from wordmill.plans.wiki import WIKI_PAGE_RECORDS_SQL
from wordmill.session import scratch_path
from wordmill.streaming.message_features import run_message_features
from wordmill.streaming.recent_words import run_recent_words
from wordmill.streaming.wiki_records import run_wiki_records
from wordmill.streaming.word_count import run_word_count


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return f"{base}/checkpoint", f"{base}/output"


def _table(data_dir: str, name: str) -> str:
    """The table's path as a pattern: a stream takes a single file only from a pattern, and a folder from either."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running word counts of ``corpus_lines`` read as a stream: ``word, count``."""
    checkpoint, output = _paths(spark, "stream-word-count")
    return run_word_count(spark, _table(data_dir, "corpus_lines"), checkpoint, output)


def streaming_wiki_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page records of ``wiki_dump_lines`` read as a stream of whole files."""
    checkpoint, output = _paths(spark, "stream-wiki-records")
    return run_wiki_records(spark, _table(data_dir, "wiki_dump_lines"), checkpoint, output)


def streaming_message_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed text features of ``messages`` read as a stream, copies ignored."""
    checkpoint, output = _paths(spark, "stream-message-features")
    return run_message_features(spark, _table(data_dir, "messages"), checkpoint, output)


def streaming_recent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the last seven days of ``messages`` read as a stream: ``word, count``."""
    checkpoint, output = _paths(spark, "stream-recent-words")
    return run_recent_words(spark, _table(data_dir, "messages"), checkpoint, output)


# Words of the distinct messages received at most seven days before the latest one.
STREAMING_RECENT_WORDS_SQL = """
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS word FROM (
    SELECT DISTINCT msg_id, received_at, text FROM messages
    WHERE received_at >= (SELECT max(received_at) FROM messages) - INTERVAL 168 HOUR
  )
) GROUP BY word
"""

# The streamed features equal the batch features of the first copy of every message.
STREAMING_MESSAGE_FEATURES_SQL = MESSAGE_TEXT_FEATURES_SQL

# The streamed records equal the batch page cut of every file.
STREAMING_WIKI_RECORDS_SQL = WIKI_PAGE_RECORDS_SQL
