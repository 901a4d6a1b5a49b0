"""Jobs over ``messages`` in order of time: sessions of mailboxes, and each sender's last label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.operators.asof import last_before
from wordmill.session import read_table

SILENCE = "60 minutes"


def earliest_copies(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per ``msg_id``: the copy with the earliest ``ingested_at``, ties by ``columns`` in turn, null first."""
    rows = read_table(spark, data_dir, "messages").select("msg_id", "ingested_at", *columns)
    first = rows.groupBy("msg_id").agg(F.min(F.struct("ingested_at", *columns)).alias("first"))
    return first.select("msg_id", *(f"first.{c}" for c in columns))


def mailbox_sessions(spark: SparkSession, data_dir: str, silence: str = SILENCE) -> DataFrame:
    """``mailbox, started_at, ended_at, n_messages`` of each session: messages no more than ``silence`` apart.

    Messages in one slot of the length of the silence always share a session, so they are added up first.  What is
    left of a mailbox is one row for each slot, however many messages it holds.
    """
    messages = earliest_copies(spark, data_dir, "received_at", "mailbox")
    slots = messages.groupBy("mailbox", F.window("received_at", silence)).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    in_order = Window.partitionBy("mailbox").orderBy("first")
    apart = F.col("first") > F.lag("last").over(in_order) + F.expr(f"interval {silence}")
    slots = slots.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("long"))
    numbered = slots.withColumn("session", F.sum("starts").over(in_order))
    return numbered.groupBy("mailbox", "session").agg(
        F.min("first").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("n_messages")
    ).drop("session")


MAILBOX_SESSIONS_SQL = """
WITH m AS (
  SELECT msg_id, mailbox, received_at FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id ORDER BY ingested_at, received_at, mailbox) = 1
), s AS (
  SELECT *, coalesce(received_at > lag(received_at) OVER w + INTERVAL 60 MINUTE, true)::INTEGER AS starts
  FROM m WINDOW w AS (PARTITION BY mailbox ORDER BY received_at, msg_id)
), n AS (
  SELECT *, sum(starts) OVER (PARTITION BY mailbox ORDER BY received_at, msg_id) AS session FROM s
)
SELECT mailbox, min(received_at) AS started_at, max(received_at) AS ended_at, count(*)::BIGINT AS n_messages
FROM n GROUP BY mailbox, session
"""


def last_labelled_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """``msg_id, last_msg_id, last_is_spam``: each message with its sender's latest earlier labelled message."""
    messages = earliest_copies(spark, data_dir, "received_at", "sender", "is_spam")
    labelled = F.when(F.col("is_spam").isNotNull(), F.struct("msg_id", "is_spam"))
    found = last_before(messages, "sender", "received_at", labelled, "last")
    return found.select("msg_id", F.col("last.msg_id").alias("last_msg_id"), F.col("last.is_spam").alias("last_is_spam"))


LAST_LABELLED_MESSAGE_SQL = """
WITH m AS (
  SELECT msg_id, received_at, sender, is_spam FROM messages
  QUALIFY row_number() OVER (PARTITION BY msg_id
    ORDER BY ingested_at, received_at, sender NULLS FIRST, is_spam NULLS FIRST) = 1
)
SELECT a.msg_id, max(struct_pack(t := b.received_at, i := b.msg_id, s := b.is_spam)).i AS last_msg_id,
       max(struct_pack(t := b.received_at, i := b.msg_id, s := b.is_spam)).s AS last_is_spam
FROM m a LEFT JOIN m b ON a.sender = b.sender AND b.received_at < a.received_at AND b.is_spam IS NOT NULL
GROUP BY a.msg_id
"""
