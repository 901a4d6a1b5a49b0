"""Jobs over ``phrases`` and ``phrases2``: token counts, a keyed join and row functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.numbers import add_one, repeat_string
from wordmill.ml.token_count import TokenCount
from wordmill.session import read_table


def phrase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label present in both tables: phrase rows and token totals of each table.

    Both sides are reduced to one row per label before the inner join on ``label`` (the key
    appears once, first; null labels never match), so a label repeated on both sides does
    not multiply rows.  Token counts come from the token-count stage: the default columns
    for ``phrases`` and configured columns for ``phrases2``.
    """
    left = TokenCount().transform(read_table(spark, data_dir, "phrases"))
    right = TokenCount(inputCol="happy_pandas2", outputCol="happy_panda2_counts").transform(
        read_table(spark, data_dir, "phrases2")
    )
    a = left.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_phrases"), F.sum("happy_panda_counts").cast("long").alias("tokens")
    )
    b = right.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_phrases2"), F.sum("happy_panda2_counts").cast("long").alias("tokens2")
    )
    return a.join(b, "label", "inner")


PHRASE_PAIRS_SQL = """
WITH t AS (SELECT label, CASE WHEN happy_pandas IS NULL THEN NULL WHEN happy_pandas = '' THEN 1
                             WHEN rtrim(happy_pandas, ' ') = '' THEN 0
                             ELSE len(string_split(rtrim(happy_pandas, ' '), ' ')) END AS n FROM phrases),
u AS (SELECT label, CASE WHEN happy_pandas2 IS NULL THEN NULL WHEN happy_pandas2 = '' THEN 1
                         WHEN rtrim(happy_pandas2, ' ') = '' THEN 0
                         ELSE len(string_split(rtrim(happy_pandas2, ' '), ' ')) END AS n FROM phrases2),
a AS (SELECT label, count(*)::BIGINT AS n_phrases, sum(n)::BIGINT AS tokens FROM t GROUP BY label),
b AS (SELECT label, count(*)::BIGINT AS n_phrases2, sum(n)::BIGINT AS tokens2 FROM u GROUP BY label)
SELECT a.label, n_phrases, tokens, n_phrases2, tokens2 FROM a JOIN b ON a.label = b.label
"""


def phrase_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each phrase row with its label plus one and the phrase repeated ``copies`` times
    (no separator; zero or negative copies give the empty string)."""
    phrases = read_table(spark, data_dir, "phrases")
    return phrases.select(
        "label",
        add_one("label").alias("label_plus_one"),
        "happy_pandas",
        "copies",
        repeat_string("happy_pandas", "copies").alias("repeated"),
    )


PHRASE_REPEATS_SQL = """
SELECT label, label + 1 AS label_plus_one, happy_pandas, copies,
       CASE WHEN happy_pandas IS NULL OR copies IS NULL THEN NULL
            ELSE repeat(happy_pandas, greatest(copies, 0)) END AS repeated
FROM phrases
"""
