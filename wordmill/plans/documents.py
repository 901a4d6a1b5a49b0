"""Jobs over ``documents``: lines, word frequencies and text clusters of whole documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import space_tokens, split_lines
from wordmill.ml.naive_bayes import fit_multinomial, predict_multinomial
from wordmill.ml.text_features import fit_text_features
from wordmill.operators.counting import word_count
from wordmill.operators.splits import hash_uniform
from wordmill.plans.messages import cluster_texts
from wordmill.session import read_table


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line of every document: ``doc_id, line_no (from 1), value``."""
    docs = read_table(spark, data_dir, "documents")
    lines = docs.select("doc_id", F.posexplode(split_lines("text")).alias("pos", "value"))
    return lines.select("doc_id", (F.col("pos") + 1).cast("long").alias("line_no"), "value")


# DuckDB form of the line split: pieces between breaks, one final break dropped.
DOCUMENT_LINES_SQL = r"""
WITH p AS (
  SELECT doc_id, text, regexp_split_to_array(text, '\r\n|\r|\n') AS pieces FROM documents
  WHERE text IS NOT NULL AND text <> ''
), l AS (
  SELECT doc_id, CASE WHEN regexp_matches(text, '(\r\n|\r|\n)$') THEN pieces[1:len(pieces)-1] ELSE pieces END AS lines
  FROM p
)
SELECT doc_id, generate_subscripts(lines, 1)::BIGINT AS line_no, unnest(lines) AS value FROM l
"""


def document_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule word counts over all lines of all documents, most frequent first."""
    lines = document_lines(spark, data_dir)
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return word_count(words).orderBy(F.desc("count"), F.asc("word"))


DOCUMENT_WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*)::BIGINT AS count FROM (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM ({DOCUMENT_LINES_SQL})
) GROUP BY word
"""


def document_text_clusters(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Two text clusters of the documents from 20 hashed word-count buckets:
    ``doc_id, prediction, dist_sq``."""
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull()).select("doc_id", "text")
    _, _, scored = cluster_texts(docs, ["doc_id"], seed=seed)
    return scored.select("doc_id", "prediction", "dist_sq")


def document_quality_naive_bayes(
    spark: SparkSession, data_dir: str, num_buckets: int = 20, seed: int = 7, train_weight: float = 0.6
) -> DataFrame:
    """``n_train, n_test, accuracy`` of multinomial naive Bayes predicting the document
    quality label from hashed word-count buckets of the text.

    Documents join their labels on ``doc_id`` (inner: unlabelled documents and labels
    without text drop out); the split hashes ``doc_id`` with a fixed seed.
    """
    docs = read_table(spark, data_dir, "documents").where(F.col("text").isNotNull()).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(F.col("quality").isNotNull())
    examples = docs.join(labels.select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    features = fit_text_features(examples, "text", num_buckets)
    vectors = (
        features.transform(examples)
        .select("doc_id", "label", "features", hash_uniform("doc_id", seed).alias("__u"))
        .checkpoint()
    )
    train = vectors.where(F.col("__u") < train_weight)
    test = vectors.where(F.col("__u") >= train_weight)
    model, classes = fit_multinomial(train)
    scored = predict_multinomial(model, classes, test)
    n_train = train.count()
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
