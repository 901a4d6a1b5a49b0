"""From raw documents to training samples: each stage keeps the documents that pass it.

A stage takes (spark, docs, data_dir) and returns a DataFrame.  All but the last return documents with their
columns unchanged; the last returns their encoded samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import benchmark_leaks, language, near_duplicates, segmentations, toxicity
from wordmill.session import read_table, scratch_path

LEAST_LANGUAGE_SCORE = 0.5
TOXIC_FROM = 0.5


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with a unique ``_row``, stored so that it stays the same: ids can be null or repeated."""
    path = scratch_path(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, without text, or without a clear language."""
    model = language.fit(docs, "doc_id", "text", "lang")
    scored = language.predict(docs.select(F.struct("*").alias("doc"), "text"), "text", model)
    return scored.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a chain learned from the labelled ones."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", ["low_quality", "toxic"])
    scored = toxicity.predict(docs.select(F.struct("*").alias("doc"), "text"), "text", chain)
    return scored.where(F.col("toxic_score") < TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group, one without an id only if no other has one."""
    rows = numbered(spark, docs)
    groups = near_duplicates.find_groups(rows, "_row", "text", shingle=3, most_bits=2).select("_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold the words of a benchmark item."""
    rows = numbered(spark, docs)
    leaks = benchmark_leaks.find_leaks(rows, "_row", "text", read_table(spark, data_dir, "benchmark"), "item_id", "text")
    return rows.join(leaks.select("_row").distinct(), "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two distinct random segmentations of each document, checked by decoding."""
    return segmentations.encode_samples(docs, "doc_id", "text", k=2, check=True)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written to the shared folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
