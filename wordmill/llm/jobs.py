"""The operators of this subpackage applied to the tables of a data folder: one function for each job.

Each function takes (spark, data_dir) and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import (
    benchmark_leaks,
    exact_copies,
    filter_audit,
    html_text,
    language,
    licences,
    near_duplicates,
    neighbours,
    segmentations,
    shards,
    toxicity,
    url_rules,
)
from wordmill.session import read_table


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct random segmentations of each document, and whether decoding each gives the text back."""
    docs = read_table(spark, data_dir, "documents")
    return segmentations.encode_samples(docs, "doc_id", "text", k=2, check=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document among 64."""
    docs = read_table(spark, data_dir, "documents").select("doc_id")
    return shards.assign(docs, "doc_id", [f"shard-{i:03d}" for i in range(64)])


#: Hosts with all their subdomains, path prefixes, and verdicts.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url rules allow or block each page, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge(pages, "page_id", "url", rules)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of those with a known language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out), "doc_id", "text", "lang")
    return language.predict(docs.select("doc_id", held_out.alias("held_out"), "text"), "text", model).drop("text")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold the words of a benchmark item, with the item and the best place."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return benchmark_leaks.find_leaks(docs, "doc_id", "text", items, "item_id", "text")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.find_groups(read_table(spark, data_dir, "documents"), "doc_id", "text", shingle=3, most_bits=2)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that are licence notices, and the licence."""
    docs = read_table(spark, data_dir, "documents")
    return licences.find_notices(docs, "doc_id", "text", licences.template_table(spark))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of low quality, and how likely toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    low = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = toxicity.fit(docs.select("doc_id", "text").join(low, "doc_id"), "doc_id", "text", ["low_quality", "toxic"])
    return toxicity.predict(docs.select("doc_id", "text"), "text", chain).drop("text")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other embeddings of every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(vectors, "vec_id", "embedding", F.col("vec_id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract(pages, "url", "html").select("page_id", "url", "text", "n_chars")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove, repeat and get wrong in each language, in every order of applying them."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    return filter_audit.audit(docs, "doc_id", "text", "lang", labels, "quality", "toxic")


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of which.  They are taken in as two loads, the lower half of the ids first."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    middle = docs.agg((F.min("doc_id") + F.max("doc_id")) / 2).first()[0] or 0
    early = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return exact_copies.find_copies([docs.where(early), docs.where(~early)], "doc_id", "text")
