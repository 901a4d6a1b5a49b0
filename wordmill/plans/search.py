"""Ranked text search over ``documents`` with a stored index, answering the ``benchmark`` texts as queries.

A document scores, for each query term it holds, the term's rarity times a weight that grows with its occurrences and
falls with the document's length.  The index stores that weight for each term and document, and each term's greatest.
A search moves only the postings of terms that some query holds, each once, to where their document is scored for all
queries.  Ten documents that score well by a query's rare terms alone set a score that all others must reach to be ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.text import word_tokens
from wordmill.operators.counting import top_k_per_group, word_count_per_row
from wordmill.session import read_table, scratch_path

ROUNDING = 1e-5  # more than the rounding of two scores can add up to
BROADCAST_TERMS = 100_000  # terms of all queries together
TASK_MATCHES = 10_000_000  # about how many postings one task scores, each counted for every query with its term


def write_search_index(docs: DataFrame, key: str, text: str, folder: str) -> None:
    """Write the index of the rows with a text to the new folder ``folder``.

    ``postings`` has a row ``term, doc_id, weight`` for each term of each document, and ``terms`` the number ``df`` of
    documents with a term, its greatest weight ``top`` and its rarity ``idf``.  Rows that share a key and a number of words
    count as one document; only a table with repeated keys has its words shuffled for that.
    """
    spark = docs.sparkSession
    tokens = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("doc_id"), word_tokens(text).alias("words"))
    size = tokens.agg(F.count(F.lit(1)).alias("docs"), F.avg(F.size("words")).alias("mean")).first()
    sized = tokens.withColumn("n", F.size("words"))
    counts = word_count_per_row(sized, F.col("words"), ["doc_id", "n"]).withColumnsRenamed({"word": "term", "count": "f"})
    if not docs.groupBy(key).count().where("count > 1").isEmpty():
        counts = counts.groupBy("doc_id", "n", "term").agg(F.sum("f").alias("f"))
    weight = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("n") / F.lit(size["mean"] or 1.0))
    counts.select("term", "doc_id", weight.alias("weight")).write.parquet(f"{folder}/postings")
    terms = spark.read.parquet(f"{folder}/postings").groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.max("weight").alias("top"))
    idf = F.log(1 + (size["docs"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    terms.withColumn("idf", idf).write.parquet(f"{folder}/terms")


def search(queries: DataFrame, key: str, text: str, folder: str, k: int = 10, sample: int = 1000) -> DataFrame:
    """``key, rank, doc_id, score``: the ``k`` best documents of each query by the index in ``folder``.

    ``sample`` is about how many postings of its rarest terms give a query its first score to beat; any value gives the
    same result.
    """
    spark = queries.sparkSession
    postings, terms = (spark.read.parquet(f"{folder}/{name}") for name in ("postings", "terms"))
    wanted = queries.select(F.col(key).alias("query"), F.explode(F.array_distinct(word_tokens(text))).alias("term")).distinct().checkpoint()
    few = wanted.count() <= BROADCAST_TERMS

    def sent(rows: DataFrame) -> DataFrame:
        """The terms of few queries go to the index, which then stays where it is."""
        return F.broadcast(rows) if few else rows

    rarest = Window.partitionBy("query").orderBy("df", "term").rowsBetween(Window.unboundedPreceding, -1)
    wanted = terms.join(sent(wanted), "term").withColumn("before", F.coalesce(F.sum("df").over(rarest), F.lit(0))).checkpoint()
    matches = wanted.agg(F.sum("df")).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), matches // TASK_MATCHES)

    def scored(own: DataFrame, held: DataFrame) -> DataFrame:
        own = own.select("query", "term", "idf")
        return held.join(sent(own), "term").groupBy("query", "doc_id").agg(F.sum(F.col("idf") * F.col("weight")).alias("score"))

    # The k-th best score by rare terms alone: k documents are sure to reach it.
    best = [F.desc("score"), F.asc("doc_id")]
    first = top_k_per_group(scored(wanted.where(F.col("before") < sample), postings), ["query"], best, k)
    to_beat = first.where(F.col("rank") == k).select("query", (F.col("score") - ROUNDING).alias("to_beat")).checkpoint()

    # Postings of wanted terms move once, to where their document is scored for all queries.
    held = postings.join(sent(wanted.select("term").distinct()), "term", "left_semi").repartition(tasks, "doc_id")
    hopeful = scored(wanted, held).join(sent(to_beat), "query", "left").where(F.coalesce(F.col("score") >= F.col("to_beat"), F.lit(True)))
    totals = hopeful.select("query", "doc_id", F.round("score", 6).alias("score"))
    ranked = top_k_per_group(totals, ["query"], best, k)
    return ranked.select(F.col("query").alias(key), F.col("rank").cast("int"), "doc_id", "score")


def document_search(spark: SparkSession, data_dir: str, index_dir: str | None = None) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ten documents that match each benchmark text best.

    The search index is written to the new folder ``index_dir`` first.
    """
    index_dir = index_dir or scratch_path(spark, "search-index")
    write_search_index(read_table(spark, data_dir, "documents"), "doc_id", "text", index_dir)
    return search(read_table(spark, data_dir, "benchmark"), "item_id", "text", index_dir)


DOCUMENT_SEARCH_SQL = """
WITH t AS (
  SELECT doc_id, regexp_extract_all(lower(text), '[a-z0-9_]+') AS words FROM documents WHERE text IS NOT NULL
), s AS (
  SELECT count(*) AS docs, avg(len(words)) AS mean FROM t
), p AS (
  SELECT doc_id, n, term, count(*) AS f FROM (SELECT doc_id, len(words) AS n, unnest(words) AS term FROM t) GROUP BY ALL
), d AS (
  SELECT term, count(*) AS df FROM p GROUP BY term
), q AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM benchmark
), r AS (
  SELECT item_id, doc_id, round(sum(ln(1 + (docs - df + 0.5) / (df + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * n / mean)), 6) AS score
  FROM q JOIN d USING (term) JOIN p USING (term), s GROUP BY item_id, doc_id
)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank FROM r
) WHERE rank <= 10
"""
