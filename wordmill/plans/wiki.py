"""Jobs over ``wiki_dump_lines``: page records, typed page fields, latest revisions and
article word frequencies of XML export files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import space_tokens, word_tokens
from wordmill.operators.counting import top_k_per_group, word_count, word_count_per_row
from wordmill.operators.indexing import sequence_number
from wordmill.operators.versioned import merge_snapshot
from wordmill.session import read_table, scratch_path
from wordmill.sources.parsed import Parsed, evaluate_once, first_failure, split_by_reason
from wordmill.sources.xml_records import page_records

# Fields read from a <page> record; unknown elements are ignored by the XML reader.
PAGE_SCHEMA = (
    "title string, id long, revision struct<id long, timestamp string, text string>, _corrupt_record string"
)
XML_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false", "columnNameOfCorruptRecord": "_corrupt_record"}


def wiki_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ``<page>...</page>`` records of every export file: ``dump_file, ordinal,
    start_line, record``."""
    return page_records(read_table(spark, data_dir, "wiki_dump_lines"))


def parse_pages(records: DataFrame, need_id: bool = False) -> Parsed:
    """Typed fields of page records; those that are not well-formed XML are rejected.

    With ``need_id``, so are records without a page id.  Rejected rows are ``dump_file, ordinal, record, reason``.
    """
    page, text = F.from_xml("record", PAGE_SCHEMA, XML_OPTIONS), F.coalesce(F.col("p.revision.text"), F.lit(""))
    staged = evaluate_once(records.select("dump_file", "ordinal", "record", page.alias("p")))
    checks = [(F.col("p._corrupt_record").isNull() & F.col("p").isNotNull(), "not well-formed XML")]
    if need_id:
        checks.append((F.col("p.id").isNotNull(), "no numeric page id"))
    return split_by_reason(
        staged,
        first_failure(*checks),
        [
            F.col("dump_file"),
            F.col("ordinal"),
            F.col("p.id").alias("page_id"),
            F.col("p.title").alias("title"),
            F.try_to_timestamp(F.col("p.revision.timestamp")).alias("revised_at"),
            F.length(text).cast("int").alias("text_chars"),
            text.alias("text"),
        ],
        ["dump_file", "ordinal", "record"],
    )


def stored_pages(records: DataFrame, rejected_dir: str | None, need_id: bool = False) -> DataFrame:
    """Page fields without the text, parsed once into a new folder that also gets the rejected records."""
    parsed = parse_pages(records, need_id)
    parsed = replace(parsed, valid_columns=[c for c in parsed.valid_columns if c != "text"])
    return parsed.stored(rejected_dir or scratch_path(records.sparkSession, "pages")).valid


def wiki_page_fields(spark: SparkSession, data_dir: str, rejected_dir: str | None = None) -> DataFrame:
    """``dump_file, ordinal, page_id, title, revised_at, text_chars`` of each record.

    Records that are not well-formed XML are set aside in the new folder ``rejected_dir``.
    """
    return stored_pages(wiki_page_records(spark, data_dir), rejected_dir)


def latest_pages(fields: DataFrame) -> DataFrame:
    """One row per page id: the latest revision, ties to the greater file, then ordinal.

    ``max_by`` aggregates partially before the shuffle, so a page id with many revisions
    costs one row per task.
    """
    order = F.struct("revised_at", "dump_file", "ordinal")
    best = fields.groupBy("page_id").agg(
        F.max_by(F.struct("title", "revised_at", "dump_file", "ordinal"), order).alias("b")
    )
    return best.select("page_id", "b.title", "b.revised_at", "b.dump_file", "b.ordinal")


def wiki_page_latest(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, rejected_dir: str | None = None
) -> DataFrame:
    """The current row of every page id: ``page_id, title, revised_at, dump_file, ordinal``.

    The rows are upserted into the page table at ``table_dir``, or a new one beneath the checkpoint folder.
    Records that are not well-formed XML are set aside in the new folder ``rejected_dir``.
    """
    fields = stored_pages(wiki_page_records(spark, data_dir), rejected_dir)
    table, _ = upsert_page_table(spark, fields, table_dir or scratch_path(spark, "page-table"))
    return table


def wiki_word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule word counts over the lines of every page's decoded article text."""
    fields = parse_pages(wiki_page_records(spark, data_dir)).valid
    lines = fields.select(F.explode(F.split("text", "\n", -1)).alias("value"))
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return word_count(words).orderBy(F.desc("count"), F.asc("word"))


def wiki_page_keywords(spark: SparkSession, data_dir: str, k: int = 5, rejected_dir: str | None = None) -> DataFrame:
    """``page_id, rank, word, weight``: the ``k`` words that set the current text of a page apart from all others.

    A word weighs its occurrences in the page times the log of how rare pages with it are.  Records that are not
    well-formed XML, or have no page id, are set aside in the new folder ``rejected_dir``.
    """
    parsed = parse_pages(wiki_page_records(spark, data_dir), need_id=True).stored(rejected_dir or scratch_path(spark, "pages"))
    order = F.struct("revised_at", "dump_file", "ordinal")
    current = parsed.valid.groupBy("page_id").agg(F.max_by("text", order).alias("text"))
    counts = word_count_per_row(current, word_tokens("text"), ["page_id"]).withColumnRenamed("count", "f").checkpoint()
    pages = parsed.valid.agg(F.count_distinct("page_id")).first()[0]
    held = counts.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    weight = F.round(F.col("f") * F.log(F.lit(pages + 1.0) / (F.col("df") + 1)), 6)
    weighed = counts.join(held, "word").select("page_id", "word", weight.alias("weight"))
    ranked = top_k_per_group(weighed, ["page_id"], [F.desc("weight"), F.asc("word")], k, shard_col="word")
    return ranked.select("page_id", F.col("rank").cast("int"), "word", "weight")


def upsert_page_table(spark: SparkSession, fields: DataFrame, table_dir: str) -> tuple[DataFrame, bool]:
    """Upsert the newest revision of each page into the page table at ``table_dir``.

    A stored row is replaced only by a newer revision (ties: greater file, then later
    ordinal); re-running with the same export files writes nothing.  Returns the current
    table and whether it changed.
    """
    rows = latest_pages(fields)
    return merge_snapshot(spark, table_dir, rows, latest_pages)


def latest_pages_by_run(rows: DataFrame) -> DataFrame:
    """The latest revision of each page, with the first ``run`` that loaded it."""
    order = F.struct("revised_at", "dump_file", "ordinal", -F.col("run"))
    best = rows.groupBy("page_id").agg(F.max_by(F.struct("title", "revised_at", "dump_file", "ordinal", "run"), order).alias("b"))
    return best.select("page_id", "b.*")


def wiki_page_table_upsert(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, rejected_dir: str | None = None
) -> DataFrame:
    """Load the first half of the export files into a page table, then all of them; only newer revisions replace rows.

    Returns the table: ``page_id, title, revised_at, dump_file, ordinal, run``.  It is kept at ``table_dir``, and
    records that are not well-formed XML, or have no page id, at ``rejected_dir``; both default to fresh folders
    beneath the checkpoint folder.
    """
    table_dir = table_dir or scratch_path(spark, "page-table")
    fields = stored_pages(wiki_page_records(spark, data_dir), rejected_dir, need_id=True).drop("text_chars")
    files = sequence_number(read_table(spark, data_dir, "wiki_dump_lines").select("dump_file").distinct(), ["dump_file"], out_col="place")
    early = files.where(F.col("place") < (files.count() + 1) // 2).select("dump_file")
    for run, rows in enumerate((fields.join(early, "dump_file", "left_semi"), fields), 1):
        rows = latest_pages_by_run(rows.withColumn("run", F.lit(run)))
        table, _ = merge_snapshot(spark, table_dir, rows, latest_pages_by_run)
    return table


# DuckDB form of the raw page cut: per file, the newline-joined text; records are the
# leftmost non-overlapping matches of <page> up to the nearest </page>; a record's start
# line is one more than the line breaks before it.
WIKI_PAGE_RECORDS_SQL = r"""
WITH f AS (
  SELECT dump_file, string_agg(line, chr(10) ORDER BY line_no) AS txt FROM wiki_dump_lines GROUP BY dump_file
), m AS (
  SELECT dump_file, txt,
         regexp_extract_all(txt, '(?s)<page>.*?</page>') AS recs,
         regexp_split_to_array(txt, '(?s)<page>.*?</page>') AS gaps
  FROM f
), u AS (
  SELECT dump_file, txt, recs, gaps, unnest(generate_series(1, len(recs))) AS ordinal FROM m
), o AS (
  SELECT dump_file, ordinal, recs[ordinal] AS record, txt,
         (list_sum(list_transform(gaps[1:ordinal], lambda g: len(g)))
           + coalesce(list_sum(list_transform(recs[1:ordinal - 1], lambda r: len(r))), 0))::BIGINT AS before
  FROM u
)
SELECT dump_file, ordinal::BIGINT AS ordinal,
       (1 + len(substr(txt, 1, before)) - len(replace(substr(txt, 1, before), chr(10), '')))::BIGINT AS start_line,
       record
FROM o
"""
