"""A word index over a folder of real text files: which files hold a word, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import space_tokens
from wordmill.operators.indexing import sequence_number
from wordmill.plans.corpus import SPACE_TOKENS_SQL, corpus_lines
from wordmill.session import scratch_path


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write a line table ``path, value`` as text files beneath the new folder ``folder``.

    A path can hold characters, or be longer, than a file name may, so the files of a path lie in
    ``texts/file=<number>`` and the table ``names`` holds the paths by number.  The lines of a long file are
    spread over several part files, those of a short one stay together.
    """
    names = sequence_number(lines.select("path").distinct(), ["path"], out_col="file")
    names.write.parquet(f"{folder}/names")
    numbered = lines.join(lines.sparkSession.read.parquet(f"{folder}/names"), "path").select("value", "file")
    numbered.hint("rebalance", "file").write.partitionBy("file").text(f"{folder}/texts")


def word_index(spark: SparkSession, folder: str) -> DataFrame:
    """``word, path, count`` over the text files beneath ``folder``, in which CRLF, CR and LF end a line."""
    lines = spark.read.schema("value string, file long").text(f"{folder}/texts")
    words = lines.select("file", F.explode(space_tokens("value")).alias("word"))
    counts = words.groupBy("file", "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(spark.read.parquet(f"{folder}/names"), "file").select("word", "path", "count")


def text_file_word_index(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the corpus lines as text files into a new folder and index the words of those files."""
    folder = folder or scratch_path(spark, "text-files")
    write_text_files(corpus_lines(spark, data_dir).select("path", "value"), folder)
    return word_index(spark, folder)


TEXT_FILE_WORD_INDEX_SQL = f"""
WITH pieces AS (
  SELECT path, string_split(replace(replace(value || chr(10), chr(13) || chr(10), chr(10)), chr(13), chr(10)), chr(10)) AS p
  FROM corpus_lines
), lines AS (
  SELECT path, unnest(p[:-2]) AS value FROM pieces
)
SELECT word, path, count(*)::BIGINT AS count
FROM (SELECT path, unnest({SPACE_TOKENS_SQL}) AS word FROM lines)
GROUP BY word, path
"""
