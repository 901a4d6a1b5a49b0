"""Direct file readers: plain text lines, space-delimited text and LIBSVM files.

The line-table parsers in this package work on tables that already hold one row per line;
these readers produce such rows from files with Spark's own splittable readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.operators.indexing import sequence_number
from wordmill.sources.xml_records import page_records


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the files (``path, value``), blank lines included."""
    return spark.read.text(paths).select(F.input_file_name().alias("path"), F.col("value"))


def read_line_table(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as a line table ``path, line_no, value`` (``line_no`` from 1 per file).

    A file's splits are read by partitions numbered in file-offset order, so
    ``monotonically_increasing_id`` follows the line order within a file; the lines are then
    numbered per file with :func:`sequence_number`, which never gathers a whole file.
    """
    lines = read_text_lines(spark, paths).withColumn("__wm_pos", F.monotonically_increasing_id())
    numbered = sequence_number(lines, ["__wm_pos"], out_col="line_no", group_cols=["path"], start=1)
    return numbered.select("path", "line_no", "value")


def read_delimited(spark: SparkSession, paths: str | list[str], sep: str = " ", n_fields: int | None = None) -> DataFrame:
    """Headerless delimited text as string columns ``_c0, _c1, ...`` (empty fields null).

    With ``n_fields`` the columns are fixed to that many, which avoids a schema inference
    pass over the data.
    """
    reader = spark.read.option("sep", sep).option("header", "false").option("mode", "PERMISSIVE")
    if n_fields:
        reader = reader.schema(", ".join(f"_c{i} string" for i in range(n_fields)))
    return reader.csv(paths)


def read_libsvm_file(spark: SparkSession, paths: str | list[str], num_features: int | None = None) -> DataFrame:
    """LIBSVM files as ``label double, features vector`` with 0-based indices.

    Passing ``num_features`` skips the pass that finds the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", str(num_features))
    return reader.load(paths)


def read_page_records(
    spark: SparkSession, paths: str | list[str], begin: str = "<page>", end: str = "</page>"
) -> DataFrame:
    """Page records of XML files with the exact cut of the line-table reader:
    ``dump_file, ordinal, start_line, record``.

    Unlike the split-at-end-marker file reader, a record left open at the end of a file
    (a truncated dump) yields nothing.
    """
    lines = read_line_table(spark, paths).select(
        F.col("path").alias("dump_file"), "line_no", F.col("value").alias("line")
    )
    return page_records(lines, begin=begin, end=end)
