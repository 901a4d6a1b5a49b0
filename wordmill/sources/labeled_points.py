"""Labelled sparse vectors written as ``(label,(size,[i1,...],[v1,...]))`` text lines.

This is the text form of a labelled point with a sparse vector, with 0-based indices.  The
reader accepts optional spaces around every number, bracket and comma; the writer emits no
spaces and prints numbers as shortest round-trip decimals with at least one fractional digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.numbers import WHOLE_PATTERN, parse_decimal
from wordmill.sources.parsed import Parsed, first_failure, split_by_reason

# Spaces are allowed around every number, bracket and comma; they are removed first.
_AROUND_PUNCTUATION = r" *([()\[\],]) *"
# The compact line: label, size, index list and value list.  Every part is a run of
# characters that cannot contain its own delimiter, so matching is linear.
COMPACT_PATTERN = r"^\(([^,()\[\]]+),\(([^,()\[\]]+),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\)$"

INT_MAX = 2**31 - 1


def _list(group: Column) -> Column:
    return F.when(group == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(group, ",", -1))


def parse_labeled_points(lines: DataFrame, id_col: str = "line_id", value_col: str = "value") -> Parsed:
    """Valid rows: ``id, label double, size int, indices array<int>, values array<double>``.

    A line is valid when it reads ``(label,(size,[i1,...],[v1,...]))`` (spaces allowed around
    numbers, brackets and commas), the label and values are finite decimal numbers, the size
    is a positive int, the indices are whole numbers, strictly ascending and below the size,
    and there are as many indices as values (possibly none).
    """
    v = F.col(value_col)
    compact = F.regexp_replace(v, _AROUND_PUNCTUATION, "$1")
    staged = lines.select(F.col(id_col), v, compact.alias("__c"))
    c = F.col("__c")
    matched = c.rlike(COMPACT_PATTERN)

    def g(i: int) -> Column:
        return F.regexp_extract(c, COMPACT_PATTERN, i)

    staged = staged.select(
        F.col(id_col),
        v,
        matched.alias("__m"),
        F.when(matched, g(1)).alias("__label_text"),
        F.when(matched, g(2)).alias("__size_text"),
        F.when(matched, _list(g(3))).alias("__idx_text"),
        F.when(matched, _list(g(4))).alias("__val_text"),
    )
    staged = staged.select(
        "*",
        parse_decimal("__label_text").alias("__label"),
        F.when(F.col("__size_text").rlike(WHOLE_PATTERN), F.col("__size_text").try_cast("long")).alias("__size"),
        F.transform("__idx_text", lambda x: F.when(x.rlike(WHOLE_PATTERN), x.try_cast("long"))).alias("__idx"),
        F.transform("__val_text", lambda x: parse_decimal(x)).alias("__vals"),
    )
    idx = F.col("__idx")
    # Built-in array functions only: a column referenced inside a lambda would be inlined
    # and re-evaluated for every element.
    ascending = F.array_sort(F.array_distinct(idx)) == idx
    reason = first_failure(
        (F.col("__m"), "line does not match (label,(size,[indices],[values]))"),
        (F.col("__label").isNotNull(), "label is not a finite number"),
        ((F.col("__size") >= 1) & (F.col("__size") <= INT_MAX), "size is not a positive int"),
        (F.forall(idx, lambda i: i.isNotNull()), "index is not a whole number"),
        (F.size(idx) == F.size("__vals"), "indices and values differ in length"),
        (ascending, "indices are not strictly ascending"),
        ((F.size(idx) == 0) | (F.array_max(idx) < F.col("__size")), "index at or beyond size"),
        (F.forall("__vals", lambda x: x.isNotNull()), "value is not a finite number"),
    )
    return split_by_reason(
        staged,
        reason,
        [
            F.col(id_col),
            F.col("__label").alias("label"),
            F.col("__size").cast("int").alias("size"),
            F.transform(idx, lambda i: i.cast("int")).alias("indices"),
            F.col("__vals").alias("values"),
        ],
        [id_col, value_col],
    )


def _format_number(x: Column) -> Column:
    """Shortest round-trip decimal with at least one fractional digit (1.0, 0.5, 1.0E-5)."""
    s = x.cast("string")
    return F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)


def format_labeled_point(label: Column, size: Column, indices: Column, values: Column) -> Column:
    """The text line ``(label,(size,[i1,...],[v1,...]))`` without spaces."""
    return F.concat(
        F.lit("("),
        _format_number(label),
        F.lit(",("),
        size.cast("string"),
        F.lit(",["),
        F.array_join(F.transform(indices, lambda i: i.cast("string")), ","),
        F.lit("],["),
        F.array_join(F.transform(values, _format_number), ","),
        F.lit("]))"),
    )


def write_labeled_points(df: DataFrame, path: str) -> None:
    """Write ``label, size, indices, values`` rows as text lines; fail if ``path`` exists."""
    line = format_labeled_point(F.col("label"), F.col("size"), F.col("indices"), F.col("values"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_labeled_points(spark: SparkSession, path: str) -> Parsed:
    """Read a folder of labelled point text lines back into rows."""
    lines = spark.read.text(path).withColumn("line_id", F.monotonically_increasing_id())
    return parse_labeled_points(lines, id_col="line_id", value_col="value")
