"""LIBSVM text: ``label index:value index:value ...`` with 1-based ascending indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.numbers import DECIMAL_PATTERN, parse_decimal
from wordmill.sources.parsed import Parsed, first_failure, split_by_reason

_PAIR = r"^([0-9]+):([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)$"
INT_MAX = 2**31 - 1


def parse_libsvm(
    lines: DataFrame, id_col: str = "line_id", value_col: str = "value", non_negative: bool = False
) -> Parsed:
    """Valid rows: ``id, label double, indices array<int> (0-based), values array<double>``.

    After trailing spaces are dropped, fields are separated by single spaces: a numeric label,
    then ``index:value`` pairs with whole indices from 1, strictly ascending, and finite values
    (non-negative when ``non_negative``).  Blank lines, ``#`` comments, doubled spaces, index
    0 and repeated or descending indices are rejected with a reason.  The vector width is
    not known per line; see :func:`with_common_size`.
    """
    v = F.rtrim(F.col(value_col))
    fields = F.split(v, " ", -1)
    pairs = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
    staged = lines.select(
        F.col(id_col),
        F.col(value_col),
        v.alias("__v"),
        F.get(fields, 0).alias("__label_text"),
        pairs.alias("__pairs"),
    )
    p = F.col("__pairs")
    idx = F.transform(p, lambda x: F.regexp_extract(x, _PAIR, 1).try_cast("long"))
    vals = F.transform(p, lambda x: parse_decimal(F.regexp_extract(x, _PAIR, 2)))
    staged = staged.withColumn("__idx", idx).withColumn("__vals", vals)
    i = F.col("__idx")
    ascending = F.array_sort(F.array_distinct(i)) == i
    checks = [
        (F.col("__v") != F.lit(""), "blank line"),
        (~F.col("__v").startswith("#"), "comment line"),
        (F.col("__label_text").rlike(DECIMAL_PATTERN), "label is not a number"),
        (parse_decimal("__label_text").isNotNull(), "label is not finite"),
        (F.forall(p, lambda x: x.rlike(_PAIR)), "field is not index:value"),
        (F.forall(i, lambda k: (k >= 1) & (k <= F.lit(INT_MAX))), "index is not a whole number from 1"),
        (ascending, "indices are not strictly ascending"),
        (F.forall("__vals", lambda x: x.isNotNull()), "value is not finite"),
    ]
    if non_negative:
        checks.append((F.forall("__vals", lambda x: x >= 0), "negative value"))
    return split_by_reason(
        staged,
        first_failure(*checks),
        [
            F.col(id_col),
            parse_decimal("__label_text").alias("label"),
            F.transform(i, lambda k: (k - 1).cast("int")).alias("indices"),
            F.col("__vals").alias("values"),
        ],
        [id_col, value_col],
    )


def with_common_size(rows: DataFrame, indices_col: str = "indices") -> DataFrame:
    """Add ``size``: the largest 1-based index over all rows, as the width of every vector.

    The width is one scalar from a global aggregate (partial maxima per task, then one
    merge), added back as a literal.
    """
    width = rows.agg(F.max(F.array_max(F.col(indices_col)) + 1).alias("w")).first()["w"]
    return rows.withColumn("size", F.lit(int(width or 0)).cast("int"))
