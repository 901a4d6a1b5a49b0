"""Headerless, space-delimited text read as string fields ``_c0, _c1, ...``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.numbers import parse_decimal, parse_int_truncated


def delimited_fields(
    lines: DataFrame, n_fields: int = 4, id_col: str = "line_id", value_col: str = "value", sep: str = " "
) -> DataFrame:
    """``id, _c0 .. _c{n-1}`` strings, as a CSV read with this separator and no header gives.

    Empty lines are skipped.  Each other line is cut at every single separator; the first
    ``n_fields`` pieces become the fields, later ones are dropped, missing ones are null, and
    an empty piece (from a leading, doubled or trailing separator) is null.  No trimming.
    """
    pieces = F.split(F.col(value_col), "\\Q" + sep + "\\E", -1)
    kept = lines.where(F.col(value_col) != F.lit("")).select(F.col(id_col), pieces.alias("__p"))
    cols = [
        F.nullif(F.get(F.col("__p"), i), F.lit("")).alias(f"_c{i}") for i in range(n_fields)
    ]
    return kept.select(F.col(id_col), *cols)


def typed_sample(fields: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Cast ``_c0`` to a double label and ``_c1.._c3`` to ints, unparseable values to null.

    Ints follow the legacy cast: the number is truncated toward zero ('2.5' gives 2,
    '1e2' gives 100) and values outside the 32-bit range give null.
    """
    return fields.select(
        F.col(id_col),
        parse_decimal("_c0").alias("_c0"),
        parse_int_truncated("_c1").alias("_c1"),
        parse_int_truncated("_c2").alias("_c2"),
        parse_int_truncated("_c3").alias("_c3"),
    )
