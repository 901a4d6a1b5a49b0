"""Point files: one point per line, written as space-separated decimal numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.functions.numbers import DECIMAL_PATTERN, parse_decimal
from wordmill.sources.parsed import Parsed, first_failure, split_by_reason


def parse_points(lines: DataFrame, id_col: str = "point_id", value_col: str = "value", dims: int = 3) -> Parsed:
    """Parse ``value`` into ``features array<double>`` of exactly ``dims`` numbers.

    The value is trimmed of whitespace at both ends and split on runs of spaces.  Every field
    must be a finite decimal number (sign, fraction and exponent allowed); ``NaN``, ``n/a``,
    commas and empty lines are rejected with a reason.
    """
    trimmed = F.regexp_replace(F.col(value_col), r"^\s+|\s+$", "")
    fields = F.split(trimmed, " +", -1)
    numbers = F.transform(fields, lambda f: parse_decimal(f))
    staged = lines.select(
        F.col(id_col), F.col(value_col), trimmed.alias("__t"), fields.alias("__f"), numbers.alias("__n")
    )
    reason = first_failure(
        (F.col("__t") != F.lit(""), "empty line"),
        (F.size("__f") == F.lit(dims), f"not exactly {dims} fields"),
        (F.forall("__f", lambda f: f.rlike(DECIMAL_PATTERN)), "field is not a decimal number"),
        (F.forall("__n", lambda x: x.isNotNull()), "number is not finite"),
    )
    return split_by_reason(
        staged,
        reason,
        [F.col(id_col), F.col("__n").alias("features")],
        [id_col, value_col],
    )
