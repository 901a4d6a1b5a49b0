"""Scalar expressions: tolerant number parsing, label encodings and small row functions.

Spark runs with ANSI mode, where a bad cast raises.  Parsing here validates the text with a
pattern first, so malformed values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  NaN, Infinity, hex and commas are not numbers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number written without sign, fraction or exponent.
WHOLE_PATTERN = r"^[0-9]+$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: ColumnOrName) -> Column:
    """A finite decimal number as a double, else null (exponent notation allowed)."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_int_truncated(c: ColumnOrName) -> Column:
    """A decimal number truncated toward zero as a 32-bit int; null when not a number or
    out of range.  ``'2.5'`` gives 2, ``'1e2'`` gives 100, ``'2147483648'`` gives null."""
    return parse_decimal(c).try_cast("int")


def binary_label(c: ColumnOrName, positive: str = "M") -> Column:
    """1.0 when the value equals ``positive`` exactly, otherwise 0.0 (null included)."""
    c = _col(c)
    return F.when(c == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def even_flag(c: ColumnOrName) -> Column:
    """1 when the number is even, else 0; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), (c % 2 == 0).cast("int"))


def add_one(c: ColumnOrName) -> Column:
    """The value plus one (ANSI mode raises on int overflow)."""
    return _col(c) + F.lit(1)


def repeat_string(s: ColumnOrName, n: ColumnOrName) -> Column:
    """The string repeated n times with no separator; n <= 0 gives the empty string."""
    return F.repeat(_col(s), _col(n))
