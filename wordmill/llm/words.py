"""Normalised words and word shingles as column expressions that stay inside Spark's generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in order.  Null text counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_rows(words: Column, size: int) -> Column:
    """An array with a struct of ``size`` words for each position; near the end, the last fields are null."""
    shifted = [words, *(F.slice(words, i + 1, F.greatest(F.size(words) - i, F.lit(0))) for i in range(1, size))]
    return F.arrays_zip(*[column.alias(f"w{i}") for i, column in enumerate(shifted)])
