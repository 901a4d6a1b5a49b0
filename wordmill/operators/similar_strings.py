"""Pairs of strings within one or two edits, found without comparing all strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHORT = 16


def similar_pairs(strings: DataFrame, column: str, most_edits: int = 2) -> DataFrame:
    """``a, b, distance`` of distinct strings at an edit distance from 1 to ``most_edits``, ``a`` before ``b``.

    An edit inserts, deletes or replaces one code point.  Nulls are left out.  Two strings within the distance become
    equal when up to ``most_edits`` letters are taken from each, so short strings meet by what is left of them.  A long
    string has too many such rests; it is cut into ``most_edits + 1`` pieces, one of which the other string must hold
    nearly in its place.
    """
    if most_edits not in (1, 2):
        raise ValueError("strings can be joined at one or two edits")
    words = strings.select(F.col(column).alias("word")).where(F.col(column).isNotNull()).distinct()
    size = F.char_length("word")
    short, long = words.where(size <= SHORT + most_edits), words.where(size > SHORT)
    rests = short.select("word", F.explode(_rests(F.col("word"), most_edits)).alias("rest"))
    pairs = _meet(rests, rests, ["rest"]).unionByName(_meet(_pieces(long, most_edits), _places(long, most_edits), ["length", "piece", "part"]))
    distance = F.levenshtein("a", "b", most_edits)
    return pairs.distinct().withColumn("distance", distance).where(F.col("distance") > 0)


def _meet(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    pairs = left.withColumnRenamed("word", "x").join(right.withColumnRenamed("word", "y"), on).where(F.col("x") != F.col("y"))
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))


def _rests(word: Column, edits: int) -> Column:
    """The string itself and what is left without up to ``edits`` of its letters."""
    found = F.array(word)
    for _ in range(edits):
        shorter = F.transform(found, lambda w: F.transform(F.sequence(F.lit(0), F.char_length(w)), lambda i: F.concat(F.substring(w, F.lit(1), i), F.substring(w, i + 2, F.char_length(w)))))
        found = F.array_distinct(F.flatten(shorter))  # taking the letter behind the last one leaves the string as it is
    return found


def _bounds(length: Column, piece: Column, pieces: int) -> tuple[Column, Column]:
    """First place (from 1) and length of a piece of a string."""
    start = F.floor(length * piece / pieces).cast("int")
    return start + 1, F.floor(length * (piece + 1) / pieces).cast("int") - start


def _pieces(words: DataFrame, edits: int) -> DataFrame:
    """Each string by its length and each of its pieces."""
    rows = words.select("word", F.char_length("word").alias("length"), F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece"))
    start, size = _bounds(F.col("length"), F.col("piece"), edits + 1)
    return rows.withColumn("part", F.substring("word", start, size))


def _places(words: DataFrame, edits: int) -> DataFrame:
    """Each string by where it may hold a piece of a string that is no longer than itself."""
    shift, own = F.explode(F.sequence(F.lit(-edits), F.lit(edits))), F.char_length("word")
    rows = words.select("word", F.explode(F.sequence(own - edits, own)).alias("length"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("piece")).select("*", shift.alias("shift"))
    start, size = _bounds(F.col("length"), F.col("piece"), edits + 1)
    inside = (start + F.col("shift") >= 1) & (start + F.col("shift") + size - 1 <= F.char_length("word"))
    return rows.where(inside).select("word", "length", "piece", F.substring("word", start + F.col("shift"), size).alias("part")).distinct()
