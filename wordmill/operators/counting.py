"""Counting operators: word counts, value counts and top-k per group.

All counts are ``groupBy(...).agg(count)``, which Spark plans as a partial aggregate before
the shuffle and a final aggregate after it, so a hot key costs one row per map task in the
shuffle rather than one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_count(tokens: DataFrame, word_col: str = "word", keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (optionally within ``keys``): ``*keys, word, count``."""
    return tokens.groupBy(*keys, word_col).agg(F.count(F.lit(1)).alias("count"))


def word_count_per_row(df: DataFrame, words: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word within the array ``words`` of each row: ``*keys, word, count``.

    The words are counted where the row is, so none of them is shuffled or kept in a table of counts.
    """
    # Generators keep the steps apart, so that each array is built once and not for every element that looks into it.
    rows = df.select(*keys, F.explode(F.array(F.array_sort(words))).alias("__wm_words"))
    w = F.col("__wm_words")
    # In sorted words, the last of each kind stands before another one.
    last = F.transform(w, lambda x, i: F.when(~x.eqNullSafe(F.get(w, i + 1)), F.struct(x.alias("word"), (i + 1).alias("end"))))
    rows = rows.select(*keys, F.explode(F.array(F.filter(last, lambda x: x.isNotNull()))).alias("__wm_last"))
    last = F.col("__wm_last")
    ends_before = F.slice(F.concat(F.array(F.lit(0)), last["end"]), F.lit(1), F.size(last))
    counted = F.zip_with(last, ends_before, lambda x, end: F.struct(x["word"].alias("word"), (x["end"] - end).cast("long").alias("count")))
    return rows.where(F.size(last) > 0).select(*keys, F.inline(counted))


def value_counts(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Rows per distinct value of ``col``, null forming its own group: ``col, count``."""
    out = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    return out.withColumnRenamed(col, alias) if alias else out


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    shard_col: str | None = None,
    num_shards: int = 64,
) -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group (end it with a unique column) so the
    result is deterministic.  A single window over a hot group would sort the whole group
    in one task, so the selection runs in two steps: first within ``(group, shard)``,
    where the shard is a hash of ``shard_col``, then within the group over at most
    ``k * num_shards`` survivors.  The global top k of a group is always among the
    per-shard top k, so the result is exact.
    """
    keys = list(group_cols)
    if shard_col is not None and num_shards > 1:
        shard = F.pmod(F.xxhash64(F.col(shard_col)), F.lit(num_shards))
        staged = df.withColumn("__wm_shard", shard)
        w_shard = Window.partitionBy(*keys, "__wm_shard").orderBy(*order)
        df = (
            staged.withColumn("__wm_pos", F.row_number().over(w_shard))
            .where(F.col("__wm_pos") <= k)
            .drop("__wm_pos", "__wm_shard")
        )
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
