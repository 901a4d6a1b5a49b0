"""How quality filters overlap: what each one removes, repeats or gets wrong, in every order of applying them.

Each text is read once for its counts.  After that a text is no more than a set of failed filters, so texts with
equal sets are added up, and the orders are worked out on those sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.lattice import slices
from wordmill.llm.text_scan import scan
from wordmill.session import checkpoint_dir

SIGNS = "#$%&*|"
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
SLICE_BYTES = 1 << 18


def failed_filters(df: DataFrame, text: str, least_words: int = 200, least_distinct: int = 50, most_capitals: int = 3) -> DataFrame:
    """Replace ``text`` by ``failed``, a sum of 1, 2, 4 and 8 for the filters A to D that it fails, and its ``digest``.

    A: fewer than ``least_words`` words.  B: under ``least_distinct`` percent of the words are distinct.  C: over
    ``most_capitals`` percent of the code points are capitals A-Z.  D: it holds one of ``#$%&*|``.  Null counts as
    empty, which fails A only.
    """
    others = [name for name in df.columns if name != text]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                texts = pc.fill_null(part.column(text), "")
                n = scan(texts, SIGNS.encode())
                fails = [
                    n["words"] < least_words,
                    100 * n["distinct"] < least_distinct * n["words"],
                    100 * n["capitals"] > most_capitals * n["points"],
                    n["signs"] > 0,
                ]
                failed = sum(np.int32(1 << i) * hit for i, hit in enumerate(fails)).astype(np.int32)
                digests = pa.array([hashlib.sha256(t.as_buffer()).digest() for t in texts.cast(pa.binary())], pa.binary())
                yield pa.RecordBatch.from_arrays([*map(part.column, others), pa.array(failed), digests], [*others, "failed", "digest"])

    kinds = ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in others)
    return df.select(*others, F.col(text).cast("string")).mapInArrow(judge, f"{kinds}, failed int, digest binary".removeprefix(", "))


def audit(df: DataFrame, key: str, text: str, part: str, labels: DataFrame, good: str, toxic: str) -> DataFrame:
    """Counts for each part of the table, each of the 120 orders of the filters A to E, and each step of an order.

    Filter E fails a text that equals the text of a smaller key, whether or not that one is removed; a null key
    counts as the greatest, and of rows that share text and key all but one fail.  ``part`` null is the empty string.
    ``labels`` marks keys with 1 in ``good`` and ``toxic``; keys without a mark, and null keys, are neither.

    Returns ``part``, ``filter_order``, ``step``, and how many texts are ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter, but an earlier one removed them); ``unique_fails`` (they fail this filter
    only), ``good_lost`` and ``toxic_lost`` (removed here), and ``shapley``, what the step's filter removes in all
    orders together.  An empty table gives no rows.
    """
    rows = df.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    marks = labels.groupBy(F.col(key).alias("key")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(n) for c, n in ((good, "good"), (toxic, "toxic"))))
    checkpoint_dir(df.sparkSession)
    judged = failed_filters(rows, "text").checkpoint().join(marks, "key", "left").fillna(0, ["good", "toxic"])
    kind = ["part", "good", "toxic", "failed"]
    same = judged.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct(F.col("key").isNull(), "key", *kind)).alias("first"))
    firsts = same.select("first.*").groupBy(kind).agg(F.count("*").alias("n"))
    everything = judged.groupBy(kind).agg(F.count("*").alias("n"))
    later = everything.unionByName(firsts.withColumn("n", -F.col("n"))).withColumn("failed", F.col("failed") + REPEATED)
    return orders_of(firsts.unionByName(later).groupBy(kind).agg(F.sum("n").alias("n")))


def orders_of(counts: DataFrame) -> DataFrame:
    """The audit's result from the number ``n`` of texts for each ``part``, ``good``, ``toxic`` and set ``failed``."""
    spark = counts.sparkSession
    steps = [
        ("".join(order), i + 1, sum(1 << FILTERS.index(x) for x in order[:i]), 1 << FILTERS.index(order[i]))
        for order in permutations(FILTERS)
        for i in range(len(FILTERS))
    ]
    orders = spark.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    own = [(before, 1 << i) for before in range(1 << len(FILTERS)) for i in range(len(FILTERS)) if not before >> i & 1]
    cases = F.explode(F.array(*(F.struct(F.lit(b).alias("before"), F.lit(f).alias("filter")) for b, f in own)))
    failed, before, this = F.col("failed"), F.col("case.before"), F.col("case.filter")
    gone, fails = failed.bitwiseAND(before) != 0, failed.bitwiseAND(this) != 0

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    cells = counts.withColumn("case", cases).groupBy("part", before.alias("before"), this.alias("filter")).agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(failed == this).alias("unique_fails"),
        total(~gone & fails & (F.col("good") == 1)).alias("good_lost"),
        total(~gone & fails & (F.col("toxic") == 1)).alias("toxic_lost"),
    )
    whole = cells.join(F.broadcast(orders), ["before", "filter"])
    shares = whole.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return whole.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
