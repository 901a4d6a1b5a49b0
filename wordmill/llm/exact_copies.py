"""Exact copies among texts that arrive in loads, without comparing a load with all that came before.

Each load leaves an immutable snapshot: its distinct texts in buckets by digest, and one static filter for each bucket.
The digests of a new load pass the filters of their bucket first.  Most new texts end there; the few that a filter
lets through are joined with the stored bucket and compared byte by byte.  Copies within a load are grouped before,
so a text that makes up much of a load is screened once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm import fuse_filter
from wordmill.llm.buckets import default_buckets, write_buckets
from wordmill.session import scratch_path

MARKS = "load int, bucket int, filter binary, digest binary, code long"


def one_space(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ \\x09-\\x0D]+", " ")


class TextStore:
    """Snapshots of the distinct texts of all loads so far, in tables beneath the shared folder.

    ``buckets`` fits the largest load: a bucket is read by one task.  It is the session's number of shuffle partitions
    unless given, so that grouping a load already puts its texts into buckets.
    """

    def __init__(self, spark: SparkSession, buckets: int | None = None):
        self.spark = spark
        self.buckets = buckets or default_buckets(spark)
        self.folder = scratch_path(spark, "texts")
        self.tables: list[str] = []
        self.known: list[DataFrame] = []

    def add(self, df: DataFrame, key: str, text: str) -> None:
        """Take in a load: store its distinct texts, each with its smallest key, and look for them in earlier loads.

        A null key counts as the greatest.
        """
        load = len(self.tables)
        rows = df.select(F.col(key).alias("key"), one_space(F.col(text)).alias("text"))
        rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
        first = F.min(F.struct(F.col("key").isNull(), "key", "text")).alias("first")
        texts = rows.groupBy("digest").agg(F.count("*").alias("copies"), first).select("digest", "copies", "first.key", "first.text")
        self.tables.append(write_buckets(texts, "digest", f"{self.folder}/{load}/texts", self.buckets))
        self._codes(load).repartition(self.buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
            _filters, "load int, bucket int, filter binary"
        ).write.parquet(f"{self.folder}/{load}/filters")
        if load:
            found = self._compare(load, self._screen(load))
            found.write.parquet(f"{self.folder}/{load}/known")
            self.known.append(self.spark.read.parquet(f"{self.folder}/{load}/known"))

    def groups(self) -> DataFrame:
        """``load``, ``digest``, ``keep`` and ``size`` of each distinct text of each load.

        ``keep`` is the key that stands for the text: the smallest of the first load that holds it.
        """
        parts = [self.spark.table(t).select(F.lit(i).alias("load"), "digest", "copies", "key") for i, t in enumerate(self.tables)]
        own = reduce(DataFrame.unionByName, parts)
        if not self.known:
            return own.select("load", "digest", F.col("key").alias("keep"), F.col("copies").alias("size"))
        known = reduce(DataFrame.unionByName, self.known)
        owned = own.join(known, ["load", "digest"], "left").withColumn("owner", F.coalesce("earlier", "load"))
        sizes = owned.groupBy("digest", "owner").agg(F.sum("copies").alias("size"), F.min_by("key", "load").alias("keep"))
        return owned.select("load", "digest", "owner").join(sizes, ["digest", "owner"]).select("load", "digest", "keep", "size")

    def _codes(self, load: int) -> DataFrame:
        """Load, bucket and 64-bit code of each stored digest."""
        bucket = F.pmod(F.hash("digest"), F.lit(self.buckets)).cast("int")
        table = self.spark.table(self.tables[load])
        return table.select(F.lit(load).alias("load"), bucket.alias("bucket"), "digest", F.xxhash64("digest").alias("code"))

    def _screen(self, load: int) -> DataFrame:
        """Digests of a load that may be in earlier ones, with the number of the earlier load."""
        filters = self.spark.read.schema("load int, bucket int, filter binary").parquet(*(f"{self.folder}/{i}/filters" for i in range(load)))
        rows = filters.unionByName(self._codes(load), allowMissingColumns=True)
        dealt = rows.repartition(self.buckets, "bucket").sortWithinPartitions("bucket", F.col("filter").isNull())
        return dealt.select("load", "bucket", "filter", "digest", "code").mapInArrow(_positives, "digest binary, earlier int")

    def _compare(self, load: int, maybe: DataFrame) -> DataFrame:
        """``load``, ``digest`` and the first ``earlier`` load that holds the very same text."""
        maybe.write.parquet(path := f"{self.folder}/{load}/maybe")
        maybe, new = self.spark.read.parquet(path), self.spark.table(self.tables[load]).select("digest", "text")
        hits = [
            self.spark.table(table).select("digest", F.col("text").alias("old"))
            .join(maybe.where(F.col("earlier") == i), "digest").join(new, "digest")
            .where(F.col("old") == F.col("text")).select("digest", "earlier")
            for i, table in enumerate(self.tables[:load])
        ]
        return reduce(DataFrame.unionByName, hits).groupBy("digest").agg(F.min("earlier").alias("earlier")).withColumn("load", F.lit(load))


def _filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One filter for each bucket; the rows come sorted by bucket."""
    loads, bucket, codes = None, None, []

    def made() -> pa.RecordBatch:
        fuse = fuse_filter.build(np.concatenate(codes).view(np.uint64))
        return pa.RecordBatch.from_arrays([pa.array([loads], pa.int32()), pa.array([bucket], pa.int32()), pa.array([fuse])], ["load", "bucket", "filter"])

    for batch in batches:
        numbers, values = batch.column("bucket").to_numpy(), batch.column("code").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b and numbers[a] != bucket:
                if codes:
                    yield made()
                loads, bucket, codes = batch.column("load")[a].as_py(), int(numbers[a]), []
            codes.append(values[a:b])
    if codes:
        yield made()


def _positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests that some filter of their bucket lets through; a bucket's filters come before its digests."""
    bucket, filters = None, []
    for batch in batches:
        numbers, is_filter = batch.column("bucket").to_numpy(), batch.column("filter").is_valid().to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(numbers) | np.diff(is_filter.view(np.int8)) | is_filter[1:]) + 1).tolist(), len(numbers)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            if numbers[a] != bucket:
                bucket, filters = numbers[a], []
            if is_filter[a]:
                filters.append((batch.column("load")[a].as_py(), batch.column("filter")[a].as_py()))
                continue
            codes = batch.column("code").slice(a, b - a).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for load, fuse in filters:
                hits = np.flatnonzero(fuse_filter.contains(fuse, codes)) + a
                yield pa.RecordBatch.from_arrays([batch.column("digest").take(pa.array(hits)), pa.array(np.full(len(hits), load, np.int32))], ["digest", "earlier"])


def find_copies(loads: list[DataFrame], key: str, text: str) -> DataFrame:
    """For each row of all loads: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after each run of ASCII white space becomes one space; null counts as
    empty.  The row with the smallest key of the first load that has the text stays, one without a key only if no other
    row of that load has the text.  Rows that share both text and key stay or go together.
    """
    store = TextStore(loads[0].sparkSession)
    for df in loads:
        store.add(df, key, text)
    rows = [df.select(F.col(key).alias("key"), F.lit(i).alias("load"), F.sha2(one_space(F.col(text)), 256).alias("text_sha256")) for i, df in enumerate(loads)]
    marked = reduce(DataFrame.unionByName, rows).withColumn("digest", F.unhex("text_sha256"))
    return marked.join(store.groups(), ["load", "digest"]).select(
        F.col("key").alias(key), F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), F.col("key").eqNullSafe(F.col("keep")).alias("kept"), "text_sha256"
    )
