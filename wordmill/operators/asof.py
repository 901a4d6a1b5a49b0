"""As-of join of a table with its own past, by one sort and without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import checkpoint_dir


def last_before(df: DataFrame, group: str, at: str, found: Column, out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest non-null ``found`` of the latest earlier rows of the same group.

    ``found`` is null for rows that don't count; "earlier" compares the timestamp ``at`` strictly, and of rows at the
    same time the greatest ``found`` wins.  Rows with a null group get null.

    The table is cut into ranges of (group, time), and each range is searched on its own.  What a range doesn't hold
    is carried over from the last range before it, by a table with one row for each range and group.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("__wm_micros", F.unix_micros(at)).withColumn("__wm_found", F.when(found.isNotNull(), F.struct("__wm_micros", found.alias("value"))))
    ranged = keyed.repartitionByRange(n, group, "__wm_micros").withColumn("__wm_part", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("__wm_part", group).orderBy("__wm_micros").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("__wm_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.where(F.col(group).isNotNull()).groupBy("__wm_part", group).agg(F.max("__wm_found").alias("last"))
    carried = parts.select("__wm_part", group, F.max("last").over(earlier).alias("__wm_carried")).where(F.col("__wm_carried").isNotNull())
    joined = ranged.withColumn("__wm_last", F.max("__wm_found").over(within)).join(carried, ["__wm_part", group], "left")
    value = F.when(F.col(group).isNotNull(), F.coalesce("__wm_last", "__wm_carried")["value"])
    return joined.withColumn(out_col, value).drop("__wm_micros", "__wm_found", "__wm_part", "__wm_last", "__wm_carried")
