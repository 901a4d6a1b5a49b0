"""Dense numbering of rows in a total order, without gathering a table or group in one task.

``row_number()`` over a window without ``partitionBy`` moves every row into one partition,
and a window partitioned by a hot key does the same for that key.  Instead:

1. add a tie-breaker (``monotonically_increasing_id`` of the input) so even identical rows
   have distinct sort keys and a hot value can be split across partitions;
2. range-partition on ``(group, order, tie)`` and sort within partitions;
3. checkpoint, so that the partition contents are fixed once: range boundaries come from a
   sample and would differ if the plan were evaluated twice;
4. read each row's position inside its partition from ``monotonically_increasing_id``
   (its low 33 bits), count rows per ``(partition, group)`` and turn those counts into
   offsets with a window over that small table;
5. join the offsets back.  The offset table has at most ``partitions + groups`` rows; it
   is broadcast when it proves to have at most ``BROADCAST_OFFSETS`` rows (it is read with
   that limit first), and joined with a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordmill.session import checkpoint_dir

_LOCAL_MASK = (1 << 33) - 1
BROADCAST_OFFSETS = 100_000


def sequence_number(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    out_col: str = "index",
    group_cols: Sequence[str] = (),
    start: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Append ``out_col``: the position of each row in ``order_cols`` order within its
    group (or the whole table), counting from ``start`` without gaps or repeats.

    Rows that are equal in every order column get consecutive numbers in an arbitrary but
    fixed order.  The result does not depend on how the input is partitioned.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [F.col(g) for g in group_cols]
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    tie = F.col("__wm_tie")
    keyed = df.withColumn("__wm_tie", F.monotonically_increasing_id())
    ranged = (
        keyed.repartitionByRange(n, *groups, *orders, tie)
        .sortWithinPartitions(*groups, *orders, tie)
        .checkpoint(eager=True)
    )
    mid = F.monotonically_increasing_id()
    placed = ranged.withColumn("__wm_part", F.shiftright(mid, 33)).withColumn(
        "__wm_local", mid.bitwiseAND(F.lit(_LOCAL_MASK))
    )
    part_keys = ["__wm_part", *group_cols]
    counts = placed.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias("__wm_n"), F.min("__wm_local").alias("__wm_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("__wm_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(
        "__wm_offset", F.coalesce(F.sum("__wm_n").over(w), F.lit(0))
    ).drop("__wm_n")
    head = offsets.limit(BROADCAST_OFFSETS + 1).collect()
    if len(head) <= BROADCAST_OFFSETS:
        offsets = F.broadcast(spark.createDataFrame(head, offsets.schema))
    joined = placed.join(offsets, on=[placed[k].eqNullSafe(offsets[k]) for k in part_keys])
    for k in part_keys:
        joined = joined.drop(offsets[k])
    number = (
        F.col("__wm_offset") + F.col("__wm_local") - F.col("__wm_first") + F.lit(start)
    ).cast("long")
    return joined.withColumn(out_col, number).drop(
        "__wm_tie", "__wm_part", "__wm_local", "__wm_first", "__wm_offset"
    )
