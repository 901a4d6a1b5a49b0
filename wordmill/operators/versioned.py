"""A keyed table kept as numbered snapshot folders on the cluster file system.

Each change writes a complete new snapshot ``<root>/v=<n>``; readers take the highest
snapshot that finished writing (it holds ``_SUCCESS``).  Earlier snapshots stay, so a
reader in the middle of a query is never affected by a writer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordmill.session import checkpoint_dir


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Finished snapshot numbers under ``root``, ascending."""
    fs, jvm = _fs(spark, root)
    base = jvm.org.apache.hadoop.fs.Path(root)
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = snapshot_versions(spark, root)
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]}") if versions else None


def merge_snapshot(
    spark: SparkSession, root: str, updates: DataFrame, reduce: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, bool]:
    """Merge ``updates`` into the latest snapshot with ``reduce`` (one row per key).

    A new snapshot is written only when the merged table differs from the current one, so
    repeating the same updates leaves the table as it is.  Returns the current table and
    whether a snapshot was written.
    """
    current = read_latest(spark, root)
    merged = reduce(updates if current is None else current.unionByName(updates))
    if current is not None:
        checkpoint_dir(spark)
        merged = merged.select(*current.columns).checkpoint()  # compared twice and written once
        unchanged = merged.exceptAll(current).isEmpty() and current.exceptAll(merged).isEmpty()
        if unchanged:
            return current, False
    versions = snapshot_versions(spark, root)
    target = f"{root.rstrip('/')}/v={(versions[-1] + 1) if versions else 1}"
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target), True
