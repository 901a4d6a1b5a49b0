"""Tables stored in buckets by a column, so that joins on it read them in place instead of shuffling them each time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def default_buckets(spark: SparkSession) -> int:
    """The session's number of shuffle partitions: rows grouped by the column then already lie in buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_buckets(df: DataFrame, column: str, path: str, buckets: int | None = None) -> str:
    """Write to the new folder ``path``, sorted within each bucket; returns the name of the session's table for it."""
    name = f"buckets_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").bucketBy(buckets or default_buckets(df.sparkSession), column).sortBy(column)
    writer.option("path", path).saveAsTable(name)
    return name
