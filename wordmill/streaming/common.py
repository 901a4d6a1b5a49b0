"""Shared streaming helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordmill.operators.versioned import snapshot_versions

Merge = Callable[[DataFrame], DataFrame]

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, backed up to the checkpoint) unless
    the session already chose a provider, so state larger than memory does not fail."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def parquet_stream(
    spark: SparkSession, source_dir: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """A stream of the rows of Parquet files appearing in ``source_dir``, or matching it if it is a pattern."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source_dir)


def batch_writer(output_dir: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``transform(batch)`` to ``output_dir/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id}")

    return write


def log_writer(output_dir: str, transform: Callable[[DataFrame], DataFrame], merge: Merge, compact_every: int = 20):
    """Like :func:`batch_writer`, for a table that :func:`read_log` puts together from all batches.

    Every ``compact_every`` batches the table so far is written out, so that readers need only the batches since.
    """
    write_batch = batch_writer(output_dir, transform)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id)
        spark, root = batch.sparkSession, _compacted(output_dir)
        if (batch_id + 1) % compact_every == 0 and batch_id not in snapshot_versions(spark, root):
            read_log(spark, output_dir, merge).write.mode("overwrite").parquet(f"{root}/v={batch_id}")

    return write


def read_log(spark: SparkSession, output_dir: str, merge: Merge) -> DataFrame:
    """The current table: ``merge`` over the last table written out and the batches since, with their ``batch``.

    Merging must give the same whether rows come at once or in parts that were merged before.
    """
    rows = spark.read.parquet(output_dir)
    finished = snapshot_versions(spark, _compacted(output_dir))
    if finished:
        table = spark.read.parquet(f"{_compacted(output_dir)}/v={finished[-1]}")
        rows = table.unionByName(rows.where(F.col("batch") > finished[-1]))
    return merge(rows)


def _compacted(output_dir: str) -> str:
    return f"{output_dir.rstrip('/')}-compacted"


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
