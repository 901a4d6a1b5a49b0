"""Page records cut from XML export files as each file arrives.

Each export file must arrive whole within one micro-batch, so that the batch record cut applies
unchanged; the stream fails when lines of a file follow in a later batch, as the record between
them would be lost.  Records are written once per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.sources.xml_records import page_records
from wordmill.streaming.common import batch_writer, parquet_stream, run_available

DUMP_LINES_SCHEMA = "dump_file string, line_no long, line string"


def check_whole_files(batch: DataFrame, batch_id: int, files_dir: str) -> None:
    """Note the export files of this batch in ``files_dir``; fail if an earlier batch held lines of one of them."""
    files = batch.select("dump_file").distinct()
    files.write.mode("overwrite").parquet(f"{files_dir}/batch={batch_id}")
    earlier = batch.sparkSession.read.parquet(files_dir).where(F.col("batch") < batch_id)
    parted = [row.dump_file for row in files.join(earlier, "dump_file", "left_semi").limit(5).collect()]
    if parted:
        raise ValueError(f"export files must arrive whole, but more lines came for {', '.join(parted)}")


def start_wiki_records(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the streaming record cut; returns the running query.

    The names of the files seen are kept beside the output, in ``<output_dir>-files``.
    """
    lines = parquet_stream(spark, source_dir, DUMP_LINES_SCHEMA, max_files)
    write_records = batch_writer(output_dir, page_records)

    def write(batch: DataFrame, batch_id: int) -> None:
        check_whole_files(batch, batch_id, f"{output_dir.rstrip('/')}-files")
        write_records(batch, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def record_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """All records written so far: ``dump_file, ordinal, start_line, record``."""
    return spark.read.parquet(output_dir).select("dump_file", "ordinal", "start_line", "record")


def run_wiki_records(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str, **kw) -> DataFrame:
    run_available(start_wiki_records(spark, source_dir, checkpoint_dir, output_dir, **kw))
    return record_table(spark, output_dir)
