"""Raw XML records cut out of export files by literal begin and end markers.

A record starts at an occurrence of the exact begin marker and ends with the first end
marker after it in the same file, both markers included; scanning resumes after that end.
A start tag with attributes (``<page id="7">``) is not a marker, nothing inside a record is
parsed or trimmed, and a begin marker with no end after it yields nothing.

:func:`page_records` works on a table of file lines.  A file may be far larger than one
task can hold, so files are cut into chunks of a fixed number of lines, and the text is
shuffled once by chunk:

1. lines are split into pieces that begin at a begin marker or stop after an end marker;
   the last marker before a piece says whether the piece lies inside a record;
2. one row per chunk tells how the chunk leaves off and how many records start in it; a
   running sum over those few rows gives each chunk its first ordinal and the state in
   which it begins;
3. the pieces of a record are joined within their chunk, then across chunks.

:func:`read_xml_records` reads files directly, splitting the stream at the end marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHUNK_LINES = 8192


def _quote(marker: str) -> str:
    return "\\Q" + marker + "\\E"


def page_records(
    lines: DataFrame,
    file_col: str = "dump_file",
    line_no_col: str = "line_no",
    line_col: str = "line",
    begin: str = "<page>",
    end: str = "</page>",
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """``dump_file, ordinal, start_line, record`` for every closed record of every file.

    Rows with a null file, line number or line are left out.
    """
    src = lines.select(
        F.col(file_col).alias("file"), F.col(line_no_col).alias("line_no"), F.col(line_col).alias("line")
    ).dropna()
    # A chunk that can't be null spares one side of the join below a filter, so both share one shuffle.
    chunk = F.coalesce(F.floor(F.col("line_no") / chunk_lines), F.lit(0))
    chunked = src.withColumn("chunk", chunk).repartition("file", "chunk")
    has_marker = F.col("line").contains(begin) | F.col("line").contains(end)
    cut = F.when(has_marker, F.split("line", f"(?={_quote(begin)})|(?<={_quote(end)})", -1)).otherwise(F.array("line"))
    pieces = chunked.select("file", "chunk", "line_no", F.xxhash64("line").alias("tie"), F.posexplode(cut).alias("at", "piece"))

    in_chunk = Window.partitionBy("file", "chunk").orderBy("line_no", "tie", "at")
    so_far = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opens, closes = F.col("piece").startswith(begin), F.col("piece").endswith(end)
    # Whether a record is open before and after a piece; null where no marker of the chunk tells.
    marked = pieces.withColumn("opens", opens).withColumn("closes", closes)
    marked = marked.withColumn("after", F.when(F.col("closes"), False).when(F.col("opens"), True)).select(
        "*",
        F.row_number().over(in_chunk).alias("place"),
        F.last("after", ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    # The chunk's first marker starts a record only if none is open from an earlier chunk.
    marked = marked.withColumn("starts", F.count_if(F.col("opens") & ~F.col("before")).over(so_far)).withColumn(
        "may_start", F.count_if(F.col("opens") & F.col("before").isNull()).over(so_far)
    )

    earlier = Window.partitionBy("file").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        marked.groupBy("file", "chunk")
        .agg(
            F.max_by(F.coalesce("after", "before"), "place").alias("leaves_open"),
            F.max(F.when(F.col("closes"), F.struct("chunk", "place"))).alias("last_end"),
            F.max("starts").alias("starts"),
            F.max("may_start").alias("may_start"),
        )
        .withColumn("entered", F.coalesce(F.last("leaves_open", ignorenulls=True).over(earlier), F.lit(False)))
        .withColumn("own", F.col("starts") + F.when(F.col("entered"), 0).otherwise(F.col("may_start")))
        .select(
            "file",
            "chunk",
            "entered",
            F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("records_before"),
            F.max("last_end").over(Window.partitionBy("file")).alias("last_end"),
        )
    )

    inside = F.coalesce("before", "entered")
    started = F.col("starts") + F.when(F.col("entered"), 0).otherwise(F.col("may_start"))
    line_break = F.when(inside & (F.col("at") == 0), "\n").otherwise("")
    parts = (
        marked.join(chunks, ["file", "chunk"])
        .where((inside | F.col("opens")) & (F.struct("chunk", "place") <= F.col("last_end")))
        .select(
            "file",
            "chunk",
            "line_no",
            (F.col("records_before") + started).alias("ordinal"),
            F.struct("place", F.concat(line_break, "piece").alias("text")).alias("part"),
        )
        .groupBy("file", "chunk", "ordinal")
        .agg(F.min("line_no").alias("line_no"), _joined("part").alias("text"))
    )
    records = parts.groupBy("file", "ordinal").agg(
        F.min("line_no").alias("start_line"), _joined(F.struct("chunk", "text")).alias("record")
    )
    return records.select(F.col("file").alias(file_col), "ordinal", F.col("start_line").cast("long"), "record")


def _joined(part: Column | str) -> Column:
    """The ``text`` fields of a group's structs, joined in the order of the field before."""
    return F.array_join(F.array_sort(F.collect_list(part))["text"], "")


def read_xml_records(spark: SparkSession, paths: str | list[str], begin: str = "<page>", end: str = "</page>") -> DataFrame:
    """Records of XML files read directly: ``file, record``.

    The files are read as a text stream split at ``end`` (a splittable read, so large files
    spread over many tasks); each chunk holding ``begin`` yields the text from its first
    ``begin`` plus the end marker.  ``paths`` may be a list or a comma-separated string.

    Limit: the split hides whether the last chunk of a file was terminated, so a truncated
    final record looks closed.  Use :func:`page_records` on a line table when files may be
    truncated.
    """
    if isinstance(paths, str):
        paths = [p for p in paths.split(",") if p]
    chunks = spark.read.option("lineSep", end).text(paths).select(
        F.input_file_name().alias("file"), F.col("value")
    )
    at = F.instr(F.col("value"), begin)
    return chunks.where(at > 0).select(
        "file", F.concat(F.col("value").substr(at, F.length("value") - at + 1), F.lit(end)).alias("record")
    )
