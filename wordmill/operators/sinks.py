"""Text sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_pairs_text(df: DataFrame, path: str, key_col: str = "word", count_col: str = "count") -> None:
    """Write each row as the line ``(key,count)``, unescaped, in the DataFrame's order.

    Part files follow the partition order of a sorted DataFrame, so reading the folder's
    files in name order gives the rows in delivered order.  The write fails, writing
    nothing, when ``path`` already exists.
    """
    line = F.format_string("(%s,%d)", F.col(key_col), F.col(count_col)).alias("value")
    df.select(line).write.mode("errorifexists").text(path)
