"""Conforming a table to a record shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def conform(df: DataFrame, source_cols: Sequence[str], schema: StructType) -> DataFrame:
    """Select ``source_cols``, rename them by position to the fields of ``schema`` and check
    that every type matches exactly.  A missing column or another type raises before any
    data is read, so the job fails without output."""
    missing = [c for c in source_cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; table has {df.columns}")
    if len(source_cols) != len(schema.fields):
        raise ValueError("the record shape and the selected columns differ in length")
    renamed = df.select(*source_cols).toDF(*[f.name for f in schema.fields])
    for field, actual in zip(schema.fields, renamed.schema.fields):
        if field.dataType != actual.dataType:
            raise TypeError(
                f"column {field.name!r} has type {actual.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return renamed
