"""Schema checks run at the top of ``_fit`` and ``_transform``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType


def require_column(df: DataFrame, name: str, kind: type[DataType] | tuple[type[DataType], ...]) -> None:
    """Fail unless ``name`` exists in ``df`` with a type of ``kind``."""
    if name not in df.columns:
        raise ValueError(f"input column {name!r} does not exist; columns are {df.columns}")
    dtype = df.schema[name].dataType
    if not isinstance(dtype, kind):
        raise TypeError(f"column {name!r} has type {dtype.simpleString()}, expected {kind}")


def require_numeric(df: DataFrame, name: str) -> None:
    require_column(df, name, NumericType)


def require_absent(df: DataFrame, name: str) -> None:
    """Fail when the output column already exists."""
    if name in df.columns:
        raise ValueError(f"output column {name!r} already exists")
