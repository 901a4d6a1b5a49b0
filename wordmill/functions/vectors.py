"""Vector builders and distances, as JVM expressions (no Python UDFs).

``array_to_vector`` builds dense ML vectors.  Sparse ML vectors are built by reading a JSON
struct ``{type: 0, size, indices, values}`` into a ``VectorUDT`` field, which Spark
converts natively.  ``unwrap_udt`` exposes any ML vector as that same struct, so sparse
vectors are read without densifying them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VECTOR_HOLDER = T.StructType([T.StructField("v", VectorUDT())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dense_vector(values: Column | str) -> Column:
    """A dense ML vector from an ``array<double>`` column; null when any element is null.

    The guard keeps the conversion safe wherever the optimizer evaluates it, including on
    rows that a later filter would drop.
    """
    c = _col(values)
    return F.when(F.forall(c, lambda x: x.isNotNull()), array_to_vector(c))


def sparse_vector(size: Column | int, indices: Column | str, values: Column | str) -> Column:
    """A sparse ML vector from a size, 0-based ascending indices and values."""
    size_col = F.lit(size) if isinstance(size, int) else _col(size)
    holder = F.struct(
        F.struct(
            F.lit(0).alias("type"),
            size_col.cast("int").alias("size"),
            _col(indices).alias("indices"),
            _col(values).cast("array<double>").alias("values"),
        ).alias("v")
    )
    return F.from_json(F.to_json(holder), _VECTOR_HOLDER).getField("v")


def vector_parts(v: Column | str) -> dict[str, Column]:
    """``size``, ``indices`` and ``values`` of a dense or sparse ML vector column.

    For a dense vector the indices are ``0..size-1``.
    """
    s = F.unwrap_udt(_col(v))
    is_sparse = s.getField("type") == F.lit(0)
    size = F.when(is_sparse, s.getField("size")).otherwise(F.size(s.getField("values")))
    indices = F.when(is_sparse, s.getField("indices")).otherwise(
        F.sequence(F.lit(0), F.size(s.getField("values")) - 1)
    )
    return {"size": size, "indices": indices, "values": s.getField("values")}


def squared_distance_sparse(indices: Column, values: Column, centre: Sequence[float]) -> Column:
    """Squared distance between a sparse vector and a fixed dense centre.

    ``||c||^2 + sum over stored entries of ((v - c_i)^2 - c_i^2)``: only stored entries are
    visited, so the vector is never densified.
    """
    c = F.array(*[F.lit(float(v)) for v in centre])
    norm = sum(float(v) * float(v) for v in centre)
    pairs = F.arrays_zip(indices.alias("i"), values.alias("v"))
    return F.aggregate(
        pairs,
        F.lit(norm),
        lambda acc, p: acc
        + (p["v"] - F.try_element_at(c, p["i"] + 1)) * (p["v"] - F.try_element_at(c, p["i"] + 1))
        - F.try_element_at(c, p["i"] + 1) * F.try_element_at(c, p["i"] + 1),
    )


def argmin_with_value(distances: Sequence[Column]) -> tuple[Column, Column]:
    """(0-based index of the smallest value, ties to the lowest index; the smallest value)."""
    arr = F.array(*distances)
    best = F.array_min(arr)
    return (F.array_position(arr, best) - 1).cast("int"), best


def argmax_with_value(scores: Column) -> tuple[Column, Column]:
    """(0-based index of the largest element of an array, ties lowest; the largest value)."""
    best = F.array_max(scores)
    return (F.array_position(scores, best) - 1).cast("int"), best
