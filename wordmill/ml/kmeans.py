"""K-means: built-in training, centre polishing, stable numbering and a portable model.

``pyspark.ml.clustering.KMeans`` does the seeding (k-means||) and the Lloyd iterations.
:func:`fit_centres` runs it until no centre moves by more than rounding noise, which means
every centre is the mean of the rows nearest to it; if even a generous
iteration budget does not get there, Lloyd steps continue as DataFrame aggregations (one
per step, k x d numbers to the driver).  Centres are renumbered by a caller-given key,
because cluster ids from the seeding are arbitrary.

:class:`NearestCentreModel` holds the centres as a parameter, scores with native array
expressions (sparse vectors are never densified) and saves or loads like any ML stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.functions.vectors import argmin_with_value, squared_distance_sparse, vector_parts
from wordmill.ml.validation import require_absent, require_column

MOST_ITERATIONS_FACTOR = 25
TOLERANCE = 1e-10  # above the rounding noise of sums that arrive in another order
# Widest dense vector whose distances are unrolled into plain arithmetic (code-generated);
# wider or sparse vectors use a higher-order function over the stored entries.
UNROLL_WIDTH = 128


def _dense_distance(values: Column, centre: Sequence[float]) -> Column:
    terms = [(F.get(values, i) - F.lit(float(c))) * (F.get(values, i) - F.lit(float(c))) for i, c in enumerate(centre)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def nearest_centre(
    indices: Column, values: Column, centres: Sequence[Sequence[float]], dense: Column | None = None
) -> tuple[Column, Column]:
    """(cluster id, squared distance) of the nearest centre; ties go to the lowest id.

    ``dense`` marks rows stored densely with the centres' width; for those, when the width
    is at most ``UNROLL_WIDTH``, distances are unrolled into generated code.
    """
    width = len(centres[0]) if centres else 0
    sparse = [squared_distance_sparse(indices, values, c) for c in centres]
    if dense is None or not 0 < width <= UNROLL_WIDTH:
        return argmin_with_value(sparse)
    dists = [F.when(dense, _dense_distance(values, c)).otherwise(sp) for c, sp in zip(centres, sparse)]
    return argmin_with_value(dists)


def _layout(df: DataFrame, features_col: str) -> tuple[bool, int, int]:
    """(every row dense?, smallest width, largest width) of a vector column."""
    s = F.unwrap_udt(F.col(features_col))
    size = F.when(s.getField("type") == F.lit(0), s.getField("size")).otherwise(F.size(s.getField("values")))
    r = df.agg(
        F.min(s.getField("type")).alias("t0"), F.max(s.getField("type")).alias("t1"),
        F.min(size).alias("w0"), F.max(size).alias("w1"),
    ).first()
    return (r["t0"] == 1 and r["t1"] == 1), int(r["w0"] or 0), int(r["w1"] or 0)


def _dense_means(values: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """One Lloyd step over dense rows of a small width: one aggregate row per cluster."""
    d = len(centres[0])
    v = F.col("values")
    pred, _ = nearest_centre(F.lit(None), v, centres, dense=F.lit(True))
    sums = (
        values.select(pred.alias("cluster"), *[F.get(v, i).alias(f"x{i}") for i in range(d)])
        .groupBy("cluster")
        .agg(F.count(F.lit(1)).alias("n"), *[F.sum(f"x{i}").alias(f"s{i}") for i in range(d)])
        .collect()
    )
    new = [list(c) for c in centres]
    for r in sums:
        if r["n"]:
            new[r["cluster"]] = [r[f"s{i}"] / r["n"] for i in range(d)]
    return new


def _means(parts: DataFrame, centres: list[list[float]]) -> list[list[float]]:
    """One Lloyd step: the mean of the rows nearest to each centre, in one aggregation.

    Each row contributes its stored entries plus an entry at index -1 carrying 1, so the
    same group-by returns per-cluster coordinate sums and member counts.  An empty
    cluster keeps its centre.
    """
    pred, _ = nearest_centre(F.col("indices"), F.col("values"), centres)
    entries = F.arrays_zip(
        F.concat(F.col("indices"), F.array(F.lit(-1))).alias("i"),
        F.concat(F.col("values"), F.array(F.lit(1.0))).alias("v"),
    )
    sums = (
        parts.select(pred.alias("cluster"), F.explode(entries).alias("e"))
        .groupBy("cluster", F.col("e.i").alias("i"))
        .agg(F.sum("e.v").alias("s"))
        .collect()
    )
    sizes = {r["cluster"]: r["s"] for r in sums if r["i"] == -1}
    new = [list(c) if not sizes.get(k) else [0.0] * len(c) for k, c in enumerate(centres)]
    for r in sums:
        k = r["cluster"]
        if r["i"] >= 0 and sizes.get(k):
            new[k][r["i"]] = r["s"] / sizes[k]
    return new


def _close(a: list[list[float]], b: list[list[float]], tol: float = 1e-12) -> bool:
    return all(
        abs(x - y) <= tol * max(1.0, abs(x), abs(y)) for ca, cb in zip(a, b) for x, y in zip(ca, cb)
    )


def fit_centres(
    df: DataFrame,
    features_col: str,
    k: int,
    max_iter: int = 20,
    seed: int = 42,
    order_key: Callable[[list[float]], tuple] | None = None,
    max_polish: int = 100,
) -> list[list[float]]:
    """Train k-means and return converged centres, renumbered by ``order_key``.

    MLlib stops when no centre moves by more than rounding noise, that is when the assignment is stable and
    every centre is the mean of its members.  A run that reaches 25 times ``max_iter`` iterations goes on from
    there with Lloyd steps as DataFrame aggregations.
    The default order is lexicographic on the coordinates.
    """
    # MLlib caches its own vector RDD when the input is not cached, which is faster across
    # iterations than re-reading a cached DataFrame.
    data = df.select(features_col)
    try:
        cap = max_iter * MOST_ITERATIONS_FACTOR
        model = KMeans(k=k, maxIter=cap, seed=seed, tol=TOLERANCE, featuresCol=features_col, initMode="k-means||").fit(data)
        centres = [[float(x) for x in c] for c in model.clusterCenters()]
        if model.summary.numIter == cap:
            data = data.persist(StorageLevel.MEMORY_AND_DISK)
            centres = _polish(data, features_col, centres, max_polish)
    finally:
        data.unpersist()
    key = order_key or (lambda c: tuple(c))
    return sorted(centres, key=key)


def _polish(data: DataFrame, features_col: str, centres: list[list[float]], max_steps: int) -> list[list[float]]:
    """Lloyd steps as DataFrame aggregations until the centres stop moving."""
    all_dense, w0, w1 = _layout(data, features_col)
    parts = vector_parts(features_col)
    cols = data.select(parts["indices"].alias("indices"), parts["values"].alias("values"))
    step = _means
    if all_dense and w0 == w1 and 0 < w1 <= UNROLL_WIDTH:
        cols = data.select(parts["values"].alias("values"))
        step = _dense_means
    for _ in range(max_steps):
        new = step(cols, centres)
        if _close(new, centres):
            return new
        centres = new
    return centres


class NearestCentreModel(Model, HasFeaturesCol, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Assigns each vector to the nearest of fixed centres and reports the squared distance."""

    centres = Param(
        Params._dummy(), "centres", "cluster centres, in cluster id order", typeConverter=TypeConverters.toList
    )
    distanceCol = Param(
        Params._dummy(), "distanceCol", "output column of the squared distance", typeConverter=TypeConverters.toString
    )

    @keyword_only
    def __init__(
        self,
        *,
        centres: list | None = None,
        featuresCol: str = "features",
        predictionCol: str = "prediction",
        distanceCol: str = "dist_sq",
    ):
        super().__init__()
        self._setDefault(featuresCol="features", predictionCol="prediction", distanceCol="dist_sq", centres=[])
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def getCentres(self) -> list[list[float]]:
        return [[float(x) for x in c] for c in self.getOrDefault(self.centres)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = self.getFeaturesCol()
        require_column(dataset, features, VectorUDT)
        pred_col, dist_col = self.getPredictionCol(), self.getOrDefault(self.distanceCol)
        require_absent(dataset, pred_col)
        require_absent(dataset, dist_col)
        parts = vector_parts(features)
        centres = self.getCentres()
        raw = F.unwrap_udt(F.col(features))
        dense = (raw.getField("type") == F.lit(1)) & (F.size(raw.getField("values")) == F.lit(len(centres[0]) if centres else 0))
        pred, dist = nearest_centre(parts["indices"], parts["values"], centres, dense=dense)
        return dataset.withColumn(pred_col, pred).withColumn(dist_col, dist)
