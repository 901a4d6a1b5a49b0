"""Jobs over ``point_lines``: parse points, assign them to centres, train and reuse k-means.

A point line holds three space-separated decimal numbers; other lines are quarantined by
:func:`wordmill.sources.points.parse_points`.  Clusters are numbered by ascending centre
``x``, then ``y``, then ``z``.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordmill.functions.vectors import dense_vector
from wordmill.ml.kmeans import NearestCentreModel, fit_centres
from wordmill.session import read_table, scratch_path
from wordmill.sources.parsed import Parsed
from wordmill.sources.points import parse_points

# Centres used when a caller supplies none: cluster id and (x, y, z).
DEFAULT_CENTRES = [(0, (0.0, 0.0, 0.0)), (1, (10.0, 10.0, 10.0)), (2, (300.0, 150.0, 60.0))]
# The point whose cluster the save-and-reload job reports.
QUERY_POINT = (1.0, 2.0, 3.0)

# DuckDB form of the point parse: the three numbers of a valid line, else no row.
POINTS_SQL = r"""
WITH t AS (
  SELECT point_id, string_split_regex(regexp_replace(value, '^\s+|\s+$', '', 'g'), ' +') AS f
  FROM point_lines
), ok AS (
  SELECT point_id, f FROM t
  WHERE len(f) = 3 AND f[1] <> ''
    AND list_bool_and(list_transform(f, lambda x: regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')))
)
SELECT point_id, list_transform(f, lambda x: x::DOUBLE) AS features FROM ok
WHERE list_bool_and(list_transform(f, lambda x: isfinite(x::DOUBLE)))
"""


def parsed_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Parsed:
    """All point lines, parsed once and stored in the new folder ``out_dir``.

    Lines that are not exactly three finite numbers are set aside there with ``point_id, value, reason``.
    """
    return parse_points(read_table(spark, data_dir, "point_lines")).stored(out_dir or scratch_path(spark, "points"))


def point_vectors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid points as ``point_id, features array<double>``; ``out_dir`` also gets the invalid lines."""
    return parsed_points(spark, data_dir, out_dir).valid


POINT_VECTORS_SQL = POINTS_SQL


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return point_vectors(spark, data_dir).withColumn("features", dense_vector("features"))


def centre_model(centres: Sequence[tuple[int, Sequence[float]]]) -> NearestCentreModel:
    """A nearest-centre model over supplied ``(cluster, coordinates)`` pairs.

    Clusters must be numbered 0..k-1; distance ties go to the lowest id.
    """
    ordered = sorted(centres, key=lambda c: c[0])
    if [c[0] for c in ordered] != list(range(len(ordered))):
        raise ValueError("centre ids must be 0..k-1")
    return NearestCentreModel(centres=[list(map(float, c[1])) for c in ordered])


def point_nearest_centre(
    spark: SparkSession, data_dir: str, centres: Sequence[tuple[int, Sequence[float]]] = DEFAULT_CENTRES
) -> DataFrame:
    """Every valid point with its nearest supplied centre and squared distance."""
    scored = centre_model(centres).transform(_vectors(spark, data_dir))
    return scored.select("point_id", "prediction", "dist_sq")


def _centres_sql(centres) -> str:
    rows = ", ".join(f"({c}, {x!r}, {y!r}, {z!r})" for c, (x, y, z) in centres)
    return f"(VALUES {rows}) AS c(cluster, cx, cy, cz)"


POINT_NEAREST_CENTRE_SQL = f"""
WITH p AS ({POINTS_SQL}),
d AS (
  SELECT point_id, cluster,
         (features[1]-cx)*(features[1]-cx) + (features[2]-cy)*(features[2]-cy) + (features[3]-cz)*(features[3]-cz) AS dist_sq
  FROM p, {_centres_sql(DEFAULT_CENTRES)}
)
SELECT point_id, arg_min(cluster, (dist_sq, cluster))::INTEGER AS prediction, min(dist_sq) AS dist_sq
FROM d GROUP BY point_id
"""


def point_kmeans_cost(
    spark: SparkSession, data_dir: str, centres: Sequence[tuple[int, Sequence[float]]] = DEFAULT_CENTRES
) -> DataFrame:
    """``n_points, cost``: valid points and their summed squared distance to the nearest centre."""
    scored = point_nearest_centre(spark, data_dir, centres)
    return scored.agg(
        F.count(F.lit(1)).alias("n_points"), F.coalesce(F.sum("dist_sq"), F.lit(0.0)).alias("cost")
    )


POINT_KMEANS_COST_SQL = f"""
SELECT count(*)::BIGINT AS n_points, coalesce(sum(dist_sq), 0.0) AS cost FROM ({POINT_NEAREST_CENTRE_SQL})
"""


def _cluster_summary(scored: DataFrame, centres: list[list[float]], k: int) -> DataFrame:
    """``cluster, x, y, z, size, cost`` for one fitted k (cost repeated on every row)."""
    spark = scored.sparkSession
    stats = scored.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("size"), F.sum("dist_sq").alias("part_cost")
    )
    table = spark.createDataFrame(
        [(i, *map(float, c)) for i, c in enumerate(centres)], "cluster int, x double, y double, z double"
    )
    joined = table.join(stats, table["cluster"] == stats["prediction"], "left")
    # The joined table has k rows, so a window over all of it is cheap.
    total = F.sum(F.coalesce("part_cost", F.lit(0.0))).over(Window.partitionBy(F.lit(k)))
    return joined.select(
        F.lit(k).alias("k"), "cluster", "x", "y", "z",
        F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        total.alias("cost"),
    )


def points_kmeans_k_sweep(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = (2, 3, 4, 5, 6),
    seed: int = 42,
    parallelism: int = 5,
) -> DataFrame:
    """For each k: centres, cluster sizes and total cost, to choose k by the elbow.

    The points are parsed once and stored (not cached, so MLlib keeps its own faster
    cache of the vectors).  The fits are independent, so up to ``parallelism`` of them run
    as concurrent Spark jobs, as ``CrossValidator`` does; each adds one aggregation whose
    result has k rows, and the report is assembled from those small results.
    """
    points = _vectors(spark, data_dir)

    def one(k: int) -> list[tuple]:
        centres = fit_centres(points, "features", k, max_iter=20, seed=seed)
        scored = NearestCentreModel(centres=centres).transform(points)
        stats = {
            r["prediction"]: (r["size"], r["cost"])
            for r in scored.groupBy("prediction")
            .agg(F.count(F.lit(1)).alias("size"), F.sum("dist_sq").alias("cost"))
            .collect()
        }
        total = float(sum(c for _, c in stats.values()))
        return [(k, i, *map(float, c), int(stats.get(i, (0, 0.0))[0]), total) for i, c in enumerate(centres)]

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(ks)))) as pool:
        parts = list(pool.map(inheritable_thread_target(spark)(one), ks))
    rows = [row for part in parts for row in part]
    return spark.createDataFrame(
        rows, "k int, cluster int, x double, y double, z double, size long, cost double"
    )


def _fit_two(spark: SparkSession, data_dir: str, seed: int):
    points = _vectors(spark, data_dir)
    centres = fit_centres(points, "features", 2, max_iter=20, seed=seed)
    return points, NearestCentreModel(centres=centres)


def save_and_reload(model: NearestCentreModel, path: str) -> NearestCentreModel:
    """Save a model to a new folder (failing if it exists) and load it back from there."""
    model.write().save(path)
    return NearestCentreModel.load(path)


def points_kmeans_save_reload(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Two-cluster k-means on the valid points: centres, sizes and cost per cluster, and
    which cluster the reloaded model assigns the query point (1, 2, 3) to."""
    points, model = _fit_two(spark, data_dir, seed)
    reloaded = save_and_reload(model, model_dir or scratch_path(spark, "kmeans-model"))
    query = spark.createDataFrame([(list(QUERY_POINT),)], "q array<double>").select(
        dense_vector("q").alias("features")
    )
    query_cluster = reloaded.transform(query).first()["prediction"]
    summary = _cluster_summary(model.transform(points), model.getCentres(), 2)
    return summary.select(
        "cluster", "x", "y", "z", "size", "cost", (F.col("cluster") == F.lit(query_cluster)).alias("holds_query")
    )


def kmeans_model_reload_score(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Train two-cluster k-means, save it, reload it and score every valid point with it."""
    points, model = _fit_two(spark, data_dir, seed)
    reloaded = save_and_reload(model, model_dir or scratch_path(spark, "kmeans-model"))
    return reloaded.transform(points).select("point_id", "prediction", "dist_sq")
