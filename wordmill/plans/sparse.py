"""Jobs over ``sparse_lines``: labelled sparse vectors in ``(label,(size,[i],[v]))`` text.

Vectors stay sparse throughout: feature counts explode only stored entries, naive Bayes
fits from those counts, and k-means distances visit only stored entries.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.vectors import sparse_vector
from wordmill.ml.kmeans import NearestCentreModel, fit_centres
from wordmill.ml.naive_bayes import BernoulliNaiveBayes
from wordmill.session import read_table, scratch_path
from wordmill.sources.labeled_points import parse_labeled_points, read_labeled_points, write_labeled_points


def sparse_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid lines: ``line_id, label, size, indices, values``.

    All lines are parsed once into the new folder ``out_dir``, invalid ones with ``line_id, value, reason``.
    """
    parsed = parse_labeled_points(read_table(spark, data_dir, "sparse_lines"))
    return parsed.stored(out_dir or scratch_path(spark, "sparse-lines")).valid


def sparse_points_dense(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each valid line as a full-width ``dense array<double>``, zeros where absent; ``out_dir`` as in sparse_rows."""
    rows = sparse_rows(spark, data_dir, out_dir)
    dense = vector_to_array(sparse_vector(F.col("size"), F.col("indices"), F.col("values")))
    return rows.select("line_id", "label", dense.alias("dense"))


def sparse_feature_entries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per valid line and present (non-zero) feature: ``line_id, label, feature, value``."""
    rows = sparse_rows(spark, data_dir, out_dir)
    entries = rows.select(
        "line_id", "label", F.explode(F.arrays_zip("indices", "values")).alias("e")
    )
    return entries.where(F.col("e.values") != 0).select(
        "line_id", "label", F.col("e.indices").alias("feature"), F.col("e.values").alias("value")
    )


def label_feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each label with each feature present: ``label, feature, count``."""
    entries = sparse_feature_entries(spark, data_dir)
    return entries.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("count"))


def sparse_training_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """``num_classes, num_features, n_rows`` of the valid lines.

    Evaluating the result fails when widths disagree or a label is not a whole
    non-negative number.
    """
    rows = sparse_rows(spark, data_dir)
    stats = rows.agg(
        F.max("label").alias("max_label"),
        F.count(F.when((F.col("label") < 0) | (F.col("label") != F.floor("label")), 1)).alias("bad"),
        F.min("size").alias("min_size"),
        F.max("size").alias("max_size"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return stats.select(
        F.when(F.col("bad") > 0, F.raise_error(F.lit("labels must be whole non-negative numbers")))
        .otherwise(F.col("max_label") + 1)
        .cast("int")
        .alias("num_classes"),
        F.when(F.col("min_size") != F.col("max_size"), F.raise_error(F.lit("vectors have different widths")))
        .otherwise(F.col("max_size"))
        .cast("int")
        .alias("num_features"),
        F.col("n_rows").cast("long"),
    )


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = sparse_rows(spark, data_dir)
    return rows.withColumn("features", sparse_vector(F.col("size"), F.col("indices"), F.col("values")))


def fit_sparse_bernoulli(spark: SparkSession, data_dir: str):
    return BernoulliNaiveBayes(featuresCol="features", labelCol="label").fit(_vectors(spark, data_dir))


def sparse_bernoulli_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log prior and log presence rate for every class and feature: ``label, feature, pi, theta``."""
    return fit_sparse_bernoulli(spark, data_dir).model_table()


def sparse_bernoulli_nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class log scores and the predicted class of every valid line."""
    vectors = _vectors(spark, data_dir)
    model = BernoulliNaiveBayes(featuresCol="features", labelCol="label", rawPredictionCol="raw").fit(vectors)
    return model.transform(vectors).select("line_id", "label", "raw", "prediction")


def _sparse_order(centre: list[float]) -> tuple:
    """Larger coordinate total first, then lexicographically smaller."""
    return (-sum(centre), tuple(centre))


def sparse_kmeans(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Two-cluster k-means over the sparse vectors, labels ignored, without densifying.

    The lines are parsed once and checkpointed for the width check, the fit and the scoring.
    """
    vectors = _vectors(spark, data_dir).select("line_id", "size", "features").checkpoint()
    widths = vectors.agg(F.min("size").alias("a"), F.max("size").alias("b")).first()
    if widths["a"] != widths["b"]:
        raise ValueError("vectors have different widths")
    centres = fit_centres(vectors, "features", 2, max_iter=20, seed=seed, order_key=_sparse_order)
    scored = NearestCentreModel(centres=centres).transform(vectors)
    return scored.select("line_id", "prediction", "dist_sq")


def sparse_points_text_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the valid rows back as ``(label,(size,[i],[v]))`` lines to a new folder and
    read the written files again: ``label, size, indices, values``."""
    path = out_dir or scratch_path(spark, "labeled-points")
    write_labeled_points(sparse_rows(spark, data_dir), path)
    back = read_labeled_points(spark, path)
    return back.valid.select("label", "size", "indices", "values")


# DuckDB form of the sparse line parse: the valid lines with their parts.
_SPARSE_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPARSE_ROWS_SQL = rf"""
WITH c AS (
  SELECT line_id, regexp_replace(value, ' *([()\[\],]) *', '\1', 'g') AS c FROM sparse_lines
), g AS (
  SELECT line_id,
         regexp_extract(c, '^\(([^,()\[\]]+),\(([^,()\[\]]+),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\)$', ['l', 's', 'i', 'v']) AS p
  FROM c WHERE regexp_full_match(c, '\(([^,()\[\]]+),\(([^,()\[\]]+),\[([^\[\]]*)\],\[([^\[\]]*)\]\)\)')
), t AS (
  SELECT line_id, p.l AS l, p.s AS s,
         CASE WHEN p.i = '' THEN []::VARCHAR[] ELSE string_split(p.i, ',') END AS it,
         CASE WHEN p.v = '' THEN []::VARCHAR[] ELSE string_split(p.v, ',') END AS vt
  FROM g
), ok AS (
  SELECT * FROM t
  WHERE regexp_full_match(l, '{_SPARSE_NUM}') AND isfinite(TRY_CAST(l AS DOUBLE))
    AND regexp_full_match(s, '[0-9]+') AND TRY_CAST(s AS BIGINT) BETWEEN 1 AND 2147483647
    AND list_bool_and(list_transform(it, lambda x: regexp_full_match(x, '[0-9]+')))
    AND list_bool_and(list_transform(vt, lambda x: regexp_full_match(x, '{_SPARSE_NUM}') AND isfinite(TRY_CAST(x AS DOUBLE))))
    AND len(it) = len(vt)
)
SELECT line_id, l::DOUBLE AS label, s::INTEGER AS size,
       list_transform(it, lambda x: x::INTEGER) AS indices, list_transform(vt, lambda x: x::DOUBLE) AS "values"
FROM ok
WHERE list_sort(list_distinct(list_transform(it, lambda x: x::BIGINT))) = list_transform(it, lambda x: x::BIGINT)
  AND (len(it) = 0 OR list_max(list_transform(it, lambda x: x::BIGINT)) < s::BIGINT)
"""

SPARSE_POINTS_DENSE_SQL = f"""
WITH r AS ({SPARSE_ROWS_SQL})
SELECT line_id, label,
       list_transform(range(size), lambda j: coalesce(list_extract("values", list_position(indices, j::INTEGER)), 0.0)) AS dense
FROM r
"""

SPARSE_FEATURE_ENTRIES_SQL = f"""
WITH r AS ({SPARSE_ROWS_SQL}),
e AS (SELECT line_id, label, unnest(indices) AS feature, unnest("values") AS value FROM r)
SELECT line_id, label, feature, value FROM e WHERE value <> 0
"""

LABEL_FEATURE_COUNTS_SQL = f"""
SELECT label, feature, count(*)::BIGINT AS count FROM ({SPARSE_FEATURE_ENTRIES_SQL}) GROUP BY label, feature
"""

SPARSE_TRAINING_SHAPE_SQL = f"""
SELECT (max(label) + 1)::INTEGER AS num_classes, max(size)::INTEGER AS num_features, count(*)::BIGINT AS n_rows
FROM ({SPARSE_ROWS_SQL})
"""

_SPARSE_NB_CTE = f"""
r AS ({SPARSE_ROWS_SQL}),
sizes AS (SELECT (max(label) + 1)::INTEGER AS k, count(*) AS n, max(size) AS d FROM r),
e AS (SELECT line_id, label, unnest(indices) AS feature, unnest("values") AS value FROM r),
nc AS (
  SELECT g.c, count(r.line_id) AS n_c
  FROM (SELECT unnest(generate_series(0, (SELECT k FROM sizes) - 1)) AS c) g LEFT JOIN r ON r.label = g.c GROUP BY g.c
),
ncj AS (SELECT label::INTEGER AS c, feature, count(*) AS n_cj FROM e WHERE value <> 0 GROUP BY label, feature),
grid AS (
  SELECT nc.c, f.j, nc.n_c, coalesce(ncj.n_cj, 0) AS n_cj
  FROM nc CROSS JOIN (SELECT unnest(generate_series(0, (SELECT d FROM sizes) - 1)) AS j) f
  LEFT JOIN ncj ON ncj.c = nc.c AND ncj.feature = f.j
),
w AS (
  SELECT c, j, CASE WHEN n_c > 0 THEN ln(n_c) - ln((SELECT n + k FROM sizes)) ELSE '-inf'::DOUBLE END AS pi,
         ln(n_cj + 1) - ln(n_c + 2) AS theta, ln(n_c - n_cj + 1) - ln(n_c + 2) AS neg
  FROM grid
)"""

# Closed-form Bernoulli naive Bayes terms for every class and feature, in DuckDB.
SPARSE_BERNOULLI_NB_MODEL_SQL = f"""
WITH {_SPARSE_NB_CTE}
SELECT c::DOUBLE AS label, j::INTEGER AS feature, pi, theta FROM w
"""

# Closed-form Bernoulli naive Bayes scores of every valid line, in DuckDB.
SPARSE_BERNOULLI_NB_SCORES_SQL = f"""
WITH {_SPARSE_NB_CTE},
base AS (SELECT c, min(pi) + sum(neg) AS b FROM w GROUP BY c),
gain AS (
  SELECT e.line_id, w.c, sum(w.theta - w.neg) AS g FROM e JOIN w ON w.j = e.feature WHERE e.value <> 0
  GROUP BY e.line_id, w.c
),
raw AS (
  SELECT r.line_id, r.label, base.c, base.b + coalesce(gain.g, 0.0) AS raw
  FROM r CROSS JOIN base LEFT JOIN gain ON gain.line_id = r.line_id AND gain.c = base.c
)
SELECT line_id, label, list(raw ORDER BY c) AS raw, arg_max(c, (raw, -c))::DOUBLE AS prediction
FROM raw GROUP BY line_id, label
"""

# The round trip returns exactly the valid rows, as a multiset.
SPARSE_POINTS_TEXT_ROUND_TRIP_SQL = f"""
SELECT label, size, indices, "values" FROM ({SPARSE_ROWS_SQL})
"""
