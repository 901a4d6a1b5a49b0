"""Jobs over ``libsvm_lines``: LIBSVM rows and a multinomial naive Bayes hold-out test."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.vectors import sparse_vector
from wordmill.ml.naive_bayes import fit_multinomial, predict_multinomial
from wordmill.operators.splits import hash_uniform
from wordmill.session import read_table, scratch_path
from wordmill.sources.libsvm import parse_libsvm, with_common_size


def libsvm_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid LIBSVM lines: ``line_id, label, size, indices (0-based), values``.

    All lines are parsed once into the new folder ``out_dir``, invalid ones with ``line_id, value, reason``.
    """
    parsed = parse_libsvm(read_table(spark, data_dir, "libsvm_lines")).stored(out_dir or scratch_path(spark, "libsvm"))
    return with_common_size(parsed.valid).select("line_id", "label", "size", "indices", "values")


def libsvm_multinomial_nb_holdout(
    spark: SparkSession, data_dir: str, seed: int = 7, train_weight: float = 0.6, out_dir: str | None = None
) -> DataFrame:
    """``n_train, n_test, accuracy`` of multinomial naive Bayes (smoothing 1) on a seeded
    60/40 split of the valid, non-negative LIBSVM rows; all lines are parsed once into ``out_dir``."""
    parsed = parse_libsvm(read_table(spark, data_dir, "libsvm_lines"), non_negative=True)
    parsed = parsed.stored(out_dir or scratch_path(spark, "libsvm"))
    rows = with_common_size(parsed.valid)
    # Parsed once and checkpointed for the fit, the scoring and the counts.
    vectors = rows.select(
        "line_id",
        "label",
        sparse_vector(F.col("size"), F.col("indices"), F.col("values")).alias("features"),
        hash_uniform("line_id", seed).alias("__u"),
    ).checkpoint()
    train = vectors.where(F.col("__u") < train_weight)
    test = vectors.where(F.col("__u") >= train_weight)
    model, labels = fit_multinomial(train)
    scored = predict_multinomial(model, labels, test)
    n_train = train.count()
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


_LIBSVM_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# DuckDB form of the LIBSVM parse and the common width.
LIBSVM_ROWS_SQL = rf"""
WITH t AS (
  SELECT line_id, rtrim(value, ' ') AS v FROM libsvm_lines
), f AS (
  SELECT line_id, v, string_split(v, ' ') AS fields FROM t WHERE v <> '' AND NOT starts_with(v, '#')
), p AS (
  SELECT line_id, fields[1] AS l, fields[2:] AS pairs FROM f
), ok AS (
  SELECT line_id, l, pairs,
         list_transform(pairs, lambda x: TRY_CAST(regexp_extract(x, '^([0-9]+):', 1) AS BIGINT)) AS idx,
         list_transform(pairs, lambda x: TRY_CAST(regexp_extract(x, ':(.*)$', 1) AS DOUBLE)) AS vals
  FROM p
  WHERE regexp_full_match(l, '{_LIBSVM_NUM}') AND isfinite(TRY_CAST(l AS DOUBLE))
    AND list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '[0-9]+:{_LIBSVM_NUM}')))
), good AS (
  SELECT * FROM ok
  WHERE list_bool_and(list_transform(idx, lambda k: k BETWEEN 1 AND 2147483647))
    AND list_bool_and(list_transform(vals, lambda x: isfinite(x)))
    AND list_sort(list_distinct(idx)) = idx
)
SELECT line_id, l::DOUBLE AS label, (SELECT max(list_max(idx)) FROM good)::INTEGER AS size,
       list_transform(idx, lambda k: (k - 1)::INTEGER) AS indices, vals AS "values"
FROM good
"""
