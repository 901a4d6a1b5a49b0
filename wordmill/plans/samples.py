"""Jobs over ``sample_lines``: a headerless space-delimited sample of a label and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.vectors import dense_vector
from wordmill.ml.naive_bayes import BernoulliNaiveBayes, fit_multinomial, predict_multinomial
from wordmill.operators.counting import value_counts
from wordmill.session import read_table, scratch_path
from wordmill.sources.delimited import delimited_fields, typed_sample
from wordmill.sources.parsed import Parsed, first_failure, split_by_reason

FEATURES = ["_c1", "_c2", "_c3"]

# DuckDB form of the delimited read.
SAMPLE_FIELDS_SQL = """
SELECT line_id, nullif(f[1], '') AS _c0, nullif(f[2], '') AS _c1, nullif(f[3], '') AS _c2, nullif(f[4], '') AS _c3
FROM (SELECT line_id, string_split(value, ' ') AS f FROM sample_lines WHERE value <> '')
"""

_NUM_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

SAMPLE_TYPED_ROWS_SQL = f"""
WITH f AS ({SAMPLE_FIELDS_SQL}),
d AS (
  SELECT line_id,
    CASE WHEN regexp_full_match(_c0, '{_NUM_RE}') AND isfinite(_c0::DOUBLE) THEN _c0::DOUBLE END AS _c0,
    CASE WHEN regexp_full_match(_c1, '{_NUM_RE}') THEN trunc(_c1::DOUBLE) END AS t1,
    CASE WHEN regexp_full_match(_c2, '{_NUM_RE}') THEN trunc(_c2::DOUBLE) END AS t2,
    CASE WHEN regexp_full_match(_c3, '{_NUM_RE}') THEN trunc(_c3::DOUBLE) END AS t3
  FROM f
)
SELECT line_id, _c0,
  CASE WHEN t1 BETWEEN -2147483648 AND 2147483647 THEN t1::INTEGER END AS _c1,
  CASE WHEN t2 BETWEEN -2147483648 AND 2147483647 THEN t2::INTEGER END AS _c2,
  CASE WHEN t3 BETWEEN -2147483648 AND 2147483647 THEN t3::INTEGER END AS _c3
FROM d
"""


def sample_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, _c0.._c3`` strings of every non-empty line."""
    return delimited_fields(read_table(spark, data_dir, "sample_lines"))


def sample_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, _c0 double, _c1.._c3 int``; values that cannot be cast become null."""
    return typed_sample(sample_fields(spark, data_dir))


def sample_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lines per numeric label, null label last: ``label, count``."""
    typed = sample_typed_rows(spark, data_dir)
    return value_counts(typed, "_c0", alias="label").orderBy(F.asc_nulls_last("label"))


SAMPLE_CLASS_COUNTS_SQL = f"""
SELECT _c0 AS label, count(*)::BIGINT AS count FROM ({SAMPLE_TYPED_ROWS_SQL}) GROUP BY _c0
"""


def sample_multinomial_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes over the three counts, fitted and applied to every kept line."""
    typed = sample_typed_rows(spark, data_dir)
    kept = typed.where(
        F.col("_c0").isNotNull()
        & F.col("_c1").isNotNull() & F.col("_c2").isNotNull() & F.col("_c3").isNotNull()
        & (F.col("_c1") >= 0) & (F.col("_c2") >= 0) & (F.col("_c3") >= 0)
    )
    vectors = kept.select(
        "line_id",
        F.col("_c0").alias("label"),
        dense_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"),
    ).checkpoint()
    model, labels = fit_multinomial(vectors)
    return predict_multinomial(model, labels, vectors).select("line_id", "label", "prediction")


def _bernoulli_rows(spark: SparkSession, data_dir: str) -> Parsed:
    """The typed lines, with a reason for those that can't take part in the Bernoulli fit."""
    typed = sample_typed_rows(spark, data_dir)
    reason = first_failure(
        (F.col("_c0").isNotNull(), "label is missing or not a number"),
        (F.col("_c1").isNotNull() & F.col("_c2").isNotNull() & F.col("_c3").isNotNull(), "feature is missing or not an int"),
        ((F.col("_c0") >= 0) & (F.col("_c0") == F.floor("_c0")), "label is not a class number"),
    )
    return split_by_reason(typed, reason, [F.col(c) for c in typed.columns], typed.columns)


def delimited_sample_naive_bayes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bernoulli naive Bayes on the three counts (present when non-zero), scoring every
    kept line: ``line_id, label, raw, prediction``.

    The new folder ``out_dir`` gets two side outputs: ``lines`` with the typed lines, those left out with their
    reason, and ``label_counts`` with the kept lines of each label (``label, count``).
    """
    out_dir = out_dir or scratch_path(spark, "sample")
    kept = _bernoulli_rows(spark, data_dir).stored(f"{out_dir}/lines").valid
    value_counts(kept, "_c0", alias="label").write.parquet(f"{out_dir}/label_counts")
    vectors = kept.select(
        "line_id",
        F.col("_c0").alias("label"),
        dense_vector(F.array(*[F.col(c).cast("double") for c in FEATURES])).alias("features"),
    )
    model = BernoulliNaiveBayes(rawPredictionCol="raw").fit(vectors)
    return model.transform(vectors).select("line_id", "label", "raw", "prediction")


# Closed-form multinomial naive Bayes (smoothing 1) over the three counts, in DuckDB.
SAMPLE_MULTINOMIAL_NB_SQL = f"""
WITH x AS (
  SELECT line_id, _c0 AS label, [_c1::DOUBLE, _c2::DOUBLE, _c3::DOUBLE] AS f FROM ({SAMPLE_TYPED_ROWS_SQL})
  WHERE _c0 IS NOT NULL AND _c1 >= 0 AND _c2 >= 0 AND _c3 >= 0
), cls AS (
  SELECT label, count(*) AS n_c, sum(f[1]) AS s1, sum(f[2]) AS s2, sum(f[3]) AS s3 FROM x GROUP BY label
), m AS (
  SELECT label, ln(n_c + 1) - ln((SELECT count(*) FROM x) + (SELECT count(*) FROM cls)) AS pi,
         ln(s1 + 1) - ln(s1 + s2 + s3 + 3) AS t1, ln(s2 + 1) - ln(s1 + s2 + s3 + 3) AS t2,
         ln(s3 + 1) - ln(s1 + s2 + s3 + 3) AS t3
  FROM cls
), raw AS (
  SELECT x.line_id, x.label, m.label AS c, m.pi + x.f[1] * m.t1 + x.f[2] * m.t2 + x.f[3] * m.t3 AS raw FROM x, m
)
SELECT line_id, label, arg_max(c, (raw, -c)) AS prediction FROM raw GROUP BY line_id, label
"""


# Closed-form Bernoulli naive Bayes over the three counts (present when non-zero), in DuckDB.
DELIMITED_SAMPLE_NAIVE_BAYES_SQL = f"""
WITH x AS (
  SELECT line_id, _c0 AS label, [_c1 <> 0, _c2 <> 0, _c3 <> 0] AS p FROM ({SAMPLE_TYPED_ROWS_SQL})
  WHERE _c0 IS NOT NULL AND _c1 IS NOT NULL AND _c2 IS NOT NULL AND _c3 IS NOT NULL
    AND _c0 >= 0 AND _c0 = floor(_c0)
), k AS (
  SELECT (max(label) + 1)::INTEGER AS k, count(*) AS n FROM x
), c AS (
  SELECT g.c, count(x.line_id) AS n_c,
         count(x.line_id) FILTER (WHERE x.p[1]) AS n1, count(x.line_id) FILTER (WHERE x.p[2]) AS n2,
         count(x.line_id) FILTER (WHERE x.p[3]) AS n3
  FROM (SELECT unnest(generate_series(0, (SELECT k FROM k) - 1)) AS c) g LEFT JOIN x ON x.label = g.c
  GROUP BY g.c
), m AS (
  SELECT c, CASE WHEN n_c > 0 THEN ln(n_c) - ln((SELECT n + k FROM k)) ELSE '-inf'::DOUBLE END AS pi,
         [ln(n1 + 1) - ln(n_c + 2), ln(n2 + 1) - ln(n_c + 2), ln(n3 + 1) - ln(n_c + 2)] AS theta,
         [ln(n_c - n1 + 1) - ln(n_c + 2), ln(n_c - n2 + 1) - ln(n_c + 2), ln(n_c - n3 + 1) - ln(n_c + 2)] AS neg
  FROM c
), raw AS (
  SELECT x.line_id, x.label, m.c,
         m.pi + (CASE WHEN x.p[1] THEN m.theta[1] ELSE m.neg[1] END)
              + (CASE WHEN x.p[2] THEN m.theta[2] ELSE m.neg[2] END)
              + (CASE WHEN x.p[3] THEN m.theta[3] ELSE m.neg[3] END) AS raw
  FROM x, m
)
SELECT line_id, label, list(raw ORDER BY c) AS raw, arg_max(c, (raw, -c))::DOUBLE AS prediction
FROM raw GROUP BY line_id, label
"""
