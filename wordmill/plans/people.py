"""Jobs over ``people``: name counts and gender classifiers on weight."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.numbers import binary_label
from wordmill.ml.logistic import demo_estimator
from wordmill.ml.indexer import SimpleIndexer
from wordmill.ml.naive_bayes import BernoulliNaiveBayes
from wordmill.operators.counting import value_counts
from wordmill.operators.splits import hash_uniform
from wordmill.operators.similar_strings import similar_pairs
from wordmill.session import read_table


def people_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct name, null included: ``name, count``."""
    return value_counts(read_table(spark, data_dir, "people"), "name")


PEOPLE_NAME_COUNTS_SQL = "SELECT name, count(*)::BIGINT AS count FROM people GROUP BY name"


def _labelled(spark: SparkSession, data_dir: str, copies: int = 2) -> DataFrame:
    """Rows with a weight; ``label`` 1.0 for gender exactly 'M'; weight assembled ``copies`` times."""
    people = read_table(spark, data_dir, "people").where(F.col("weight").isNotNull())
    labelled = people.withColumn("label", binary_label("gender"))
    assembler = VectorAssembler(inputCols=["weight"] * copies, outputCol="features")
    return assembler.transform(labelled)


def _gender_nb(spark: SparkSession, data_dir: str, threshold: float | None) -> DataFrame:
    data = _labelled(spark, data_dir)
    nb = BernoulliNaiveBayes(rawPredictionCol="raw", threshold=threshold, numClasses=2)
    scored = nb.fit(data).transform(data)
    return scored.select(
        "person_id",
        "label",
        F.get(F.col("raw"), 0).alias("raw_0"),
        F.get(F.col("raw"), 1).alias("raw_1"),
        "prediction",
    )


def people_gender_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bernoulli naive Bayes on [weight, weight] (present when non-zero), scoring every row."""
    return _gender_nb(spark, data_dir, None)


def people_gender_nb_threshold(spark: SparkSession, data_dir: str, threshold: float = 69.5) -> DataFrame:
    """As :func:`people_gender_naive_bayes`, with a weight counting as present above 69.5."""
    return _gender_nb(spark, data_dir, threshold)


def people_gender_logreg(spark: SparkSession, data_dir: str, seed: int = 7, train_weight: float = 0.6) -> DataFrame:
    """Held-out accuracy of logistic regression predicting the gender label from weight."""
    data = _labelled(spark, data_dir, copies=1).withColumn("__u", hash_uniform("person_id", seed))
    train = data.where(F.col("__u") < train_weight)
    test = data.where(F.col("__u") >= train_weight)
    model = demo_estimator().fit(train)
    scored = model.transform(test)
    n_train = train.count()
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def people_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person row with its name's vocabulary index (ascending, null last) and an
    even-index flag: ``person_id, name, name_index, even``."""
    people = read_table(spark, data_dir, "people")
    model = SimpleIndexer(inputCol="name", outputCol="name_index", flagCol="even").fit(people)
    return model.transform(people).select("person_id", "name", "name_index", "even")


PEOPLE_NAME_INDEX_SQL = """
WITH v AS (SELECT name, (row_number() OVER (ORDER BY name NULLS LAST) - 1)::DOUBLE AS name_index
           FROM (SELECT DISTINCT name FROM people))
SELECT p.person_id, p.name, v.name_index, CASE WHEN v.name_index % 2 = 0 THEN 1 ELSE 0 END AS even
FROM people p JOIN v ON p.name IS NOT DISTINCT FROM v.name
"""


def _gender_nb_sql(present: str) -> str:
    """Closed-form Bernoulli naive Bayes over [weight, weight] in DuckDB."""
    return f"""
WITH x AS (
  SELECT person_id, CASE WHEN gender = 'M' THEN 1.0 ELSE 0.0 END AS label, ({present}) AS pres
  FROM people WHERE weight IS NOT NULL
), c AS (
  SELECT v.cl AS label, count(x.person_id) AS n_c, count(x.person_id) FILTER (WHERE x.pres) AS n_cj
  FROM (VALUES (0.0), (1.0)) v(cl) LEFT JOIN x ON x.label = v.cl GROUP BY v.cl
), t AS (
  SELECT label, CASE WHEN n_c > 0 THEN ln(n_c) - ln((SELECT count(*) FROM x) + 2) ELSE '-inf'::DOUBLE END AS pi,
         ln(n_cj + 1) - ln(n_c + 2) AS theta, ln(n_c - n_cj + 1) - ln(n_c + 2) AS neg
  FROM c
), s AS (
  SELECT x.person_id, x.label,
         (SELECT pi + 2 * CASE WHEN x.pres THEN theta ELSE neg END FROM t WHERE t.label = 0.0) AS raw_0,
         (SELECT pi + 2 * CASE WHEN x.pres THEN theta ELSE neg END FROM t WHERE t.label = 1.0) AS raw_1
  FROM x
)
SELECT person_id, label, raw_0, raw_1, CASE WHEN raw_1 > raw_0 THEN 1.0 ELSE 0.0 END AS prediction FROM s
"""


PEOPLE_GENDER_NAIVE_BAYES_SQL = _gender_nb_sql("weight <> 0")
PEOPLE_GENDER_NB_THRESHOLD_SQL = _gender_nb_sql("weight > 69.5")


def similar_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name_a, name_b, distance`` of different names that differ by one or two typing errors."""
    pairs = similar_pairs(read_table(spark, data_dir, "people"), "name", most_edits=2)
    return pairs.select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), F.col("distance").cast("int").alias("distance"))


SIMILAR_PERSON_NAMES_SQL = """
WITH n AS (SELECT DISTINCT name FROM people WHERE name IS NOT NULL)
SELECT a.name AS name_a, b.name AS name_b, levenshtein(a.name, b.name)::INTEGER AS distance
FROM n a JOIN n b ON a.name < b.name AND levenshtein(a.name, b.name) <= 2
"""
