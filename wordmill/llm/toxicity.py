"""Toxicity categories predicted one after the other by a chain of linear models.

Each model sees which telling words and word beginnings a text holds and what the chain says of the earlier
categories.  In
training, those earlier probabilities come from models that have not seen the row, so that the later model
learns from values as uncertain as it will get for new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_ROWS_WITH_WORD = 5
STEM = 5
TRAINING_PARTS = 4


@dataclass
class Chain:
    """``models`` holds a model for each category in order, or the constant probability where one is certain."""

    categories: list[str]
    vocabulary: list[str]
    models: list[LogisticRegressionModel | float]


def _terms(text: Column) -> Column:
    """The distinct lower-cased words of a text and their first letters, which inflected forms share."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[^\p{L}\p{M}]+"))
    return F.concat(words, F.array_distinct(F.transform(words, lambda word: F.concat(F.substring(word, 1, STEM), F.lit("-")))))


def fit(
    df: DataFrame,
    key: str,
    text: str,
    categories: list[str],
    most_rows: int = 20_000,
    words_per_category: int = 300,
    folds: int = 3,
    regularisation: float = 1e-4,
) -> Chain:
    """Learn a chain for 0/1 columns in the order of ``categories``.

    ``most_rows`` bounds the training rows: of more, those whose key's hash is small enough take part, which
    gives about that many.  Rows without text or without a category's label do not train that category.  The
    vocabulary holds, for each category, the words with the largest chi-square statistic.
    """
    known = F.coalesce(*[F.col(c) for c in categories]).isNotNull() & F.col(text).isNotNull()
    rows = df.where(known).select(F.col(key).alias("key"), F.col(text).alias("text"), *[F.col(c).cast("double").alias(f"label{i}") for i, c in enumerate(categories)])
    share = most_rows / max(most_rows, rows.count())
    place = F.pmod(F.xxhash64(F.lit(11), F.col("key")), F.lit(1 << 30)) / (1 << 30)
    rows = rows.where(place < share).withColumn("words", _terms(F.col("text"))).drop("text")
    rows = rows.withColumn("fold", F.pmod(F.xxhash64(F.lit(12), F.col("key")), F.lit(folds))).persist()
    vocabulary = _telling_words(rows, len(categories), words_per_category)
    chain = Chain(categories, vocabulary, [])
    if vocabulary:
        vectors = train = _vectors(rows, vocabulary).drop("words").coalesce(TRAINING_PARTS).persist()
        for i in range(len(categories)):
            own = train.where(F.col(f"label{i}").isNotNull())
            chain.models.append(_fit_one(own, i, regularisation))
            if i + 1 < len(categories):
                parts = [
                    _score(train.where(F.col("fold") == fold), i, _fit_one(own.where(F.col("fold") != fold), i, regularisation))
                    for fold in range(folds)
                ]
                held_out = parts[0]
                for part in parts[1:]:
                    held_out = held_out.unionByName(part)
                train = held_out.coalesce(TRAINING_PARTS)
        vectors.unpersist()
    else:
        chain.models = [0.0] * len(categories)
    rows.unpersist()
    return chain


def _telling_words(rows: DataFrame, categories: int, wanted: int) -> list[str]:
    """The words whose presence depends most on a category, by the chi-square statistic of the fourfold table."""
    labels = [f"label{i}" for i in range(categories)]
    sums = [F.sum(c).alias(f"with_{c}") for c in labels] + [F.count(c).alias(f"n_{c}") for c in labels]
    total = rows.agg(*sums).first()
    words = rows.select(F.explode("words").alias("word"), *labels).where("word not in ('', '-')").groupBy("word").agg(*sums)
    found = set()
    for label in labels:
        n, positive = total[f"n_{label}"], total[f"with_{label}"]
        if not positive or positive == n:
            continue
        seen, hit = F.col(f"n_{label}"), F.col(f"with_{label}")
        off = n * hit - seen * positive
        statistic = off * off / (seen * (n - seen + 1.0) * positive * (n - positive))
        best = words.where(seen >= LEAST_ROWS_WITH_WORD).orderBy(statistic.desc(), "word").limit(wanted)
        found |= {row.word for row in best.select("word").collect()}
    return sorted(found)


def _vectors(df: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Add ``features``: 1 for each word of the vocabulary that ``words`` holds."""
    return CountVectorizerModel.from_vocabulary(vocabulary, "words", "features").setBinary(True).transform(df)


def _inputs(df: DataFrame, i: int) -> DataFrame:
    """The words' features with the probabilities of the ``i`` earlier categories."""
    return VectorAssembler(inputCols=["features", *[f"p{j}" for j in range(i)]], outputCol="inputs").transform(df)


def _fit_one(train: DataFrame, i: int, regularisation: float) -> LogisticRegressionModel | float:
    rates = train.agg(F.min(f"label{i}"), F.max(f"label{i}")).first()
    if rates[0] == rates[1]:
        return float(rates[0] or 0.0)
    model = LogisticRegression(
        featuresCol="inputs", labelCol=f"label{i}", regParam=regularisation, standardization=False, maxIter=40
    )
    return model.fit(_inputs(train, i))


def _score(df: DataFrame, i: int, model: LogisticRegressionModel | float) -> DataFrame:
    """Add ``p{i}``, the probability of category i."""
    if isinstance(model, float):
        return df.withColumn(f"p{i}", F.lit(model))
    model = model.copy().setPredictionCol("").setRawPredictionCol("").setProbabilityCol("probability")
    scored = model.transform(_inputs(df, i))
    return scored.withColumn(f"p{i}", vector_to_array("probability")[1]).drop("inputs", "probability")


def predict(df: DataFrame, text: str, chain: Chain) -> DataFrame:
    """Add a column ``<category>_score`` from 0 to 1 for each category of the chain.

    The whole text counts.  Null and empty texts get what the chain says of a text without telling words.
    """
    own = df.select(F.struct("*").alias("row"), _terms(F.col(text)).alias("words"))
    own = _vectors(own, chain.vocabulary).drop("words") if chain.vocabulary else own
    for i, model in enumerate(chain.models):
        own = _score(own, i, model)
    scores = [F.col(f"p{i}").alias(f"{name}_score") for i, name in enumerate(chain.categories)]
    kept = [c for c in df.columns if c not in {f"{name}_score" for name in chain.categories}]
    return own.select(*[F.col("row")[c].alias(c) for c in kept], *scores)
