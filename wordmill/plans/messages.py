"""Jobs over ``messages``: label counts, record shape, row numbering, splits, text features,
per-mailbox top words, text clustering and spam classifiers.

Redelivered copies repeat a message row with a later ``ingested_at`` and otherwise equal
columns; jobs about messages (rather than rows) keep one row per ``msg_id``.  Mailboxes are
skewed, so per-mailbox rankings use the sharded top-k operator.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordmill.functions.text import hash_bucket, word_tokens
from wordmill.ml.kmeans import NearestCentreModel, fit_centres
from wordmill.ml.logistic import holdout_metrics, positive_probability
from wordmill.ml.naive_bayes import fit_multinomial, predict_multinomial
from wordmill.ml.text_features import fit_text_features
from wordmill.operators.counting import top_k_per_group, value_counts, word_count
from wordmill.operators.indexing import sequence_number
from wordmill.operators.schema import conform
from wordmill.operators.splits import hash_split_side, hash_uniform
from wordmill.session import read_table, scratch_path

# The (id, text) record shape messages are conformed to.
EMAIL_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType())])
# The unseen text assigned with the fitted clustering stages.
UNSEEN_TEXT = "hello spam spam"
# Default seed of the hold-out splits.
SPLIT_SEED = 7


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per ``msg_id``: the first delivered copy (earliest ``ingested_at``, then
    mailbox, text and the other columns, nulls first).

    Copies normally have equal content; the fixed choice keeps results deterministic when
    they do not.  ``min_by`` aggregates partially before the shuffle on ``msg_id``.
    """
    others = [c for c in rows.columns if c != "msg_id"]
    leading = ["ingested_at", "mailbox", "text"]
    order = F.struct(*leading, *[c for c in others if c not in leading])
    first = rows.groupBy("msg_id").agg(F.min_by(F.struct(*others), order).alias("m"))
    return first.select("msg_id", *[F.col(f"m.{c}").alias(c) for c in others])


def distinct_messages(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``msg_id``, the first delivered copy, with the columns that choose it
    (``ingested_at, mailbox, text``) plus ``extra``; other columns are not read."""
    cols = ["msg_id", "ingested_at", "mailbox", "text", *[c for c in extra if c not in ("mailbox", "text")]]
    return first_copies(messages(spark, data_dir).select(*cols))


def message_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per spam label, unlabelled rows as their own group, null last: ``label, count``."""
    return value_counts(messages(spark, data_dir), "is_spam", alias="label").orderBy(F.asc_nulls_last("label"))


MESSAGE_LABEL_COUNTS_SQL = "SELECT is_spam AS label, count(*)::BIGINT AS count FROM messages GROUP BY is_spam"


def message_email_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages conformed to the ``(id bigint, text string)`` record shape."""
    return conform(messages(spark, data_dir), ["msg_id", "text"], EMAIL_SCHEMA)


MESSAGE_EMAIL_RECORDS_SQL = "SELECT msg_id AS id, text FROM messages"


def message_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive 0-based ``row_index`` in arrival order (ingested_at, then msg_id)."""
    rows = messages(spark, data_dir).select("msg_id", "ingested_at")
    numbered = sequence_number(rows, ["ingested_at", "msg_id"], out_col="row_index")
    return numbered.select("row_index", "msg_id", "ingested_at")


MESSAGE_ROW_INDEX_SQL = """
SELECT (row_number() OVER (ORDER BY ingested_at, msg_id) - 1)::BIGINT AS row_index, msg_id,
       ingested_at::TIMESTAMP AS ingested_at
FROM messages
"""


def message_holdout_split(
    spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, train_weight: float = 0.6
) -> DataFrame:
    """Each distinct ``msg_id`` on the 'train' side with probability 0.6, else 'test'."""
    ids = messages(spark, data_dir).select("msg_id").distinct()
    return ids.select("msg_id", hash_split_side("msg_id", seed, train_weight).alias("side"))


def message_text_features(spark: SparkSession, data_dir: str, num_buckets: int = 20) -> DataFrame:
    """``msg_id, bucket, count``: tokens of each message per MurmurHash3 bucket.

    Copies are dropped first (a shuffle on ``msg_id``); the bucket count then groups on
    ``(msg_id, bucket)``, which that shuffle's partitioning already satisfies.
    """
    distinct = distinct_messages(spark, data_dir).where(F.col("text").isNotNull())
    tokens = distinct.select("msg_id", F.explode(word_tokens("text")).alias("token"))
    buckets = tokens.select("msg_id", hash_bucket("token", num_buckets).alias("bucket"))
    return buckets.groupBy("msg_id", "bucket").agg(F.count(F.lit(1)).cast("double").alias("count"))


def message_mailbox_top_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each mailbox's ``k`` most frequent word tokens over its distinct messages."""
    distinct = distinct_messages(spark, data_dir)
    tokens = distinct.select("mailbox", F.explode(word_tokens("text")).alias("word"))
    counts = word_count(tokens, keys=("mailbox",))
    ranked = top_k_per_group(counts, ["mailbox"], [F.desc("count"), F.asc("word")], k, shard_col="word")
    return ranked.select("mailbox", F.col("rank").cast("int"), "word", "count")


# DuckDB lower-cases U+0130 (capital I with dot) to a plain "i"; the JVM, like Python, gives
# "i" followed by U+0307, so the dot separates word tokens.  This spells out that mapping.
JVM_LOWER_SQL = "lower(replace(text, chr(304), 'i' || chr(775)))"

MESSAGE_MAILBOX_TOP_WORDS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (msg_id) msg_id, mailbox, text FROM messages
           ORDER BY msg_id, ingested_at NULLS FIRST, mailbox NULLS FIRST, text NULLS FIRST),
t AS (SELECT mailbox, unnest(regexp_extract_all({JVM_LOWER_SQL}, '[A-Za-z0-9_]+')) AS word FROM d WHERE text IS NOT NULL),
c AS (SELECT mailbox, word, count(*)::BIGINT AS count FROM t GROUP BY mailbox, word),
r AS (SELECT mailbox, word, count, row_number() OVER (PARTITION BY mailbox ORDER BY count DESC, word) AS rank FROM c)
SELECT mailbox, rank::INTEGER AS rank, word, count FROM r WHERE rank <= 5
"""


def cluster_texts(rows: DataFrame, keys: list[str], num_buckets: int = 20, seed: int = 42):
    """Two-cluster k-means over hashed word counts of ``rows.text`` (one vector per row).

    The feature vectors (``keys`` plus ``num_buckets`` numbers per row) are computed once
    and checkpointed, then used both to fit and to score.  Returns the fitted feature
    pipeline, the nearest-centre model and the scored rows (``keys, prediction,
    dist_sq``); cluster 0 is the centre smaller in the first bucket where the two differ.
    """
    features = fit_text_features(rows, "text", num_buckets)
    vectors = features.transform(rows).select(*keys, "features").checkpoint()
    centres = fit_centres(vectors, "features", 2, max_iter=20, seed=seed)
    model = NearestCentreModel(centres=centres)
    return features, model, model.transform(vectors).drop("features")


def assign_texts(features, model: NearestCentreModel, texts: DataFrame) -> DataFrame:
    """Score new ``text`` rows with already fitted feature stages and centres."""
    return model.transform(features.transform(texts)).drop("tokens", "features")


def message_text_clustering(spark: SparkSession, data_dir: str, seed: int = 42, unseen_dir: str | None = None) -> DataFrame:
    """Cluster message texts into two groups: ``msg_id, prediction, dist_sq`` per message.

    The cluster that the same fitted stages give the unseen text is written to ``unseen_dir``, or a fresh
    folder beneath the checkpoint folder.
    """
    rows = messages(spark, data_dir).where(F.col("text").isNotNull()).select("msg_id", "ingested_at", "mailbox", "text")
    features, model, scored = cluster_texts(rows, ["msg_id", "ingested_at", "mailbox", "text"], seed=seed)
    unseen = assign_texts(features, model, spark.createDataFrame([(UNSEEN_TEXT,)], "text string"))
    unseen.write.parquet(unseen_dir or scratch_path(spark, "unseen-text"))
    return first_copies(scored).select("msg_id", "prediction", "dist_sq")


def message_unseen_assignment(spark: SparkSession, data_dir: str, text: str = UNSEEN_TEXT, seed: int = 42) -> DataFrame:
    """The cluster the fitted message clustering gives an unseen text."""
    rows = messages(spark, data_dir).where(F.col("text").isNotNull()).select("msg_id", "text")
    features, model, _ = cluster_texts(rows, ["msg_id"], seed=seed)
    unseen = spark.createDataFrame([(text,)], "text string")
    return assign_texts(features, model, unseen)


def _spam_examples(spark: SparkSession, data_dir: str, num_buckets: int, seed: int, train_weight: float):
    examples = (
        distinct_messages(spark, data_dir, extra=("is_spam",))
        .where(F.col("is_spam").isNotNull() & F.col("text").isNotNull())
        .select("msg_id", "text", F.col("is_spam").cast("double").alias("label"))
    )
    features = fit_text_features(examples, "text", num_buckets)
    # Deduplication and features are computed once and checkpointed for the fit, the
    # scoring and the counts.
    vectors = (
        features.transform(examples)
        .select("msg_id", "label", "features", hash_uniform("msg_id", seed).alias("__u"))
        .checkpoint()
    )
    return vectors.where(F.col("__u") < train_weight), vectors.where(F.col("__u") >= train_weight)


def message_spam_naive_bayes(
    spark: SparkSession, data_dir: str, num_buckets: int = 20, seed: int = SPLIT_SEED, train_weight: float = 0.6
) -> DataFrame:
    """``n_train, n_test, accuracy`` of multinomial naive Bayes on hashed text features."""
    train, test = _spam_examples(spark, data_dir, num_buckets, seed, train_weight)
    model, labels = fit_multinomial(train)
    scored = predict_multinomial(model, labels, test)
    n_train = train.count()
    return scored.agg(
        F.lit(n_train).cast("long").alias("n_train"),
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def unlabelled_message_spam(spark: SparkSession, data_dir: str, num_buckets: int = 20, model_dir: str | None = None) -> DataFrame:
    """Label the messages that have no label: ``msg_id, prediction, max_raw``.

    A naive Bayes classifier learns from all labelled messages.  Its text and classifier stages are saved together
    to ``model_dir``, or a fresh folder beneath the checkpoint folder, and the reloaded stages do the scoring.
    """
    model_dir = model_dir or scratch_path(spark, "spam-model")
    texts = distinct_messages(spark, data_dir, extra=("is_spam",)).where(F.col("text").isNotNull()).select("msg_id", "text", "is_spam").checkpoint()
    labelled = texts.where(F.col("is_spam").isNotNull())
    features = fit_text_features(labelled, "text", num_buckets)
    classifier, labels = fit_multinomial(features.transform(labelled), label="is_spam")
    values = ", ".join(str(int(value)) for value in labels)
    classifier.setPredictionCol("position")
    original = SQLTransformer(statement=f"SELECT *, element_at(array({values}), int(position) + 1) AS prediction FROM __THIS__")
    PipelineModel([*features.stages, classifier, original]).save(model_dir)
    scored = PipelineModel.load(model_dir).transform(texts.where(F.col("is_spam").isNull()))
    return scored.select("msg_id", "prediction", F.array_max(vector_to_array("rawPrediction")).alias("max_raw"))


def message_spam_logreg(
    spark: SparkSession, data_dir: str, num_buckets: int = 20, seed: int = SPLIT_SEED, train_weight: float = 0.6
) -> DataFrame:
    """``n_train, n_test, accuracy, auc`` of logistic regression on hashed text features."""
    train, test = _spam_examples(spark, data_dir, num_buckets, seed, train_weight)
    model = LogisticRegression(maxIter=10, regParam=0.01).fit(train)
    scored = positive_probability(model.transform(test))
    metrics = holdout_metrics(scored)
    return spark.createDataFrame(
        [(train.count(), test.count(), metrics["accuracy"], metrics["auc"])],
        "n_train long, n_test long, accuracy double, auc double",
    )


def _murmur_bucket_sql(source: str, key: str, num_buckets: int) -> str:
    """DuckDB SQL hashing ``tok`` of ``source`` (``key, tok`` rows) into MurmurHash3 buckets.

    32-bit MurmurHash3, seed 42, four-byte little-endian blocks, then each tail byte as its
    own block (tokens here are ASCII word runs), written with unsigned 64-bit arithmetic
    reduced modulo 2^32.
    """
    m = "4294967296"

    def rotl(x: str, r: int) -> str:
        return f"(((({x}) << {r}) | (({x}) >> {32 - r})) % {m})"

    def mixk(k: str) -> str:
        return f"((({rotl(f'((({k}) * 3432918353) % {m})', 15)}) * 461845907) % {m})"

    def mixh(h: str, k: str) -> str:
        return f"((({rotl(f'xor(({h}), ({mixk(k)}))', 13)}) * 5 + 3864292196) % {m})"

    return f"""
b AS (
  SELECT {key}, CASE WHEN tok = '' THEN []::UBIGINT[]
                     ELSE list_transform(string_split(tok, ''), lambda ch: ascii(ch)::UBIGINT) END AS bs
  FROM {source}
), k AS (
  SELECT {key}, len(bs) AS n,
         list_concat(
           list_transform(generate_series(0, len(bs) // 4 - 1),
                          lambda i: bs[4*i+1] + (bs[4*i+2] << 8) + (bs[4*i+3] << 16) + (bs[4*i+4] << 24)),
           bs[(len(bs) // 4) * 4 + 1:]) AS ks
  FROM b
), h AS (SELECT {key}, n, list_reduce(ks, lambda acc, x: {mixh('acc', 'x')}, 42::UBIGINT) AS a FROM k),
f1 AS (SELECT {key}, xor(a, n::UBIGINT) AS a FROM h),
f2 AS (SELECT {key}, xor(a, a >> 16) AS a FROM f1),
f3 AS (SELECT {key}, (a * 2246822507) % {m} AS a FROM f2),
f4 AS (SELECT {key}, xor(a, a >> 13) AS a FROM f3),
f5 AS (SELECT {key}, (a * 3266489909) % {m} AS a FROM f4),
f6 AS (SELECT {key}, xor(a, a >> 16) AS a FROM f5),
hashed AS (
  SELECT {key}, CASE WHEN a >= 2147483648 THEN a::BIGINT - 4294967296 ELSE a::BIGINT END AS mh FROM f6
),
buckets AS (SELECT {key}, (((mh % {num_buckets}) + {num_buckets}) % {num_buckets})::INTEGER AS bucket FROM hashed)"""


MESSAGE_TEXT_FEATURES_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (msg_id) msg_id, text FROM messages
  ORDER BY msg_id, ingested_at NULLS FIRST, mailbox NULLS FIRST, text NULLS FIRST
), toks AS (
  SELECT msg_id, unnest(regexp_extract_all({JVM_LOWER_SQL}, '[A-Za-z0-9_]+')) AS tok FROM d WHERE text IS NOT NULL
), {_murmur_bucket_sql("toks", "msg_id", 20)}
SELECT msg_id, bucket, count(*)::DOUBLE AS count FROM buckets GROUP BY msg_id, bucket
"""
