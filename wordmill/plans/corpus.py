"""Jobs over ``corpus_lines``: word frequencies, tokens, per-file statistics, vocabulary.

``corpus_lines`` holds one row per line of a set of text files (``path, line_no, value``).
Rows that are copies (a file loaded twice) all count.  Words follow the space rule of
:func:`wordmill.functions.text.space_tokens`.  One path may hold a large share of all rows,
so nothing here groups a whole path into one task except through partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.functions.text import space_token_count, space_tokens
from wordmill.ml.token_count import TokenCount
from wordmill.operators.counting import top_k_per_group, word_count
from wordmill.operators.indexing import sequence_number
from wordmill.operators.sketches import approx_distinct_by, approx_quantiles, approx_top_k
from wordmill.operators.sinks import write_pairs_text
from wordmill.session import read_table, scratch_path

# DuckDB form of the space rule over a column named value.
SPACE_TOKENS_SQL = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def token_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token: ``*keep, position, word``."""
    return lines.select(*keep, F.posexplode(space_tokens("value")).alias("position", "word"))


def word_frequencies(lines: DataFrame) -> DataFrame:
    """``word, count`` over all lines, most frequent first (ties by word)."""
    words = lines.select(F.explode(space_tokens("value")).alias("word"))
    return word_count(words).orderBy(F.desc("count"), F.asc("word"))


def corpus_word_frequencies(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Corpus frequency of every space-separated token, most frequent first.

    The counts are also written as ``(word,count)`` lines to ``out_dir``, or a fresh folder beneath the
    checkpoint folder; the job fails, writing nothing, if the folder exists.
    """
    out_dir = out_dir or scratch_path(spark, "word-frequencies")
    counts = word_frequencies(corpus_lines(spark, data_dir)).checkpoint()
    write_pairs_text(counts, out_dir)
    return counts


def corpus_word_frequencies_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the word counts as text and read the files back: ``position, word, count`` in file order.

    A value that holds line breaks counts as several lines, as a word with a break in it could not be read back.
    """
    out_dir = out_dir or scratch_path(spark, "word-frequencies-text")
    lines = corpus_lines(spark, data_dir).select(F.explode(F.split("value", "\n", -1)).alias("value"))
    write_pairs_text(word_frequencies(lines), out_dir)
    lines = spark.read.option("lineSep", "\n").text(out_dir)
    placed = lines.select(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("at"), "value")
    numbered = sequence_number(placed, ["file", "at"], out_col="position")
    # the count follows the last comma; the word may hold commas and line ends of other kinds
    word = F.regexp_extract("value", r"(?s)^\((.*),[0-9]+\)$", 1)
    count = F.regexp_extract("value", r"(?s),([0-9]+)\)$", 1).cast("long")
    return numbered.select("position", word.alias("word"), count.alias("count"))


CORPUS_WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({SPACE_TOKENS_SQL}) AS word FROM corpus_lines)
GROUP BY word
"""


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every line: ``path, line_no, position, word``."""
    tokens = token_rows(corpus_lines(spark, data_dir), keep=("path", "line_no"))
    return tokens.select("path", "line_no", F.col("position").cast("int"), "word")


CORPUS_TOKENS_SQL = f"""
SELECT path, line_no, (pos - 1)::INTEGER AS position, word
FROM (
  SELECT path, line_no, unnest(toks) AS word, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT path, line_no, {SPACE_TOKENS_SQL} AS toks FROM corpus_lines)
)
"""


def corpus_line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its token count, through the configurable token-count stage."""
    stage = TokenCount(inputCol="value", outputCol="token_count")
    return stage.transform(corpus_lines(spark, data_dir)).select("path", "line_no", "token_count")


CORPUS_LINE_TOKEN_COUNTS_SQL = f"""
SELECT path, line_no, len({SPACE_TOKENS_SQL})::INTEGER AS token_count FROM corpus_lines
"""


def corpus_path_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: line count, blank line count (empty or only spaces) and token count."""
    lines = corpus_lines(spark, data_dir)
    blank = F.rtrim("value") == F.lit("")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(blank, F.lit(1))).alias("n_blank"),
        F.sum(space_token_count("value")).cast("long").alias("n_tokens"),
    )


CORPUS_PATH_STATS_SQL = f"""
SELECT path, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE rtrim(value, ' ') = '')::BIGINT AS n_blank,
       sum(len({SPACE_TOKENS_SQL}))::BIGINT AS n_tokens
FROM corpus_lines GROUP BY path
"""


def corpus_vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct word numbered densely from 0 in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order, so the empty
    word, if present, gets 0.
    """
    words = corpus_lines(spark, data_dir).select(F.explode(space_tokens("value")).alias("word"))
    vocab = words.distinct()
    return sequence_number(vocab, ["word"], out_col="index").select("word", "index")


CORPUS_VOCABULARY_INDEX_SQL = f"""
SELECT word, (row_number() OVER (ORDER BY word) - 1)::BIGINT AS index
FROM (SELECT DISTINCT unnest({SPACE_TOKENS_SQL}) AS word FROM corpus_lines)
"""


def top_words_per_path(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each file's ``k`` most frequent non-empty words: ``path, rank, word, count``."""
    tokens = token_rows(corpus_lines(spark, data_dir), keep=("path",)).where(F.col("word") != "")
    counts = word_count(tokens, keys=("path",))
    ranked = top_k_per_group(
        counts, ["path"], [F.desc("count"), F.asc("word")], k, shard_col="word"
    )
    return ranked.select("path", F.col("rank").cast("int"), "word", "count")


TOP_WORDS_PER_PATH_SQL = f"""
SELECT path, rank::INTEGER AS rank, word, count FROM (
  SELECT path, word, count,
         row_number() OVER (PARTITION BY path ORDER BY count DESC, word) AS rank
  FROM (SELECT path, word, count(*)::BIGINT AS count
        FROM (SELECT path, unnest({SPACE_TOKENS_SQL}) AS word FROM corpus_lines)
        WHERE word <> '' GROUP BY path, word)
) WHERE rank <= 10
"""


def approx_distinct_words(spark: SparkSession, data_dir: str, precision: int = 13) -> DataFrame:
    """Estimated distinct words per path and (path null) for the whole corpus."""
    tokens = token_rows(corpus_lines(spark, data_dir), keep=("path",))
    return approx_distinct_by(tokens, "path", "word", precision, out="distinct_words")


def approx_token_count_quantiles(
    spark: SparkSession, data_dir: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Median, 90th and 99th percentile of tokens per line (rank error 1e-4)."""
    counts = corpus_lines(spark, data_dir).select(space_token_count("value").alias("token_count"))
    return approx_quantiles(counts, "token_count", probabilities).select(
        "q", F.col("token_count").cast("int")
    )


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words and their estimated counts, from mergeable summaries."""
    words = corpus_lines(spark, data_dir).select(F.explode(space_tokens("value")).alias("word"))
    return approx_top_k(words, k)
