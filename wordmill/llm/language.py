"""Language identification by unigram piece probabilities, summed over all segmentations of the text.

Each language has its own probabilities for the pieces of a fixed public vocabulary.  They are learned by
expectation-maximisation: the expected use of each piece over all segmentations gives its next probability.  The
score of a text is its summed probability over all segmentations, so no single way of cutting words decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.llm.lattice import Lattice, Vocabulary, chunks, load, slices
from wordmill.llm.segmentations import default_model

UNDETERMINED = "und"
SMOOTHING = 0.5


@dataclass
class LanguageModel:
    """``log_probs``: a row for each piece and a column for each language; ``byte_log_prob``: of a lacking byte."""

    languages: list[str]
    log_probs: np.ndarray
    byte_log_prob: float
    model_file: str


def _arcs(texts: pa.Array, model: LanguageModel) -> tuple:
    """Chunks of the lower-cased texts, their number in each text, their lattice, and its weights by language."""
    _, trie = load(model.model_file)
    words, sizes = chunks(trie, pc.utf8_lower(texts))
    lattice = Lattice(trie, words.dictionary)
    return words.indices.to_numpy(), sizes, lattice, lattice.weights(model.log_probs, model.byte_log_prob)


def fit(
    df: DataFrame, key: str, text: str, lang: str, docs_per_language: int = 2000, rounds: int = 2, model_file: str | None = None
) -> LanguageModel:
    """Learn from the rows with a language; rows without one, or without text, are left out.

    ``docs_per_language`` bounds the sample: of a language with more rows, those whose key's hash is small
    enough take part, which gives about that many.
    """
    model_file = model_file or default_model()
    vocabulary = Vocabulary.load(model_file)
    labelled = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).dropna(subset=["text", "lang"])
    rows = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(rows)
    log_probs = np.repeat(vocabulary.log_probs[:, None], len(languages), 1).astype(np.float32)
    model = LanguageModel(languages, log_probs, vocabulary.byte_log_prob, model_file)
    if not languages:
        return model
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, docs_per_language / rows[name]))])
    chance = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(chance < F.try_element_at(share, "lang")).select("text", "lang").persist()
    for _ in range(rounds):
        model = _next_model(sample, model)
    sample.unpersist()
    return model


def _next_model(sample: DataFrame, model: LanguageModel) -> LanguageModel:
    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(model.log_probs.shape)
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                chunk, sizes, lattice, weights = _arcs(part.column("text"), model)
                speaks = pc.index_in(part.column("lang"), pa.array(model.languages)).to_numpy()
                counts = np.zeros((len(lattice.initial), len(model.languages)))
                np.add.at(counts, (chunk, np.repeat(speaks, sizes)), 1)
                used = lattice.expected(weights, lattice.totals(weights), counts)
                known = lattice.piece >= 0
                np.add.at(total, lattice.piece[known], used[known])
        piece, language = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(language), pa.array(total[piece, language])], ["piece", "language", "uses"])

    sums = sample.mapInArrow(uses, "piece long, language long, uses double").groupBy("piece", "language").agg(F.sum("uses").alias("uses"))
    uses_by = np.full(model.log_probs.shape, SMOOTHING)
    found = sums.toPandas()
    uses_by[found.piece, found.language] += found.uses
    log_probs = np.log(uses_by / uses_by.sum(0)).astype(np.float32)
    return LanguageModel(model.languages, log_probs, float(log_probs.min()) - 2, model.model_file)


def predict(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``: the most probable language of the whole text and its probability.

    Languages count as equally frequent; of equally probable ones the first in alphabetical order is taken.
    Null text, text without a letter, and any text if no language was learned, get ``und`` and 0.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            own = part.column("text")
            chunk, sizes, lattice, weights = _arcs(own, model)
            run = np.cumsum(lattice.totals(weights)[lattice.initial][chunk], axis=0, dtype=np.float64)
            ends = np.cumsum(sizes)
            run = np.concatenate([np.zeros_like(run[:1]) if len(run) else np.zeros((1, len(model.languages))), run])
            log_prob = run[ends] - run[ends - sizes]
            best = log_prob.argmax(1)
            score = 1 / np.exp(log_prob - log_prob.max(1, keepdims=True)).sum(1)
            letters = pc.fill_null(pc.match_substring_regex(own, r"\pL"), False).to_numpy(zero_copy_only=False)
            names.append(pa.array(np.where(letters, np.array(model.languages, object)[best], UNDETERMINED), pa.string()))
            scores.append(pa.array(np.where(letters, score, 0.0)))
        return pa.StructArray.from_arrays([pa.concat_arrays(names), pa.concat_arrays(scores)], ["lang_pred", "score"])

    if not model.languages:
        return df.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = identify(F.col(text).cast("string"))
    return df.withColumn("_language", found).withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
