"""The text feature pipeline: lower-cased ASCII word tokens, then legacy hashed counts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import DataFrame

from wordmill.ml.hashing import LegacyHashingTF


def text_feature_pipeline(input_col: str = "text", num_features: int = 20) -> Pipeline:
    """Tokenise (lower-case, split on non-word characters, drop empty tokens), then count
    tokens per MurmurHash3 bucket.  Java's ``\\W`` is ASCII-only, so accented letters
    separate tokens."""
    tokenizer = RegexTokenizer(
        inputCol=input_col, outputCol="tokens", pattern="\\W+", gaps=True, toLowercase=True, minTokenLength=1
    )
    hashing = LegacyHashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features)
    return Pipeline(stages=[tokenizer, hashing])


def fit_text_features(df: DataFrame, input_col: str = "text", num_features: int = 20) -> PipelineModel:
    """Both stages are stateless, so fitting only freezes the parameters for reuse."""
    return text_feature_pipeline(input_col, num_features).fit(df)
