"""Legacy hashing term frequencies: token counts in MurmurHash3 buckets."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wordmill.functions.text import hash_bucket
from wordmill.functions.vectors import dense_vector, sparse_vector
from wordmill.ml.validation import require_absent, require_column

DENSE_LIMIT = 64


def add_hashed_counts(df: DataFrame, tokens_col: str, num_features: int, prefix: str = "__wm") -> DataFrame:
    """Append ``<prefix>_idx`` (distinct buckets, ascending) and ``<prefix>_cnt`` (their token
    counts as doubles) for the tokens of each row.

    Buckets are ``pmod(murmur3(token), num_features)``, the bucket function of the original
    ``HashingTF``.  The work is staged: each intermediate array is its own column and is
    referenced more than once, so the optimizer keeps it computed once per row instead of
    inlining it into every use; the cost is one hash per token plus a native sort.
    """
    s, d, p, n = f"{prefix}_sorted", f"{prefix}_idx", f"{prefix}_pos", f"{prefix}_n"
    staged = df.withColumn(s, F.sort_array(F.transform(F.col(tokens_col), lambda t: hash_bucket(t, num_features))))
    staged = staged.withColumn(d, F.array_distinct(F.col(s))).withColumn(n, F.size(F.col(s)))
    # a bucket starts wherever the sorted array changes
    places = F.sequence(F.lit(1), F.greatest(F.col(n), F.lit(1)))
    starts = F.filter(places, lambda i: ~F.get(F.col(s), i - 1).eqNullSafe(F.get(F.col(s), i - 2)))
    staged = staged.withColumn(p, F.when(F.col(s).isNotNull(), starts))
    pos = F.col(p)
    nexts = F.concat(F.slice(pos, 2, F.greatest(F.size(pos) - 1, F.lit(0))), F.array(F.col(n) + 1))
    counts = F.when(F.size(pos) == 0, F.array().cast("array<double>")).otherwise(
        F.zip_with(pos, nexts, lambda a, b: (b - a).cast("double"))
    )
    return staged.withColumn(f"{prefix}_cnt", counts).drop(s, p, n)


def counts_vector(idx: Column, cnt: Column, num_features: int) -> Column:
    """An ML vector from distinct buckets and counts: dense when narrow, else sparse."""
    if num_features <= DENSE_LIMIT:
        lookup = F.map_from_arrays(idx, cnt)
        dense = F.transform(
            F.sequence(F.lit(0), F.lit(num_features - 1)),
            lambda i: F.coalesce(F.try_element_at(lookup, i), F.lit(0.0)),
        )
        return dense_vector(dense)
    return sparse_vector(num_features, idx, cnt)


class LegacyHashingTF(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Turn a token array into bucket counts with the classic MurmurHash3 bucket function."""

    numFeatures = Param(Params._dummy(), "numFeatures", "number of buckets", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "tokens", outputCol: str = "features", numFeatures: int = 20):
        super().__init__()
        self._setDefault(inputCol="tokens", outputCol="features", numFeatures=20)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src, dst = self.getInputCol(), self.getOutputCol()
        require_column(dataset, src, ArrayType)
        require_absent(dataset, dst)
        n = self.getOrDefault(self.numFeatures)
        staged = add_hashed_counts(dataset, src, n)
        vector = counts_vector(F.col("__wm_idx"), F.col("__wm_cnt"), n)
        return staged.withColumn(dst, vector).drop("__wm_idx", "__wm_cnt")
