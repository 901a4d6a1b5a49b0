"""Token count stage: appends the number of space-separated tokens of a string column."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from wordmill.functions.text import space_token_count
from wordmill.ml.validation import require_absent, require_column


class TokenCount(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Append ``outputCol`` (int): the token count of ``inputCol`` by the space rule.

    The defaults name the phrase column of the phrase tables and its count column, so the
    stage also serves as the fixed-column word counter.  The input must be a string column
    and the output column must not exist yet; both are checked before any work is planned.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "happy_pandas", outputCol: str = "happy_panda_counts"):
        super().__init__()
        self._setDefault(inputCol="happy_pandas", outputCol="happy_panda_counts")
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol: str = "happy_pandas", outputCol: str = "happy_panda_counts"):
        return self._set(**self._input_kwargs)

    def setInputCol(self, value: str) -> "TokenCount":
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> "TokenCount":
        return self._set(outputCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src, dst = self.getInputCol(), self.getOutputCol()
        require_column(dataset, src, StringType)
        require_absent(dataset, dst)
        return dataset.withColumn(dst, space_token_count(dataset[f"`{src}`"]))
