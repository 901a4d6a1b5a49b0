"""A string indexer whose vocabulary stays a DataFrame.

``SimpleIndexer.fit`` numbers the distinct values of a column densely from 0 in ascending
order, null last (null is a value like any other).  The vocabulary is numbered with
:func:`sequence_number`, so it is never collected to the driver, and lookups are a
null-safe equi-join that Spark may broadcast when the vocabulary is small.
``SimpleIndexerModel.transform`` appends the index as a double and a flag column that is 1
for an even index.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wordmill.functions.numbers import even_flag
from wordmill.ml.validation import require_absent, require_column
from wordmill.operators.indexing import sequence_number


class _IndexerParams(HasInputCol, HasOutputCol, HasHandleInvalid):
    flagCol = Param(
        Params._dummy(), "flagCol", "output column flagging an even index", typeConverter=TypeConverters.toString
    )

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(outputCol="index", flagCol="OddEven Result", handleInvalid="error")

    def setHandleInvalid(self, value: str):
        """``error`` (default): fail on a value missing from the vocabulary; ``skip``: drop
        such rows; ``keep``: give them the index equal to the vocabulary size."""
        if value not in ("error", "skip", "keep"):
            raise ValueError(f"handleInvalid must be error, skip or keep, not {value!r}")
        return self._set(handleInvalid=value)


class SimpleIndexer(Estimator, _IndexerParams, MLReadable, MLWritable):
    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str = "index", flagCol: str = "OddEven Result",
                 handleInvalid: str = "error"):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def write(self) -> MLWriter:
        return _ParamsWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return DefaultParamsReader(cls)

    def _fit(self, dataset: DataFrame) -> "SimpleIndexerModel":
        src = self.getInputCol()
        require_column(dataset, src, StringType)
        values = dataset.select(F.col(f"`{src}`").alias("value")).distinct()
        vocab = sequence_number(values, [F.col("value").isNull(), F.col("value")], out_col="index")
        model = SimpleIndexerModel._create(vocab.select("value", "index"))
        self._copyValues(model)
        return model


class SimpleIndexerModel(Model, _IndexerParams, MLReadable, MLWritable):
    def __init__(self):
        super().__init__()
        self.vocabulary: DataFrame | None = None

    @classmethod
    def _create(cls, vocabulary: DataFrame) -> "SimpleIndexerModel":
        m = cls()
        m.vocabulary = vocabulary
        return m

    def copy(self, extra=None) -> "SimpleIndexerModel":
        that = super().copy(extra)
        that.vocabulary = self.vocabulary
        return that

    def _transform(self, dataset: DataFrame) -> DataFrame:
        src, dst, flag = self.getInputCol(), self.getOutputCol(), self.getOrDefault(self.flagCol)
        require_column(dataset, src, StringType)
        require_absent(dataset, dst)
        require_absent(dataset, flag)
        vocab = self.vocabulary.select(F.col("value").alias("__wm_value"), F.col("index").alias("__wm_index"))
        joined = dataset.join(vocab, dataset[f"`{src}`"].eqNullSafe(vocab["__wm_value"]), "left")
        index = F.col("__wm_index").cast("double")
        mode = self.getHandleInvalid()
        if mode == "skip":
            joined = joined.where(index.isNotNull())
        elif mode == "keep":
            size = self.vocabulary.count()
            index = F.coalesce(index, F.lit(float(size)))
        else:
            index = F.when(index.isNull(), F.raise_error(F.lit(f"value of {src!r} not in the vocabulary"))).otherwise(index)
        out = joined.withColumn(dst, index).drop("__wm_value", "__wm_index")
        return out.withColumn(flag, even_flag(F.col(f"`{dst}`")))

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ParamsWriter(MLWriter):
    def __init__(self, instance):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc)


class _ModelWriter(MLWriter):
    def __init__(self, instance: SimpleIndexerModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sc)
        self.instance.vocabulary.write.parquet(f"{path}/vocabulary")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> SimpleIndexerModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sc)
        vocab = SparkSession.getActiveSession().read.parquet(f"{path}/vocabulary")
        model = SimpleIndexerModel._create(vocab)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
