"""Stateless pipeline stages built from native column expressions.

They are ``Transformer`` subclasses with their settings in ``Param``s, so a
fitted pipeline holding them saves and loads like any MLlib pipeline, and
their ``transform`` is a projection Catalyst can fuse with its neighbours.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import text


class TitleExtractor(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Leftmost known title of a name, optionally after the honorific rules."""

    default = Param(Params._dummy(), "default", "title for names without a known token",
                    typeConverter=TypeConverters.toString)
    applyRules = Param(Params._dummy(), "applyRules", "rewrite rare honorifics first",
                       typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol="name", outputCol="title", default=text.DEFAULT_TITLE, applyRules=False):
        super().__init__()
        self._setDefault(default=text.DEFAULT_TITLE, applyRules=False)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expr = text.extract_title(self.getInputCol(), self.getOrDefault(self.default),
                                  rules=self.getOrDefault(self.applyRules))
        return dataset.withColumn(self.getOutputCol(), expr)


class ThresholdFlag(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """1 when the sum of the input columns reaches the threshold (nulls count 0)."""

    threshold = Param(Params._dummy(), "threshold", "sum at which the flag is 1",
                      typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCol="flag", threshold=1):
        super().__init__()
        self._setDefault(threshold=1)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        expr = text.threshold_flag(list(self.getInputCols()), self.getOrDefault(self.threshold))
        return dataset.withColumn(self.getOutputCol(), expr)


class DeckExtractor(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """First character of a code column, or a default when it is missing."""

    default = Param(Params._dummy(), "default", "value for a missing code",
                    typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol="cabin", outputCol="deck", default=text.DEFAULT_DECK):
        super().__init__()
        self._setDefault(default=text.DEFAULT_DECK)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(),
                                  text.deck(self.getInputCol(), self.getOrDefault(self.default)))


class WordCount(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Number of whitespace-separated words of a text column (0 for NULL or blank)."""

    @keyword_only
    def __init__(self, inputCol="text", outputCol="words"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        c = F.trim(F.coalesce(F.col(self.getInputCol()), F.lit("")), )
        words = F.when(c == "", F.lit(0)).otherwise(F.size(F.split(c, r"\s+")))
        return dataset.withColumn(self.getOutputCol(), words.cast("double"))


class ColumnSelector(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Keeps the listed columns that exist, in the listed order."""

    keep = Param(Params._dummy(), "keep", "columns to keep", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, keep=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        present = set(dataset.columns)
        return dataset.select(*[c for c in self.getOrDefault(self.keep) if c in present])


def _imported(path: str) -> Callable[[DataFrame], DataFrame]:
    module, name = path.split(":")
    return getattr(import_module(module), name)


class FunctionStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a caller's function from table to table.

    The function is stored as ``module:name``, so it must be a named one of a module
    that can be imported where the pipeline is loaded; others are refused.
    """

    function = Param(Params._dummy(), "function", "import path of the function", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, function=None):
        super().__init__()
        if callable(function):
            path = f"{function.__module__}:{function.__qualname__}"
            if function.__module__ == "__main__" or not function.__qualname__.isidentifier() or _imported(path) is not function:
                raise ValueError(f"{path} cannot be imported by name, so it cannot be saved")
            function = path
        if function is not None:
            self._set(function=function)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _imported(self.getOrDefault(self.function))(dataset)
