"""Fitted encoders: category indexes, one-hot vectors and standard scaling.

Fitting is one aggregation over the training rows; only the small learned
state (category lists, means, deviations) reaches the driver, and is kept in
``Param``s so fitted pipelines save and load.  Applying a fitted encoder is a
projection of native expressions, identical for batch and streaming input.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_vector_size(c: Column, name: str, size: int) -> Column:
    """Alias a vector column and record its width where MLlib stages look for it."""
    return c.alias(name, metadata={"ml_attr": {"num_attrs": int(size)}})


def vector_width(df: DataFrame, name: str) -> int:
    meta = df.schema[name].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    attrs = meta.get("attrs", {})
    if attrs:
        return sum(len(v) for v in attrs.values())
    raise ValueError(f"column {name} carries no vector width")


def one_hot_array(index: Column, size: int) -> Column:
    """Dense one-hot array of ``size`` slots; an index outside [0, size) gives zeros."""
    return F.array(*[F.when(index == F.lit(j), F.lit(1.0)).otherwise(F.lit(0.0)) for j in range(size)])


class _EncoderParams(HasInputCols, HasOutputCols):
    order = Param(Params._dummy(), "order",
                  "category order: 'frequency' (descending count, ties by text) or 'sorted'",
                  typeConverter=TypeConverters.toString)
    unseen = Param(Params._dummy(), "unseen",
                   "'keep': unseen or null values get their own last index/slot; "
                   "'ignore': they get no slot (all zeros)", typeConverter=TypeConverters.toString)
    output = Param(Params._dummy(), "output", "'vector', 'array' or 'index'",
                   typeConverter=TypeConverters.toString)
    maxCategories = Param(Params._dummy(), "maxCategories",
                          "refuse to fit a column with more distinct values than this",
                          typeConverter=TypeConverters.toInt)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(order="frequency", unseen="keep", output="vector", maxCategories=100000)


class CategoryEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the categories of each input column and encodes them.

    Values are compared as text (numbers in plain decimal), exactly: case and
    white space matter.  With order 'sorted', numeric columns sort by value.
    """

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, order="frequency", unseen="keep",
                 output="vector", maxCategories=100000):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "CategoryEncoderModel":
        cols = list(self.getInputCols())
        numeric = [isinstance(dataset.schema[c].dataType, T.NumericType) for c in cols]
        pairs = F.array(*[
            F.struct(F.lit(i).alias("i"), F.col(c).cast("string").alias("v"),
                     (F.col(c).cast("double") if numeric[i] else F.lit(None).cast("double")).alias("d"))
            for i, c in enumerate(cols)])
        stacked = dataset.select(F.inline(pairs)).where(F.col("v").isNotNull())
        counts = stacked.groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"), F.first("d").alias("d"))
        # Guard the collect: at most maxCategories per column may reach the driver.
        limit = self.getOrDefault(self.maxCategories)
        rows = counts.limit(limit * len(cols) + 1).collect()
        for i in range(len(cols)):
            k = sum(1 for r in rows if r["i"] == i)
            if k > limit or len(rows) > limit * len(cols):
                raise ValueError(f"column {cols[i]} has more than maxCategories={limit} categories")
        cats = []
        for i in range(len(cols)):
            mine = [r for r in rows if r["i"] == i]
            if self.getOrDefault(self.order) == "frequency":
                mine.sort(key=lambda r: (-r["n"], r["v"]))
            elif numeric[i]:
                mine.sort(key=lambda r: (r["d"], r["v"]))
            else:
                mine.sort(key=lambda r: r["v"])
            cats.append([r["v"] for r in mine])
        model = CategoryEncoderModel(categories=cats)
        return self._copyValues(model)


class CategoryEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    categories = Param(Params._dummy(), "categories", "learned categories per input column, in order",
                       typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, categories=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def getCategories(self) -> list[list[str]]:
        return self.getOrDefault(self.categories)

    def index_expr(self, i: int, col_name: str) -> Column:
        cats = self.getCategories()[i]
        k = len(cats)
        text = F.col(col_name).cast("string")
        if k == 0:
            pos = F.lit(0)
        else:
            pos = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in cats]), text), F.lit(0))
        # array_position is 1-based and 0 when absent; unseen and NULL map to k.
        return F.when(pos == 0, F.lit(k)).otherwise(pos - 1).cast("int")

    def slots(self, i: int) -> int:
        k = len(self.getCategories()[i])
        return k + 1 if self.getOrDefault(self.unseen) == "keep" else k

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out_kind = self.getOrDefault(self.output)
        exprs = {}
        for i, (src, dst) in enumerate(zip(self.getInputCols(), self.getOutputCols())):
            idx = self.index_expr(i, src)
            if out_kind == "index":
                exprs[dst] = idx.alias(dst)
                continue
            arr = one_hot_array(idx, self.slots(i))
            if out_kind == "array":
                exprs[dst] = arr.alias(dst)
            else:
                exprs[dst] = with_vector_size(array_to_vector(arr), dst, self.slots(i))
        return _with_columns(dataset, exprs)


def _with_columns(dataset: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace or append columns in one projection, keeping metadata of aliases."""
    cols = [exprs.pop(c) if c in exprs else F.col(f"`{c}`") for c in dataset.columns]
    return dataset.select(*cols, *exprs.values())


class Standardizer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Centres and scales numeric columns by their training mean and deviation.

    ddof 1 divides by n - 1 (sample deviation), ddof 0 by n.  A constant
    column scales to 0; NULL stays NULL.
    """

    ddof = Param(Params._dummy(), "ddof", "delta degrees of freedom", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, ddof=1):
        super().__init__()
        self._setDefault(ddof=1)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "StandardizerModel":
        cols = list(self.getInputCols())
        sd = F.stddev_samp if self.getOrDefault(self.ddof) == 1 else F.stddev_pop
        aggs = []
        for i, c in enumerate(cols):
            x = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            aggs += [F.avg(x).alias(f"m{i}"), sd(x).alias(f"s{i}")]
        row = dataset.agg(*aggs).first()
        means = [row[f"m{i}"] for i in range(len(cols))]
        stds = [row[f"s{i}"] for i in range(len(cols))]
        return self._copyValues(StandardizerModel(means=means, stds=stds))


class StandardizerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    ddof = Param(Params._dummy(), "ddof", "delta degrees of freedom", typeConverter=TypeConverters.toInt)
    means = Param(Params._dummy(), "means", "training means", typeConverter=TypeConverters.identity)
    stds = Param(Params._dummy(), "stds", "training deviations", typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        for src, dst, m, s in zip(self.getInputCols(), self.getOutputCols(), means, stds):
            x = F.col(src).cast("double")
            if m is None or s is None or s == 0 or s != s:
                scaled = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
            else:
                scaled = (x - F.lit(m)) / F.lit(s)
            exprs[dst] = scaled.alias(dst)
        return _with_columns(dataset, exprs)


class FlagOneHot(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Encodes a 0/1 flag as a two-slot vector: [1, 0] for 0 and [0, 1] for 1."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = one_hot_array(F.col(self.getInputCol()).cast("int"), 2)
        return _with_columns(dataset, {self.getOutputCol(): with_vector_size(
            array_to_vector(arr), self.getOutputCol(), 2)})
