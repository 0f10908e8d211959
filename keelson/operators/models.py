"""Classifiers and their standard output columns.

Members are stock MLlib estimators (random forest, boosted trees,
perceptron, linear SVM) with the few wrappers the recipes need: the
perceptron reads its input width from the feature metadata at fit time, the
SVM scales its penalty by the training row count, the kernel SVM maps rows
onto sigmoid-kernel features against sampled landmark rows, and a
feature-free baseline predicts at the training label rate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.operators.encode import vector_width, with_vector_size
from keelson.operators.folds import hash_unit
from keelson.operators.perceptron_weights import fitted_weights

SEED = 20240917
#: Rows up to which the stock perceptron is fitted: starting Python tasks for every step would take longer.
FEW_ROWS = 50_000


def p_one(probability: str = "probability") -> Column:
    """Probability of label 1 from a probability vector."""
    return vector_to_array(F.col(probability))[1]


def margin(raw: str = "rawPrediction") -> Column:
    """Signed decision value of a linear classifier."""
    return vector_to_array(F.col(raw))[1]


def random_forest(seed: int = SEED, numTrees: int = 20, maxDepth: int = 5, **params) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=numTrees, maxDepth=maxDepth, seed=seed, **params)


def gradient_boosted_trees(seed: int = SEED, maxIter: int = 20, maxDepth: int = 5, stepSize: float = 0.1,
                           **params) -> GBTClassifier:
    return GBTClassifier(maxIter=maxIter, maxDepth=maxDepth, stepSize=stepSize, seed=seed, **params)


class Perceptron(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed,
                 DefaultParamsReadable, DefaultParamsWritable):
    """Feed-forward classifier whose input width is read from the features at fit time.

    Few rows are fitted by the stock estimator.  More are packed into blocks, on which
    each step takes a small part of the time (see perceptron_weights).
    """

    hiddenLayers = Param(Params._dummy(), "hiddenLayers", "hidden layer sizes",
                         typeConverter=TypeConverters.toListInt)
    solver = Param(Params._dummy(), "solver", "'l-bfgs' or 'gd'", typeConverter=TypeConverters.toString)
    maxIter = Param(Params._dummy(), "maxIter", "iterations", typeConverter=TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "step size for 'gd'", typeConverter=TypeConverters.toFloat)
    classes = Param(Params._dummy(), "classes", "number of classes", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction",
                 hiddenLayers=(100,), solver="l-bfgs", maxIter=100, stepSize=0.03, seed=SEED, classes=2):
        super().__init__()
        self._setDefault(hiddenLayers=[100], solver="l-bfgs", maxIter=100, stepSize=0.03, classes=2, seed=SEED)
        kwargs = dict(self._input_kwargs)
        if "hiddenLayers" in kwargs:
            kwargs["hiddenLayers"] = list(kwargs["hiddenLayers"])
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame):
        width = vector_width(dataset, self.getFeaturesCol())
        layers = [width, *self.getOrDefault(self.hiddenLayers), self.getOrDefault(self.classes)]
        solver, steps = self.getOrDefault(self.solver), self.getOrDefault(self.maxIter)
        step_size = self.getOrDefault(self.stepSize)
        inner = MultilayerPerceptronClassifier(
            featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
            predictionCol=self.getPredictionCol(), layers=layers,
            solver=solver, maxIter=steps, stepSize=step_size, seed=self.getSeed())
        n = dataset.count()
        if n <= FEW_ROWS:
            return inner.fit(dataset)
        # Without iterations the stock estimator gives its first weights, or the given ones, as a model.
        inner.setMaxIter(0).setSolver("l-bfgs")
        some = dataset.select(self.getFeaturesCol(), self.getLabelCol()).limit(1).persist()
        first = inner.fit(some).weights.toArray()
        weights = fitted_weights(dataset, self.getFeaturesCol(), self.getLabelCol(), layers, first, n, solver, steps, step_size)
        model = inner.setInitialWeights(Vectors.dense(weights)).fit(some)
        some.unpersist()
        return model


class ScaledLinearSVC(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol,
                      DefaultParamsReadable, DefaultParamsWritable):
    """Linear SVM (hinge loss, intercept) with L2 penalty ``scale / n`` for n rows."""

    scale = Param(Params._dummy(), "scale", "penalty times row count", typeConverter=TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "iterations", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCol="features", labelCol="label", predictionCol="prediction", scale=1.0,
                 maxIter=100):
        super().__init__()
        self._setDefault(scale=1.0, maxIter=100)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        n = dataset.count()
        inner = LinearSVC(featuresCol=self.getFeaturesCol(), labelCol=self.getLabelCol(),
                          predictionCol=self.getPredictionCol(),
                          regParam=self.getOrDefault(self.scale) / max(n, 1),
                          maxIter=self.getOrDefault(self.maxIter))
        return inner.fit(dataset)


class SigmoidKernelMap(Estimator, HasFeaturesCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Maps features onto tanh(gamma * x . l + coef0) for m landmark training rows.

    Landmarks are the m rows with the smallest seeded hash of the key, so the
    same seed picks the same rows whatever the partitioning; only those m
    vectors reach the driver.  gamma defaults to 1 / (width * variance of all
    training feature values).
    """

    keyCol = Param(Params._dummy(), "keyCol", "row key used to pick landmarks",
                   typeConverter=TypeConverters.toString)
    landmarks = Param(Params._dummy(), "landmarks", "number of landmark rows", typeConverter=TypeConverters.toInt)
    outputCol = Param(Params._dummy(), "outputCol", "kernel feature column", typeConverter=TypeConverters.toString)
    coef0 = Param(Params._dummy(), "coef0", "kernel offset", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCol="features", keyCol="id", landmarks=200, outputCol="kernel_features",
                 coef0=0.0, seed=SEED):
        super().__init__()
        self._setDefault(landmarks=200, outputCol="kernel_features", coef0=0.0, seed=SEED)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SigmoidKernelMapModel":
        feats = vector_to_array(F.col(self.getFeaturesCol()))
        width = vector_width(dataset, self.getFeaturesCol())
        m = self.getOrDefault(self.landmarks)
        picked = (dataset.select(hash_unit(self.getOrDefault(self.keyCol), self.getSeed()).alias("h"),
                                 F.col(self.getOrDefault(self.keyCol)).alias("k"), feats.alias("x"))
                  .orderBy("h", "k").limit(m).collect())
        points = [[float(v) for v in r["x"]] for r in picked]
        s = dataset.select(feats.alias("x")).agg(
            F.sum(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v)).alias("s1"),
            F.sum(F.aggregate("x", F.lit(0.0), lambda acc, v: acc + v * v)).alias("s2"),
            F.sum(F.size("x")).alias("n")).first()
        var = (s["s2"] / s["n"] - (s["s1"] / s["n"]) ** 2) if s["n"] else 0.0
        gamma = 1.0 / (width * var) if var > 0 else 1.0 / max(width, 1)
        model = SigmoidKernelMapModel(points=points, gamma=gamma)
        return self._copyValues(model)


class SigmoidKernelMapModel(Model, HasFeaturesCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    keyCol = Param(Params._dummy(), "keyCol", "row key used to pick landmarks",
                   typeConverter=TypeConverters.toString)
    landmarks = Param(Params._dummy(), "landmarks", "number of landmark rows", typeConverter=TypeConverters.toInt)
    outputCol = Param(Params._dummy(), "outputCol", "kernel feature column", typeConverter=TypeConverters.toString)
    coef0 = Param(Params._dummy(), "coef0", "kernel offset", typeConverter=TypeConverters.toFloat)
    points = Param(Params._dummy(), "points", "landmark vectors", typeConverter=TypeConverters.identity)
    gamma = Param(Params._dummy(), "gamma", "kernel scale", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, points=None, gamma=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        points = self.getOrDefault(self.points)
        gamma = self.getOrDefault(self.gamma)
        coef0 = self.getOrDefault(self.coef0)
        landmarks = np.array(points, dtype=float).T

        @F.pandas_udf("array<double>")
        def kernel(x: pd.Series) -> pd.Series:
            if x.empty:
                return x
            return pd.Series(list(np.tanh(gamma * (np.stack(x) @ landmarks) + coef0)), index=x.index)

        kern = kernel(vector_to_array(F.col(self.getFeaturesCol())))
        out = self.getOrDefault(self.outputCol)
        return dataset.withColumn(out, with_vector_size(array_to_vector(kern), out, len(points)))


class RateBaseline(Estimator, HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    """Feature-free baseline: predicts 1 when a seeded hash of the key is below the label rate."""

    keyCol = Param(Params._dummy(), "keyCol", "row key", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, labelCol="label", predictionCol="prediction", keyCol="id", seed=SEED):
        super().__init__()
        self._setDefault(seed=SEED)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RateBaselineModel":
        rate = dataset.agg(F.avg(F.col(self.getLabelCol()).cast("double"))).first()[0]
        return self._copyValues(RateBaselineModel(rate=float(rate or 0.0)))


class RateBaselineModel(Model, HasLabelCol, HasPredictionCol, HasSeed, DefaultParamsReadable, DefaultParamsWritable):
    keyCol = Param(Params._dummy(), "keyCol", "row key", typeConverter=TypeConverters.toString)
    rate = Param(Params._dummy(), "rate", "training label rate", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, rate=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        u = hash_unit(self.getOrDefault(self.keyCol), self.getSeed())
        pred = (u < F.lit(self.getOrDefault(self.rate))).cast("int")
        return dataset.withColumn(self.getPredictionCol(), pred)


def build_member(family: str, seed: int = SEED, label: str = "survived", **params):
    """A classifier of the given family ('rf', 'gbt', 'mlp', 'svm') reading ``features``."""
    common = dict(featuresCol="features", labelCol=label)
    if family == "rf":
        return random_forest(seed=seed, **common, **params)
    if family == "gbt":
        return gradient_boosted_trees(seed=seed, **common, **params)
    if family == "mlp":
        return Perceptron(seed=seed, **common, **params)
    if family == "svm":
        return ScaledLinearSVC(**common, **params)
    raise ValueError(f"unknown model family {family!r}")


def scored(df: DataFrame, keep: list[str], family: str) -> DataFrame:
    """Standard outputs: prediction (int) and p_one, or margin for an SVM."""
    if family in ("svm", "kernel_svm"):
        m = margin()
        return df.select(*keep, (m > 0).cast("int").alias("prediction"), m.alias("margin"))
    p = p_one()
    return df.select(*keep, (p > 0.5).cast("int").alias("prediction"), p.alias("p_one"))


def grid_params(family: str, raw: dict[str, str]) -> dict:
    """Convert a grid candidate's text values into estimator keyword arguments."""
    out = {}
    for k, v in raw.items():
        if k in ("maxDepth",):
            out[k] = 30 if v == "none" else int(v)
        elif k in ("stepSize", "learningRate"):
            out["stepSize"] = float(v)
        elif k == "featureSubsetStrategy" or k == "maxFeatures":
            out["featureSubsetStrategy"] = v
        elif k == "hiddenLayers":
            out["hiddenLayers"] = [int(x) for x in v.split(",")]
        elif k == "solver":
            out["solver"] = "l-bfgs" if v == "lbfgs" else "gd"
        elif k in ("alpha", "activation"):
            continue
        else:
            out[k] = v
    if family == "mlp" and "stepSize" in out:
        out.setdefault("solver", "gd")  # the quasi-Newton solver ignores the step size
    if family == "rf" and out.get("featureSubsetStrategy") == "1.0":
        out["featureSubsetStrategy"] = "all"
    return out
