"""Regression fills whose penalty comes from the data.

Coefficients and noise are normal; their variances are the pair that makes the
known values likeliest once the coefficients are integrated out.  All of it
follows from the moments of one aggregation, so the table is read once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.encode import _with_columns
from keelson.operators.impute import _slot_columns, ridge_moments

#: Ratios of coefficient to noise variance that are searched.
RATIOS = (1e-12, 1e12)


@dataclass
class Evidence:
    """Posterior of the coefficients: their means, a factor whose square is their covariance, and the noise variance."""

    coefficients: np.ndarray
    factor: np.ndarray
    noise: float


def maximise_evidence(products: np.ndarray, with_target: np.ndarray, target: float, rows: int) -> Evidence:
    """Fit from X'X, X'y, y'y and the number of rows, all of centred values.

    For a given ratio r of the two variances the best noise variance is known, so
    only r is searched: over a grid first, then between the best point's neighbours.
    """
    sizes, axes = np.linalg.eigh(products)
    sizes = np.clip(sizes, 0, None)
    along = axes.T @ with_target
    noise = lambda r: max(target - float((r * along ** 2 / (1 + r * sizes)).sum()), 1e-12 * max(target, 1e-300)) / rows
    loss = lambda log_r: rows * np.log(noise(np.exp(log_r))) + np.log1p(np.exp(log_r) * sizes).sum()
    grid = np.linspace(*np.log(RATIOS), 400)
    best = int(np.argmin([loss(g) for g in grid]))
    low, high = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    while high - low > 1e-10:
        a, b = low + (high - low) / 3, high - (high - low) / 3
        low, high = (low, b) if loss(a) <= loss(b) else (a, high)
    r = float(np.exp((low + high) / 2))
    spread = r / (1 + r * sizes)
    return Evidence(axes @ (spread * along), axes * np.sqrt(noise(r) * spread), noise(r))


class BayesianImputer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fills a numeric column by Bayesian ridge regression and says how uncertain each fill is.

    Fitted on rows where the column is neither null nor NaN.  Known values stay
    and have a deviation of 0.
    """

    predictorCols = Param(Params._dummy(), "predictorCols", "numeric or vector predictor columns",
                          typeConverter=TypeConverters.toListString)
    deviationCol = Param(Params._dummy(), "deviationCol", "standard deviation of the filled value",
                         typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, deviationCol=None, predictorCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BayesianImputerModel":
        y = F.col(self.getInputCol()).cast("double")
        rows = dataset.where(y.isNotNull() & ~F.isnan(y))
        m = ridge_moments(rows, _slot_columns(dataset, list(self.getOrDefault(self.predictorCols))), y)
        if not m["n"]:
            raise ValueError("no rows to fit the regression")
        n = m["n"]
        found = maximise_evidence(n * m["S"], n * m["c"], n * (m["sy"] or 0.0) ** 2, n)
        return self._copyValues(BayesianImputerModel(
            mean=float(m["my"]), centres=m["mx"].tolist(), coefficients=found.coefficients.tolist(),
            factor=found.factor.tolist(), noise=float(found.noise)))


class BayesianImputerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    predictorCols = BayesianImputer.predictorCols
    deviationCol = BayesianImputer.deviationCol
    mean = Param(Params._dummy(), "mean", "mean of the known values", typeConverter=TypeConverters.toFloat)
    centres = Param(Params._dummy(), "centres", "slot means", typeConverter=TypeConverters.toListFloat)
    coefficients = Param(Params._dummy(), "coefficients", "slot coefficients", typeConverter=TypeConverters.toListFloat)
    factor = Param(Params._dummy(), "factor", "factor of the coefficients' covariance", typeConverter=TypeConverters.identity)
    noise = Param(Params._dummy(), "noise", "noise variance", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, mean=None, centres=None, coefficients=None, factor=None, noise=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        get = self.getOrDefault
        slots = _slot_columns(dataset, list(get(self.predictorCols)))
        x = [s - F.lit(c) for s, c in zip(slots, get(self.centres))]
        along = lambda weights: sum((F.lit(float(w)) * v for w, v in zip(weights, x)), F.lit(0.0))
        known = F.col(self.getInputCol()).cast("double")
        known = F.when(~F.isnan(known), known)
        variance = sum((F.pow(along(column), F.lit(2.0)) for column in zip(*get(self.factor))), F.lit(get(self.noise)))
        filled = F.coalesce(known, F.lit(get(self.mean)) + along(get(self.coefficients)))
        deviation = F.when(known.isNotNull(), F.lit(0.0)).otherwise(F.sqrt(variance))
        out, sd = self.getOutputCol(), get(self.deviationCol)
        return _with_columns(dataset, {out: filled.alias(out), sd: deviation.alias(sd)})
