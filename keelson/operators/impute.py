"""Fitted imputers: constant fills, ridge regression fills, iterative fills.

All statistics come from one aggregation over the fitting rows (means,
modes, a Gram matrix of population covariances); the tiny linear system of a
ridge fit is solved on the driver, and the coefficients are replayed as
column expressions.  Known values never change: every fill is
``coalesce(value, prediction)``.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.encode import _with_columns, vector_width


def _clean(c: Column, dtype) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(c), c)
    return c


class FillImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls (and NaN) with the training mean or most frequent value.

    'mode' works for text and numbers: the most frequent non-null value, ties
    to the smallest.  Fitting fails when a column has no value at all.
    """

    strategy = Param(Params._dummy(), "strategy", "'mean' or 'mode'", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, strategy="mean"):
        super().__init__()
        self._setDefault(strategy="mean")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "FillImputerModel":
        cols = list(self.getInputCols())
        strategy = self.getOrDefault(self.strategy)
        if strategy == "mean":
            row = dataset.agg(*[F.avg(_clean(F.col(c), dataset.schema[c].dataType)).alias(f"f{i}")
                                for i, c in enumerate(cols)]).first()
            found = [row[f"f{i}"] for i in range(len(cols))]
        else:
            found = [self._mode(dataset, c) for c in cols]
        for c, v in zip(cols, found):
            if v is None:
                raise ValueError(f"cannot fill {c}: it has no value in the fitting rows")
        return self._copyValues(FillImputerModel(fillValues=found))

    @staticmethod
    def _mode(dataset: DataFrame, c: str):
        """Most frequent value, ties to the smallest: counts per value (a distributed
        aggregate), then a top-1 that keeps one candidate per partition, so a
        column with many distinct values never lands in one task."""
        x = _clean(F.col(c), dataset.schema[c].dataType).alias("v")
        top = (dataset.select(x).where(F.col("v").isNotNull()).groupBy("v").count()
               .orderBy(F.desc("count"), F.asc("v")).limit(1).collect())
        return top[0]["v"] if top else None


class FillImputerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    strategy = Param(Params._dummy(), "strategy", "'mean' or 'mode'", typeConverter=TypeConverters.toString)
    fillValues = Param(Params._dummy(), "fillValues", "learned fill values",
                       typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, fillValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for src, dst, v in zip(self.getInputCols(), self.getOutputCols(), self.getOrDefault(self.fillValues)):
            dtype = dataset.schema[src].dataType
            x = _clean(F.col(src), dtype)
            exprs[dst] = F.coalesce(x, F.lit(v).cast(dtype)).alias(dst)
        return _with_columns(dataset, exprs)


def _slot_columns(dataset: DataFrame, cols: list[str]) -> list[Column]:
    """Scalar columns for every slot of the given vector or numeric columns."""
    out = []
    for c in cols:
        dtype = dataset.schema[c].dataType
        if isinstance(dtype, T.NumericType):
            out.append(F.col(c).cast("double"))
        else:
            width = vector_width(dataset, c)
            arr = vector_to_array(F.col(c)) if not isinstance(dtype, T.ArrayType) else F.col(c)
            out.extend(arr[j] for j in range(width))
    return out


def ridge_moments(dataset: DataFrame, xs: list[Column], y: Column) -> dict:
    """Population moments needed by the ridge solve, in one aggregation."""
    p = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.stddev_pop(y).alias("sy")]
    aggs += [F.avg(x).alias(f"mx{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(x, y).alias(f"cy{i}") for i, x in enumerate(xs)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}"))
    row = dataset.agg(*aggs).first()
    S = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            S[i, j] = S[j, i] = row[f"c{i}_{j}"] or 0.0
    return {
        "n": row["n"], "my": row["my"], "sy": row["sy"],
        "mx": np.array([row[f"mx{i}"] or 0.0 for i in range(p)]),
        "c": np.array([row[f"cy{i}"] or 0.0 for i in range(p)]),
        "S": S,
    }


def ridge_solve(m: dict, reg: float) -> tuple[float, list[float]]:
    """Solve (S + (reg / sy) * diag(S)) beta = c; constant slots get 0.

    This is the standardized ridge objective (penalty scaled by the target's
    deviation), the same fit as MLlib's ``LinearRegression(regParam=reg)``.
    """
    p = len(m["c"])
    beta = np.zeros(p)
    if not m["n"]:
        raise ValueError("no rows to fit the regression")
    diag = np.diag(m["S"])
    live = [i for i in range(p) if diag[i] > 1e-15]
    sy = m["sy"] or 0.0
    if live and sy > 0:
        S = m["S"][np.ix_(live, live)]
        A = S + (reg / sy) * np.diag(np.diag(S))
        beta[live] = np.linalg.solve(A, m["c"][live])
    intercept = float(m["my"] - float(np.dot(beta, m["mx"])))
    return intercept, [float(b) for b in beta]


class RidgeImputer(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Fills a numeric column with a ridge regression on predictor columns.

    Predictors are numeric or vector columns (every slot is a predictor).  The
    regression is fitted on rows where the target is known.
    """

    predictorCols = Param(Params._dummy(), "predictorCols", "numeric or vector predictor columns",
                          typeConverter=TypeConverters.toListString)
    regParam = Param(Params._dummy(), "regParam", "ridge penalty", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, predictorCols=None, regParam=0.3):
        super().__init__()
        self._setDefault(regParam=0.3)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "RidgeImputerModel":
        y = F.col(self.getInputCol()).cast("double")
        rows = dataset.where(y.isNotNull() & ~F.isnan(y))
        xs = _slot_columns(dataset, list(self.getOrDefault(self.predictorCols)))
        m = ridge_moments(rows, xs, y)
        intercept, beta = ridge_solve(m, self.getOrDefault(self.regParam))
        model = RidgeImputerModel(intercept=intercept, coefficients=beta)
        return self._copyValues(model)


class RidgeImputerModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    predictorCols = Param(Params._dummy(), "predictorCols", "numeric or vector predictor columns",
                          typeConverter=TypeConverters.toListString)
    regParam = Param(Params._dummy(), "regParam", "ridge penalty", typeConverter=TypeConverters.toFloat)
    intercept = Param(Params._dummy(), "intercept", "fitted intercept", typeConverter=TypeConverters.toFloat)
    coefficients = Param(Params._dummy(), "coefficients", "fitted slot coefficients",
                         typeConverter=TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, intercept=None, coefficients=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def prediction(self, dataset: DataFrame) -> Column:
        xs = _slot_columns(dataset, list(self.getOrDefault(self.predictorCols)))
        pred = F.lit(self.getOrDefault(self.intercept))
        for b, x in zip(self.getOrDefault(self.coefficients), xs):
            if b != 0.0:
                pred = pred + F.lit(b) * x
        return pred

    def _transform(self, dataset: DataFrame) -> DataFrame:
        y = F.col(self.getInputCol()).cast("double")
        y = F.when(~F.isnan(y), y)
        out = self.getOutputCol()
        return _with_columns(dataset, {out: F.coalesce(y, self.prediction(dataset)).alias(out)})


class IterativeImputer(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Round-robin regression imputation of several numeric columns.

    Starts from column means, then in each round regresses every incomplete
    column on all the others (ridge, fitted on rows where it is known) and
    refreshes its missing entries.  Stops after ``maxIter`` rounds or when no
    column's imputed values move by ``tol`` any more (root mean square).  Each
    round's coefficients are kept and replayed in order as column expressions,
    so applying the model is a single projection.

    The table is read twice, however many rounds follow: imputed values are
    linear in the known ones, so each round works on the sums of products that
    the rows of each pattern of missing columns have.
    """

    maxIter = Param(Params._dummy(), "maxIter", "rounds", typeConverter=TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "ridge penalty", typeConverter=TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "stop when imputed values move less", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols=None, outputCols=None, maxIter=10, regParam=1e-3, tol=1e-3):
        super().__init__()
        self._setDefault(maxIter=10, regParam=1e-3, tol=1e-3)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "IterativeImputerModel":
        cols = list(self.getInputCols())
        p = len(cols)
        base = dataset.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(f"x{i}")
                                for i, c in enumerate(cols)])
        stats = base.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(p)]).first()
        means = [stats[f"m{i}"] or 0.0 for i in range(p)]
        known, products = self._products(base, means)
        incomplete = [i for i in range(p) if not all(k[i] for k in known)]
        # Per pattern, every column as a linear function of 1 and the known columns, all less their means.
        filled = [np.diag([1.0, *map(float, k)]) for k in known]
        rounds: list[list] = []
        for _ in range(self.getOrDefault(self.maxIter) if incomplete else 0):
            steps, moved = [], 0.0
            for j in incomplete:
                total = sum((f @ q @ f.T for k, f, q in zip(known, filled, products) if k[j]), np.zeros((p + 1, p + 1)))
                b0, beta = ridge_solve(_moments_of(total, j), self.getOrDefault(self.regParam))
                others = [i for i in range(p) if i != j]
                row = b0 * np.eye(p + 1)[0]
                change = count = 0.0
                for k, f, q in zip(known, filled, products):
                    if not k[j]:
                        new = row + sum(b * f[i + 1] for b, i in zip(beta, others))
                        change, count = change + (new - f[j + 1]) @ q @ (new - f[j + 1]), count + q[0, 0]
                        f[j + 1] = new
                moved = max(moved, change / count)
                steps.append([j, float(b0 + means[j] - sum(b * means[i] for b, i in zip(beta, others))), beta])
            rounds.append(steps)
            if moved ** 0.5 < self.getOrDefault(self.tol):
                break
        return self._copyValues(IterativeImputerModel(means=means, rounds=rounds))

    @staticmethod
    def _products(base: DataFrame, means: list[float]) -> tuple[list[list[bool]], list[np.ndarray]]:
        """Patterns of known columns, and each one's sums of products of 1 and the centred columns (missing: 0)."""
        p = len(means)
        values = [F.lit(1.0), *[F.coalesce(F.col(f"x{i}") - F.lit(m), F.lit(0.0)) for i, m in enumerate(means)]]
        pairs = [(i, j) for i in range(p + 1) for j in range(i, p + 1)]
        pattern = [F.col(f"x{i}").isNotNull().alias(f"k{i}") for i in range(p)]
        rows = base.groupBy(*pattern).agg(*[F.sum(values[i] * values[j]).alias(f"s{i}_{j}") for i, j in pairs]).collect()
        products = []
        for row in rows:
            q = np.zeros((p + 1, p + 1))
            for i, j in pairs:
                q[i, j] = q[j, i] = row[f"s{i}_{j}"]
            products.append(q)
        return [[row[f"k{i}"] for i in range(p)] for row in rows], products


def _moments_of(total: np.ndarray, target: int) -> dict:
    """What ridge_solve needs to regress one column on the others, from sums of products with 1 first."""
    n = total[0, 0]
    mean = total[0, 1:] / n if n else total[0, 1:]
    cov = total[1:, 1:] / n - np.outer(mean, mean) if n else total[1:, 1:]
    others = [i for i in range(len(mean)) if i != target]
    return {"n": n, "my": mean[target], "sy": max(cov[target, target], 0.0) ** 0.5, "mx": mean[others],
            "c": cov[others, target], "S": cov[np.ix_(others, others)]}


class IterativeImputerModel(Model, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    maxIter = Param(Params._dummy(), "maxIter", "rounds", typeConverter=TypeConverters.toInt)
    regParam = Param(Params._dummy(), "regParam", "ridge penalty", typeConverter=TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "stop when imputed values move less", typeConverter=TypeConverters.toFloat)
    means = Param(Params._dummy(), "means", "starting means", typeConverter=TypeConverters.identity)
    rounds = Param(Params._dummy(), "rounds", "per round: [column, intercept, coefficients]",
                   typeConverter=TypeConverters.identity)

    @keyword_only
    def __init__(self, means=None, rounds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Each step is its own projection over named temporary columns, so the
        # expression size stays linear in the number of rounds.
        cols = list(self.getInputCols())
        p = len(cols)
        means = self.getOrDefault(self.means)
        tmp = [f"__it_raw{i}" for i in range(p)], [f"__it_cur{i}" for i in range(p)]
        df = dataset
        for i, c in enumerate(cols):
            raw = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
            df = df.withColumn(tmp[0][i], raw)
            df = df.withColumn(tmp[1][i], F.coalesce(F.col(tmp[0][i]), F.lit(means[i])))
        for steps in self.getOrDefault(self.rounds):
            for j, b0, beta in steps:
                others = [F.col(tmp[1][i]) for i in range(p) if i != j]
                pred = F.lit(b0)
                for b, x in zip(beta, others):
                    pred = pred + F.lit(b) * x
                df = df.withColumn(tmp[1][j], F.coalesce(F.col(tmp[0][j]), pred))
        exprs = {dst: F.col(tmp[1][i]).alias(dst) for i, dst in enumerate(self.getOutputCols())}
        return _with_columns(df, exprs).drop(*tmp[0], *tmp[1])
