"""Jobs on missing ages: fills with their uncertainty, and how far each way of filling misses."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators.bayesian_ridge import BayesianImputer
from keelson.operators.encode import CategoryEncoder
from keelson.operators.impute import IterativeImputer, RidgeImputer
from keelson.operators.stages import ThresholdFlag, TitleExtractor
from keelson.plans.passenger_features import KEY, TRAIN, _scored, cached
from keelson.sources.tables import FEATURE_COLUMNS, passengers


def age_bayesian_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages from a regression on class and sex whose penalty the data decides, with standard deviations."""
    stages = [CategoryEncoder(inputCols=["pclass", "sex"], outputCols=["pclass_onehot", "sex_onehot"],
                              order="sorted", unseen="ignore", output="vector"),
              BayesianImputer(inputCol="age", outputCol="age_filled", deviationCol="age_sd",
                              predictorCols=["pclass_onehot", "sex_onehot"])]
    return _scored(spark, folder, stages, ["age_filled", "age_sd"])


def _fills() -> list:
    """Every way of filling an age, side by side."""
    return [
        TitleExtractor(inputCol="name", outputCol="title", default=text.DEFAULT_TITLE, applyRules=False),
        ThresholdFlag(inputCols=["sib_sp", "par_ch"], outputCol="accompanied", threshold=1),
        CategoryEncoder(inputCols=["pclass", "sex", "title"], outputCols=["pclass_onehot", "sex_onehot", "title_onehot"],
                        order="frequency", unseen="keep", output="vector"),
        CategoryEncoder(inputCols=["pclass", "sex"], outputCols=["pclass_num", "sex_num"],
                        order="sorted", unseen="keep", output="index"),
        RidgeImputer(inputCol="age", outputCol="regression", predictorCols=["pclass_onehot", "sex_onehot"], regParam=0.3),
        RidgeImputer(inputCol="age", outputCol="with_title", regParam=0.3,
                     predictorCols=["pclass_onehot", "sex_onehot", "title_onehot"]),
        IterativeImputer(inputCols=["age", "fare", "pclass_num", "sex_num", "accompanied"],
                         outputCols=["iterative", "fare", "pclass_num", "sex_num", "accompanied"]),
    ]


def imputation_errors(people: DataFrame, held: str = f"{KEY} % 5 = 0") -> DataFrame:
    """Mean absolute error of each fill on the known ages of held-out passengers, per class and overall.

    The fills are fitted on the other passengers and see held-out ones without their age.
    """
    age = F.when(~F.isnan("age"), F.col("age"))
    with cached(people.where(~F.expr(held))) as others:
        fills = Pipeline(stages=_fills()).fit(others)
        mean = others.agg(F.avg(age)).first()[0]
    hidden = people.where(held).withColumn("hidden_age", age).where("hidden_age is not null") \
        .withColumn("age", F.lit(None).cast("double"))
    missed = lambda c: F.avg(F.abs(c - F.col("hidden_age")))
    return fills.transform(hidden).groupingSets([["pclass"], []], "pclass").agg(
        F.count("*").alias("hidden"), missed(F.lit(mean)).alias("mean_mae"), missed(F.col("regression")).alias("regression_mae"),
        missed(F.col("with_title")).alias("title_mae"), missed(F.col("iterative")).alias("iterative_mae")).where("hidden > 0")


def age_imputation_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far each way of filling ages misses known ones that were hidden from it."""
    return imputation_errors(passengers(spark, folder, TRAIN, FEATURE_COLUMNS))
