"""A feature preparation with functions of the caller's own, saved and loaded."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from keelson.functions import text
from keelson.operators.encode import CategoryEncoder
from keelson.operators.features import vectors_as_arrays
from keelson.operators.stages import FunctionStage
from keelson.plans.passenger_features import KEY, SCORE, fit_on_train
from keelson.session import fresh_path
from keelson.sources.tables import passengers


def with_title(people: DataFrame) -> DataFrame:
    """The title of each name after the honorific rules."""
    return people.withColumn("title", text.extract_title("name", default=text.DEFAULT_TITLE_DOTTED, rules=True))


def with_accompanied(people: DataFrame) -> DataFrame:
    """1 for passengers travelling with any relative."""
    return people.withColumn("accompanied", text.accompanied())


def title_steps() -> list:
    return [FunctionStage(function=with_title), FunctionStage(function=with_accompanied),
            CategoryEncoder(inputCols=["title"], outputCols=["title_onehot"], order="sorted", unseen="ignore", output="vector")]


def apply_saved_steps(spark: SparkSession, path: str, people: DataFrame) -> DataFrame:
    """Features of people by the preparation stored at path alone."""
    found = PipelineModel.load(path).transform(people).select(KEY, "title", "accompanied", "title_onehot")
    return vectors_as_arrays(found, ["title_onehot"])


def saved_custom_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the labelled passengers, save, load, and apply to the unlabelled ones."""
    path = fresh_path(spark, "custom-steps")
    fit_on_train(spark, folder, title_steps()).save(path)
    return apply_saved_steps(spark, path, passengers(spark, folder, SCORE, ["name", "sib_sp", "par_ch"]))
