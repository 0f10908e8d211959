"""Feature preparation recipes, built from a column specification.

Two presets for the passenger table:

* ``indexed``: title without rewriting, most-frequent port,
  mean fare, ridge-imputed age, frequency-ordered one-hot codes with an
  unseen slot, party flag as two slots, sample-deviation scaling.
* ``dense``: title rules, sorted one-hot codes that
  ignore unseen values, most-frequent port and fare, iteratively imputed
  age, population-deviation scaling.

Column names are parameters, so the same builder serves any table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators.encode import CategoryEncoder, FlagOneHot, Standardizer
from keelson.operators.impute import FillImputer, IterativeImputer, RidgeImputer
from keelson.operators.stages import ColumnSelector, ThresholdFlag, TitleExtractor


@dataclass
class PassengerColumns:
    """Where each role lives in a passenger-like table."""

    key: str = "passenger_id"
    label: str = "survived"
    tier: str = "pclass"
    sex: str = "sex"
    name: str = "name"
    age: str = "age"
    peers: str = "sib_sp"
    dependents: str = "par_ch"
    price: str = "fare"
    port: str = "embarked"


PASSENGER = PassengerColumns()


def extract_stages(c: PassengerColumns = PASSENGER, ridge_penalty: float = 0.3) -> list:
    """Cleaned features: flag, title, filled port, one-hot class and sex, filled age and fare."""
    return [
        ThresholdFlag(inputCols=[c.peers, c.dependents], outputCol="accompanied", threshold=1),
        TitleExtractor(inputCol=c.name, outputCol="title", default=text.DEFAULT_TITLE, applyRules=False),
        FillImputer(inputCols=[c.port], outputCols=[c.port], strategy="mode"),
        CategoryEncoder(inputCols=[c.tier, c.sex], outputCols=["pclass_onehot", "sex_onehot"],
                        order="frequency", unseen="keep", output="vector"),
        RidgeImputer(inputCol=c.age, outputCol="age_filled",
                     predictorCols=["pclass_onehot", "sex_onehot"], regParam=ridge_penalty),
        FillImputer(inputCols=[c.price], outputCols=["fare_filled"], strategy="mean"),
    ]


EXTRACTED = ["embarked", "accompanied", "title", "pclass_onehot", "sex_onehot", "age_filled", "fare_filled"]


def encode_stages(c: PassengerColumns = PASSENGER) -> list:
    """From cleaned features to the model input vector (23 slots on the passenger data)."""
    return [
        CategoryEncoder(inputCols=[c.port, "title"], outputCols=["embarked_onehot", "title_onehot"],
                        order="frequency", unseen="keep", output="vector"),
        FlagOneHot(inputCol="accompanied", outputCol="accompanied_onehot"),
        Standardizer(inputCols=["age_filled", "fare_filled"], outputCols=["age_scaled", "fare_scaled"], ddof=1),
        VectorAssembler(inputCols=["pclass_onehot", "sex_onehot", "embarked_onehot", "title_onehot",
                                   "accompanied_onehot", "age_scaled", "fare_scaled"],
                        outputCol="features"),
    ]


def indexed_stages(c: PassengerColumns = PASSENGER, keep_label: bool = True) -> list:
    """Full ``indexed`` preset, ending in a (key, [label], features) projection."""
    keep = [c.key, c.label, "features"] if keep_label else [c.key, "features"]
    return extract_stages(c) + encode_stages(c) + [ColumnSelector(keep=keep)]


def dense_stages(c: PassengerColumns = PASSENGER, keep_label: bool = True) -> list:
    """Full ``dense`` preset: 19 slots on the passenger data."""
    keep = [c.key, c.label, "features"] if keep_label else [c.key, "features"]
    return [
        TitleExtractor(inputCol=c.name, outputCol="title", default=text.DEFAULT_TITLE_DOTTED, applyRules=True),
        ThresholdFlag(inputCols=[c.peers, c.dependents], outputCol="accompanied", threshold=1),
        FillImputer(inputCols=[c.port, c.price], outputCols=["port_filled", "fare_filled"], strategy="mode"),
        CategoryEncoder(inputCols=[c.tier, c.sex], outputCols=["pclass_onehot", "sex_onehot"],
                        order="sorted", unseen="ignore", output="vector"),
        CategoryEncoder(inputCols=[c.tier, c.sex, "accompanied"], outputCols=["pclass_num", "sex_num", "acc_num"],
                        order="sorted", unseen="keep", output="index"),
        IterativeImputer(inputCols=[c.age, "pclass_num", "sex_num", "acc_num", "fare_filled"],
                         outputCols=["age_filled", "pclass_num", "sex_num", "acc_num", "fare_filled"]),
        Standardizer(inputCols=["age_filled", "fare_filled"], outputCols=["age_scaled", "fare_scaled"], ddof=0),
        CategoryEncoder(inputCols=["port_filled", "title", "accompanied"],
                        outputCols=["embarked_onehot", "title_onehot", "accompanied_onehot"],
                        order="sorted", unseen="ignore", output="vector"),
        VectorAssembler(inputCols=["pclass_onehot", "sex_onehot", "embarked_onehot", "title_onehot",
                                   "accompanied_onehot", "age_scaled", "fare_scaled"],
                        outputCol="features"),
        ColumnSelector(keep=keep),
    ]


def preset_stages(preset: str, c: PassengerColumns = PASSENGER, keep_label: bool = True) -> list:
    if preset == "indexed":
        return indexed_stages(c, keep_label)
    if preset == "dense":
        return dense_stages(c, keep_label)
    raise ValueError(f"unknown preset {preset!r}")


def feature_pipeline(preset: str = "indexed", c: PassengerColumns = PASSENGER, keep_label: bool = True) -> Pipeline:
    return Pipeline(stages=preset_stages(preset, c, keep_label))


def vectors_as_arrays(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace vector columns by array<double> columns (for SQL-friendly output)."""
    return df.select(*[vector_to_array(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


@dataclass
class TableSpec:
    """A generic labelled table: categorical and numeric feature columns."""

    key: str
    label: str
    categorical: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)


def generic_stages(spec: TableSpec, keep_label: bool = True) -> list:
    """Mode-filled categories one-hot by frequency with an unseen slot; mean-filled,
    sample-scaled numbers; assembled into ``features``."""
    cat_filled = [f"{c}__filled" for c in spec.categorical]
    num_filled = [f"{c}__filled" for c in spec.numeric]
    onehots = [f"{c}__onehot" for c in spec.categorical]
    scaled = [f"{c}__scaled" for c in spec.numeric]
    stages = []
    if spec.categorical:
        stages += [FillImputer(inputCols=spec.categorical, outputCols=cat_filled, strategy="mode"),
                   CategoryEncoder(inputCols=cat_filled, outputCols=onehots, order="frequency",
                                   unseen="keep", output="vector")]
    if spec.numeric:
        stages += [FillImputer(inputCols=spec.numeric, outputCols=num_filled, strategy="mean"),
                   Standardizer(inputCols=num_filled, outputCols=scaled, ddof=1)]
    stages.append(VectorAssembler(inputCols=onehots + scaled, outputCol="features"))
    keep = [spec.key, spec.label, "features"] if keep_label else [spec.key, "features"]
    stages.append(ColumnSelector(keep=keep))
    return stages
