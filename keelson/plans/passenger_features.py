"""Feature-preparation jobs: each fits on the labelled passengers and applies
the fitted state to the unlabelled ones.

Fitting persists the de-duplicated training rows once, runs the small
aggregations of every fitted step over them, and releases the cache; the
returned DataFrame is a projection of the scoring table only.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators import features as feat
from keelson.operators.encode import CategoryEncoder, Standardizer
from keelson.operators.impute import FillImputer, IterativeImputer, RidgeImputer
from keelson.sources.tables import FEATURE_COLUMNS, passengers

TRAIN = "passenger_train"
SCORE = "passenger_score"
KEY = "passenger_id"


@contextmanager
def cached(df: DataFrame, rows_per_partition: int = 5_000):
    """Persist a fitting frame, sized for iterative fits, then release it.

    Iterative learners run one job per iteration: per-task overhead dominates
    when a small table is spread thinly, while per-task compute dominates when
    a large one is packed into few tasks.  The frame is coalesced to about
    ``rows_per_partition`` rows per partition, whatever the cluster's size, so
    that seeded learners see the same partitions everywhere.
    """
    base = df.persist()
    n = base.count()
    parts = max(1, -(-n // rows_per_partition))
    # Coalescing cached partitions is a narrow step: nothing is read twice.
    try:
        yield base.coalesce(parts)
    finally:
        base.unpersist()


def fit_on_train(spark: SparkSession, folder: str, stages: list) -> PipelineModel:
    with cached(passengers(spark, folder, TRAIN, FEATURE_COLUMNS)) as train:
        return Pipeline(stages=stages).fit(train)


def _scored(spark, folder, stages, cols) -> DataFrame:
    model = fit_on_train(spark, folder, stages)
    return model.transform(passengers(spark, folder, SCORE, FEATURE_COLUMNS)).select(KEY, *cols)


def accompanied_flag(spark: SparkSession, folder: str) -> DataFrame:
    """1 for passengers travelling with any sibling, spouse, parent or child."""
    return passengers(spark, folder, SCORE, ["sib_sp", "par_ch"]).select(KEY, text.accompanied().alias("accompanied"))


def normalized_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names after the ordered honorific rewrite rules."""
    return passengers(spark, folder, SCORE, ["name"]).select(KEY, text.normalize_titles("name").alias("name_normalized"))


def passenger_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Leftmost known title of each name, no rewriting, default No-Title."""
    return passengers(spark, folder, SCORE, ["name"]).select(KEY, text.extract_title("name").alias("title"))


def cabin_decks(spark: SparkSession, folder: str) -> DataFrame:
    """First character of the cabin, or No-cabin."""
    return passengers(spark, folder, SCORE, ["cabin"]).select(KEY, text.deck("cabin").alias("deck"))


def port_mode_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Ports filled with the most frequent training port."""
    return _scored(spark, folder, [FillImputer(inputCols=["embarked"], outputCols=["embarked"],
                                               strategy="mode")], ["embarked"])


def fare_mean_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Fares filled with the mean training fare."""
    return _scored(spark, folder, [FillImputer(inputCols=["fare"], outputCols=["fare_filled"],
                                               strategy="mean")], ["fare_filled"])


def age_fare_standardized(spark: SparkSession, folder: str) -> DataFrame:
    """Age and fare centred and scaled by training mean and sample deviation."""
    return _scored(spark, folder, [Standardizer(inputCols=["age", "fare"],
                                                outputCols=["age_scaled", "fare_scaled"], ddof=1)],
                   ["age_scaled", "fare_scaled"])


CATS = ["pclass", "sex", "embarked"]


def category_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Class, sex and port indexes by training frequency; k for unseen or missing."""
    outs = [f"{c}_index" for c in CATS]
    return _scored(spark, folder, [CategoryEncoder(inputCols=CATS, outputCols=outs, order="frequency",
                                                   unseen="keep", output="index")], outs)


def one_hot_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered one-hot codes with a final slot for unseen or missing values."""
    outs = [f"{c}_onehot" for c in CATS]
    return _scored(spark, folder, [CategoryEncoder(inputCols=CATS, outputCols=outs, order="frequency",
                                                   unseen="keep", output="array")], outs)


def one_hot_ignore(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted one-hot codes; unseen or missing values give all zeros."""
    outs = [f"{c}_onehot" for c in CATS]
    return _scored(spark, folder, [CategoryEncoder(inputCols=CATS, outputCols=outs, order="sorted",
                                                   unseen="ignore", output="array")], outs)


def _age_stages():
    return [CategoryEncoder(inputCols=["pclass", "sex"], outputCols=["pclass_onehot", "sex_onehot"],
                            order="frequency", unseen="keep", output="vector"),
            RidgeImputer(inputCol="age", outputCol="age_filled",
                         predictorCols=["pclass_onehot", "sex_onehot"], regParam=0.3)]


def age_regression_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ages from a ridge regression on one-hot class and sex."""
    return _scored(spark, folder, _age_stages(), ["age_filled"])


def ridge_age_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and per-slot coefficients of the age ridge regression."""
    model = fit_on_train(spark, folder, _age_stages())
    enc, ridge = model.stages
    terms = []
    for col, cats in zip(["pclass", "sex"], enc.getCategories()):
        terms += [f"{col}={v}" for v in cats] + [f"{col}=unseen"]
    coefs = ridge.getOrDefault(ridge.coefficients)
    rows = [("intercept", float(ridge.getOrDefault(ridge.intercept)))] + list(zip(terms, map(float, coefs)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def extracted_features(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned feature table: port, flag, title, one-hot class and sex, filled age and fare."""
    model = fit_on_train(spark, folder, feat.extract_stages())
    out = model.transform(passengers(spark, folder, SCORE, FEATURE_COLUMNS)).select(KEY, *feat.EXTRACTED)
    return feat.vectors_as_arrays(out, ["pclass_onehot", "sex_onehot"])


def encoded_features(spark: SparkSession, folder: str) -> DataFrame:
    """The model input vector (as an array) and its width."""
    model = fit_on_train(spark, folder, feat.indexed_stages(keep_label=False))
    out = model.transform(passengers(spark, folder, SCORE, FEATURE_COLUMNS))
    arr = F.col("features")
    from pyspark.ml.functions import vector_to_array
    return out.select(KEY, vector_to_array(arr).alias("features")).withColumn(
        "width", F.size("features"))


def dense_features(spark: SparkSession, folder: str) -> DataFrame:
    """The alternative recipe's model input vector (as an array) and its width."""
    from pyspark.ml.functions import vector_to_array
    model = fit_on_train(spark, folder, feat.dense_stages(keep_label=False))
    out = model.transform(passengers(spark, folder, SCORE, FEATURE_COLUMNS))
    return out.select(KEY, vector_to_array(F.col("features")).alias("features")).withColumn(
        "width", F.size("features"))


def iterative_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Age and fare filled by rounds of regression on each other and class, sex, flag."""
    stages = [
        feat.ThresholdFlag(inputCols=["sib_sp", "par_ch"], outputCol="accompanied", threshold=1),
        CategoryEncoder(inputCols=["pclass", "sex"], outputCols=["pclass_num", "sex_num"],
                        order="sorted", unseen="keep", output="index"),
        IterativeImputer(inputCols=["age", "fare", "pclass_num", "sex_num", "accompanied"],
                         outputCols=["age_filled", "fare_filled", "pclass_num", "sex_num", "accompanied"]),
    ]
    return _scored(spark, folder, stages, ["age_filled", "fare_filled"])
