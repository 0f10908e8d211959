"""Operator edge cases on small rows built here, including odd ones."""

import math

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators.encode import CategoryEncoder, Standardizer
from keelson.operators.impute import FillImputer, IterativeImputer, RidgeImputer


def test_title_rules_and_extraction(spark):
    # Made-up names for the test.
    names = ["Doe, Ms. Ann", "Doe, Col. Ben", "Doe, Dona. Eva", "Sir. Al and Lady. Bo",
             "Doe, Dr. Cy (Mr. Roe)", "Doe, Mr Cy", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    rows = df.select(text.normalize_titles("name").alias("n"),
                     text.extract_title("name").alias("plain"),
                     text.extract_title("name", text.DEFAULT_TITLE_DOTTED, rules=True).alias("ruled")).collect()
    assert [r["plain"] for r in rows] == ["No-Title", "No-Title", "No-Title", "No-Title", "Dr.",
                                          "No-Title", "No-Title", "No-Title"]
    assert [r["ruled"] for r in rows][:3] == ["Mrs.", "Mr.", "No-Title."]
    assert rows[3]["n"] == "Sir. Al and Mrs. Bo"
    assert rows[7]["n"] is None and rows[7]["ruled"] == "No-Title."


def test_flag_and_deck(spark):
    df = spark.createDataFrame([(0, 0, "F G12"), (0, 1, None), (None, 1, ""), (None, None, "c")],
                               "a int, b int, cabin string")
    rows = df.select(text.threshold_flag(["a", "b"]).alias("f"), text.deck("cabin").alias("d")).collect()
    assert [r["f"] for r in rows] == [0, 1, 1, 0]
    assert [r["d"] for r in rows] == ["F", "No-cabin", "", "c"]


def test_mode_fill_skips_nulls_and_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), (None,), (None,)], "p string")
    m = FillImputer(inputCols=["p"], outputCols=["p"], strategy="mode").fit(df)
    assert m.getOrDefault(m.fillValues) == ["a"]
    tied = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "p string")
    m2 = FillImputer(inputCols=["p"], outputCols=["p"], strategy="mode").fit(tied)
    assert m2.getOrDefault(m2.fillValues) == ["a"]
    with pytest.raises(ValueError):
        FillImputer(inputCols=["p"], outputCols=["p"], strategy="mode").fit(
            spark.createDataFrame([(None,)], "p string"))


def test_mean_fill(spark):
    train = spark.createDataFrame([(1.0,), (3.0,), (None,), (float("nan"),)], "x double")
    m = FillImputer(inputCols=["x"], outputCols=["y"], strategy="mean").fit(train)
    out = m.transform(spark.createDataFrame([(None,), (100.0,)], "x double")).collect()
    assert [r["y"] for r in out] == [2.0, 100.0]


def test_frequency_and_sorted_encoders(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "v string")
    score = spark.createDataFrame([("z",), ("a",), (None,)], "v string")
    keep = CategoryEncoder(inputCols=["v"], outputCols=["o"], order="frequency", unseen="keep", output="array").fit(train)
    assert keep.getCategories() == [["c", "a", "b"]]
    assert [r["o"] for r in keep.transform(score).collect()] == [[0, 0, 0, 1], [0, 1, 0, 0], [0, 0, 0, 1]]
    idx = keep.copy({keep.output: "index"})
    assert [r["o"] for r in idx.transform(score).collect()] == [3, 1, 3]
    ign = CategoryEncoder(inputCols=["v"], outputCols=["o"], order="sorted", unseen="ignore", output="array").fit(train)
    assert ign.getCategories() == [["a", "b", "c"]]
    assert [r["o"] for r in ign.transform(score).collect()] == [[0, 0, 0], [1, 0, 0], [0, 0, 0]]


def test_sorted_encoder_orders_numbers_numerically(spark):
    train = spark.createDataFrame([(10,), (9,), (2,)], "v int")
    m = CategoryEncoder(inputCols=["v"], outputCols=["o"], order="sorted", unseen="ignore").fit(train)
    assert m.getCategories() == [["2", "9", "10"]]


def test_standardizer_divisors(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    s1 = Standardizer(inputCols=["x"], outputCols=["z"], ddof=1).fit(df)
    s0 = Standardizer(inputCols=["x"], outputCols=["z"], ddof=0).fit(df)
    assert math.isclose(s1.getOrDefault(s1.stds)[0], 1.2910, abs_tol=1e-4)
    assert math.isclose(s0.getOrDefault(s0.stds)[0], 1.1180, abs_tol=1e-4)
    const = Standardizer(inputCols=["x"], outputCols=["z"]).fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"))
    out = const.transform(spark.createDataFrame([(5.0,), (None,)], "x double")).collect()
    assert [r["z"] for r in out] == [0.0, None]


def test_ridge_imputer_matches_mllib_linear_regression(spark):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    rows = [(c, s, float(20 + 5 * c + (3 if s == "m" else 0) + (i % 7))) for i, (c, s) in
            enumerate([(1 + i % 3, "m" if i % 2 else "f") for i in range(300)])]
    rows += [(2, "m", None), (3, "f", None)]
    df = spark.createDataFrame(rows, "pclass int, sex string, age double")
    enc = CategoryEncoder(inputCols=["pclass", "sex"], outputCols=["p", "s"]).fit(df)
    x = enc.transform(df)
    ridge = RidgeImputer(inputCol="age", outputCol="age_filled", predictorCols=["p", "s"], regParam=0.3).fit(x)
    known = VectorAssembler(inputCols=["p", "s"], outputCol="v").transform(x.where("age is not null"))
    lr = LinearRegression(featuresCol="v", labelCol="age", regParam=0.3).fit(known)
    got = ridge.transform(x).where("age is null").select("age_filled").collect()
    want = lr.transform(VectorAssembler(inputCols=["p", "s"], outputCol="v").transform(x.where("age is null"))) \
        .select("prediction").collect()
    for g, w in zip(got, want):
        assert math.isclose(g[0], w[0], rel_tol=1e-6)
    assert ridge.transform(x).where("age is not null and age != age_filled").count() == 0


def test_iterative_imputer_keeps_known_values(spark):
    rows = [(float(i % 50) if i % 4 else None, float(i % 13) if i % 9 else None, float(i % 3)) for i in range(400)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    m = IterativeImputer(inputCols=["a", "b", "c"], outputCols=["fa", "fb", "fc"], maxIter=5).fit(df)
    out = m.transform(df)
    assert out.where("fa is null or fb is null or fc is null").count() == 0
    assert out.where("(a is not null and a != fa) or (b is not null and b != fb)").count() == 0


def _scores(spark, rows):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(pid, m, 0, p, t) for pid, m, p in rows],
                                 "passenger_id bigint, model string, fold int, p_one double, scored_at timestamp")


def test_feature_widths(spark, sf01):
    from keelson.plans import passenger_features as PF
    assert {r["width"] for r in PF.encoded_features(spark, sf01).select("width").distinct().collect()} == {23}
    assert {r["width"] for r in PF.dense_features(spark, sf01).select("width").distinct().collect()} == {19}


def test_extract_features_has_no_nulls_and_keeps_known_ages(spark, sf01):
    from keelson.operators import features as feat
    from keelson.sources.tables import passengers
    train = passengers(spark, sf01, "passenger_train")
    model = Pipeline(stages=feat.extract_stages()).fit(train)
    out = model.transform(train)
    assert out.count() == train.count()
    nulls = out.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in feat.EXTRACTED]).first()
    assert all(v == 0 for v in nulls)
    assert out.where("age is not null and age != age_filled").count() == 0


def test_fare_quantiles_are_fares_within_rank_tolerance(spark, sf01):
    from keelson.plans import profiling as P
    from keelson.sources.tables import passengers
    rep = P.fare_quantiles_by_class(spark, sf01).collect()
    fares = passengers(spark, sf01, "passenger_train").where("fare is not null").select("pclass", "fare").collect()
    for r in rep:
        mine = sorted(f["fare"] for f in fares if f["pclass"] == r["pclass"])
        assert r["n"] == len(mine) and r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            exact = math.ceil(p * len(mine))
            ranks = [i + 1 for i, v in enumerate(mine) if v == q]
            assert ranks and min(abs(x - exact) for x in ranks) <= 0.01 * len(mine) + 1
