"""Bayesian fills against a direct solution, hidden ages that change nothing, and codes of wide columns."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from keelson.operators.bayesian_ridge import BayesianImputer, maximise_evidence
from keelson.operators.wide_categories import WideCategories
from keelson.plans.missing_ages import age_bayesian_fill, imputation_errors
from keelson.plans.wide_codes import WIDE_CATEGORY_PLACES_SQL, wide_category_places
from keelson.sources.tables import FEATURE_COLUMNS, passengers


def log_likelihood(x, y, noise, spread):
    """Of centred y with the coefficients integrated out, from the full covariance matrix."""
    cov = noise * np.eye(len(y)) + spread * x @ x.T
    return -0.5 * (np.linalg.slogdet(cov)[1] + y @ np.linalg.solve(cov, y))


def test_evidence_is_at_its_maximum_and_gives_the_posterior():
    chance = np.random.default_rng(1)
    x = chance.normal(size=(80, 3))
    y = x @ [2.0, -1.0, 0.0] + chance.normal(size=80)
    x, y = x - x.mean(axis=0), y - y.mean()
    found = maximise_evidence(x.T @ x, x.T @ y, y @ y, len(y))
    cov = found.factor @ found.factor.T
    # The posterior covariance gives the coefficients' variance back.
    spread = 1 / np.linalg.eigvalsh(np.linalg.inv(cov) - x.T @ x / found.noise).mean()
    assert np.allclose(found.coefficients, cov @ x.T @ y / found.noise)
    best = log_likelihood(x, y, found.noise, spread)
    for a, b in ((1.02, 1), (0.98, 1), (1, 1.05), (1, 0.95), (1.02, 1.05)):
        assert log_likelihood(x, y, found.noise * a, spread * b) < best


def test_filled_ages_are_the_direct_solution(spark):
    rows = [(float(i % 3), float(i % 2), None if i % 7 == 0 else 20.0 + 5 * (i % 3) + i % 5) for i in range(60)] + [(1.0, 0.0, float("nan"))]
    df = spark.createDataFrame(rows, "a double, b double, age double")
    out = BayesianImputer(inputCol="age", outputCol="filled", deviationCol="sd", predictorCols=["a", "b"]).fit(df).transform(df).collect()
    known = np.array([r for r in rows if r[2] is not None and r[2] == r[2]])
    x, y = known[:, :2], known[:, 2]
    centred = x - x.mean(axis=0)
    fit = maximise_evidence(centred.T @ centred, centred.T @ (y - y.mean()), ((y - y.mean()) ** 2).sum(), len(y))
    for r in out:
        if r["age"] is not None and r["age"] == r["age"]:
            assert (r["filled"], r["sd"]) == (r["age"], 0.0)
        else:
            at = np.array([r["a"], r["b"]]) - x.mean(axis=0)
            assert r["filled"] == pytest.approx(y.mean() + at @ fit.coefficients)
            assert r["sd"] == pytest.approx(np.sqrt(fit.noise + ((at @ fit.factor) ** 2).sum()))


def test_every_passenger_to_score_has_an_age(spark, sf001):
    out = age_bayesian_fill(spark, sf001)
    assert out.where("age_filled is null or isnan(age_filled) or age_sd is null or age_sd < 0").count() == 0
    assert out.count() == passengers(spark, sf001, "passenger_score").count()


def test_hidden_ages_change_no_prediction(spark, sf01):
    people = passengers(spark, sf01, "passenger_train", FEATURE_COLUMNS)
    errors = {r["pclass"]: r for r in imputation_errors(people).collect()}
    total = errors.pop(None)
    assert total["hidden"] == sum(r["hidden"] for r in errors.values())
    for name in ("mean_mae", "regression_mae", "title_mae", "iterative_mae"):
        assert total[name] == pytest.approx(sum(r[name] * r["hidden"] for r in errors.values()) / total["hidden"])
    # Far above every prediction, a shift of the hidden ages moves all errors by as much.
    far = lambda years: people.withColumn("age", F.when(F.expr("passenger_id % 5 = 0"), F.col("age") + years).otherwise(F.col("age")))
    low, high = ({r["pclass"]: r for r in imputation_errors(far(y)).collect()}[None] for y in (1000, 1500))
    assert all(high[n] - low[n] == pytest.approx(500) for n in ("mean_mae", "regression_mae", "title_mae", "iterative_mae"))


def test_wide_codes_equal_the_sql(spark, odd):
    con = duckdb.connect()
    for table in ("passenger_train", "passenger_score"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{os.path.join(odd, table)}.parquet'")
    expected = sorted(con.execute(WIDE_CATEGORY_PLACES_SQL).fetchall())
    assert sorted((r[0], r[1], r[2], list(r[3])) for r in wide_category_places(spark, odd).collect()) == [tuple(r) for r in expected]


def test_a_hundred_thousand_categories_get_a_slot_each(spark):
    df = spark.range(100_000).select("id", F.col("id").cast("string").alias("a"), F.lit(None).cast("string").alias("b"))
    codes = WideCategories.fit(df, ["a", "b"])
    assert codes.width == 100_002
    places = codes.places(df, ["id"]).select(F.col("places")[0].alias("a"), F.col("places")[1].alias("b"))
    assert places.agg(F.count_distinct("a"), F.min("a"), F.max("a"), F.min("b")).first() == (100_000, 0, 99_999, 100_001)
