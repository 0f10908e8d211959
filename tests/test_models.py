"""Model invariants: output shape and ranges, accuracy over chance, identical
results after saving and loading, and the label-rate baseline."""

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from keelson.operators import features as feat
from keelson.operators import models
from keelson.operators.models import build_member, p_one
from keelson.operators.perceptron_weights import loss_and_gradient
from keelson.sources.tables import passengers


def test_pipeline_save_load_identical(spark, sf001, scratch_dir):
    train = passengers(spark, sf001, "passenger_train")
    score = passengers(spark, sf001, "passenger_score")
    stages = [s for s in feat.indexed_stages() if type(s).__name__ != "ColumnSelector"]
    model = Pipeline(stages=stages + [build_member("gbt", label="survived")]).fit(train)
    path = os.path.join(scratch_dir, "gbt-model")
    model.write().overwrite().save(path)
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    a = model.transform(score).select("passenger_id", p_one().alias("p"))
    b = loaded.transform(score).select("passenger_id", p_one().alias("p"))
    assert a.exceptAll(b).count() == 0 and a.count() == score.count()


@pytest.mark.parametrize("solver", ["l-bfgs", "gd"])
def test_perceptron_on_blocks_fits_as_well_as_the_stock_one(spark, sf01, monkeypatch, solver):
    train = passengers(spark, sf01, "passenger_train")
    rows = Pipeline(stages=feat.indexed_stages()).fit(train).transform(train).persist()
    found = []
    for few in (10 ** 9, 0):
        monkeypatch.setattr(models, "FEW_ROWS", few)
        model = build_member("mlp", label="survived", hiddenLayers=[8], solver=solver, maxIter=30).fit(rows)
        likelihood = F.log(F.when(F.col("survived") == 1, p_one()).otherwise(1 - p_one()))
        found.append(-model.transform(rows).agg(F.avg(likelihood)).first()[0])
    rows.unpersist()
    assert found[1] == pytest.approx(found[0], abs=0.01)


def test_gradient_of_the_perceptron_is_that_of_its_loss():
    chance, sizes = np.random.default_rng(0), [5, 7, 4, 2]
    x, labels = chance.random((300, 5)).astype(np.float32), chance.integers(0, 2, 300)
    weights = chance.normal(size=5 * 7 + 7 + 7 * 4 + 4 + 4 * 2 + 2)
    gradient = loss_and_gradient(weights, sizes, x, labels)[1]
    for i, move in enumerate(np.eye(len(weights)) / 100):
        slope = (loss_and_gradient(weights + move, sizes, x, labels)[0] - loss_and_gradient(weights - move, sizes, x, labels)[0]) * 50
        assert slope == pytest.approx(gradient[i], abs=0.01)


def test_kernel_features_are_products_of_whole_batches(spark, capsys):
    numbers = spark.createDataFrame([(i, i / 10, 1 - i / 7) for i in range(20)], ["id", "a", "b"])
    df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(numbers)
    fitted = models.SigmoidKernelMap(keyCol="id", landmarks=3).fit(df)
    out = fitted.transform(df)
    landmarks, gamma = np.array(fitted.getOrDefault("points")), fitted.getOrDefault("gamma")
    for row in out.collect():
        expected = np.tanh(gamma * landmarks @ row["features"].toArray())
        assert row["kernel_features"].toArray() == pytest.approx(expected, abs=1e-12)
    out.explain("extended")
    assert "zip_with" not in capsys.readouterr().out
