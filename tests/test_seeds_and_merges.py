"""Seeds that take effect, step sizes that matter, and merges that can be repeated."""

import os

from pyspark.ml.feature import VectorAssembler

from keelson.operators.models import SEED, Perceptron, RateBaseline, SigmoidKernelMap, build_member, grid_params


def test_default_seed_is_the_same_in_every_process(spark):
    for estimator in (Perceptron(), SigmoidKernelMap(), RateBaseline()):
        assert estimator.getSeed() == SEED


def test_step_sizes_give_different_networks(spark):
    rows = spark.createDataFrame([(float(i % 7), float(i % 5), int(i % 7 > 3)) for i in range(80)], "a double, b double, label int")
    data = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows)
    weights = [build_member("mlp", label="label", **grid_params("mlp", {"hiddenLayers": "4", "stepSize": s})).fit(data).weights
               for s in ("0.03", "0.3")]
    assert weights[0] != weights[1]
