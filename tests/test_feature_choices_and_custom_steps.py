"""Feature choices under cross-validation, and a caller's functions saved with a pipeline."""

import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from keelson.operators.features import indexed_stages
from keelson.operators.stages import FunctionStage
from keelson.plans.custom_steps import apply_saved_steps, saved_custom_steps, title_steps
from keelson.plans.passenger_features import fit_on_train
from keelson.sources.tables import passengers


def test_saved_functions_give_the_same_rows_in_a_new_process(spark, sf001, scratch_dir):
    model = fit_on_train(spark, sf001, title_steps())
    path, out = os.path.join(scratch_dir, "steps"), os.path.join(scratch_dir, "steps-out")
    model.save(path)
    people = passengers(spark, sf001, "passenger_score")
    people.write.parquet(f"{out}/people")
    script = ("import sys; from keelson.session import build_session; from keelson.plans.custom_steps import apply_saved_steps\n"
              "spark = build_session('local[2]'); path, out = sys.argv[1:]\n"
              "apply_saved_steps(spark, path, spark.read.parquet(out + '/people')).write.parquet(out + '/rows')")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-c", script, path, out], check=True, cwd=root, timeout=200)
    rows = lambda df: sorted(json.dumps(r.asDict()) for r in df.collect())
    got = rows(spark.read.parquet(f"{out}/rows"))
    assert got == rows(apply_saved_steps(spark, path, people)) == rows(saved_custom_steps(spark, sf001))
    titles = sorted(r[0] for r in model.stages[0].transform(passengers(spark, sf001, "passenger_train")).select("title").distinct().collect())
    assert all(r["title_onehot"] == [float(t == r["title"]) for t in titles] for r in map(json.loads, got))


def test_functions_without_an_import_path_are_refused(spark):
    with pytest.raises(ValueError, match="cannot be imported"):
        FunctionStage(function=lambda df: df.withColumn("one", F.lit(1)))
