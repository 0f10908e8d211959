"""Jobs over parameter grids, tuning results and fold assignments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import folds, grids
from keelson.sources.tables import passengers, read_table

KEY = "passenger_id"
FOLD_SEED = 42


def parameter_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate of every preset's grids, numbered in product order."""
    return grids.expand_grid(read_table(spark, folder, "grid_axes"))


def best_candidate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Winning candidate per (run, family) with its parameters and mean metrics."""
    return grids.best_candidates(read_table(spark, folder, "tuning_trials"), read_table(spark, folder, "grid_axes"))


def candidate_win_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each candidate wins its family across tuning runs."""
    return grids.win_counts(read_table(spark, folder, "tuning_trials"))


def hash_folds(spark: SparkSession, folder: str, k: int = 3, seed: int = FOLD_SEED) -> DataFrame:
    """Three folds from a seeded hash of the passenger key."""
    return passengers(spark, folder, "passenger_train", [KEY]).select(KEY, folds.hash_fold(KEY, k, seed).alias("fold"))


def stratified_folds(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five folds keeping the label balance: rank by key within label, modulo k."""
    df = passengers(spark, folder, "passenger_train", [KEY, "survived"])
    return folds.stratified_folds(df, KEY, "survived", k).select(KEY, "survived", "fold")
