"""Command line: train the voting ensemble and score a table.

    python -m keelson TRAIN SCORE OUTPUT [--tuning --grid GRID]
    spark-submit --py-files keelson.zip keelson/__main__.py TRAIN SCORE OUTPUT [--tuning --grid GRID]

Arguments are Parquet paths, or CSV files by their ending, for the labelled and unlabelled passengers, the
output folder (model, predictions and tuning report are written under it),
and whether to tune each member over its grid first.
"""

from __future__ import annotations

import argparse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="keelson", description=__doc__.splitlines()[0])
    parser.add_argument("train")
    parser.add_argument("score")
    parser.add_argument("output")
    parser.add_argument("--tuning", action="store_true", help="grid-search each member first")
    parser.add_argument("--grid", help="Parquet path of the grid axes (needed with --tuning)")
    args = parser.parse_args(argv)
    if args.tuning and not args.grid:
        parser.error("--tuning needs --grid")

    from pyspark.sql import SparkSession

    from keelson.plans.ensemble_jobs import train_and_score

    spark = SparkSession.builder.appName("keelson-train-and-score").getOrCreate()
    scored = train_and_score(spark, args.train, args.score, args.output, tuning=args.tuning, grid_path=args.grid)
    print(f"scored {scored.count()} passengers; predictions in {args.output}/predictions")


if __name__ == "__main__":
    main()
