"""Are the passengers to be scored like those the model was trained on?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import text
from keelson.operators.ranks import running_totals
from keelson.plans.passenger_features import SCORE, TRAIN
from keelson.plans.profiling import DISTINCT_SCORE, DISTINCT_TRAIN, TITLE_SQL
from keelson.sources.tables import passengers, stored

CATEGORIES = ["pclass", "sex", "embarked", "accompanied", "title"]
NUMBERS = ["age", "fare"]


def _feature_values(table: DataFrame, train: int) -> DataFrame:
    """One row per passenger and feature; a category is text, a number a number, a missing value neither."""
    rows = table.select("pclass", "sex", "embarked", "age", "fare", text.accompanied().alias("accompanied"),
                        text.extract_title("name").alias("title"))
    values = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"),
                       F.lit(None).cast("double").alias("number")) for c in CATEGORIES]
    values += [F.struct(F.lit(c).alias("feature"), F.lit(None).cast("string").alias("category"),
                        F.when(~F.isnan(c), F.col(c)).alias("number")) for c in NUMBERS]
    return rows.select(F.inline(F.array(*values)), F.lit(train).alias("train"), F.lit(1 - train).alias("score"))


def drift_report(train: DataFrame, score: DataFrame) -> DataFrame:
    """Per model feature: shares of missing values, unseen values and the distance of the distributions.

    The distance is half the summed difference of shares for categories, and
    the largest difference of the cumulative shares for numbers.  It is null
    when a table has no known value.  Two empty tables give no rows.
    """
    values = _feature_values(train, 1).union(_feature_values(score, 0))
    counts = stored(values.groupBy("feature", "category", "number")
                    .agg(F.sum("train").alias("train"), F.sum("score").alias("score")), "feature-values")
    known = F.coalesce(F.col("category").isNotNull() | F.col("number").isNotNull(), F.lit(False))
    totals = counts.groupBy("feature").agg(*[
        total for c in ("train", "score")
        for total in (F.sum(c).alias(f"{c}_rows"), F.sum(F.when(known, F.col(c)).otherwise(0)).alias(f"{c}_known"))])
    totals = F.broadcast(totals)  # one row per feature

    def difference(in_train: str, in_score: str):
        return F.abs(F.try_divide(F.expr(in_train), F.col("train_known"))
                     - F.try_divide(F.expr(in_score), F.col("score_known")))

    categories = (counts.where(F.col("category").isNotNull()).join(totals, "feature").groupBy("feature")
                  .agg((F.sum(difference("train", "score")) / 2).alias("distance"),
                       F.sum(F.when(F.col("train") == 0, F.col("score")).otherwise(0)).alias("unseen")))
    numbers = running_totals(counts.where(F.col("number").isNotNull()).drop("category"),
                             ["feature"], "number", ["train", "score"])
    numbers = (numbers.join(totals, "feature").groupBy("feature")
               .agg(F.max(difference("train_below + train", "score_below + score")).alias("distance"),
                    F.lit(None).cast("long").alias("unseen")))
    unseen = F.when(F.col("feature").isin(CATEGORIES), F.coalesce("unseen", F.lit(0)))
    return totals.join(categories.union(numbers), "feature", "left").select(
        "feature", *[F.try_divide(F.col(f"{c}_rows") - F.col(f"{c}_known"), F.col(f"{c}_rows")).alias(f"{c}_missing")
                     for c in ("train", "score")], unseen.alias("unseen"), "distance")


def scoring_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each model feature compared between labelled and unlabelled passengers."""
    columns = ["pclass", "name", "sex", "age", "sib_sp", "par_ch", "fare", "embarked"]
    return drift_report(passengers(spark, folder, TRAIN, columns), passengers(spark, folder, SCORE, columns))


_COLUMNS = f"""pclass, sex, embarked, age, fare, {TITLE_SQL} AS title,
  CAST(coalesce(sib_sp, 0) + coalesce(par_ch, 0) >= 1 AS INTEGER) AS accompanied"""

SCORING_DRIFT_SQL = f"""
WITH p AS (SELECT 1 AS t, {_COLUMNS} FROM {DISTINCT_TRAIN} UNION ALL SELECT 0 AS t, {_COLUMNS} FROM {DISTINCT_SCORE}),
v AS ({" UNION ALL ".join(f"SELECT t, '{c}' AS feature, CAST({c} AS VARCHAR) AS c, CAST(NULL AS DOUBLE) AS x FROM p"
                          for c in CATEGORIES)} UNION ALL
      {" UNION ALL ".join(f"SELECT t, '{c}', NULL, CASE WHEN NOT isnan({c}) THEN {c} END FROM p" for c in NUMBERS)}),
n AS (SELECT feature, sum(t) AS trained, sum(1 - t) AS scored,
        sum(t) FILTER (WHERE c IS NOT NULL OR x IS NOT NULL) AS train_known,
        sum(1 - t) FILTER (WHERE c IS NOT NULL OR x IS NOT NULL) AS score_known FROM v GROUP BY feature),
k AS (SELECT feature, c, x, sum(t) AS a, sum(1 - t) AS b FROM v WHERE c IS NOT NULL OR x IS NOT NULL GROUP BY ALL),
s AS (SELECT *, sum(a) OVER w AS below_a, sum(b) OVER w AS below_b FROM k WINDOW w AS (PARTITION BY feature ORDER BY x)),
d AS (SELECT feature, CASE WHEN feature IN ('age', 'fare') THEN max(abs(below_a / train_known - below_b / score_known))
                           ELSE sum(abs(a / train_known - b / score_known)) / 2 END AS distance,
        sum(b) FILTER (WHERE a = 0) AS unseen FROM s JOIN n USING (feature) GROUP BY feature)
SELECT feature, 1 - train_known / trained AS train_missing, 1 - score_known / scored AS score_missing,
  CASE WHEN feature NOT IN ('age', 'fare') THEN CAST(coalesce(unseen, 0) AS BIGINT) END AS unseen, distance
FROM n LEFT JOIN d USING (feature)"""
