"""One-hot codes of names, tickets and cabins, every value with a slot of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.wide_categories import WideCategories
from keelson.sources.tables import passengers

COLUMNS = ["name", "ticket", "cabin"]

WIDE_CATEGORY_PLACES_SQL = """
WITH rows AS (
    SELECT DISTINCT passenger_id, true AS labelled, name, ticket, cabin FROM passenger_train
    UNION ALL
    SELECT DISTINCT passenger_id, false, name, ticket, cabin FROM passenger_score),
parts AS (
    SELECT passenger_id, labelled, 1 AS part, name AS value FROM rows UNION ALL
    SELECT passenger_id, labelled, 2, ticket FROM rows UNION ALL
    SELECT passenger_id, labelled, 3, cabin FROM rows),
slots AS (
    SELECT part, value, row_number() OVER (PARTITION BY part ORDER BY count(*) DESC, value) - 1 AS slot
    FROM parts WHERE labelled AND value IS NOT NULL GROUP BY part, value),
sizes AS (SELECT p.part, count(s.value) AS size FROM (VALUES (1), (2), (3)) p(part) LEFT JOIN slots s USING (part) GROUP BY p.part),
starts AS (SELECT part, size, coalesce(sum(size + 1) OVER (ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM sizes)
SELECT passenger_id, labelled, CAST((SELECT sum(size + 1) FROM sizes) AS BIGINT) AS width,
       list(CAST(start + coalesce(slot, size) AS BIGINT) ORDER BY part) AS places
FROM parts JOIN starts USING (part) LEFT JOIN slots USING (part, value)
GROUP BY passenger_id, labelled
"""


def wide_category_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the ones in every passenger's joined codes, fitted on the labelled passengers."""
    labelled, others = (passengers(spark, folder, name, COLUMNS) for name in ("passenger_train", "passenger_score"))
    both = labelled.withColumn("labelled", F.lit(True)).unionByName(others.withColumn("labelled", F.lit(False)))
    return WideCategories.fit(labelled, COLUMNS).places(both, ["passenger_id", "labelled"])
