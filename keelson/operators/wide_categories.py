"""One-hot codes of columns with any number of different values.

The fitted state is a table (column, value, slot) in storage, not a list on the
driver: it is ranked in ranges, and rows find their slots by a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.ranks import running_totals
from keelson.sources.tables import stored


def _long(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """One row per row and column: keep, column, value."""
    pairs = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    return df.select(*keep, F.inline(pairs))


@dataclass
class WideCategories:
    """Slots of every value of some columns; each column has one more for null and unseen values."""

    columns: list[str]
    slots: DataFrame
    sizes: list[int]

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str]) -> WideCategories:
        """Values in order of falling count, ties by text; df holds one row per item to count."""
        counts = _long(df, columns, []).where(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count("*").alias("n"))
        ordered = counts.select("column", F.struct((-F.col("n")).alias("less"), "value").alias("place"), F.lit(1).alias("one"))
        slots = stored(running_totals(ordered, ["column"], "place", ["one"])
                       .select("column", "place.value", F.col("one_below").alias("slot")), "category-slots")
        sizes = dict(slots.groupBy("column").count().collect())
        return cls(columns, slots, [sizes.get(i, 0) for i in range(len(columns))])

    @property
    def width(self) -> int:
        return sum(self.sizes) + len(self.columns)

    def places(self, df: DataFrame, key: list[str]) -> DataFrame:
        """key, width and the ascending places of the ones in the joined codes; key is unique in df."""
        starts = [sum(self.sizes[:i]) + i for i in range(len(self.columns))]
        of_column = lambda values: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("column") + 1)
        rest = of_column([start + size for start, size in zip(starts, self.sizes)])
        values = _long(df, self.columns, key)
        # Missing values match nothing; left out of the join, they don't meet in one task.
        found = values.where(F.col("value").isNotNull()).join(self.slots, ["column", "value"], "left")
        found = found.select(*key, F.coalesce(of_column(starts) + F.col("slot"), rest).alias("place"))
        missing = values.where(F.col("value").isNull()).select(*key, rest.alias("place"))
        return found.union(missing).groupBy(*key).agg(F.array_sort(F.collect_list("place")).alias("places")) \
            .select(*key, F.lit(self.width).cast("long").alias("width"), "places")
