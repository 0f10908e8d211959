"""Groups of linked items, found without ever writing out the pairs of a group.

Both near-copy operators compare blocks of items inside tasks.  What leaves a
task is one row per linked item: how many links it has there, and one neighbour
that keeps the block's groups connected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import connected_groups, staged

LINK_SCHEMA = "id long, links long, neighbour long"


class BlockLinks:
    """Links among the items of one block: their number per item and a spanning forest."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, self.copies = ids, copies
        self.links = np.zeros(len(ids), dtype=np.int64)
        self.parent = np.arange(len(ids))

    def _flatten(self) -> None:
        while (self.parent[self.parent] != self.parent).any():
            self.parent = self.parent[self.parent]

    def add(self, rows: np.ndarray, columns: np.ndarray) -> None:
        """Take in the links (rows[i], columns[i]), each pair once."""
        np.add.at(self.links, rows, self.copies[columns])
        np.add.at(self.links, columns, self.copies[rows])
        while len(rows):
            # Each group joins the lowest one it is linked to; links within a group are done.
            a, b = self.parent[rows], self.parent[columns]
            apart = a != b
            rows, columns, a, b = rows[apart], columns[apart], a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))
            self._flatten()

    def frame(self) -> pd.DataFrame:
        linked = np.flatnonzero(self.links)
        return pd.DataFrame({"id": self.ids[linked], "links": self.links[linked],
                             "neighbour": self.ids[self.parent[linked]]})


def grouped_items(items: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Every row of items with n_links, group_id and kept.

    items has class (equal items share one, named by a long) and the column
    key; found has LINK_SCHEMA rows over classes, from blocks that compare each
    pair of classes once.  group_id is the smallest key a row reaches by links.
    """
    found = staged(found, "links")
    classes = items.groupBy("class").agg(F.count("*").alias("copies"), F.min(key).alias("first"))
    links = found.groupBy(F.col("id").alias("class")).agg(F.sum("links").alias("links"))
    roots = connected_groups(found.select(F.col("id").alias("src"), F.col("neighbour").alias("dst")))
    known = staged(classes.join(links, "class", "left").join(roots.withColumnRenamed("id", "class"), "class", "left")
                   .withColumn("root", F.coalesce("root", "class")), "classes")
    smallest = known.groupBy("root").agg(F.min("first").alias("group_id"))
    named = known.join(smallest, "root").select(
        "class", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (items.join(named, "class")
            .withColumn("kept", F.coalesce(F.col(key) == F.col("group_id"), F.lit(False))))
