"""Shared steps of the corpus operators: reading, staging, connected groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import fresh_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder of the shared work dir and read it back.

    Later steps then read finished files: nothing is computed twice, and a lost
    executor costs only a re-read.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def free_name(df: DataFrame, name: str) -> str:
    """name, with as many underscores after it as keep it apart from the columns of df."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def labelled_sample(labelled: DataFrame, column: str, values: Sequence, most: int) -> DataFrame:
    """(doc_id, column) of at most `most` rows per value, lowest hash of doc_id first; small enough to broadcast."""
    picked = [labelled.where(F.col(column) == value).select("doc_id", column)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for value in values]
    return F.broadcast(reduce(DataFrame.union, picked))


def connected_groups(edges: DataFrame) -> DataFrame:
    """Group ids of an undirected graph: edges (src, dst) to one row (id, root) per vertex.

    Each pass joins every vertex to its neighbour of lowest hash and contracts
    the graph; the hash changes per pass, so long chains shrink by a constant
    share as well.  Aggregates are fixed-width and combine before the shuffle,
    so a vertex with very many neighbours is no burden.  No edges, no rows.
    """
    edges = staged(edges.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
                   .where("a < b").distinct(), "graph")
    roots: DataFrame | None = None
    turn = 0
    while not edges.isEmpty():
        order = lambda c: F.xxhash64(F.col(c), F.lit(turn))
        both = edges.union(edges.select("b", "a")).withColumn("h", order("b"))
        step = staged(
            both.groupBy("a").agg(F.min("h").alias("h"), F.min_by("b", "h").alias("b"))
            .select(F.col("a").alias("id"), F.when(order("a") < F.col("h"), F.col("a")).otherwise(F.col("b")).alias("to")),
            "graph")
        hop = step.select(F.col("id").alias("root"), "to")
        roots = step.select("id", F.col("to").alias("root")) if roots is None else staged(
            roots.join(hop, "root", "left").select("id", F.coalesce("to", "root").alias("root")), "graph")
        edges = staged(
            edges.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).where("a < b").distinct(), "graph")
        turn += 1
    if roots is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots
