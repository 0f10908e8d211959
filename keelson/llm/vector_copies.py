"""Near-duplicate embeddings by collision-counting projections.

Every vector is projected on many random lines.  Around each vector's own
place on a line lies a window; vectors that fall into it collide with the
query.  Near vectors collide on most lines and far ones on few, so only pairs
with enough collisions are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.links import LINK_SCHEMA, BlockLinks, grouped_items
from keelson.llm.tables import read_table, staged

LEAST_COSINE = 0.93
LINES = 48
#: Share of pairs at the least cosine that must collide often enough.
RECALL = 0.9999
#: Chance of one collision for a pair at the least cosine.
COLLISION = 0.7
#: Distinct vectors of one label in a block; a task compares two blocks at a time.
BLOCK = 2048


def calibrated(cosine: float, lines: int, recall: float, collision: float) -> tuple[float, int]:
    """Half width of the windows and the least count of collisions for the wanted recall.

    On a line with a standard normal direction two unit vectors lie apart by a
    normal variate whose deviation is their distance, so the number of
    collisions is binomial.
    """
    distance = math.sqrt(2 - 2 * cosine)
    half = distance * NormalDist().inv_cdf((1 + collision) / 2)
    missed, least = 0.0, 0
    while True:
        missed += math.comb(lines, least) * collision**least * (1 - collision) ** (lines - least)
        if missed > 1 - recall:
            return half, least
        least += 1


def colliding_pairs(rows: np.ndarray, others: np.ndarray, half: float, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, other) that collide on at least `least` lines; both arguments are vectors x lines."""
    order = np.argsort(others, axis=0)
    ranked = np.take_along_axis(others, order, axis=0)
    low = np.stack([np.searchsorted(ranked[:, k], rows[:, k] - half) for k in range(rows.shape[1])], axis=1)
    high = np.stack([np.searchsorted(ranked[:, k], rows[:, k] + half, "right") for k in range(rows.shape[1])], axis=1)
    found_rows, found_others = [], []
    lines = [np.ascontiguousarray(order[:, k]) for k in range(rows.shape[1])]
    for i in range(len(rows)):
        windows = [line[a:b] for line, a, b in zip(lines, low[i].tolist(), high[i].tolist())]
        counts = np.bincount(np.concatenate(windows), minlength=len(others))
        hit = np.flatnonzero(counts >= least)
        found_others.append(hit)
        found_rows.append(np.full(len(hit), i))
    return np.concatenate(found_rows), np.concatenate(found_others)


def _compare_blocks(cosine: float, lines: int, recall: float, collision: float):
    half, least = calibrated(cosine, lines, recall, collision)

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["block", "class"], ignore_index=True)
        vectors = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        unit = vectors / norms
        directions = np.random.default_rng(5).standard_normal((vectors.shape[1], lines))
        places = unit @ directions
        block = frame["block"].to_numpy()
        links = BlockLinks(frame["class"].to_numpy(), frame["copies"].to_numpy())
        # Within one block every pair counts once; of two blocks only the pairs across.
        low, high = key[-2:]
        cut = 0 if low == high else int(np.searchsorted(block, high))
        if low != high and cut in (0, len(block)):
            return links.frame()
        rows, others = colliding_pairs(places[:cut] if cut else places, places[cut:], half, least)
        others = others + cut
        once = rows < others
        rows, others = rows[once], others[once]
        near = np.empty(len(rows), dtype=bool)
        for i in range(0, len(rows), 65536):
            part = slice(i, i + 65536)
            near[part] = np.einsum("ij,ij->i", unit[rows[part]], unit[others[part]]) >= cosine
        links.add(rows[near], others[near])
        return links.frame()

    return compare


def link_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, lines: int = LINES, recall: float = RECALL,
                 collision: float = COLLISION, block: int = BLOCK) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Vectors are compared only under equal, non-null labels.  Those that are
    null, empty, zero or hold null or non-finite components link with nothing,
    nor do vectors of different lengths.  Equal vectors of a label are
    compared once and counted each.  Repeated vec_ids are rows of their own.
    An empty table gives no rows.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = staged(vectors.select(F.monotonically_increasing_id().alias("row_id"), "vec_id", "label", "embedding")
                  .withColumn("usable", usable), "vectors")
    good = rows.where("usable")
    distinct = good.groupBy("label", "embedding").agg(F.min("row_id").alias("class"), F.count("*").alias("copies"))
    distinct = staged(distinct.withColumn("width", F.size("embedding")), "distinct-vectors")
    sizes = distinct.groupBy("label", "width").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    # Each block meets every block of its label, itself included, in a task of its own.
    dealt = (distinct.join(sizes, ["label", "width"])
             .withColumn("block", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("class", "copies", "embedding", "block", "label", "width",
                     F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    # Rows are dealt by pair of blocks: left to itself, the join above would keep a label in one task.
    tasks = sizes.agg(F.sum(F.expr("blocks * (blocks + 1) div 2"))).first()[0] or 1
    pair = ["label", "width", "low", "high"]
    found = dealt.repartition(tasks, *pair).groupBy(*pair).applyInPandas(
        _compare_blocks(cosine, lines, recall, collision), LINK_SCHEMA)
    classes = distinct.select("label", "embedding", "class")
    items = (good.join(classes, ["label", "embedding"]).select("vec_id", "class")
             .union(rows.where("not usable").select("vec_id", "row_id")))
    return grouped_items(items, found, "vec_id").select(
        "vec_id", "n_links", F.col("group_id").alias("component_id"), "kept")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings of equal label."""
    return link_vectors(read_table(spark, folder, "embeddings"))
