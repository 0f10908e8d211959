"""Totals over all subtrees of a forest, by centroid decomposition.

Each component is split at its centroid, the deepest node below which at least
half of the component's weight lies.  The total below the centroid is added to
the nodes from there up to the component's top; then the centroid's subtrees and
the rest above it are components of their own.  Every node is counted once for
each node above it, and a component halves with each split, so long chains and
nodes with very many children take few steps alike.  Spark splits components
until they fit a task, which splits on by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.tables import staged

#: Nodes that a task takes as one component.
TASK_NODES = 50_000
#: Components whose centroids are broadcast together; beyond it they are joined by a shuffle.
BROADCAST_CENTROIDS = 100_000


def component_totals(parents: list[int], values: list[tuple]) -> list[list]:
    """Sum of values over each node's subtree; parents come before their children, tops have parent -1."""
    children: list[list[int]] = [[] for _ in parents]
    tops = []
    for node, parent in enumerate(parents):
        (tops if parent < 0 else children[parent]).append(node)
    totals = [[0] * len(v) for v in values]
    split = [False] * len(parents)
    size = [0] * len(parents)
    while tops:
        top = tops.pop()
        part = [top]
        for node in part:
            part += [c for c in children[node] if not split[c]]
        for node in reversed(part):
            size[node] = 1 + sum(size[c] for c in children[node] if not split[c])
        centroid, path = top, [top]
        while heavy := [c for c in children[centroid] if not split[c] and 2 * size[c] >= len(part)]:
            centroid = heavy[0]
            path.append(centroid)
        below = [centroid]
        for node in below:
            below += [c for c in children[node] if not split[c]]
        total = [sum(column) for column in zip(*(values[node] for node in below))]
        for node in path:
            totals[node] = [a + b for a, b in zip(totals[node], total)]
        split[centroid] = True
        tops += [c for c in children[centroid] if not split[c]]
        if centroid != top:
            tops.append(top)
    return totals


def _split_in_tasks(names: list[str]):
    """Finish components that arrive whole and in order of depth, many at a time."""
    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        place = {node: i for i, node in enumerate(rows["node"])}
        tops = rows["node"] == rows["component"]
        parents = [-1 if top else place[parent] for top, parent in zip(tops, rows["parent"])]
        totals = component_totals(parents, list(zip(*(rows[n].tolist() for n in names))))
        sums = pd.DataFrame(totals, columns=names, index=rows.index, dtype="int64")
        return pd.concat([rows[["node"]], sums + rows[[f"{n}_total" for n in names]].to_numpy()], axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if not len(batch):
                continue
            # The last component may go on in the next batch.
            open_ = batch["component"] == batch["component"].iloc[-1]
            if held and held[-1]["component"].iloc[-1] == batch["component"].iloc[-1]:
                held.append(batch)
                continue
            yield finish(pd.concat([*held, batch[~open_]], ignore_index=True))
            held = [batch[open_]]
        if held:
            yield finish(pd.concat(held, ignore_index=True))

    return run


def _split_once(nodes: DataFrame, large: DataFrame, ancestors: DataFrame, names: list[str], few: bool) -> DataFrame:
    """Split each large component at its centroid."""
    hint = F.broadcast if few else (lambda df: df)
    inside = nodes.join(hint(large), "component")
    centroids = staged(
        inside.where(2 * F.col("weight") >= F.col("heaviest")).groupBy("component", "top_depth")
        .agg(F.min_by(F.struct("node", "depth", "path", "weight"), "weight").alias("c"))
        .select("component", "top_depth", F.col("c.node").alias("centroid"), F.col("c.depth").alias("c_depth"),
                F.col("c.path").alias("c_path"), F.col("c.weight").alias("c_weight")), "centroids")
    placed = nodes.join(hint(centroids.drop("c_path", "top_depth", "c_weight")), "component", "left")
    up = lambda name, more: ancestors.select("path", (F.col("depth") - more).alias("c_depth"), F.col("node").alias(name))
    below = F.coalesce((F.col("at_centroid") == F.col("centroid")) & (F.col("depth") >= F.col("c_depth")), F.lit(False))
    placed = staged(placed.join(up("at_centroid", 0), ["path", "c_depth"], "left")
                    .join(up("under", 1), ["path", "c_depth"], "left").withColumn("below", below), "split")
    totals = placed.where("below").groupBy("component").agg(*[F.sum(n).alias(f"{n}_below") for n in names])
    way_up = (ancestors.join(hint(centroids), ancestors["path"] == centroids["c_path"])
              .where(F.col("depth").between(F.col("top_depth"), F.col("c_depth")))
              .join(totals, "component").select("node", "c_weight", *[f"{n}_below" for n in names]))
    is_centroid = F.col("node") == F.col("centroid")
    return placed.join(way_up, "node", "left").select(
        "node", "parent", "path", "depth",
        F.when(F.col("below") & ~is_centroid, F.col("under")).otherwise(F.col("component")).alias("component"),
        (F.col("weight") - F.when(F.col("below"), 0).otherwise(F.coalesce("c_weight", F.lit(0)))).alias("weight"),
        (F.col("done") | F.coalesce(is_centroid, F.lit(False))).alias("done"),
        *names, *[(F.col(f"{n}_total") + F.coalesce(f"{n}_below", F.lit(0))).alias(f"{n}_total") for n in names])


def subtree_totals(nodes: DataFrame, ancestors: DataFrame, names: list[str], task_nodes: int = TASK_NODES) -> DataFrame:
    """node and, per name, the sum of that column over the node's subtree, itself included.

    nodes has node, parent (null at tops), depth, path, weight and the columns to
    sum (long).  weight is a number per node that is at least one more than its
    children's together.  ancestors has one row per (path, depth) with the node
    there, and node v lies on path v.path.
    """
    top = ancestors.groupBy("path").agg(F.min_by("node", "depth").alias("component"))
    state = staged(nodes.join(top, "path").select(
        "node", "parent", "path", "depth", "component", "weight", F.lit(False).alias("done"), *names,
        *[F.lit(0).cast("long").alias(f"{n}_total") for n in names]), "components")
    finished = None
    while True:
        sizes = state.groupBy("component").agg(F.count("*").alias("size"), F.max("weight").alias("heaviest"),
                                               F.min("depth").alias("top_depth"))
        large = staged(sizes.where(F.col("size") > task_nodes).drop("size"), "large-components")
        n_large = large.count()
        if not n_large:
            break
        split = staged(_split_once(state, large, ancestors, names, n_large <= BROADCAST_CENTROIDS), "components")
        done = split.where("done").select("node", *[F.col(f"{n}_total").alias(n) for n in names])
        finished = done if finished is None else finished.union(done)
        state = split.where("not done")
    rest = (state.repartition("component").sortWithinPartitions("component", "depth")
            .select("node", "parent", "component", *names, *[f"{n}_total" for n in names])
            .mapInPandas(_split_in_tasks(names), ", ".join(["node string", *[f"{n} long" for n in names]])))
    return rest if finished is None else rest.union(finished)
