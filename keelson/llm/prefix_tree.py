"""The tree of turns that conversations begin with in common.

Conversations that share their first turns share those nodes, so a trainer or a
server can work out each once.  A node is named by a hash of the turns up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.subtree_totals import TASK_NODES, subtree_totals
from keelson.llm.tables import staged, text_or_empty

ROOT = "0" * 32


def _name(a: Column, b: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(a), 16, "0"), F.lpad(F.hex(b), 16, "0")))


def conversation_steps(turns: DataFrame) -> DataFrame:
    """conv_id, depth (from 1), node, parent and n_chars of the last text, per turn.

    Turns are ordered by number, missing ones first, then by role and text; null
    roles and texts count as empty.  Rows that repeat are turns of their own.
    Rows without conv_id form one conversation.
    """
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text")) \
        .withColumn("depth", F.row_number().over(in_order).cast("long"))
    # A turn's hash covers its place, so the hashes of a sequence can be combined in any order.
    hashed = numbered.withColumn("a", F.xxhash64(F.lit(1), "depth", "role", "text")) \
        .withColumn("b", F.xxhash64(F.lit(2), "depth", "role", "text"))
    summed = hashed.withColumn("a_all", F.bit_xor("a").over(so_far)).withColumn("b_all", F.bit_xor("b").over(so_far))
    return summed.select(
        "conv_id", "depth", _name(F.col("a_all"), F.col("b_all")).alias("node"),
        _name(F.col("a_all").bitwiseXOR(F.col("a")), F.col("b_all").bitwiseXOR(F.col("b"))).alias("parent"),
        F.char_length("text").cast("long").alias("n_chars"))


def prefix_tree(steps: DataFrame, conversations: DataFrame, task_nodes: int = TASK_NODES) -> DataFrame:
    """One row per node of the tree over conversation_steps, the textless root included.

    conversations has the conv_id of every conversation, so that those without
    turns count at the root.  n_convs conversations start with the node's turns;
    conv_id is the smallest of them.  n_leaves and saved_chars cover the node's
    subtree: nodes without children, and characters that need no second reading
    when shared turns are read once.  No conversations, no rows.
    """
    length = F.count("*").over(Window.partitionBy("conv_id"))
    steps = staged(steps.withColumn("weight", length - F.col("depth") + 1), "steps")
    ids = conversations.select("conv_id").distinct()
    root = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"),
        F.lit(0).cast("long").alias("n_chars"), "n_convs", "conv_id")
    total = steps.agg((F.count("*") + 1).alias("weight"))
    shared = steps.groupBy("node", "parent", "depth", "n_chars").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("weight").alias("weight"))
    children = shared.groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    nodes = staged(
        shared.unionByName(root.crossJoin(F.broadcast(total)))
        .join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "nodes")
    # Every conversation is a path down from the root.
    path = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("path")
    ancestors = steps.select(path, "depth", "node").union(
        ids.select(path, F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node")))
    totals = subtree_totals(
        nodes.select("node", "parent", "depth", path, "weight", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                     ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_chars")),
        staged(ancestors, "ancestors"), ["n_leaves", "saved_chars"], task_nodes)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, "parent", "left").join(totals, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
