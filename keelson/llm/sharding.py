"""Shards from fixed virtual slots.

Records hash into a fixed number of virtual slots.  Bytes and rows are summed
per slot, and a small versioned map sends each slot to a shard.  Rebalancing
edits the map, so only the rows of moved slots change shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, staged, text_or_empty

#: Virtual slots; the slot table and the map never grow beyond this many rows.
SLOTS = 8192
#: Bytes a record takes besides its text.
RECORD_OVERHEAD = 16
#: Equal records are numbered in blocks of this many, so that no task holds all of them.
BLOCK = 1000


def assign_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) for every row.

    The text's length and checksum join the key in the hash, so rows that
    repeat a key or lack one still spread.  Equal rows are counted, and their
    numbers lead them to one slot after another.  A null text counts as empty.
    """
    text = text_or_empty()
    sized = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text.cast("binary")).alias("text_crc32"))
    key = ["doc_id", "size", "text_crc32"]
    blocks = (sized.groupBy(*key).agg(F.count("*").alias("copies"))
              .withColumn("first", F.explode(F.expr(f"sequence(0L, copies - 1, {BLOCK}L)")))
              .repartition(*key, "first"))
    numbered = blocks.withColumn("number", F.explode(F.expr(f"sequence(first, least(first + {BLOCK}, copies) - 1)")))
    slot = F.pmod(F.pmod(F.xxhash64(*key), F.lit(slots)) + F.col("number"), F.lit(slots))
    return numbered.select(*key, slot.cast("int").alias("virtual_slot"))


def slot_sizes(slotted: DataFrame) -> list[tuple[int, int, int]]:
    """(slot, bytes, rows), one per occupied slot, so at most as many as there are slots."""
    rows = slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    return sorted((r["virtual_slot"], r["bytes"], r["rows"]) for r in rows)


def balanced_map(sizes: Iterable[tuple[int, int, int]], shards: int) -> dict[int, int]:
    """Slot to shard, largest slot first into the emptiest shard, so shard bytes come out near equal."""
    load = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot, size, _ in sorted(sizes, key=lambda s: (-s[1], s[0])):
        total, shard = heapq.heappop(load)
        placed[slot] = shard
        heapq.heappush(load, (total + size, shard))
    return placed


def rebalanced_map(current: dict[int, int], sizes: Iterable[tuple[int, int, int]], shards: int,
                   tolerance: float = 0.02) -> dict[int, int]:
    """Edit a map for new sizes or another shard count, moving few slots.

    Slots new to the map and those of removed shards go to the emptiest shard.
    Shards above (1 + tolerance) times the mean give slots away down to the mean.
    """
    size = {slot: s for slot, s, _ in sizes}
    placed = {slot: shard for slot, shard in current.items() if shard < shards}
    load = dict.fromkeys(range(shards), 0)
    members: dict[int, list[int]] = {shard: [] for shard in range(shards)}
    for slot, shard in placed.items():
        load[shard] += size.get(slot, 0)
        members[shard].append(slot)
    mean = sum(size.values()) / shards
    loose = [slot for slot in size.keys() | current.keys() if slot not in placed]
    for shard in [k for k in members if load[k] > (1 + tolerance) * mean]:
        for slot in sorted(members[shard], key=lambda s: (-size.get(s, 0), s)):
            if 0 < size.get(slot, 0) <= load[shard] - mean:
                load[shard] -= size[slot]
                loose.append(slot)
    for slot in sorted(loose, key=lambda s: (-size.get(s, 0), s)):
        shard = min(load, key=lambda k: (load[k], k))
        placed[slot] = shard
        load[shard] += size.get(slot, 0)
    return placed


def save_map(spark: SparkSession, placed: dict[int, int], path: str, version: int) -> None:
    """Store one version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(placed.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> dict[int, int]:
    return {r["virtual_slot"]: r["shard"] for r in spark.read.parquet(f"{path}/version={version}").collect()}


def place_in_shards(slotted: DataFrame, placed: dict[int, int], sizes: list[tuple[int, int, int]]) -> DataFrame:
    """Add shard and slot, the row's place in its shard, counted without gaps from 0.

    A shard's slots follow each other, so a row's place is the rows of the
    slots before its own plus its rank within one virtual slot.
    """
    spark = slotted.sparkSession
    filled: dict[int, int] = {}
    starts = []
    for slot, _, rows in sizes:
        shard = placed[slot]
        starts.append((slot, shard, filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + rows
    table = F.broadcast(spark.createDataFrame(starts, "virtual_slot int, shard int, first long"))
    return (slotted.join(table, "virtual_slot")
            .withColumn("rank", F.expr("row_number() over (partition by virtual_slot order by doc_id, text_crc32, size)"))
            .withColumn("slot", F.col("first") + F.col("rank") - 1)
            .drop("first", "rank"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Every row with its shard, near equal in bytes.  An empty table gives no rows."""
    slotted = staged(assign_slots(docs), "slots")
    sizes = slot_sizes(slotted)
    return place_in_shards(slotted, balanced_map(sizes, shards), sizes)


def documents_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards of near equal bytes."""
    placed = shard_documents(read_table(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
