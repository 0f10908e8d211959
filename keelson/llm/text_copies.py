"""N-gram Jaccard join by MinHash banding.

Texts are sets of five-word shingles.  Their minimum hashes are cut into bands;
texts that agree on a whole band meet in that band's bucket, and the full
shingle sets of those that meet decide.  Numbers of bands and rows follow from
the least similarity and the recall wanted there.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.links import LINK_SCHEMA, BlockLinks, grouped_items
from keelson.llm.tables import free_name, read_table, staged, text_or_empty

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Share of pairs at the least similarity that must meet in a bucket.
RECALL = 0.998
#: Minimum hashes per text at most.
MOST_HASHES = 128
#: Distinct texts of one bucket in a block; a task compares two blocks at a time.
BLOCK = 512
_WORDS = re.compile(r"\w+").findall
#: Shingles hashed and texts returned at a time.
_CHUNK = 4096
_ROWS = 1000
#: Columns of a block's shingle table held at a time.
_COLUMNS = 8192


def banding(similarity: float, recall: float, most: int = MOST_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands whose number for the wanted recall stays within most hashes."""
    best = None
    for rows in range(1, most + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-similarity**rows)))
        if bands * rows <= most:
            best = bands, rows
    if best is None:
        raise ValueError(f"{most} hashes cannot reach recall {recall} at similarity {similarity}")
    return best


def shingle_set(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 32-bit hashes of all runs of five words, case and punctuation aside.

    A shorter text is one shingle, one without words none.
    """
    found = _WORDS(text.lower())
    if not found:
        return np.empty(0, dtype=np.uint32)
    hashes = np.fromiter(map(crc32, map(str.encode, found)), dtype=np.uint64, count=len(found))
    runs = np.zeros(max(1, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(min(words, len(hashes))):
        runs = (runs ^ hashes[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique((runs >> np.uint64(32)).astype(np.uint32))


class MinHasher:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int):
        rng = np.random.default_rng(23)
        self.bands, self.rows = bands, rows
        self.factors = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) | np.uint64(1)
        self.shifts = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)
        self.mix = rng.integers(1, 2**63, rows, dtype=np.uint64) | np.uint64(1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.factors), np.iinfo(np.uint64).max, dtype=np.uint64)
        wide = shingles.astype(np.uint64)
        for i in range(0, len(wide), _CHUNK):
            hashed = wide[i:i + _CHUNK, None] * self.factors + self.shifts
            np.minimum(lowest, hashed.min(axis=0), out=lowest)
        banded = (lowest >> np.uint64(20)).reshape(self.bands, self.rows)
        mixed = np.zeros(self.bands, dtype=np.uint64)
        for k in range(self.rows):
            mixed = (mixed ^ banded[:, k]) * self.mix[k]
            mixed ^= mixed >> np.uint64(31)
        return mixed.view(np.int64)


def sketch(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """row_id, doc_id, digest of the shingle set, its band hashes and the set itself."""
    def make(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = MinHasher(bands, rows)
        for batch in (b[i:i + _ROWS] for b in batches for i in range(0, len(b), _ROWS)):
            sets = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({
                "row_id": batch["row_id"], "doc_id": batch["doc_id"].astype("Int64"),
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                "bands": [hasher(s) if len(s) else [] for s in sets],
                "shingles": [s.view(np.int32) for s in sets]})

    return docs.select("row_id", "doc_id", text_or_empty().alias("text")).mapInPandas(
        make, "row_id long, doc_id long, digest binary, bands array<long>, shingles array<int>")


def similar_pairs(sets: list[np.ndarray], cut: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets with Jaccard similarity of at least `least`.

    With cut > 0 only pairs of a set before cut with one from there on.  Shared
    shingles are counted as products of 0/1 tables, some columns at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((cut or len(sets), len(sets) - cut), dtype=np.float32)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        table = np.zeros((len(sets), min(_COLUMNS, width - start)), dtype=np.float32)
        table[owner[a:b], column[a:b] - start] = 1
        common += table[:cut or len(sets)] @ table[cut:].T
    union = sizes[:cut or len(sets), None] + sizes[None, cut:] - common
    rows, others = np.nonzero(common >= least * union - 1e-6)
    others = others + cut
    once = rows < others
    return rows[once], others[once]


def _compare_buckets(least: float):
    def links_of(low: int, high: int, members: list[tuple]) -> pd.DataFrame | None:
        members.sort(key=lambda m: (m[0], m[1]))
        cut = 0 if low == high else sum(m[0] == low for m in members)
        if len(members) < 2 or low != high and cut in (0, len(members)):
            return None
        rows, others = similar_pairs([m[4] for m in members], cut, least)
        bands = np.stack([m[3] for m in members])
        band = members[0][5]
        # A pair that already met in an earlier band was counted there.
        new = ~(bands[rows, :band] == bands[others, :band]).any(axis=1)
        links = BlockLinks(np.array([m[1] for m in members]), np.array([m[2] for m in members]))
        links.add(rows[new], others[new])
        return links.frame()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by bucket and pair of blocks; a group may span batches."""
        at, members = None, []
        for batch in batches:
            found = []
            for band, bucket, low, high, block, class_, copies, bands, shingles in batch.itertuples(index=False, name=None):
                if at != (band, bucket, low, high):
                    if members:
                        found.append(links_of(at[2], at[3], members))
                    at, members = (band, bucket, low, high), []
                members.append((block, class_, copies, bands, shingles, band))
            found = [f for f in found if f is not None and len(f)]
            if found:
                yield pd.concat(found)
        if members and (last := links_of(at[2], at[3], members)) is not None:
            yield last

    return compare


def group_texts(docs: DataFrame, key: str = "doc_id", similarity: float = LEAST_SIMILARITY,
                recall: float = RECALL, block: int = BLOCK) -> DataFrame:
    """row_id, doc_id, n_links, group_id and kept for every row of (row_id, doc_id, text).

    n_links counts the other documents whose similarity reaches the threshold,
    group_id is the smallest key reachable by such links.  Texts with equal
    shingle sets, empty ones among them, are copies: compared once, counted
    each.  A null text counts as empty.  An empty table gives no rows.
    """
    bands, rows = banding(similarity, recall)
    sketched = staged(sketch(docs, bands, rows), "shingles")
    named = sketched.groupBy("digest").agg(F.min("row_id").alias("class"), F.count("*").alias("copies"))
    named = staged(named, "distinct-texts")
    firsts = named.select(F.col("class").alias("row_id"), "copies")
    places = (sketched.select("row_id", "bands").join(firsts.select("row_id"), "row_id")
              .select("row_id", F.posexplode("bands").alias("band", "bucket")))
    places = staged(places, "bands")
    # Of buckets with the same members the one of the lowest band is enough, as pairs count where they first meet.
    full = (places.groupBy("band", "bucket")
            .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("row_id")).alias("members")).where("size > 1")
            .groupBy("size", "members").agg(F.min_by("bucket", "band").alias("bucket"), F.min("band").alias("band"))
            .select("band", "bucket", F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    meeting = places.join(full, ["band", "bucket"]).groupBy("row_id").agg(
        F.collect_list(F.struct("band", "bucket", "blocks")).alias("at"))  # at most one per band
    members = (meeting.join(firsts, "row_id").join(sketched.select("row_id", "bands", "shingles"), "row_id")
               .withColumn("at", F.explode("at"))
               .withColumn("block", F.pmod(F.xxhash64("row_id"), "at.blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("at.blocks") - 1)))
               .select("at.band", "at.bucket", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"), "block", "row_id", "copies", "bands", "shingles"))
    found = (members.repartition("band", "bucket", "low", "high")
             .sortWithinPartitions("band", "bucket", "low", "high")
             .mapInPandas(_compare_buckets(similarity), LINK_SCHEMA))
    items = sketched.select("row_id", "doc_id", "digest").join(named.select("digest", "class"), "digest").drop("digest")
    return grouped_items(items, found, key).select("row_id", "doc_id", "n_links", "group_id", "kept")


def one_per_group(docs: DataFrame) -> DataFrame:
    """docs without near copies: of each group the first row stays, with all its columns, whatever their names."""
    number = free_name(docs, "row_id")
    numbered = staged(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    texts = numbered.select(F.col(number).alias("row_id"), "doc_id", "text")
    copies = group_texts(texts, "row_id").where(~F.col("kept")).select(F.col("row_id").alias(number))
    return numbered.join(copies, number, "left_anti").select(*docs.columns)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups among all documents, with each document's number of links."""
    docs = read_table(spark, folder, "documents").withColumn("row_id", F.monotonically_increasing_id())
    return group_texts(docs).select("doc_id", F.col("group_id").alias("class_id"), "n_links", "kept")
