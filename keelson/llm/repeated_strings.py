"""Removal of strings of 100 bytes or more that an earlier text holds too.

Every window of 100 bytes has an anchor: the 32 bytes in it with the lowest
hash.  Equal windows have equal anchors at the same place, so a window whose
anchor occurs once is proven unique, and only the text around repeated anchors
is compared.  It is compared exactly, by merging the shards' Burrows-Wheeler
transforms (see suffix_merge); no suffix array of the whole corpus exists anywhere.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.suffix_merge import ANCHOR, REACH, WIDTH, WINDOW, merge, transform
from keelson.llm.tables import read_table, staged, text_or_empty

#: Window starts looked at together, which bounds a task's memory for texts of any length.
SLICE = 1 << 20
#: Contexts that a shard sorts together.
SHARD_CONTEXTS = 20_000
#: Text bytes whose anchors one task compares, and one task's share of contexts.
BYTES_PER_BUCKET = 48 << 20
#: Anchors found more often than this are dealt to tasks window by window.
COMMON_ANCHOR = 100_000
#: Such anchors that are broadcast; more are joined by a shuffle.
BROADCAST_ANCHORS = 1_000_000
LOWEST_ID = -(2**63)
_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 21) - 1)
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, dtype=np.uint64)
_COLUMNS = np.random.default_rng(6).integers(0, 2**63, WIDTH, dtype=np.uint64) | np.uint64(1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    found = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        powers = np.full(SLICE + WINDOW, base, dtype=np.uint64)
        powers[0] = 1
        found.append(np.multiply.accumulate(powers))
    return found[0], found[1]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def _lowest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each `width` values in a row, from block minima towards both sides."""
    blocks = np.append(values, np.full(-len(values) % width, np.uint64(2**64 - 1))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:len(values) - width + 1], behind[width - 1:len(values)])


def anchors(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of all windows, slice by slice: text number, place, hash, and the first and last window start.

    data holds the bytes of texts that end at `ends`; no window crosses an end.
    """
    powers, inverse = _powers()
    for start in range(0, len(data) - WINDOW + 1, SLICE):
        part = data[start:start + SLICE + WINDOW - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[part] * powers[:len(part)], out=sums[1:])
        hashes = _mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:len(part) - ANCHOR + 1])
        # The place in the low bits makes the leftmost of equal anchors the lowest.
        placed = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        place = (_lowest_ahead(placed, REACH + 1) & _PLACE).astype(np.int64)
        low = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        high = np.append(low[1:], len(place)) - 1
        place = place[low]
        text = np.searchsorted(ends, place + start, side="right")
        begins = np.where(text > 0, ends[text - 1], 0)
        low = np.maximum(low + start, begins)
        high = np.minimum(high + start, ends[text] - WINDOW)
        whole = low <= high
        yield text[whole], place[whole] + start, hashes[place[whole]], low[whole], high[whole]


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and ends of the texts of a batch whose text column is binary without nulls."""
    column = batch.column("text")
    buffers = column.buffers()
    wide = pa.types.is_large_binary(column.type)
    offsets = np.frombuffer(buffers[1], dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffers[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, (offsets[1:] - offsets[0]).astype(np.int64)


def _longs(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _in_buckets(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Runs of equal numbers in a sorted array."""
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else []
    for a, b in zip(starts, np.append(starts[1:], len(bucket))):
        yield int(bucket[a]), slice(int(a), int(b))


def repeated_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(key, anchor, times) for every anchor that occurs at least twice in docs (key, text).

    A task sends an anchor on once, with its number there, so one in very many
    texts is no burden; the texts that share it within the task are known at once
    and come without a number.
    """
    schema = "bucket int, known boolean, keys binary, anchors binary, times binary"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = _texts(batch)
            parts = [(t, h) for t, _, h, _, _ in anchors(data, ends)]
            if not parts:
                continue
            key = _longs(batch, "key")[np.concatenate([p[0] for p in parts])]
            anchor = np.concatenate([p[1] for p in parts])
            order = np.argsort(anchor, kind="stable")
            key, anchor = key[order], anchor[order]
            first = np.append(True, anchor[1:] != anchor[:-1])
            times = np.diff(np.append(np.flatnonzero(first), len(anchor)))
            rows = []
            for known, k, a, t, bucket in (
                    (False, key[first], anchor[first], times, anchor[first] % np.uint64(buckets)),
                    (True, key[~first], anchor[~first], times[:0], key[~first] % buckets)):
                order = np.argsort(bucket, kind="stable")
                k, a, t = k[order], a[order], t[order] if len(t) else t
                for number, run in _in_buckets(bucket[order]):
                    rows.append((number, known, k[run].tobytes(), a[run].tobytes(), t[run].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["bucket", "known", "keys", "anchors", "times"]).astype({"bucket": "int32"}),
                preserve_index=False)

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        joined = lambda rows, name, kind: np.frombuffer(b"".join(rows[name]), dtype=kind)
        asked, known = group[~group["known"]], group[group["known"]]
        key, anchor, times = (joined(asked, n, k) for n, k in (("keys", "<i8"), ("anchors", "<i8"), ("times", "<u4")))
        order = np.argsort(anchor, kind="stable")
        anchor = anchor[order]
        starts = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, np.int64)
        total = np.add.reduceat(times[order].astype(np.int64), starts) if len(starts) else starts
        total = np.repeat(total, np.diff(np.append(starts, len(anchor))))
        again = total > 1
        other = joined(known, "keys", "<i8")
        return pd.DataFrame({
            "key": np.concatenate([key[order][again], other]),
            "anchor": np.concatenate([anchor[again], joined(known, "anchors", "<i8")]),
            "times": np.concatenate([total[again], np.zeros(len(other), dtype=np.int64)])})

    return docs.mapInArrow(ask, schema).groupBy("bucket").applyInPandas(answer, "key long, anchor long, times long")


class _Shard:
    """Contexts of repeated anchors, gathered by a task and sent on as transforms."""

    def __init__(self, buckets: int):
        self.buckets, self.parts, self.size = buckets, [], 0

    def add(self, data: np.ndarray, key, mark, base, place, low, high, bucket) -> None:
        """Contexts around `place`; their windows start from low to high.  base is where the text starts."""
        columns = np.arange(-REACH, WINDOW)
        where = place[:, None] + columns
        inside = (where >= low[:, None]) & (where < high[:, None] + WINDOW)
        contexts = np.where(inside, data[np.clip(where, 0, len(data) - 1)], 0).astype(np.uint8)
        low, high = low - place + REACH, high - place + REACH
        if bucket is None:
            # One window each: the task is chosen by the window's own bytes.
            bucket = _mixed(contexts.astype(np.uint64) @ _COLUMNS) % np.uint64(self.buckets)
        self.parts.append((contexts, key, mark, place - base, low, high, bucket.astype(np.int64)))
        self.size += len(place)

    def rows(self) -> Iterator[dict]:
        """One row per bucket, and one with the contexts that repeat an older one of this shard."""
        if not self.size:
            return
        contexts, key, mark, place, low, high, bucket = (np.concatenate(p) for p in zip(*self.parts))
        self.parts, self.size = [], 0
        order = np.lexsort((high, low, place, mark, key))
        same = [values[order][1:] == values[order][:-1] for values in (key, mark, place, low, high)]
        order = order[np.append(True, ~np.logical_and.reduce(same))]  # repeated rows are one document
        whole = np.column_stack([contexts, low.astype(np.uint8), high.astype(np.uint8)])[order]
        first = np.unique(whole.view(f"V{WIDTH + 2}").ravel(), return_index=True)[1]
        again, oldest = np.delete(order, first), order[first]
        pack = lambda some: {name: values[some].astype("<i8").tobytes() for name, values in (
            ("keys", key), ("marks", mark), ("places", place), ("lows", low), ("highs", high))}
        if len(again):
            yield {"bucket": int(key[again][0] % self.buckets), "columns": b"", **pack(again)}
        oldest = oldest[np.argsort(bucket[oldest], kind="stable")]
        columns = transform(contexts[oldest], bucket[oldest])
        for number, run in _in_buckets(bucket[oldest]):
            yield {"bucket": number, "columns": columns[:, run].tobytes(), **pack(oldest[run])}


_SHARD_SCHEMA = pa.schema([("bucket", pa.int32())] + [
    (name, pa.binary()) for name in ("columns", "keys", "marks", "places", "lows", "highs")])


def _send_contexts(buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(buckets)
        for batch in batches:
            data, ends = _texts(batch)
            key, mark = _longs(batch, "key"), _longs(batch, "mark")
            lengths = np.diff(batch.column("anchors").offsets.to_numpy())
            wanted, common_ones = (batch.column(n).flatten().to_numpy(zero_copy_only=False) for n in ("anchors", "common"))
            # A text's anchors are looked up by a hash of both; a rare false hit only adds a context.
            lookup = _mixed(wanted.view(np.uint64) + _mixed(np.repeat(np.arange(len(lengths), dtype=np.uint64), lengths)))
            order = np.argsort(lookup)
            lookup = lookup[order]
            for text, place, anchor, low, high in anchors(data, ends):
                if not len(lookup):
                    continue
                hashed = _mixed(anchor + _mixed(text.astype(np.uint64)))
                at = np.minimum(np.searchsorted(lookup, hashed), len(lookup) - 1)
                again = lookup[at] == hashed
                common = common_ones[order[at]].astype(bool) & again
                base = np.where(text > 0, ends[text - 1], 0)
                plain = np.flatnonzero(again & ~common)
                for i in range(0, len(plain), SHARD_CONTEXTS):
                    some = plain[i:i + SHARD_CONTEXTS]
                    shard.add(data, key[text[some]], mark[text[some]], base[some], place[some], low[some], high[some],
                              anchor[some] % np.uint64(buckets))
                    if shard.size >= SHARD_CONTEXTS:
                        yield from _batch(shard)
                for i in np.flatnonzero(common):
                    starts = np.arange(low[i], high[i] + 1)
                    one = np.full(len(starts), i)
                    shard.add(data, key[text[one]], mark[text[one]], base[one], place[one], starts, starts, None)
                    if shard.size >= SHARD_CONTEXTS:
                        yield from _batch(shard)
        yield from _batch(shard)

    def _batch(shard: _Shard) -> Iterator[pa.RecordBatch]:
        rows = list(shard.rows())
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SHARD_SCHEMA)

    return send


def _merge_shards(group: pd.DataFrame) -> pd.DataFrame:
    """Stretches of texts that older ones hold too, from the shards of one bucket."""
    numbers = lambda rows, name: np.frombuffer(b"".join(rows[name]), dtype="<i8")
    known = group["columns"].str.len() == 0
    parts = []
    for rows, settled in ((group[known], True), (group[~known], False)):
        if not len(rows):
            continue
        key, mark, place, low, high = (numbers(rows, n) for n in ("keys", "marks", "places", "lows", "highs"))
        if not settled:
            shards = [np.frombuffer(c, dtype=np.uint8).reshape(WIDTH, -1) for c in rows["columns"]]
            order = np.lexsort((place, mark, key))
            new = np.logical_or.reduce([values[order][1:] != values[order][:-1] for values in (key, mark, place)])
            age = np.empty(len(key), dtype=np.int64)
            age[order] = np.append(0, np.cumsum(new))
            low, high = merge(shards, low, high, age)
        found = low <= high
        parts.append(pd.DataFrame({"key": key[found], "mark": mark[found], "start": (place + low - REACH)[found],
                                   "end": (place + high - REACH + WINDOW)[found]}))
    return pd.concat(parts)


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs covered by stretches."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]


def _without_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, first, starts, ends in zip(batch["text"], batch["first"], batch["starts"], batch["ends"]):
            if first is not True and first is not np.True_:
                starts, ends = (np.array([0]), np.array([len(text)])) if len(text) >= WINDOW else (None, None)
            if starts is None or not len(starts):
                rows.append((len(text), 0, 0, text))
                continue
            starts, ends = _joined(np.asarray(starts), np.asarray(ends))
            edges = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((len(text), len(text) - len(kept), len(starts), kept))
        yield pd.concat([batch[["doc_id"]].astype({"doc_id": "Int64"}).reset_index(drop=True),
                         pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])], axis=1)


def without_repeats(docs: DataFrame, bytes_per_bucket: int = BYTES_PER_BUCKET,
                    common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """Every row's doc_id, n_bytes, n_removed, n_spans and kept, its text without repeated strings (binary, UTF-8).

    A byte goes if a string of 100 bytes around it also starts earlier: in a
    text of lower doc_id, or before it in the same text.  Null texts count as
    empty.  A missing doc_id is the lowest.  Rows that share a doc_id but not
    their text are ordered by a hash of the text; rows equal in both are one
    document and get the same result.  Other columns are ignored, and an empty
    table gives no rows.
    """
    text = text_or_empty().cast("binary")
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("key"), text.alias("text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, math.ceil(size / bytes_per_bucket))
    repeated = staged(repeated_anchors(keyed.select("key", "text"), buckets), "repeated-anchors")
    common = repeated.groupBy("anchor").agg(F.max("times").alias("times")).where(F.col("times") > common_anchor)
    common = staged(common, "common-anchors")
    n_common = common.count()
    if not n_common:
        repeated = repeated.select("key", "anchor", F.lit(False).alias("common"))
    else:
        common = common.select("anchor", F.lit(True).alias("common"))
        repeated = repeated.join(F.broadcast(common) if n_common <= BROADCAST_ANCHORS else common, "anchor", "left") \
            .select("key", "anchor", F.coalesce("common", F.lit(False)).alias("common"))
    wanted = repeated.groupBy("key").agg(F.collect_set(F.struct("anchor", "common")).alias("found")) \
        .select("key", F.col("found.anchor").alias("anchors"), F.col("found.common").alias("common"))

    marked = keyed.withColumn("mark", F.xxhash64("text"))
    # Of equal texts only the first is compared; the others repeat it wholly.
    firsts = marked.groupBy("mark", F.xxhash64(F.lit(1), "text").alias("mark2")).agg(F.min("key").alias("key")) \
        .select("key", "mark")
    # The join of texts by key is needed twice and planned alike, so texts are shuffled once.
    contexts = marked.join(wanted.join(firsts, "key"), ["key", "mark"])
    stretches = (contexts.select("doc_id", "key", "mark", "text", "anchors", "common")
                 .mapInArrow(_send_contexts(buckets), "bucket int, columns binary, keys binary, marks binary, "
                                                      "places binary, lows binary, highs binary")
                 .groupBy("bucket").applyInPandas(_merge_shards, "key long, mark long, start long, end long"))
    found = stretches.groupBy("key", "mark").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    found = firsts.withColumn("first", F.lit(True)).join(found, ["key", "mark"], "left")
    return (marked.join(found, ["key", "mark"], "left").select("doc_id", "text", "first", "starts", "ends")
            .mapInPandas(_without_stretches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes that start earlier are removed."""
    found = without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
