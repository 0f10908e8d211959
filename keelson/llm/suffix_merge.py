"""Burrows-Wheeler transforms of aligned text windows, and their merge.

A context is the text around an anchor, a short string that the windows around
it have in common.  A shard sorts its contexts once, from right to left, and
sends on only the transform: for every column, the bytes that come before the
suffixes sorted so far.  Shards are merged without sorting suffixes again: the
interleave of their orders is refined column by column, one stable pass over the
next bytes each, and the lengths of common prefixes follow from the last column's.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a repeated string.
WINDOW = 100
#: Bytes of an anchor; every window holds one wholly.
ANCHOR = 32
#: How far after a window's start its anchor can start.
REACH = WINDOW - ANCHOR
#: Bytes of a context: the windows starting from REACH before the anchor up to the anchor itself.
WIDTH = REACH + WINDOW


def _small(numbers: np.ndarray) -> np.ndarray:
    """The same numbers in 16 bits where they fit; those are sorted in linear time."""
    return numbers.astype(np.uint16) if len(numbers) and numbers.max() < 65536 else numbers


def transform(contexts: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    """The columns of a shard's contexts, each in the order of the suffixes to its right.

    contexts is (rows, WIDTH) and sorted by bucket; every bucket's part of the
    result is a transform of its own.
    """
    columns = np.empty((WIDTH, len(contexts)), dtype=np.uint8)
    bucket = _small(np.unique(bucket, return_inverse=True)[1])
    order = np.arange(len(contexts))
    for at in range(WIDTH - 1, -1, -1):
        columns[at] = contexts[order, at]
        order = order[np.argsort(columns[at], kind="stable")]
        order = order[np.argsort(bucket[order], kind="stable")]
    return columns


def _common_prefixes(before: np.ndarray, column: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one above it, after one more byte in front.

    Two neighbours with the same new byte share one byte more than the least
    that any two rows between their old places shared.
    """
    after = np.zeros(len(before), dtype=np.uint8)
    new = column[moved]
    same = np.flatnonzero(new[1:] == new[:-1]) + 1
    if len(same):
        ranges = np.empty(2 * len(same), dtype=np.int64)
        ranges[::2], ranges[1::2] = moved[same - 1] + 1, moved[same] + 1
        after[same] = np.minimum.reduceat(np.append(before, np.uint8(0)), ranges)[::2] + 1
    return after


def merge(shards: list[np.ndarray], lowest: np.ndarray, highest: np.ndarray, age: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray]:
    """First and last window of each context that an older context holds too, as columns; (1, 0) if none does.

    shards are transforms; the other arrays have one entry per context, shard
    by shard: the columns at which its own windows start, and its place in the
    order of the texts.
    """
    columns = np.concatenate(shards, axis=1)
    rows = columns.shape[1]
    shard = _small(np.repeat(np.arange(len(shards)), [s.shape[1] for s in shards]))
    order = np.arange(rows)
    common = np.zeros(rows, dtype=np.uint8)
    first, last = np.ones(rows, dtype=np.int64), np.zeros(rows, dtype=np.int64)
    found = np.zeros(rows, dtype=bool)
    column = np.empty(rows, dtype=np.uint8)
    for at in range(WIDTH - 1, -1, -1):
        # Every shard's suffixes keep their own order, so its bytes are read one after another.
        column[np.argsort(shard, kind="stable")] = columns[at]
        moved = np.argsort(column, kind="stable")
        common = _common_prefixes(common, column, moved)
        shard, order = shard[moved], order[moved]
        if at > REACH:
            continue
        own = (lowest[order] <= at) & (at <= highest[order])
        ages = np.where(own, age[order], rows)
        starts = np.flatnonzero(common < WINDOW)  # where an interval of equal windows begins
        sizes = np.diff(np.append(starts, rows))
        repeated = order[own & (ages > np.repeat(np.minimum.reduceat(ages, starts), sizes))]
        last[repeated] = np.where(found[repeated], last[repeated], at)
        first[repeated] = at
        found[repeated] = True
    return first, last
