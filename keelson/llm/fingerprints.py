"""Lempel-Ziv phrase fingerprints.

A document is parsed into dictionary phrases the way a Lempel-Ziv compressor
does it, over words: each phrase is the longest known one plus one word.  Texts
that would compress well together share phrases, so the minimum-hash signature
of the phrase set estimates how alike two texts are.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, text_or_empty

#: Minima in a signature; the estimate's standard error is at most 0.5 / sqrt(128).
MINIMA = 128
#: Words longer than 16 bytes are parsed in parts, so text without spaces works too.
_WORDS = re.compile(rb"\S{1,16}").findall
#: What ends a word there; a no-break space does not.
_SPACES = " \t\n\r\f\v"
_rng = np.random.default_rng(17)
_FACTORS = _rng.integers(1, 2**63, MINIMA, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, MINIMA, dtype=np.uint64)
#: Phrases hashed at a time, which bounds memory for very long texts.
_CHUNK = 8192
LOWEST_ID = -(2**63)


def parse_phrases(text: str, known: set[int], phrase: int = 0) -> int:
    """Add the hashes of text's phrases to known; returns the phrase left open at the end."""
    add = known.add
    for word in _WORDS(text.encode()):
        phrase = crc32(word, phrase)
        if phrase not in known:
            add(phrase)
            phrase = 0
    return phrase


def signature(phrases: set[int]) -> np.ndarray:
    """Minimum hashes of a phrase set, 16 bits each; all ones for the empty set."""
    lowest = np.full(MINIMA, 2**48 - 1, dtype=np.uint64)
    hashes = np.fromiter(phrases, dtype=np.uint64, count=len(phrases))
    for i in range(0, len(hashes), _CHUNK):
        mixed = (hashes[i:i + _CHUNK, None] * _FACTORS + _SHIFTS) >> np.uint64(16)
        np.minimum(lowest, mixed.min(axis=0), out=lowest)
    return (lowest & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def spliced(text: str, following: str) -> str:
    """text with its last half replaced by as much of the start of following."""
    cut = len(text) // 2
    return text[:len(text) - cut] + following[:cut]


def fingerprint_pair(text: str, edited: str) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of a text and of an edited copy; words before the first change are parsed once."""
    common = len(text) - len(text) // 2
    while common and text[common - 1] not in _SPACES:
        common -= 1
    if text[:common] != edited[:common]:
        common = 0
    known: set[int] = set()
    phrase = parse_phrases(text[:common], known)
    other = known.copy()
    parse_phrases(text[common:], known, phrase)
    parse_phrases(edited[common:], other, phrase)
    return signature(known), signature(other)


def fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row.  A null text counts as empty."""
    @F.pandas_udf("string")
    def of(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            phrases: set[int] = set()
            parse_phrases(text, phrases)
            found.append(signature(phrases).tobytes().hex())
        return pd.Series(found, dtype=object)

    return docs.select("doc_id", of(text_or_empty()).alias("fingerprint"))


def in_descending_runs(docs: DataFrame, rows_per_run: int = 2000) -> DataFrame:
    """Rows dealt into runs of neighbouring ids, each run followed by the row after it.

    The id at the top of each run is also sent to the run above (and the very
    highest id to the lowest run), marked as follower, so that every document
    meets its successor inside one task and each text is shuffled once.
    """
    keyed = docs.select("doc_id", F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("key"), text_or_empty().alias("text"))
    ids = keyed.select("key")
    runs = max(1, math.ceil(ids.count() / rows_per_run))
    tops = ids.approxQuantile("key", [i / runs for i in range(1, runs)], 1 / (4 * runs)) if runs > 1 else []
    # Quantiles come back as doubles, which blur ids beyond 2**53: the true tops are looked up.
    bounds = np.unique(np.array(tops, dtype=np.float64))

    @F.pandas_udf("long")
    def run_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy().astype(np.float64), side="left"))

    highest = keyed.select("key", run_of("key").alias("run")).groupBy("run").agg(F.max("key").alias("key")).collect()
    filled = np.array(sorted(r["run"] for r in highest), dtype=np.int64)
    top = {r["run"]: r["key"] for r in highest}
    heads = np.array([top[r] for r in filled], dtype=np.int64)

    @F.pandas_udf("array<long>")
    def runs_of(keys: pd.Series) -> pd.Series:
        own = np.searchsorted(heads, keys.to_numpy(), side="left")
        first = heads[own] == keys.to_numpy()
        above = (own + 1) % len(heads)
        return pd.Series([[k, ~a] if f else [k] for k, a, f in zip(own.tolist(), above.tolist(), first.tolist())])

    # A follower's run is stored as its complement, which is negative.
    return (keyed.withColumn("at", F.explode(runs_of("key")))
            .withColumn("follower", F.col("at") < 0)
            .withColumn("run", F.when(F.col("at") < 0, F.bitwise_not("at")).otherwise(F.col("at")))
            .repartition(runs, "run")
            .sortWithinPartitions("run", "follower", F.desc("key"), F.xxhash64("text"))
            .select("run", "follower", "doc_id", "text"))


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")


def _compared(doc_id, text: str, following: str) -> tuple:
    edited = spliced(text, following)
    own, other = fingerprint_pair(text, edited)
    return [doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, other]


def _compare_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pair each row with the one after it in its run; rows come in order."""
    held = None  # (run, doc_id, text) whose successor has not come yet
    rows: list[list] = []  # results that wait for the next document's signature

    def finish(row: list, following: np.ndarray) -> tuple:
        doc_id, n_chars, digest, own, other = row
        return (doc_id, n_chars, digest, own.tobytes().hex(), other.tobytes().hex(),
                likeness(own, other), likeness(own, following))

    waiting = None
    for batch in batches:
        done = []
        ids = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
        for run, follower, doc_id, text in zip(batch["run"], batch["follower"], ids, batch["text"]):
            if held is not None and held[0] == run:
                row = _compared(held[1], held[2], text)
                if waiting is not None:
                    done.append(finish(waiting, row[3]))
                waiting = row
                if follower:
                    known: set[int] = set()
                    parse_phrases(text, known)
                    done.append(finish(waiting, signature(known)))
                    waiting = held = None
            if not follower:
                held = (run, doc_id, text)
        columns = [part.split()[0] for part in _RESULT.split(", ")]
        frame = pd.DataFrame(done, columns=columns)
        frame["doc_id"] = frame["doc_id"].astype("Int64")
        yield frame


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and its edited form, and compare it with both that and the next document.

    The next document is that of the next lower doc_id, and the first one for
    the last.  Null texts count as empty; two empty texts are alike, an empty
    and a filled one are not.  Rows that repeat a doc_id follow each other in
    the order of their texts' hashes; rows without one come last.  A single
    row follows itself.  An empty table gives no rows.
    """
    return in_descending_runs(docs).mapInPandas(_compare_runs, _RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return compare_with_edits(read_table(spark, folder, "documents"))
