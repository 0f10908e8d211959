"""Packing of tokenized documents into fixed-length training sequences.

Documents are encoded once.  Only their pieces' lengths are packed, by
bounded-space best fit: a task keeps a fixed number of open sequences, finds
the one a piece fills best in a bitset keyed by free space, and closes the
fullest when it must open another.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, staged, text_or_empty
from keelson.llm.word_memo import WordMemo, in_slices

SEQUENCE_TOKENS = 4096
#: The token that ends every document.
END_TOKEN = 1
#: Sequences a task keeps open.
OPEN_SEQUENCES = 1024
#: Pieces packed by one task, on average.
PIECES_PER_TASK = 50_000
#: Words whose ids a task remembers at least.
REMEMBERED_WORDS = 500_000
#: New words encoded in one call.
WORDS_TOGETHER = 256
_STOP_AFTER_LETTER = re.compile(r"[.,](?<=[^\W\d_].)").sub


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    Tokenizers that drop white space encode a text as its words one by one, so
    each distinct word is encoded once and remembered.  Whether one does, and
    whether it ignores case and splits stops from words, is tried out first;
    any other tokenizer encodes whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = _tokenizer(definition)
        ids = self._ids
        self.by_word = ids(["Ab c\nd"]) == [b"".join(ids(["Ab", "c", "d"]))] and ids([""]) == [b""]
        self.any_case = ids(["ABÉ"]) == ids(["abé"])
        self.splits_stops = ids(["ab., c"]) == ids(["ab ., c"])
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.known = WordMemo(self._word_ids, REMEMBERED_WORDS)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """Ids of single words; runs of plain ones are encoded together and cut at word ends."""
        words.sort(key=str.isalpha)
        plain = sum(map(str.isalpha, words)) if self.ends.any() else 0
        found = self._ids(words[:len(words) - plain])
        for i in range(len(words) - plain, len(words), WORDS_TOGETHER):
            run = words[i:i + WORDS_TOGETHER]
            ids = self._ids([" ".join(run)])[0]
            cuts = (4 * np.flatnonzero(self.ends[np.frombuffer(ids, dtype="<u4")]) + 4).tolist()
            found += ([ids[a:b] for a, b in zip([0] + cuts, cuts)] if len(cuts) == len(run) else self._ids(run))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self._ids(texts)
        found = []
        for some in in_slices(texts):
            words = []
            for text in some:
                if self.any_case:
                    # Lower case by single letters: a final sigma has no form of its own here.
                    text = text.replace("Σ", "σ").lower()
                if self.splits_stops:
                    text = _STOP_AFTER_LETTER(r" \g<0>", text)
                words.append(text.replace("\n", " ").split(" "))
            known = self.known(words)
            found += [b"".join(map(known, w)) for w in words]
        return found


def encode_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                  with_ids: bool = False) -> DataFrame:
    """One row per piece: row_id, doc_id, piece, start, length, ids_crc32 and, if asked for, ids.

    A document is its ids and END_TOKEN; only longer ones are cut.  A null or
    empty text is END_TOKEN alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_TOKEN], dtype="<u4").tobytes()
    step = 4 * sequence_tokens
    columns = ["row_id", "doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(definition.value)
        for batch in batches:
            rows = []
            ids = batch["doc_id"].astype("Int64").astype(object).where(batch["doc_id"].notna(), None)
            for row_id, doc_id, tokens in zip(batch["row_id"], ids, encoder.encode(batch["text"].tolist())):
                tokens += end
                for piece, at in enumerate(range(0, len(tokens), step)):
                    part = tokens[at:at + step]
                    rows.append((row_id, doc_id, piece, at // 4, len(part) // 4, crc32(part))
                                + ((np.frombuffer(part, dtype="<i4"),) if with_ids else ()))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    schema = "row_id long, doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", text_or_empty().alias("text"))
    return rows.mapInPandas(cut, schema)


class BestFit:
    """Bounded-space best fit of item lengths into bins of one capacity."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.by_space: list[list[list]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit f is set while an open bin has f free
        self.open = 0

    def _take(self, space: int) -> list:
        bins = self.by_space[space]
        found = bins.pop()
        if not bins:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def add(self, item, length: int) -> tuple[int, list] | None:
        """Put item into the bin it fills best; returns (free space, items) of a bin this closed."""
        if length == self.capacity:
            return 0, [item]
        fitting = self.spaces >> length
        closed = None
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            bin_ = self._take(space)
        else:
            if self.open == self.open_bins:
                least = (self.spaces & -self.spaces).bit_length() - 1
                closed = (least, self._take(least))
            space, bin_ = self.capacity, []
        bin_.append(item)
        space -= length
        if not space:
            return 0, bin_  # it was open before, so no other had to close
        self.by_space[space].append(bin_)
        self.spaces |= 1 << space
        self.open += 1
        return closed

    def rest(self) -> Iterator[tuple[int, list]]:
        for space, bins in enumerate(self.by_space):
            for bin_ in bins:
                yield space, bin_


def _packed(pieces: DataFrame, tasks: int, turn: int, capacity: int, open_bins: int) -> DataFrame:
    schema = "row_id long, piece int, length long, sequence_id long, offset long, free int"
    names = [c.split()[0] for c in schema.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = BestFit(capacity, open_bins)
        number = (turn << 56) | (TaskContext.get().partitionId() << 32)
        rows: list[tuple] = []

        def close(closed: tuple[int, list] | None) -> None:
            nonlocal number
            if closed is None:
                return
            offset = 0
            for row_id, piece, length in closed[1]:
                rows.append((row_id, piece, length, number, offset, closed[0]))
                offset += length
            number += 1

        for batch in batches:
            for item in zip(batch["row_id"].tolist(), batch["piece"].tolist(), batch["length"].tolist()):
                close(packer.add(item, item[2]))
            yield pd.DataFrame(rows, columns=names)
            rows.clear()
        for closed in packer.rest():
            close(closed)
        yield pd.DataFrame(rows, columns=names)

    # A fixed order of arrival makes a repeated task number its sequences alike.
    return (pieces.select("row_id", "piece", "length").repartition(tasks, "row_id", "piece")
            .sortWithinPartitions(F.xxhash64("row_id", "piece"), "row_id", "piece").mapInPandas(pack, schema))


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
                pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add sequence_id and offset to pieces; a sequence's pieces lie side by side from 0.

    Each task leaves some sequences half empty at its end.  Pieces of those
    with over a hundredth free are packed once more, by far fewer tasks.
    """
    tasks = lambda df: max(1, math.ceil(df.count() / pieces_per_task))
    first = staged(_packed(pieces, tasks(pieces), 0, sequence_tokens, open_sequences), "packed")
    loose = F.col("free") > sequence_tokens // 100
    again = first.where(loose)
    second = staged(_packed(again, tasks(again), 1, sequence_tokens, open_sequences), "packed")
    places = first.where(~loose).union(second).select("row_id", "piece", "sequence_id", "offset")
    return pieces.join(places, ["row_id", "piece"])


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """sequence_id and token ids of every sequence, from packed pieces that carry ids."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Every document's pieces with their places in as few sequences as best fit finds.

    An empty table gives no rows; repeated documents are packed each.
    """
    return pack_pieces(staged(encode_pieces(docs, tokenizer_path), "pieces"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 4096 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, folder, "documents"), path)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
