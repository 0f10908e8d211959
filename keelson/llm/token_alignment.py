"""Where two tokenizers cut the same text, in groups between their common boundaries.

A range of a text gives a fragment: the tokens before its first common
boundary, the groups closed by two of them, and the tokens after the last.
Fragments combine associatively, so ranges of a very long text are encoded by
different tasks and combined in a tree.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import read_table, staged, text_or_empty
from keelson.llm.word_memo import WordMemo, in_slices

#: Characters of a range; longer texts are dealt to several tasks.
RANGE = 1 << 16
#: Fragments combined by one step of the tree.
FAN_IN = 16
#: Words whose alignment a task remembers at least.
REMEMBERED_WORDS = 220_000
#: New words encoded in one call.
WORDS_TOGETHER = 2048
#: Distinct token pairs whose counts are broadcast; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000
#: Both tokenizers start anew at a single space between two words.
_WORD_END = re.compile(r"(?<=\S) (?! |\Z)")
_PIECE_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


@lru_cache(maxsize=2)
def _byte_tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


@lru_cache(maxsize=2)
def _piece_processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def _letters_as_bytes() -> dict[int, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {256 + i: b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """Tokens of both vocabularies that no common boundary has closed yet, as (id, bytes) pairs."""

    a: list[tuple[int, int]] = field(default_factory=list)
    b: list[tuple[int, int]] = field(default_factory=list)

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(self.a + other.a, self.b + other.b)


@dataclass
class Groups:
    """Closed groups: their numbers, their text form, and the linked id pairs, one entry per link."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    text: bytes = b""
    links: bytes = b""

    def __add__(self, other: Groups) -> Groups:
        between = b";" if self.text and other.text else b""
        return Groups(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups,
                      self.text + between + other.text, self.links + other.links)


def one_group(tokens: Tokens) -> Groups:
    """The tokens between two common boundaries, each linked to those of the other side that it overlaps."""
    if not tokens.a and not tokens.b:
        return Groups()
    links = []
    ahead = iter(tokens.b)
    b, size = next(ahead)
    a_end, b_end = 0, size
    for a, size in tokens.a:
        a_end += size
        links.append(a << 32 | b)
        while b_end < a_end:
            b, size = next(ahead)
            b_end += size
            links.append(a << 32 | b)
        if b_end == a_end:
            b, size = next(ahead, (0, 0))
            b_end += size
    side = lambda ids: ",".join([str(i) for i, _ in ids])
    return Groups(len(tokens.a), len(tokens.b), 1, f"{side(tokens.a)}|{side(tokens.b)}".encode(),
                  np.array(links, dtype="<i8").tobytes())


@dataclass
class Fragment:
    """A range of a text: open tokens, closed groups (None without a common boundary), open tokens."""

    head: Tokens = field(default_factory=Tokens)
    closed: Groups | None = None
    tail: Tokens = field(default_factory=Tokens)

    def __add__(self, other: Fragment) -> Fragment:
        if other.closed is None:
            if self.closed is None:
                return Fragment(self.head + other.head)
            return Fragment(self.head, self.closed, self.tail + other.head)
        if self.closed is None:
            return Fragment(self.head + other.head, other.closed, other.tail)
        return Fragment(self.head, self.closed + one_group(self.tail + other.head) + other.closed, other.tail)


def fragment(a: list[tuple[int, int]], b: list[tuple[int, int]], low: int, high: int) -> Fragment:
    """The fragment of the tokens that end in (low, high], from tokens whose first bytes are at 0, a common boundary."""
    found = Fragment(closed=Groups() if low <= 0 else None)
    i = j = a_end = b_end = 0
    held = Tokens()
    while i < len(a) or j < len(b):
        # The token that ends first comes first.
        if j == len(b) or i < len(a) and a_end + a[i][1] <= b_end + b[j][1]:
            a_end += a[i][1]
            if low < a_end <= high:
                held.a.append(a[i])
            i += 1
        else:
            b_end += b[j][1]
            if low < b_end <= high:
                held.b.append(b[j])
            j += 1
        if a_end == b_end and low < a_end <= high:
            found += Fragment(held, Groups())
            held = Tokens()
    return found + Fragment(held)


class Aligner:
    """Fragments of texts under a byte-level tokenizer and a sentencepiece model."""

    def __init__(self, definition: str, model: bytes):
        self.byte_level, self.pieces = _byte_tokenizer(definition), _piece_processor(model)
        letters = _letters_as_bytes()
        vocabulary = self.byte_level.get_vocab()
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(letters.get(ord(c), 0) for c in token)
        self.b_bytes = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            byte = _PIECE_BYTE.fullmatch(piece) if self.pieces.is_byte(i) else None
            self.b_bytes.append(bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode())
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))
        numbers = lambda n, end: [b"%d%s" % (i, end) for i in range(n)]
        n_a, n_b = len(self.a_bytes), len(self.b_bytes)
        #: How ids read inside a group and at its end: the first side's, then the second's.
        self.written = numbers(n_a, b",") + numbers(n_a, b"|") + numbers(n_b, b",") + numbers(n_b, b";")
        self.known = WordMemo(self._word_ids, REMEMBERED_WORDS)

    def _encoded(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]] | None]:
        """Ids of both sides per text, each after a space; None where a side changes the text."""
        ours = self.byte_level.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        for text, a, b in zip(texts, ours, self.pieces.encode(texts, num_threads=1)):
            a, whole = a.ids, b" " + text.encode()
            same = (b"".join([self.a_bytes[i] for i in a]) == whole and b"".join([self.b_bytes[i] for i in b]) == whole)
            yield (a, b) if same else None

    def tokens(self, text: str) -> tuple[list, list] | None:
        """(id, bytes) of both sides."""
        found = next(self._encoded([text]))
        return found and tuple([(i, len(side[i])) for i in ids] for ids, side in zip(found, (self.a_bytes, self.b_bytes)))

    def _word_ids(self, words: list[str]) -> list[bytes | None]:
        """Ids of single words as bytes, the second side's numbered after the first's.

        Runs of plain words are encoded together and cut at their ends.
        """
        pack = lambda a, b: np.append(a, np.array(b) + len(self.a_bytes)).astype("<i4").tobytes()
        found: dict[str, bytes | None] = {}
        plain = [w for w in words if w == w.strip() and "▁" not in w]
        for i in range(0, len(plain), WORDS_TOGETHER):
            run = plain[i:i + WORDS_TOGETHER]
            both = next(self._encoded([" ".join(run)]))
            if both is None:
                continue
            ends = np.cumsum(list(map(len, map(str.encode, run)))) + np.arange(1, len(run) + 1)
            sides = []
            for ids, sizes, first in zip(both, (self.a_sizes, self.b_sizes), (0, len(self.a_bytes))):
                ids = np.array(ids, dtype="<i4")
                cuts = (4 * np.searchsorted(np.cumsum(sizes[ids]), ends) + 4).tolist()
                sides.append(map((ids + np.int32(first)).tobytes().__getitem__, map(slice, [0, *cuts], cuts)))
            found.update(zip(run, map(bytes.__add__, *sides)))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, [both and pack(*both) for both in self._encoded(rest)]))
        return [found[w] for w in words]

    def groups(self, texts: list[str]) -> Iterator[Groups | None]:
        """Groups of whole texts; None where a tokenizer changes the text, and for empty ones."""
        for some in in_slices(texts):
            words = [_WORD_END.split(t) if t else [] for t in some]
            known = self.known(words)
            ids = [list(map(known, each)) for each in words]
            yield from self._aligned([b"" if None in found else b"".join(found) for found in ids])

    def _aligned(self, texts: list[bytes]) -> Iterator[Groups | None]:
        """Groups of texts given by the ids of their words, worked out for all texts together."""
        ids = np.frombuffer(b"".join(texts), dtype="<i4").astype(np.int64)
        first = ids < len(self.a_bytes)
        a, b = ids[first], ids[~first] - len(self.a_bytes)
        last = np.cumsum([len(t) // 4 for t in texts])
        a_last = np.append(0, np.cumsum(first))[last]
        a_last, b_last = a_last.tolist(), (last - a_last).tolist()
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        over = np.searchsorted(b_ends, a_ends)  # the token of the other side that holds a token's last byte
        a_closes = b_ends[over] == a_ends if len(a) else np.zeros(0, dtype=bool)
        b_closes = np.zeros(len(b), dtype=bool)
        b_closes[over[a_closes]] = True
        under = np.append(0, (over + a_closes)[:-1])[:len(a)]  # and the one that holds its first
        n_links = over - under + 1
        links_to = np.cumsum(n_links)
        other = np.arange(links_to[-1] if len(a) else 0) + np.repeat(under - links_to + n_links, n_links)
        links = np.repeat(a << 32, n_links) | b[other]
        # Each group is written as its tokens of the first side, then those of the second.
        a_stops, b_stops = np.flatnonzero(a_closes) + 1, np.flatnonzero(b_closes) + 1
        group = lambda closes: np.cumsum(closes) - closes
        written = np.empty(len(a) + len(b), dtype=np.int64)
        written[np.arange(len(a)) + np.append(0, b_stops)[group(a_closes)]] = a + len(self.a_bytes) * a_closes
        written[np.arange(len(b)) + np.append(a_stops, 0)[group(b_closes)]] = (
            2 * len(self.a_bytes) + b + len(self.b_bytes) * b_closes)
        n_groups, links_to = np.append(0, np.cumsum(a_closes)), np.append(0, links_to)
        a_from = b_from = 0
        for a_to, b_to in zip(a_last, b_last):
            if a_to == a_from:
                yield None
                continue
            text = b"".join([self.written[i] for i in written[a_from + b_from:a_to + b_to].tolist()])
            yield Groups(a_to - a_from, b_to - b_from, int(n_groups[a_to] - n_groups[a_from]), text[:-1],
                         links[links_to[a_from]:links_to[a_to]].tobytes())
            a_from, b_from = a_to, b_to

    def range_fragment(self, text: str, low: int, high: int) -> Fragment | None:
        """The fragment of bytes (low, high] of a space and text; the words at both ends may be cut."""
        words, at, found = _WORD_END.split(text), 0, Fragment(closed=Groups() if low == 0 else None)
        whole: list[str] = []
        for word in [*words, None]:
            size = 0 if word is None else len(word.encode()) + 1
            if word is not None and at >= low and at + size <= high:
                whole.append(word)
            else:
                if whole:
                    groups = next(self.groups([" ".join(whole)]))
                    if groups is None:
                        return None
                    found += Fragment(closed=groups)
                    whole = []
                if word is not None:
                    tokens = self.tokens(word)
                    if tokens is None:
                        return None
                    found += fragment(*tokens, low - at, high - at)
            at += size
        return found


def text_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Ranges of about `size` characters, cut anywhere: the words they touch, and the bytes in there that are theirs."""
    start, n = 0, len(text)
    word = 0  # where the word that holds start begins
    while start < n:
        end = min(start + size, n)
        stop = _WORD_END.search(text, end) if end < n else None
        stop = stop.start() if stop else n
        if stop - end > size:
            end = stop  # a word longer than a range stays whole
        piece = text[word:stop]
        # Bytes count from the space before the first word.
        low = len(text[word:start].encode()) + 1 if start > word else 0
        yield piece, low, len(text[word:end].encode()) + 1
        start = end
        if start == stop:
            start = word = stop + 1
        else:
            before = [m.end() for m in _WORD_END.finditer(text, max(word, end - size), end)]
            word = before[-1] if before else word


_OPEN = [f"{part}_{side}_{what}" for part in ("head", "tail") for side in "ab" for what in ("ids", "sizes")]
_FRAGMENT_SCHEMA = ("row_id long, part long, valid boolean, closed boolean, n_a long, n_b long, n_groups long, "
                    "text binary, links binary, " + ", ".join(f"{name} array<int>" for name in _OPEN))


def _to_row(row_id: int, part: int, found: Fragment | None) -> tuple:
    groups = (found and found.closed) or Groups()
    row = [row_id, part, found is not None, found is not None and found.closed is not None,
           groups.n_a, groups.n_b, groups.n_groups, groups.text, groups.links]
    for tokens in (found.head, found.tail) if found else (Tokens(), Tokens()):
        for side in (tokens.a, tokens.b):
            row += [[i for i, _ in side], [size for _, size in side]]
    return tuple(row)


def _from_row(row) -> Fragment | None:
    if not row.valid:
        return None
    sides = [list(zip(getattr(row, _OPEN[i]).tolist(), getattr(row, _OPEN[i + 1]).tolist())) for i in range(0, 8, 2)]
    closed = Groups(row.n_a, row.n_b, row.n_groups, row.text, row.links) if row.closed else None
    return Fragment(Tokens(*sides[:2]), closed, Tokens(*sides[2:]))


def _combined(group: pd.DataFrame) -> pd.DataFrame:
    """Neighbouring fragments of one text as one."""
    found = [_from_row(row) for row in group.sort_values("part").itertuples()]
    whole = None if None in found else reduce(Fragment.__add__, found)
    row = _to_row(int(group["row_id"].iloc[0]), int(group["part"].min()) // FAN_IN, whole)
    return pd.DataFrame([row], columns=group.columns)


_RESULT = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _summary(found: Groups | None, with_groups: bool) -> tuple:
    if not found or not found.n_groups:
        return (0, 0, 0, 0, "", [], []) + ("",) * with_groups
    pairs, times = np.unique(np.frombuffer(found.links, dtype="<i8"), return_counts=True)
    return (found.n_a, found.n_b, found.n_groups, len(found.links) // 8, hashlib.sha256(found.text).hexdigest(),
            pairs, times.astype(np.int32)) + (found.text.decode(),) * with_groups


def _summaries(aligner: Aligner, batch: pd.DataFrame, names: list[str], with_groups: bool) -> Iterator[pd.DataFrame]:
    """The summaries of a batch's texts, a slice at a time: links take many times the memory of their texts."""
    start = 0
    for texts in in_slices(batch["text"].tolist()):
        found = pd.DataFrame([_summary(g, with_groups) for g in aligner.groups(texts)], columns=names)
        ids = batch[["doc_id"]].iloc[start:start + len(texts)].astype("Int64").reset_index(drop=True)
        start += len(texts)
        yield pd.concat([ids, found], axis=1)


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_model: str, with_groups: bool = False,
                 range_size: int = RANGE) -> DataFrame:
    """Every row's doc_id, token and group numbers, and its distinct linked id pairs with how often they occur.

    A pair is the first tokenizer's id times 2**32 plus the second's.  With
    with_groups, groups holds all groups as `a1,a2|b1;a3|b2,b3`.  Null and empty
    texts, and those that a tokenizer does not give back unchanged, have no tokens.
    """
    with open(byte_tokenizer, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = docs.sparkSession.sparkContext.broadcast((f.read(), g.read()))
    result = _RESULT + ", groups string" * with_groups
    names = [column.split()[0] for column in result.split(", ")]
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id", text_or_empty().alias("text"))
    is_long = F.char_length("text") > range_size

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        for batch in batches:
            yield from _summaries(aligner, batch, names, with_groups)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row_id, text in zip(batch["row_id"], batch["text"]):
                yield pd.DataFrame([(row_id, part, *piece) for part, piece in enumerate(text_ranges(text, range_size))],
                                   columns=["row_id", "part", "text", "low", "high"])

    def align_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*files.value)
        columns = [c.split()[0] for c in _FRAGMENT_SCHEMA.split(", ")]
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame([_to_row(row.row_id, row.part, aligner.range_fragment(row.text, row.low, row.high))],
                                   columns=columns)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_from_row(row) for row in batch.itertuples()]
            yield pd.concat([batch[["row_id"]].reset_index(drop=True), pd.DataFrame(
                [_summary(f and f.closed, with_groups) for f in found], columns=names)], axis=1)

    short = rows.where(~is_long).select("doc_id", "text").mapInPandas(align, "doc_id long, " + result)
    long_rows = rows.where(is_long)
    longest = long_rows.agg(F.max(F.char_length("text"))).first()[0]
    if longest is None:
        return short
    ids = staged(long_rows.select("row_id", "doc_id", "text"), "long-texts")
    parts = ids.select("row_id", "text").mapInPandas(cut, "row_id long, part long, text string, low long, high long")
    parts = parts.repartition("row_id", "part").mapInPandas(align_ranges, _FRAGMENT_SCHEMA)
    n_parts = -(-longest // range_size)
    while n_parts > 1:
        parts = parts.groupBy("row_id", F.floor(F.col("part") / FAN_IN)).applyInPandas(_combined, _FRAGMENT_SCHEMA)
        n_parts = -(-n_parts // FAN_IN)
    whole = parts.mapInPandas(summarise, "row_id long, " + result)
    return short.union(ids.select("row_id", "doc_id").join(whole, "row_id").drop("row_id"))


def with_link_counts(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """align_tokens' rows with n_best and count_sum, over their links.

    A pair's count is the number of documents that hold it.  count_sum adds up
    the counts of all links; n_best is the number of links whose count is the
    highest that their first id has with any second one.
    """
    aligned = staged(aligned.select(F.monotonically_increasing_id().alias("row_id"), *aligned.columns), "aligned")
    links = aligned.select("row_id", F.inline(F.arrays_zip("pairs", "times")))
    first = F.shiftright("pairs", 32).alias("first")
    counts = staged(links.groupBy("pairs").agg(F.count("*").alias("n")).select("pairs", "n", first), "pair-counts")
    best = counts.groupBy("first").agg(F.max("n").alias("most"))
    counts = staged(counts.join(best, "first").select("pairs", "n", (F.col("n") == F.col("most")).alias("best")), "pair-counts")
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pairs").groupBy("row_id").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).cast("long").alias("n_best"),
        F.sum(F.col("times") * F.col("n")).cast("long").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return (aligned.join(sums, "row_id", "left").drop("row_id")
            .withColumn("n_best", F.coalesce("n_best", zero)).withColumn("count_sum", F.coalesce("count_sum", zero)))


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens under two vocabularies, aligned, and how common its links are in the corpus."""
    at = lambda name: os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)
    found = align_tokens(read_table(spark, folder, "documents"), at("byte_bpe_50k.json"), at("piece_bpe_32k.model"))
    return with_link_counts(found).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
